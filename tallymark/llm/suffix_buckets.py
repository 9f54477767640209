"""Executor-side steps of substring deduplication: anchor (minimizer) selection and suffix sorting."""

from dataclasses import dataclass

import numpy as np

from tallymark.llm.arrays import (
    mix64,
    odd_multipliers,
    pack_byte_windows,
    find_runs,
    sorted_unique,
)

_GRAM_BYTES = 8
# Hash windows in chunks of this size so the arrays fit in the CPU cache regardless of text length.
_WINDOWS_PER_STEP = 1 << 15
# Periodic text repeats the same anchor indefinitely, so cap each piece at roughly this many windows.
_WINDOWS_PER_PIECE = 512


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes and return each one's 1-based bucket start in the suffix array.

    Implements bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for fast suffix array
    construction", 2007). Suffixes are first bucketed by their leading eight bytes. Each bucket with multiple suffixes
    is then sorted by the pointers at a later offset and split. The new pointers are the next pass's sort keys, so the
    offset doubles. Two suffixes of at least ``depth`` bytes share a bucket if and only if those prefixes are equal.
    """
    sorted_depth = min(_GRAM_BYTES, depth)
    keys = pack_byte_windows(data, sorted_depth).copy().byteswap()
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    positions = np.arange(1, len(data) + 1)
    pointers = np.zeros(len(data) + depth, np.int64)
    while True:
        bucket_starts, bucket_sizes = find_runs(keys)
        pointers[suffixes] = np.repeat(positions[bucket_starts], bucket_sizes)
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        if sorted_depth == depth or not len(suffixes):
            return pointers[: len(data)]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding window from ``width`` to ``target_width`` by repeated doubling."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the anchor position changes, and the hashes of the new anchors."""
    gram_bytes = min(_GRAM_BYTES, anchor_bytes)
    hash_steps = list(
        zip(_doubling_steps(gram_bytes, anchor_bytes), odd_multipliers(32))
    )
    sliding_min_steps = _doubling_steps(1, window_bytes - anchor_bytes + 1)
    chunk_results = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window_bytes - 1]
        hashes = mix64(
            pack_byte_windows(chunk, gram_bytes)[: len(chunk) - gram_bytes + 1]
        )
        for step, multiplier in hash_steps:
            hashes = hashes[:-step] * multiplier + hashes[step:]
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for step in sliding_min_steps:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        windows, _ = find_runs(minimizers)
        anchors = (minimizers[windows] & 0xFFFFFFFF).astype(np.int64)
        chunk_results.append(
            np.stack(
                [
                    chunk_start + windows,
                    chunk_start + anchors,
                    hashes[anchors].view(np.int64),
                ]
            )
        )
    windows, anchors, hashes = np.concatenate(chunk_results, axis=1)
    change_indices, _ = find_runs(anchors)
    return windows[change_indices], hashes[change_indices]


@dataclass
class Pieces:
    """Text segments as parallel arrays: text index, byte range, anchor hash and anchor occurrence count."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def split_by_anchor(
    data: np.ndarray, bounds: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Pieces:
    """Split texts into overlapping pieces so that each window belongs to one piece, keyed by the window's anchor.

    A window's anchor is its minimizer: the substring of length ``anchor_bytes`` with the lowest hash. It depends only
    on the window's bytes, so identical windows get the same anchor wherever they occur.
    """
    changes, hashes = _find_anchor_changes(data, window_bytes, anchor_bytes)
    window_stops = np.maximum(bounds[1:] - window_bytes + 1, bounds[:-1])
    edges = sorted_unique(np.concatenate([changes, bounds, window_stops]))
    text_ids = np.searchsorted(bounds, edges[:-1], "right") - 1
    in_bounds = edges[:-1] < window_stops[text_ids]
    text_ids = text_ids[in_bounds]
    first_windows = edges[:-1][in_bounds]
    last_windows = edges[1:][in_bounds] - 1
    anchors = hashes[np.searchsorted(changes, first_windows, "right") - 1]
    starts = first_windows - bounds[text_ids]
    ends = last_windows - bounds[text_ids] + window_bytes
    run_starts, run_lengths = find_runs(text_ids, anchors, starts // _WINDOWS_PER_PIECE)
    return Pieces(
        text_ids[run_starts],
        starts[run_starts],
        ends[run_starts + run_lengths - 1],
        anchors[run_starts],
        run_lengths,
    )
