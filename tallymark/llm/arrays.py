"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return pseudorandom odd multipliers that are deterministic across processes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO) | 1


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def join_sorted(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join against a sorted array, returning each match's index in ``probe_keys`` and in ``sorted_keys``."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
    return parent_indices(counts), ranges(starts, counts)


def pack_byte_windows(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Pack the ``width`` bytes (at most eight) starting at each position into an integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return packed if width == 8 else packed & _LOW_BYTE_MASKS[width]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    packed = pack_byte_windows(data)
    lengths = ends - starts

    def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(packed[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * ranges(1, tail_counts)
    tail_hashes = hash_lanes(
        np.repeat(starts[long_spans], tail_counts) + tail_offsets,
        np.repeat(lengths[long_spans], tail_counts) - tail_offsets,
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, offsets(tail_counts)[:-1])
    return hashes


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the given byte spans into an Arrow binary array."""
    return to_binary_array(data[ranges(starts, ends - starts)], ends - starts)


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and the length of each value."""
    buffers = [None, pa.py_buffer(offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)
