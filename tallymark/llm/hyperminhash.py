"""HyperMinHash sketches for sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The high bits of a hash select a bucket. Each bucket stores its minimum remainder in a 16-bit register, encoded as the
leading-zero count and the ten bits after the leading one. A zero register marks an empty bucket.
"""

from collections.abc import Sequence

import numpy as np

from tallymark.llm.arrays import mix64, odd_multipliers, parent_indices, find_runs

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_EXACT_FLOAT_BITS = 53
NUM_REGISTERS = 1 << _BUCKET_BITS

# Accepted probability that a pair at the threshold shares no LSH band, and the matching error margin for its estimate.
_FALSE_NEGATIVE_RATE = 2e-6
_MARGIN_STANDARD_ERRORS = 5


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers per set of hashes. Each set must be sorted."""
    hashes = np.concatenate(hash_sets)
    rows = parent_indices(np.array([len(hash_set) for hash_set in hash_sets]))
    buckets = hashes >> (64 - _BUCKET_BITS)
    min_indices, _ = find_runs(rows, buckets)
    remainders = hashes[min_indices] << _BUCKET_BITS >> (64 - _EXACT_FLOAT_BITS) | 1
    fractions, exponents = np.frexp(remainders.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hash_sets), NUM_REGISTERS), np.uint16)
    registers[rows[min_indices], buckets[min_indices]] = (
        _EXACT_FLOAT_BITS - exponents + 1
    ) << _MANTISSA_BITS | mantissas
    return registers


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keeps the false negative rate at ``threshold`` within its limit."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= _FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one row of 64-bit LSH band keys per sketch. Sketches must come from non-empty sets.

    Small sets leave buckets empty, and bands of empty buckets would make all small sets collide. Sketches are therefore
    densified: each empty bucket copies the first non-empty bucket in its own fixed pseudorandom probe order.
    """
    probe_order = (
        (odd_multipliers(NUM_REGISTERS**2) >> 40 << _BUCKET_BITS)
        .astype(np.uint32)
        .reshape(NUM_REGISTERS, -1)
    )
    np.fill_diagonal(probe_order, 0)
    probe_order |= np.arange(NUM_REGISTERS, dtype=np.uint32)[:, None]
    source_buckets = (
        np.array([probe_order[row > 0].min(axis=0) for row in registers])
        % NUM_REGISTERS
    )
    densified = mix64(
        np.take_along_axis(registers, source_buckets, axis=1).astype(np.uint64)
        << _BUCKET_BITS
        | source_buckets
    )
    weighted = (densified * odd_multipliers(NUM_REGISTERS))[
        :, : NUM_REGISTERS // width * width
    ]
    return weighted.reshape(len(registers), -1, width).sum(axis=2).view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions caused by truncation for disjoint sets of the given sizes."""
    load = sizes[:, None] / NUM_REGISTERS
    other_load = other_sizes[:, None] / NUM_REGISTERS
    scales = 0.5 ** np.arange(1, _EXACT_FLOAT_BITS + 1)
    total_load = load + other_load
    overlap = (
        load
        * other_load
        / total_load
        * (np.exp(-total_load * scales) - np.exp(-2 * total_load * scales))
    )
    return NUM_REGISTERS * (overlap * scales).sum(axis=1) / (1 << _MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and the number of buckets it is based on."""
    num_occupied = ((registers > 0) | (other_registers > 0)).sum(axis=1)
    num_matching = ((registers > 0) & (registers == other_registers)).sum(axis=1)
    return (
        num_matching - expected_collisions(sizes, other_sizes)
    ) / num_occupied, num_occupied


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return whether each estimate is above the threshold or within its margin of error."""
    return (
        estimates
        >= threshold
        - _MARGIN_STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / buckets)
        - 1 / buckets
    )
