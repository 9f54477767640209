"""Find contiguous runs of postings that sum to a target amount, without materializing the candidate combinations.

A run matches if the prefix sum before it plus the target amount equals the prefix sum after it. Spark groups an
account's target amounts for one day and the postings in their date window into *tiles*; each task searches a tile in
batches and emits only the matches. Large days are partitioned by residue class: the residues of the amount and the
starting prefix sum determine that of the ending prefix sum, so each run appears in exactly one tile.
"""

import sys
from collections.abc import Iterator
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tallymark.frames import union_by_name
from tallymark.functions.money import count_where
from tallymark.scale.skew import repartition_by_row_count, salted_join
from tallymark.storage import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ROWS = 50_000

_SEARCH_KEY = ["account", "line_day"]
_TILE_KEY = [*_SEARCH_KEY, "amount_class", "start_class"]
# Sums are first compared modulo this value. A power of three distributes round amounts evenly; a power of two would not.
_MODULUS = 3**38
# Multiplicative hashing spreads the remainders across the prefilter's slots while preserving addition.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_BATCH_SIZE = 1 << 16


def _remainder_sql(amount_sql: str, offset: str = "0") -> str:
    scaled_amount = (
        f"CAST(pmod({amount_sql}, {Decimal(_MODULUS).scaleb(-4)}) * 10000 AS bigint)"
    )
    return f"({scaled_amount} + pmod({offset}, {_MODULUS}L)) % {_MODULUS}L"


def _find_matching_sums(
    starts: np.ndarray, amounts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (start, amount, end) indices where start + amount equals end modulo ``_MODULUS``."""
    targets = np.concatenate([ends, ends + _MODULUS])
    starts, amounts, targets = (
        values.astype(np.uint64) * _HASH_MULTIPLIER
        for values in (starts, amounts, targets)
    )
    sort_order = np.argsort(targets)
    targets = targets[sort_order]
    hash_bits = min(len(targets).bit_length() + 6, 24)
    shift = np.uint64(64 - hash_bits)
    is_occupied = np.zeros(1 << hash_bits, bool)
    is_occupied[targets >> shift] = True
    step = max(_PROBE_BATCH_SIZE // len(starts), 1)
    for offset in range(0, len(amounts), step):
        sums = (amounts[offset : offset + step, None] + starts).ravel()
        candidates = np.flatnonzero(is_occupied.take((sums >> shift).view(np.int64)))
        candidates = candidates[
            targets.take(np.searchsorted(targets, sums[candidates]), mode="clip")
            == sums[candidates]
        ]
        if not len(candidates):
            continue
        low, high = (
            np.searchsorted(targets, sums[candidates], side)
            for side in ("left", "right")
        )
        cumulative_hits = np.cumsum(high - low)
        for batch_start in range(0, cumulative_hits[-1], _PROBE_BATCH_SIZE):
            hit_idx = np.arange(
                batch_start, min(batch_start + _PROBE_BATCH_SIZE, cumulative_hits[-1])
            )
            candidate_idx = np.searchsorted(cumulative_hits, hit_idx, "right")
            amount_idx, start_idx = np.divmod(candidates[candidate_idx], len(starts))
            yield start_idx, amount_idx + offset, sort_order[
                high[candidate_idx] - cumulative_hits[candidate_idx] + hit_idx
            ] % len(ends)


def _search_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    keys = [tile[name] for name in ("start_key", "amount_key", "end_key")]
    if any(key.null_count == len(key) for key in keys):
        return
    non_null_indices = [
        np.flatnonzero(key.is_valid().to_numpy(zero_copy_only=False)) for key in keys
    ]
    positions = tile["posting"].field("place").fill_null(0).to_numpy()
    for match_indices in _find_matching_sums(
        *(key.drop_null().to_numpy() for key in keys)
    ):
        first_idx, target_idx, last_idx = map(np.take, non_null_indices, match_indices)
        if (is_run := positions[last_idx] > positions[first_idx]).any():
            yield pa.record_batch(
                {
                    "first": tile["posting"].take(first_idx[is_run]),
                    "last": tile["posting"].take(last_idx[is_run]),
                    "demand": tile["demand"].take(target_idx[is_run]),
                }
            )


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search batches sorted by tile, buffering each batch's last tile because it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        key_changed = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
            for name in _TILE_KEY
        ]
        boundaries = [0, *(np.flatnonzero(np.any(key_changed, axis=0)) + 1).tolist()]
        for start, stop in pairwise(boundaries):
            yield from _search_tile(rows[start:stop])
        buffered = [rows[boundaries[-1] :]]
    for tile in buffered:
        yield from _search_tile(tile)


def _with_residue_class_counts(
    sequences: DataFrame, targets: DataFrame, max_days: int, tile_rows: int
) -> DataFrame:
    """Return targets with at least two postings in their date window, adding the day's number of residue ``classes``."""
    daily_counts = sequences.groupBy("account", "day").agg(
        count_where().alias("postings")
    )
    window_counts = daily_counts.selectExpr(
        "*", f"explode(sequence(day - {max_days}, day + {max_days})) AS line_day"
    )
    sizes = union_by_name(
        [window_counts, targets.selectExpr(*_SEARCH_KEY, "1L AS amounts")]
    ).groupBy(*_SEARCH_KEY)
    sizes = sizes.agg(
        F.sum("postings").alias("postings"), F.sum("amounts").alias("amounts")
    ).filter("postings > 1")
    class_count_sql = f"bigint(round(pow(3, ceil(log(3, greatest(postings, amounts, {tile_rows}) / {tile_rows})))))"
    return (
        targets.selectExpr(
            *_SEARCH_KEY,
            "struct(*) AS demand",
            f"{_remainder_sql('net_amount')} AS amount_key",
        )
        .join(
            sizes.selectExpr(*_SEARCH_KEY, "postings", f"{class_count_sql} AS classes"),
            _SEARCH_KEY,
        )
        .selectExpr("*", "amount_key % classes AS amount_class")
    )


def find_matching_runs(
    sequences: DataFrame, targets: DataFrame, max_days: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Pair each target with every run that sums to its ``net_amount`` within ``max_days`` of its ``line_day``.

    A run covers at least two postings, from position ``start`` to ``end`` of one posting sequence (``strand``).
    The day columns come from the run's first posting.
    """
    keyed_targets = materialize(
        _with_residue_class_counts(sequences, targets, max_days, tile_rows)
    )
    class_sizes = keyed_targets.groupBy(
        *_SEARCH_KEY, "postings", "classes", "amount_class"
    ).agg(count_where().alias("amounts"))
    (row_count,) = class_sizes.selectExpr(
        "coalesce(sum(postings * least(classes, 2) + amounts * classes), 0)"
    ).first()
    window_days = class_sizes.selectExpr(
        "*", f"explode(sequence(line_day - {max_days}, line_day + {max_days})) AS day"
    )
    # Offset prefix sums by the sequence id to avoid collisions between different sequences in a tile.
    keyed_postings = sequences.selectExpr(
        "account",
        "day",
        "struct(strand, place, day, day_start, day_end, before, after) AS posting",
        f"{_remainder_sql('before', 'strand')} AS start_key",
        f"{_remainder_sql('after', 'strand')} AS end_key",
    )
    start_classes_sql = "array_distinct(array(start_key % classes, pmod(end_key - amount_class, classes)))"
    postings = (
        salted_join(keyed_postings, window_days, ["account", "day"])
        .selectExpr("*", f"explode({start_classes_sql}) AS start_class")
        .selectExpr(
            *_TILE_KEY,
            "posting",
            "if(start_key % classes = start_class, start_key, NULL) AS start_key",
            "end_key",
        )
    )
    amounts = keyed_targets.selectExpr(
        "*", "explode(sequence(0L, classes - 1)) AS start_class"
    )
    tiles = repartition_by_row_count(
        union_by_name([postings, amounts.select(*_TILE_KEY, "demand", "amount_key")]),
        _TILE_KEY,
        row_count,
    )
    output_schema = tiles.selectExpr(
        "posting AS first", "posting AS last", "demand"
    ).schema
    return (
        tiles.sortWithinPartitions(xxhash64(*_TILE_KEY), *_TILE_KEY)
        .mapInArrow(_search_tiles, output_schema)
        .filter(
            "first.strand = last.strand AND first.before + demand.net_amount = last.after"
        )
        .selectExpr("demand.*", "first.*", "last.place AS end")
        .withColumnRenamed("place", "start")
        .drop("before", "after")
    )
