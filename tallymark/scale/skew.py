"""Input size estimation, skew detection and skew-resistant joins.

Sampling and size estimates only select between equivalent execution strategies; they never drop rows from the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymark.functions.text import quoted
from tallymark.storage import materialize

SMALL_INPUT_BYTES_SETTING = "spark.tallymark.smallInputBytes"
HOT_GROUP_ROWS_SETTING = "spark.tallymark.hotGroupRows"
TASK_ROWS_SETTING = "spark.tallymark.taskRows"
_DEFAULTS = {
    SMALL_INPUT_BYTES_SETTING: 8 * 1024 * 1024,
    HOT_GROUP_ROWS_SETTING: 100_000,
    TASK_ROWS_SETTING: 100_000,
}

# Expected number of sampled rows for the smallest hot group, enough to estimate its size to within 20%.
_SAMPLES_PER_HOT_GROUP = 100
_MIN_PARTITIONS = 8
# A group with enough rows to fill this many tasks is worth splitting, even if it is a small fraction of the input.
_TASKS_PER_WHOLE_GROUP = 10


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def get_partition_count(rows: DataFrame) -> int:
    """Return the partition count for splitting a hot group: the shuffle partitions, at least ``_MIN_PARTITIONS``."""
    return max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_PARTITIONS
    )


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression for a non-null 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(map(quoted, keys))})"


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources in bytes. A source of unknown size counts as very large."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = {
        scan.semanticHash(): scan for scan in map(scans.apply, range(scans.size()))
    }
    return sum(int(source.stats().sizeInBytes()) for source in sources.values())


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input is small enough for a single task, in which case skew is not a concern."""
    return estimate_source_bytes(rows) < _get_int_setting(
        rows, SMALL_INPUT_BYTES_SETTING
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the total size of the table's sources is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_source_bytes(table) <= threshold


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame before skew sampling. Small inputs are not sampled, so they stay lazy."""
    return rows if is_small_input(rows) else materialize(rows)


def spread(rows: DataFrame, id_column: str) -> DataFrame:
    """Repartition evenly, regardless of input splits, before work that costs far more per byte than a shuffle."""
    return rows.repartition(
        _MIN_PARTITIONS if is_small_input(rows) else get_partition_count(rows),
        id_column,
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``row_count`` to keep task size bounded.

    By default, Spark caps the count at the session's shuffle partitions and coalesces them by compressed size, which
    is a poor predictor of the memory needed by successive sorts.
    """
    num_tasks = math.ceil(row_count / _get_int_setting(rows, TASK_ROWS_SETTING))
    if num_tasks <= 1:
        return rows.repartition(*map(quoted, keys))
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism),
        *map(quoted, keys),
    )


def _hot_hashes(rows: DataFrame, hashed: str) -> tuple[list[int], float]:
    if rows.isStreaming or is_small_input(rows):
        return [], 0
    fraction = min(
        1.0, _SAMPLES_PER_HOT_GROUP / _get_int_setting(rows, HOT_GROUP_ROWS_SETTING)
    )
    return _find_heavy_hitters(
        rows.sample(fraction, seed=0), hashed, f"{1 / fraction}D"
    )


def _find_heavy_hitters(
    rows: DataFrame, hashed: str, weight_sql: str
) -> tuple[list[int], float]:
    """Return the key hashes of the hot groups and the total weight of all rows."""
    num_partitions = get_partition_count(rows)
    # The rollup's grand total has a null key, which is unambiguous because hashes are never null.
    sizes_df = (
        rows.selectExpr(f"{hashed} AS key", f"{weight_sql} AS weight")
        .rollup("key")
        .agg(F.sum("weight").alias("size"))
    )
    top_sizes = dict(sizes_df.orderBy(desc("size")).limit(num_partitions + 1).collect())
    total_weight = top_sizes.pop(None, 0) or 0
    max_group_rows = _TASKS_PER_WHOLE_GROUP * _get_int_setting(rows, TASK_ROWS_SETTING)
    threshold = max(
        min(total_weight / num_partitions, max_group_rows),
        _get_int_setting(rows, HOT_GROUP_ROWS_SETTING),
    )
    hashes = [key for key, size in top_sizes.items() if size >= threshold]
    if len(hashes) == num_partitions:
        hashes = [
            key
            for key, _ in sizes_df.filter(
                f"key IS NOT NULL AND size >= {threshold}"
            ).collect()
        ]
    return hashes, total_weight


def _hash_in(hashed: str, hashes: Sequence[int]) -> Column:
    return expr(f"{hashed} IN ({', '.join(f'{value}L' for value in hashes)})")


def estimate_skew(
    rows: DataFrame, keys: Sequence[str], single_group_sql: str = "false"
) -> tuple[Column | None, float]:
    """Return the ``detect_hot_groups`` predicate and an estimated row count (0 for a small input) from one sample."""
    hashed = f"if({single_group_sql}, 0L, {key_hash_sql(keys)})"
    hashes, row_count = _hot_hashes(rows, hashed)
    return _hash_in(hashed, hashes) if hashes else None, row_count


def detect_hot_groups(
    rows: DataFrame, keys: Sequence[str], single_group_sql: str = "false"
) -> Column | None:
    """Return a predicate that matches rows in hot groups, or None if there are none.

    A group is hot if it is larger than an average shuffle partition or has enough rows to fill many tasks.
    All rows matching the SQL predicate ``single_group_sql`` are counted as one group.
    """
    return estimate_skew(rows, keys, single_group_sql)[0]


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, so that several joins on subsets of these rows can share one sample."""
    return _hot_hashes(rows, key_hash_sql(keys))[0]


def _salt(rows: DataFrame, num_salts: int) -> Column:
    return expr(f"pmod(hash({', '.join(map(quoted, rows.columns))}), {num_salts})")


def _salted_stream_join(
    stream_df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with every key salted, because a stream cannot be sampled and any key may become hot later."""
    salted_df = stream_df.withColumn("_salt", _salt(stream_df, _MIN_PARTITIONS))
    replicated_df = other.withColumn(
        "_salt", explode(lit(list(range(_MIN_PARTITIONS))))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _repartitioned_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, row_count: float
) -> DataFrame:
    """Join with a partition count scaled to ``row_count``. If the rows fit in one task, leave the plan to Spark."""
    if row_count > _get_int_setting(rows, TASK_ROWS_SETTING):
        rows, other = (
            repartition_by_row_count(side, keys, row_count) for side in (rows, other)
        )
    return rows.join(other, list(keys), how)


def _join_with_salt(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hashes: list[int],
    row_count: float = 0,
) -> DataFrame:
    if not hashes:
        return _repartitioned_join(rows, other, keys, how, row_count)
    num_salts = get_partition_count(rows)
    salted_df = rows.withColumn(
        "_salt",
        when(_hash_in(key_hash_sql(keys), hashes), _salt(rows, num_salts)).otherwise(0),
    )
    # Equal values of different types hash differently, so cast the right join keys to the left types before hashing.
    left_types = dict(rows.dtypes)
    right_key_hash = xxhash64(
        *(col(quoted(key)).try_cast(left_types[key]) for key in keys)
    )
    max_salt = when(right_key_hash.isin(hashes), num_salts - 1).otherwise(0)
    replicated_df = other.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return _repartitioned_join(
        salted_df, replicated_df, [*keys, "_salt"], how, row_count
    ).drop("_salt")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each hot key of ``rows`` across all partitions.

    Only rows of ``other`` with a hot key are replicated. The salt is derived from row content, so it is deterministic
    across task retries; rows should therefore differ in at least one column, such as an ID. Pass the result of
    ``find_hot_key_hashes`` as ``hot`` to avoid scanning for hot keys again.
    """
    if rows.isStreaming:
        return _salted_stream_join(rows, other, keys, how)
    return _join_with_salt(
        rows, other, keys, how, find_hot_key_hashes(rows, keys) if hot is None else hot
    )


def two_sided_salted_join(
    left: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join, salting keys that are hot on either side. Join key types must match on both sides."""
    if (is_hot := detect_hot_groups(other, keys)) is None:
        return salted_join(left, other, keys)
    non_hot_df = salted_join(left.filter(~is_hot), other.filter(~is_hot), keys)
    return non_hot_df.unionByName(
        salted_join(other.filter(is_hot), left.filter(is_hot), keys)
    )


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, key: str, size_column: str
) -> DataFrame:
    """Join to materialized stats with one row per key, finding hot keys from ``size_column`` instead of sampling."""
    if fits_broadcast(stats_df):
        return rows.join(broadcast(stats_df.drop(size_column)), key)
    return _join_with_salt(
        rows,
        stats_df.drop(size_column),
        [key],
        "inner",
        _find_heavy_hitters(stats_df, key_hash_sql([key]), size_column)[0],
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: list[int] | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if its sources are small and a salted join otherwise.

    The table must be no larger than its sources. For an exploded table, use ``salted_join``, which leaves the
    broadcast decision to Spark.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, hot)


def null_safe_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a ``lookup_join`` with null-safe equality on the join keys.

    Above the broadcast threshold, inner and left joins scale their partition count with the row count. Semi and anti
    joins do not, because Spark pushes them down below the repartition.
    """
    key_struct = struct(*map(quoted, keys))
    rows = rows.withColumn("_keys", key_struct)
    lookup_df = table.withColumn("_keys", key_struct).drop(*keys)
    if rows.isStreaming or fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, ["_keys"], how).drop("_keys")
    hashes, row_count = _hot_hashes(rows, key_hash_sql(["_keys"]))
    return _join_with_salt(rows, lookup_df, ["_keys"], how, hashes, row_count).drop(
        "_keys"
    )
