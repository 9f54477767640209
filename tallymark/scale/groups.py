"""Skew-tolerant group totals, running aggregates and row numbering.

A window function is the cheapest way to add group aggregates to rows, but it processes each group in a single task.
Operators therefore define their logic once against the ``GroupStrategy`` interface, and ``apply_per_group`` runs it
on two paths: non-skewed groups are shuffled once into fixed-size partitions and use plain window functions, while
skewed groups (hot keys) are distributed across the cluster.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tallymark.functions.text import quoted
from tallymark.scale.skew import (
    repartition_by_row_count,
    join_group_stats,
    key_hash_sql,
    get_partition_count,
    estimate_skew,
)
from tallymark.storage import materialize

Keys = Sequence[str]
Order = Sequence[str | Column]

# SQL templates that merge a partition-local running aggregate with the carry-over from preceding partitions.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class GroupStrategy(Protocol):
    """Interface for adding group aggregates to rows. Null keys form their own groups; orderings must have no ties."""

    def totals(
        self,
        rows: DataFrame,
        keys: Keys,
        source: DataFrame | None = None,
        /,
        **measures: str,
    ) -> DataFrame:
        """Add each measure, a single SQL aggregate call, computed over the row's entire group.

        ``source`` is an optional upstream DataFrame with the same rows that is cheaper to compute. It must contain
        the keys and the aggregated columns.
        """

    def preceding(
        self, rows: DataFrame, keys: Keys, order: Order, **measures: tuple[str, str]
    ) -> DataFrame:
        """Add each ``("sum" | "min" | "max", expression)`` over the group's preceding rows; null for the first row."""

    def numbered(
        self, rows: DataFrame, keys: Keys, order: Order, name: str
    ) -> DataFrame:
        """Add the 1-based row number within each group."""


def _earlier_rows(keys: Keys, order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*map(quoted, keys))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregates(
    measures: dict[str, tuple[str, str]], earlier: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.expr(f"{func}({expr})").over(earlier)
        for name, (func, expr) in measures.items()
    }


class WindowGroupStrategy:
    """Strategy for groups that fit in one task. Its windows need no extra shuffle once the rows are partitioned.

    Each window partitions by a hash of its keys first, so most sort comparisons involve only a single integer.
    """

    def totals(self, rows, keys, source=None, /, **measures):
        over_clause = f"OVER (PARTITION BY _hash, {', '.join(map(quoted, keys))})"
        return self._add(
            rows,
            keys,
            {
                name: F.expr(f"{measure} {over_clause}")
                for name, measure in measures.items()
            },
        )

    def preceding(self, rows, keys, order, **measures):
        return self._add(
            rows,
            keys,
            _running_aggregates(measures, _earlier_rows(["_hash", *keys], order)),
        )

    def numbered(self, rows, keys, order, name):
        window = Window.partitionBy("_hash", *map(quoted, keys)).orderBy(*order)
        return self._add(rows, keys, {name: row_number().over(window).cast("bigint")})

    @staticmethod
    def _add(
        rows: DataFrame, keys: Keys, window_columns: dict[str, Column]
    ) -> DataFrame:
        return (
            rows.withColumn("_hash", F.expr(key_hash_sql(keys)))
            .withColumns(window_columns)
            .drop("_hash")
        )


def _pack_keys(keys: Keys) -> Column:
    """Pack the keys into a struct for use as a null-safe join key."""
    return struct(*map(quoted, keys)).alias("_group")


def _with_broadcast_totals(rows: DataFrame, keys: Keys, **measures: str) -> DataFrame:
    """Add ``totals`` to skewed groups without shuffling their rows. There are few such groups, so broadcast is safe."""
    totals = rows.groupBy(*map(quoted, keys)).agg(
        *(F.expr(expr).alias(name) for name, expr in measures.items())
    )
    keyed = rows.drop(*measures).select("*", _pack_keys(keys))
    return keyed.join(
        broadcast(materialize(totals.select(_pack_keys(keys), *measures))), "_group"
    ).drop("_group")


def range_partitioned_preceding(
    rows: DataFrame, keys: Keys, order: Order, **measures: tuple[str, str]
) -> DataFrame:
    """Compute ``preceding`` for groups of any size.

    Computes running aggregates within evenly sized range partitions, then merges in the carry-over from preceding ones.
    """
    num_partitions = get_partition_count(rows)
    range_partitioned = rows.repartitionByRange(
        num_partitions, *map(quoted, keys), *order
    )
    # Range boundaries are sampled, so materialize the partition IDs to keep both downstream plans consistent.
    partitioned = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]

    carry_measures = {
        f"_carried_{name}": (func, name) for name, (func, _) in measures.items()
    }
    carry_df = materialize(
        partitioned.groupBy(*map(quoted, partition_keys))
        .agg(
            *(
                F.expr(f"{func}({expr}) AS {name}")
                for name, (func, expr) in measures.items()
            )
        )
        .withColumns(
            _running_aggregates(
                carry_measures | {"_earlier": ("sum", "1")},
                _earlier_rows(keys, ["_slice"]),
            )
        )
        .filter("_earlier > 0")
        .select(_pack_keys(partition_keys), *carry_measures)
    )
    local_df = partitioned.repartitionById(num_partitions, "_slice").withColumns(
        _running_aggregates(measures, _earlier_rows(partition_keys, order))
    )
    # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
    joined = local_df.select("*", _pack_keys(partition_keys)).join(
        broadcast(carry_df), "_group", "left"
    )
    merged_columns = {
        name: F.expr(_MERGE_TEMPLATES[func].format(name, carry_name))
        for carry_name, (func, name) in carry_measures.items()
    }
    return joined.withColumns(merged_columns).drop("_group", "_slice", *carry_measures)


def sliced_numbering(rows: DataFrame, keys: Keys, order: Order, name: str) -> DataFrame:
    """Add 1-based row numbers within groups of any size, using range partitioning."""
    counted = range_partitioned_preceding(rows, keys, order, **{name: ("sum", "1")})
    return counted.withColumn(name, F.expr(f"coalesce({name}, 0) + 1"))


def _route_by_skew(
    rows: DataFrame,
    keys: Keys,
    unskewed_fn: Callable,
    skewed_fn: Callable,
    single_group_condition: str = "false",
    copies: int = 1,
) -> DataFrame:
    is_skewed, row_count = estimate_skew(rows, keys, single_group_condition)
    unskewed_df = unskewed_fn(
        repartition_by_row_count(
            rows if is_skewed is None else rows.filter(~is_skewed),
            keys,
            row_count * copies,
        )
    )
    return (
        unskewed_df
        if is_skewed is None
        else unskewed_df.unionByName(skewed_fn(rows.filter(is_skewed)))
    )


class SkewedGroupStrategy:
    """Strategy for skewed groups.

    Totals are materialized per key and joined back, so only ordered operations rewrite the rows.
    """

    def totals(self, rows, keys, source=None, /, **measures):
        agg_exprs = (
            F.expr(expr).alias(name)
            for name, expr in (measures | {"_size": "count(1)"}).items()
        )
        grouped = (
            (rows if source is None else source)
            .groupBy(*map(quoted, keys))
            .agg(*agg_exprs)
        )
        group_stats = materialize(grouped.select(_pack_keys(keys), *measures, "_size"))
        return join_group_stats(
            rows.drop(*measures).select("*", _pack_keys(keys)),
            group_stats,
            "_group",
            "_size",
        ).drop("_group")

    def preceding(self, rows, keys, order, **measures):
        return range_partitioned_preceding(rows, keys, order, **measures)

    def numbered(self, rows, keys, order, name):
        return sliced_numbering(rows, keys, order, name)


def apply_per_group(
    rows: DataFrame,
    keys: Keys,
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    null_key_transform: Callable[[DataFrame], DataFrame] | None = None,
    copies: int = 1,
) -> DataFrame:
    """Apply a transform that processes each group independently. Any grouping inside it must include ``keys``.

    ``null_key_transform`` must produce the same result as ``transform`` for rows with a null in any key. When there
    are enough such rows to justify another scan, they use it and skip the shuffle. ``copies`` is the maximum number
    of rows ``transform`` generates per input row, and scales the partition count accordingly.
    """
    has_null_key = (
        " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
        if null_key_transform
        else "false"
    )

    def transform_skewed(skewed_df: DataFrame) -> DataFrame:
        materialized = materialize(skewed_df)
        result = transform(
            materialized.filter(f"NOT ({has_null_key})"), SkewedGroupStrategy()
        )
        return (
            result.unionByName(null_key_transform(materialized.filter(has_null_key)))
            if null_key_transform
            else result
        )

    return _route_by_skew(
        rows,
        keys,
        lambda df: transform(df, WindowGroupStrategy()),
        transform_skewed,
        has_null_key,
        copies,
    )


def with_group_totals(rows: DataFrame, keys: Keys, **measures: str) -> DataFrame:
    """Add group-level aggregates to each row, handling skewed groups."""
    return _route_by_skew(
        rows,
        keys,
        lambda unskewed_df: WindowGroupStrategy().totals(unskewed_df, keys, **measures),
        lambda skewed_df: _with_broadcast_totals(skewed_df, keys, **measures),
    )


def with_places(rows: DataFrame, keys: Keys, order: Order, name: str) -> DataFrame:
    """Add the 1-based row number within each group, handling skewed groups."""
    numbering_fns = (
        partial(fn, keys=keys, order=order, name=name)
        for fn in (WindowGroupStrategy().numbered, sliced_numbering)
    )
    return _route_by_skew(rows, keys, *numbering_fns)


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Order, name: str, expr: str
) -> DataFrame:
    """Add the sum of ``expr`` over all preceding rows in a table of any size; 0 for the first row."""
    summed = apply_per_group(
        rows.withColumn("_table", lit(0)),
        ["_table"],
        lambda df, strategy: strategy.preceding(
            df, ["_table"], order, **{name: ("sum", expr)}
        ),
    )
    return summed.drop("_table").withColumn(name, coalesce(name, lit(0)))


def _pick_per_key(
    agg_func: str, rows: DataFrame, keys: Keys, order: Keys, columns: Keys | None
) -> DataFrame:
    value_columns = [name for name in (columns or rows.columns) if name not in keys]
    row_expr = F.expr(
        f"{agg_func}(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _row"
    )
    return rows.groupBy(*keys).agg(row_expr).selectExpr(*keys, "_row.*")


def first_per_key(
    rows: DataFrame, keys: Keys, order: Keys, columns: Keys | None = None
) -> DataFrame:
    """Return the first row per key in the given order, preserving null values.

    Partial aggregation reduces each task's output to one row per key before the shuffle.
    """
    return _pick_per_key("min_by", rows, keys, order, columns)


def last_per_key(
    rows: DataFrame, keys: Keys, order: Keys, columns: Keys | None = None
) -> DataFrame:
    """Return the last row per key in the given order."""
    return _pick_per_key("max_by", rows, keys, order, columns)
