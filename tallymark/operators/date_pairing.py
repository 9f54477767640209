"""Match open items one-to-one by account, amount and value date proximity, without enumerating candidate pairs."""

import sys
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallymark.frames import union_by_name
from tallymark.functions.money import count_where
from tallymark.model import IS_GL, IS_SWIFT
from tallymark.operators.items import per_side_measures
from tallymark.scale.groups import (
    GroupStrategy,
    apply_per_group,
    sliced_numbering,
    with_places,
)
from tallymark.scale.skew import lookup_join, materialize_if_large, salted_join
from tallymark.storage import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_KEY = ("account", "amount")
GROUP_DAY_KEY = (*GROUP_KEY, "day")
ITEMS_PER_TASK = 200_000


def select_pairable_items(open_items: DataFrame) -> DataFrame:
    """Select the items eligible for pairing by amount and date, with the value date as days since the epoch."""
    eligible_df = open_items.filter(
        "account IS NOT NULL AND amount <> 0 AND value_date IS NOT NULL"
    )
    return eligible_df.selectExpr(
        "side", "row_id", *GROUP_KEY, "unix_date(value_date) AS day"
    )


def _pair_greedily(
    postings: list[dict], lines: list[dict], gaps: Sequence[int]
) -> Iterator[tuple]:
    """For each gap, pair the unmatched postings in id order with the lowest-id available line that many days away."""
    available = defaultdict(deque)
    for line in lines:
        available[line["day"]].append(line["row_id"])
    for gap in gaps:
        unmatched = []
        for posting in postings:
            candidates = [
                (available[day][0], day)
                for day in (posting["day"] - gap, posting["day"] + gap)
                if available.get(day)
            ]
            if candidates:
                _, day = min(candidates)
                yield posting["row_id"], available[day].popleft(), gap, day
            else:
                unmatched.append(posting)
        postings = unmatched


def _pair_in_tasks(
    items: DataFrame, gaps: Sequence[int], *subgroup_cols: str
) -> DataFrame:
    """Pair groups or subgroups known to fit in a single task. The output ``day`` is that of the matched line."""

    def pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [
            ("gl_id", pa.int64()),
            ("swift_id", pa.int64()),
            ("days_apart", pa.int32()),
            ("day", pa.int32()),
        ]
        for batch in batches:
            groups = zip(batch["postings"], batch["lines"])
            pairs = [
                list(_pair_greedily(postings.as_py(), lines.as_py(), gaps))
                for postings, lines in groups
            ]
            yield batch.select(GROUP_KEY).append_column(
                "pairs", pa.array(pairs, pa.list_(pa.struct(fields)))
            )

    collect_sql = "sort_array(collect_list(if({}, struct(row_id, day), NULL)))"
    grouped_df = items.groupBy(*GROUP_KEY, *subgroup_cols).agg(
        expr(collect_sql.format(IS_GL)).alias("postings"),
        expr(collect_sql.format(IS_SWIFT)).alias("lines"),
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in grouped_df.dtypes[: len(GROUP_KEY)]
    )
    schema = f"{key_schema}, pairs array<struct<gl_id: bigint, swift_id: bigint, days_apart: int, day: int>>"
    return grouped_df.mapInArrow(pair_batches, schema).selectExpr(
        *GROUP_KEY, "inline(pairs)"
    )


def _explode_days_at_gap(items: DataFrame, gap: int) -> DataFrame:
    return items.selectExpr(
        *GROUP_KEY, f"explode(array(day - {gap}, day + {gap})) AS day"
    )


def _pair_in_slices(items: DataFrame, gap: int, slice_size: int) -> DataFrame:
    """Pair oversized chains at a single gap, processing one slice of postings at a time.

    Each match depends on earlier matches only through the number of lines consumed per day. A slice therefore needs
    only the next N lines of each day, where N is the number of its postings exactly ``gap`` days from that day.
    """
    postings = items.filter(IS_GL)
    lines = items.filter(IS_SWIFT)
    eligible_postings = salted_join(
        postings,
        _explode_days_at_gap(lines, gap).distinct(),
        GROUP_DAY_KEY,
        "left_semi",
    )
    postings = materialize(
        sliced_numbering(eligible_postings, GROUP_KEY, ["row_id"], "place")
    )
    max_rank = postings.agg(F.max("place")).first()[0]
    lines = materialize(sliced_numbering(lines, GROUP_DAY_KEY, ["row_id"], "place"))

    pair_dfs = []
    used_counts = lines.selectExpr(*GROUP_DAY_KEY, "0L AS used").limit(0)
    for start in range(0, max_rank, slice_size):
        slice_df = postings.filter(f"place > {start} AND place <= {start + slice_size}")
        demand_df = (
            _explode_days_at_gap(slice_df, gap)
            .groupBy(*GROUP_DAY_KEY)
            .agg(count_where().alias("wanted"))
            .join(used_counts, list(GROUP_DAY_KEY), "left")
        )
        candidate_lines = lookup_join(
            lines, materialize(demand_df.fillna(0, ["used"])), GROUP_DAY_KEY, "inner"
        )
        candidate_lines = candidate_lines.filter(
            "place > used AND place <= used + wanted"
        )
        pair_dfs.append(
            materialize(
                _pair_in_tasks(union_by_name([slice_df, candidate_lines]), [gap])
            )
        )
        newly_used = pair_dfs[-1].selectExpr(*GROUP_DAY_KEY, "1L AS used")
        used_counts = materialize(
            used_counts.unionByName(newly_used)
            .groupBy(*GROUP_DAY_KEY)
            .agg(F.sum("used").alias("used"))
        )
    return union_by_name(pair_dfs)


def _find_day_chains(items: DataFrame, gap: int) -> DataFrame:
    """Assign each group's days to a ``chain`` of days that compete at this gap, with ``days`` and ``items`` counts.

    After same-day pairing, each day has items from only one side. A chain continues while the day ``gap`` days later
    has items from the opposite side. Window partition sizes are bounded by the number of calendar days.
    """
    day_window = f"PARTITION BY {', '.join(GROUP_KEY)}, pmod(day, {gap}) ORDER BY day"
    continues_chain = f"lag(day) OVER ({day_window}) = day - {gap} AND lag(side) OVER ({day_window}) <> side"
    over_chain = f"OVER (PARTITION BY {', '.join(GROUP_KEY)}, chain)"
    return (
        items.groupBy(*GROUP_DAY_KEY, "side")
        .count()
        .selectExpr("*", f"({continues_chain}) IS TRUE AS follows")
        .selectExpr("*", f"max(if(follows, NULL, day)) OVER ({day_window}) AS chain")
        .selectExpr(
            *GROUP_DAY_KEY,
            "chain",
            f"count(1) {over_chain} AS days",
            f"sum(count) {over_chain} AS items",
        )
        .filter("days > 1")
    )


def _pair_skewed_groups(items: DataFrame, gap: int, items_per_task: int) -> DataFrame:
    """Pair oversized groups at a single gap, handling each chain independently.

    In a chain of two or three days, any posting can match any line, so items are paired by rank regardless of chain
    size. Only longer chains need sequential processing.
    """
    chained_df = materialize(
        lookup_join(
            items, materialize(_find_day_chains(items, gap)), GROUP_DAY_KEY, "inner"
        )
    )
    ranked_df = with_places(
        chained_df.filter("days <= 3"),
        [*GROUP_KEY, "chain", "side"],
        ["row_id"],
        "place",
    )
    id_aggs = (
        expr(f"{measure} AS {name}")
        for name, measure in per_side_measures("id", "max").items()
    )
    pair_dfs = [
        ranked_df.groupBy(*GROUP_KEY, "chain", "place").agg(*id_aggs).dropna(),
        _pair_in_tasks(
            chained_df.filter(f"days > 3 AND items <= {items_per_task}"), [gap], "chain"
        ),
    ]
    if not (
        oversized_df := chained_df.filter(f"days > 3 AND items > {items_per_task}")
    ).isEmpty():
        pair_dfs.append(
            _pair_in_slices(oversized_df.select(*items.columns), gap, items_per_task)
        )
    return materialize(
        union_by_name(
            df.selectExpr("gl_id", "swift_id", *GROUP_KEY, f"{gap} AS days_apart")
            for df in pair_dfs
        )
    )


def _drop_paired_items(items: DataFrame, pairs: DataFrame) -> DataFrame:
    paired_ids = pairs.selectExpr(
        "stack(2, true, gl_id, false, swift_id) AS (is_gl, row_id)"
    )
    return (
        items.withColumn("is_gl", expr(IS_GL))
        .join(paired_ids, ["is_gl", "row_id"], "left_anti")
        .drop("is_gl")
    )


def best_first_pairs(
    open_items: DataFrame, max_days: int = 3, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Greedily select pairs in order of days apart, posting id and line id, using each item at most once.

    Most pairs fall on the same day and are resolved by rank alone. Only the remaining items are matched across days.
    """

    def pair_same_day(df: DataFrame, groups: GroupStrategy) -> DataFrame:
        df = groups.numbered(df, [*GROUP_DAY_KEY, "side"], ["row_id"], "place")
        df = groups.totals(
            df, [*GROUP_DAY_KEY, "place"], **per_side_measures("id", "max")
        )
        df = df.withColumn("is_free", expr("gl_id IS NULL OR swift_id IS NULL"))
        df = groups.totals(
            df,
            GROUP_KEY,
            **per_side_measures("free", "count", "nullif(is_free, false)"),
        )
        return df.filter(f"if(is_free, gl_free > 0 AND swift_free > 0, {IS_GL})")

    staged_df = materialize(
        apply_per_group(select_pairable_items(open_items), GROUP_KEY, pair_same_day)
    )
    gaps = list(range(1, max_days + 1))
    fits_in_task = f"gl_free + swift_free <= {items_per_task}"
    pair_dfs = [
        staged_df.filter("NOT is_free").withColumn("days_apart", lit(0)),
        _pair_in_tasks(staged_df.filter(f"is_free AND {fits_in_task}"), gaps),
    ]
    skewed_df = staged_df.filter(f"is_free AND NOT {fits_in_task}").select(
        "side", "row_id", *GROUP_DAY_KEY
    )
    if not skewed_df.isEmpty():
        for gap in gaps:
            pair_dfs.append(_pair_skewed_groups(skewed_df, gap, items_per_task))
            skewed_df = materialize(_drop_paired_items(skewed_df, pair_dfs[-1]))
    return union_by_name(
        df.select("gl_id", "swift_id", *GROUP_KEY, "days_apart") for df in pair_dfs
    )


# Fold over a group's days in order. Each day skips the lines that are already used or too early, takes a run of the
# remaining lines within its date tolerance, and continues the pair numbering from the previous days.
_SKIP_SQL = "greatest(done.used, d.too_early)"
_TAKE_SQL = f"least(d.postings, d.in_time - {_SKIP_SQL})"
_RUN_TYPE = "struct<day: int, skip: bigint, take: bigint, after: bigint>"
_ALLOCATE_RUNS_SQL = f"""aggregate(
    sort_array(collect_list(struct(day, postings, too_early, in_time))),
    CAST(struct(0, 0, array()) AS struct<used: bigint, pairs: bigint, runs: array<{_RUN_TYPE}>>),
    (done, d) -> struct(
        {_SKIP_SQL} + {_TAKE_SQL} AS used,
        done.pairs + {_TAKE_SQL} AS pairs,
        array_append(done.runs, CAST(struct(d.day, {_SKIP_SQL}, {_TAKE_SQL}, done.pairs) AS {_RUN_TYPE})) AS runs))"""


def find_maximum_matching(open_items: DataFrame, max_days: int = 3) -> DataFrame:
    """Return a maximum matching of postings and lines that are at most ``max_days`` apart.

    Assigning each posting, oldest first, the oldest available line within tolerance is optimal. This can be computed
    from daily counts, at most one row per calendar day: each day's postings take a contiguous run of the group's
    lines in date order.
    """
    items = select_pairable_items(open_items)
    window_prefix = f"PARTITION BY {', '.join(GROUP_KEY)} ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND"
    daily_counts = (
        items.groupBy(*GROUP_DAY_KEY)
        .agg(count_where(IS_GL).alias("postings"), count_where(IS_SWIFT).alias("lines"))
        .selectExpr(
            *GROUP_DAY_KEY,
            "postings",
            f"coalesce(sum(lines) OVER ({window_prefix} {max_days + 1} PRECEDING), 0) AS too_early",
            f"sum(lines) OVER ({window_prefix} {max_days} FOLLOWING) AS in_time",
        )
        .filter("postings > 0 AND in_time > too_early")
    )
    runs = daily_counts.groupBy(*GROUP_KEY).agg(expr(_ALLOCATE_RUNS_SQL).alias("plan"))
    runs = runs.selectExpr(*GROUP_KEY, "plan.pairs AS pair_count", "inline(plan.runs)")

    assignments = (
        lookup_join(items.filter(IS_GL), runs, GROUP_DAY_KEY, "inner")
        .transform(materialize_if_large)
        .transform(with_places, GROUP_DAY_KEY, ["row_id"], "place")
        .filter("place <= take")
        .selectExpr(
            *GROUP_KEY,
            "skip + place AS line_no",
            "after + place AS pair_no",
            "pair_count",
            "row_id AS gl_id",
        )
    )
    lines = with_places(items.filter(IS_SWIFT), GROUP_KEY, ["day", "row_id"], "line_no")
    pairs = assignments.join(
        lines.selectExpr(*GROUP_KEY, "line_no", "row_id AS swift_id"),
        [*GROUP_KEY, "line_no"],
    )
    return pairs.select(*GROUP_KEY, "pair_no", "pair_count", "gl_id", "swift_id")
