"""Replay the daily reconciliation over the full history without running one Spark job per day.

Time is measured in *steps*, one per day and rule. A *link* associates an item with one of its match keys. A key
*clears* at a step when both sides have an open item with that key. Given each item's *deadline* (the step at which
another rule matches it), a key's clearing steps depend only on its own arrivals. Most items have a single key and
therefore no deadline.

The remaining items are replayed sequentially, in a single pass per block (one amount and currency). For a block too
large for one task, deadlines and clearing steps are instead recomputed alternately until they converge. Each step
depends only on earlier steps, so the fixed point is unique and equals the result of running the days in order.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from tallymark.frames import union_by_name
from tallymark.model import REFERENCE_PAIRINGS, SIDES, UNMATCHED
from tallymark.operators.cascade import BLOCKING_KEY, DEFAULT_RULES
from tallymark.operators.items import (
    BOTH_SIDES_MASK,
    ITEM_KEY,
    REFERENCES,
    SIDE_BITMASK,
    explode_pairings,
    per_side_measures,
    with_references,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group, with_group_totals
from tallymark.scale.skew import lookup_join
from tallymark.storage import run_concurrently, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LINKS_PER_TASK = 200_000

_MATCH_KEY = (*BLOCKING_KEY, "pairing", "ref")
_STEPS_PER_DAY = len(REFERENCE_PAIRINGS) + 1
_NEVER_CLEARED = 2**31 - 1
_NO_ARRIVAL = -_NEVER_CLEARED

# Fold over a key's arrivals in order, tracking the latest deadline among each side's open items.
_CLEARING_STEPS_SQL = f"""aggregate(
    arrivals,
    struct({_NO_ARRIVAL} AS gl, {_NO_ARRIVAL} AS swift, CAST(array() AS array<int>) AS steps),
    (open, new) -> if(
        least(greatest(open.gl, new.gl_deadline), greatest(open.swift, new.swift_deadline)) > new.arrival,
        struct({_NO_ARRIVAL} AS gl, {_NO_ARRIVAL} AS swift, array_append(open.steps, new.arrival) AS steps),
        struct(greatest(open.gl, new.gl_deadline) AS gl, greatest(open.swift, new.swift_deadline) AS swift,
               open.steps AS steps))).steps"""


def _find_two_sided_keys(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Return one row per item and match key, for keys that occur on both sides.

    A key is contested if any of its items has another such key.
    """
    links = groups.totals(
        explode_pairings(rows), _MATCH_KEY, sides=f"bit_or({SIDE_BITMASK})"
    ).filter(f"sides = {BOTH_SIDES_MASK}")
    links = groups.totals(links, [*BLOCKING_KEY, *ITEM_KEY], key_count="count(1)")
    return groups.totals(
        links, _MATCH_KEY, is_contested="max(key_count > 1)"
    ).selectExpr(
        *ITEM_KEY,
        *_MATCH_KEY,
        "is_contested",
        f"day * {_STEPS_PER_DAY} + pairing AS arrival",
        f"{_NEVER_CLEARED} AS deadline",
    )


def _with_clearing_step(links: DataFrame) -> DataFrame:
    """Add the first step at or after the item's arrival at which its key clears.

    Arrivals are pre-aggregated, so each key's array has at most one entry per day.
    """
    deadline_aggs = per_side_measures("deadline", "max", "deadline")
    clearing_steps = (
        links.groupBy(*_MATCH_KEY, "arrival")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in deadline_aggs.items()))
        .groupBy(*_MATCH_KEY)
        .agg(
            sort_array(collect_list(struct("arrival", *deadline_aggs))).alias(
                "arrivals"
            )
        )
        .selectExpr(
            *_MATCH_KEY,
            "arrivals.arrival AS arrivals",
            f"{_CLEARING_STEPS_SQL} AS steps",
        )
        .selectExpr(*_MATCH_KEY, "steps", "explode(arrivals) AS arrival")
        .selectExpr(
            *_MATCH_KEY,
            "arrival",
            f"coalesce(array_min(filter(steps, s -> s >= arrival)), {_NEVER_CLEARED}) AS step",
        )
    )
    return lookup_join(links, clearing_steps, [*_MATCH_KEY, "arrival"], "inner")


def _replay_block(links: list[dict]) -> list[tuple]:
    """Return the step at which each item in a block clears. ``links`` must be sorted by arrival and reference."""
    pending, cleared_at = defaultdict(list), {}
    for (step, ref), new_links in groupby(links, itemgetter("arrival", "ref")):
        for link in new_links:
            pending[step % _STEPS_PER_DAY, ref, link["side"]].append(
                (link["side"], link["row_id"])
            )
        queues = [pending[step % _STEPS_PER_DAY, ref, side] for side in SIDES]
        for queue in queues:
            while queue and queue[-1] in cleared_at:
                queue.pop()
        if all(queues):
            for queue in queues:
                cleared_at.update(
                    {item: step for item in queue if item not in cleared_at}
                )
                queue.clear()
    return [(*item, step) for item, step in cleared_at.items()]


def _replay_in_tasks(links: DataFrame) -> DataFrame:
    """Replay each block in memory with ``mapInArrow``. Every block must fit in a single task."""

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_type = pa.list_(
            pa.struct(
                [("side", pa.string()), ("row_id", pa.int64()), ("step", pa.int32())]
            )
        )
        for batch in batches:
            yield pa.record_batch(
                {
                    "items": pa.array(
                        [_replay_block(block.as_py()) for block in batch["links"]],
                        arrow_type,
                    )
                }
            )

    blocks = links.groupBy(*BLOCKING_KEY).agg(
        F.expr("sort_array(collect_list(struct(arrival, ref, side, row_id))) AS links")
    )
    schema = "items array<struct<side: string, row_id: bigint, step: int>>"
    return (
        blocks.select("links")
        .mapInArrow(replay_batches, schema)
        .selectExpr("inline(items)")
    )


def _settle(links: DataFrame, links_per_task: int) -> DataFrame:
    """Compute the clearing steps of contested links. Each large block is iterated only until its deadlines converge."""
    sized_links = materialize(with_group_totals(links, BLOCKING_KEY, links="count(1)"))
    results = [_replay_in_tasks(sized_links.filter(f"links <= {links_per_task}"))]
    links = sized_links.filter(f"links > {links_per_task}")
    other_steps_sql = (
        "array_remove(collect_list(step) OVER (PARTITION BY side, row_id), step)"
    )
    while not links.isEmpty():
        link_steps = _with_clearing_step(links)
        link_steps = materialize(
            link_steps.withColumn(
                "moved_to",
                F.expr(f"coalesce(array_min({other_steps_sql}), {_NEVER_CLEARED})"),
            )
        )
        unconverged_blocks = (
            link_steps.filter("moved_to <> deadline").select(*BLOCKING_KEY).distinct()
        )
        results.append(
            lookup_join(
                link_steps, unconverged_blocks, BLOCKING_KEY, "left_anti"
            ).select(*ITEM_KEY, "step")
        )
        links = lookup_join(
            link_steps, unconverged_blocks, BLOCKING_KEY, "left_semi"
        ).drop("deadline", "step")
        links = links.withColumnRenamed("moved_to", "deadline")
    return union_by_name(results)


def replay_daily_runs(
    items: DataFrame, links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return each item's matching rule, clearing date and days open, as if new and open items were matched daily."""
    dated_items = with_references(items).selectExpr(
        *ITEM_KEY, *BLOCKING_KEY, *REFERENCES, "unix_date(date(loaded_at)) AS day"
    )
    last_day = dated_items.agg(F.max("day")).first()[0] or 0
    links = materialize(
        apply_per_group(
            dated_items.dropna(subset=list(BLOCKING_KEY)),
            BLOCKING_KEY,
            _find_two_sided_keys,
        )
    )
    clearing_steps = run_concurrently(
        items.sparkSession,
        lambda: materialize(
            _with_clearing_step(links.filter("NOT is_contested")).select(
                *ITEM_KEY, "step"
            )
        ),
        lambda: _settle(links.filter("is_contested"), links_per_task),
    )
    cleared_items = (
        union_by_name(clearing_steps)
        .filter(f"step < {_NEVER_CLEARED}")
        .groupBy(*ITEM_KEY)
        .agg(F.min("step").alias("step"))
    )

    rule_cases = " ".join(
        f"WHEN {pairing} THEN '{rule.name}'"
        for pairing, rule in zip(REFERENCE_PAIRINGS, DEFAULT_RULES)
    )
    cleared_day_sql = f"int(floor(step / {_STEPS_PER_DAY}))"
    outcomes = dated_items.join(cleared_items, list(ITEM_KEY), "left").selectExpr(
        *ITEM_KEY,
        f"CASE pmod(step, {_STEPS_PER_DAY}) {rule_cases} ELSE '{UNMATCHED}' END AS matching_rule",
        f"date_from_unix_date({cleared_day_sql}) AS cleared_on",
        f"coalesce({cleared_day_sql}, {last_day}) - day AS days_open",
    )
    return outcomes.selectExpr("*", "if(days_open > 0, 'Y', 'N') AS carry_forward")
