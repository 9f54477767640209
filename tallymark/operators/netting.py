"""Find sets of open postings whose net amount was settled by one open line that references none of them.

Subsets are not enumerated, because on a busy account some subset sums to any amount by chance. Instead, an account's
postings are ordered by value date and id into *sequences* (the ``strand`` column): one per narrative, plus one with all
postings. A candidate set is

* a contiguous run of a sequence, of any length and over any number of value dates. ``run_search`` finds it as two
  prefix sums that differ by the line's amount; or
* all but one of a sequence's postings on a single value date.

A batch can be missed if it has no common narrative and is interleaved with unrelated postings.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymark.frames import union_by_name
from tallymark.functions.money import count_where
from tallymark.model import IS_GL, IS_SWIFT
from tallymark.operators.items import ITEM_KEY
from tallymark.operators.many_to_one import exclude_shared_references
from tallymark.operators.run_search import TILE_ROWS, find_matching_runs
from tallymark.scale.groups import (
    GroupStrategy,
    apply_per_group,
    with_places,
    with_group_totals,
)
from tallymark.scale.skew import lookup_join, salted_join
from tallymark.storage import run_with_cleanup, materialize

# Leaves enough precision headroom that adding two values keeps a scale of 4.
_SUM_TYPE = "decimal(36,4)"
_SEQUENCE_KEY = ["account", "strand"]
# Lines with the same target key are interchangeable.
_TARGET_KEY = ["account", "line_day", "net_amount"]
_BLOCK_KEY = [*_SEQUENCE_KEY, "level", "block"]


def _build_posting_sequences(postings: DataFrame) -> DataFrame:
    """Return one row per posting and sequence, with its position, prefix sums and daily aggregates.

    ``place`` is the 0-based position; ``before`` and ``after`` are the exclusive and inclusive prefix sums.
    """

    def add_prefix_sums(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        rows = groups.preceding(
            rows,
            _SEQUENCE_KEY,
            ["day", "row_id"],
            before=("sum", "amount"),
            place=("sum", "1"),
        )
        prefix_sum = expr(f"CAST(coalesce(before, 0) AS {_SUM_TYPE})")
        position = expr("coalesce(place, 0)")
        daily_aggs = {
            "day_start": "min(place)",
            "day_end": "max(place)",
            "day_total": "sum(amount)",
        }
        rows = groups.totals(
            rows.withColumns({"before": prefix_sum, "place": position}),
            _SEQUENCE_KEY,
            postings="count(1)",
        )
        rows = groups.totals(
            rows.filter("postings > 1"), [*_SEQUENCE_KEY, "day"], **daily_aggs
        )
        return rows.withColumn("after", expr(f"CAST(before + amount AS {_SUM_TYPE})"))

    sequence_id_sql = "explode(if(narrative IS NULL, array(0L), array(0L, xxhash64(narrative)))) AS strand"
    return apply_per_group(
        postings.selectExpr("row_id", "account", "day", "amount", sequence_id_sql),
        _SEQUENCE_KEY,
        add_prefix_sums,
    )


def _find_candidate_sets(
    sequences: DataFrame, lines: DataFrame, max_days: int, tile_rows: int
) -> DataFrame:
    """Find the posting sets that sum to each target amount within ``max_days``.

    A set covers positions ``start`` to ``end`` inclusive, excluding ``skipped`` if it is not null.
    """
    targets = lines.groupBy(*_TARGET_KEY).agg(count_where().alias("lines"))
    runs = find_matching_runs(sequences, targets, max_days, tile_rows)

    leave_one_out_sums = sequences.filter(
        "day_start < place AND place < day_end"
    ).selectExpr(
        *_SEQUENCE_KEY,
        "day",
        "day_start",
        "day_end",
        "day_start AS start",
        "day_end AS end",
        "place AS skipped",
        f"try_cast(CAST(day_total AS {_SUM_TYPE}) - amount AS {dict(lines.dtypes)['net_amount']}) AS net_amount",
    )
    # Join fan-out is bounded: each account and amount has at most one target per day.
    leave_one_out_sets = salted_join(
        leave_one_out_sums, targets, ["account", "net_amount"]
    ).filter(f"abs(day - line_day) <= {max_days}")

    return union_by_name([runs, leave_one_out_sets]).selectExpr(
        *_TARGET_KEY,
        "lines",
        "strand",
        "start",
        "end",
        "skipped",
        """CASE
            WHEN strand <> 0 THEN 'same_narrative'
            WHEN skipped IS NOT NULL THEN 'day_but_one'
            WHEN start = day_start AND end = day_end THEN 'whole_day'
            ELSE 'run' END AS netted_by""",
        # Prefer whole days, then shared narratives, shorter sets and closer dates. Break ties by hash so that a chain
        # of overlapping sets does not resolve one set per iteration.
        """struct(
            start <> day_start OR end <> day_end OR skipped IS NOT NULL,
            strand = 0,
            end - start,
            abs(day - line_day),
            xxhash64(account, line_day, net_amount, strand, start, end, skipped)) AS rank""",
    )


def _split_into_aligned_blocks(candidate_sets: DataFrame) -> DataFrame:
    """Split each set into the fewest dyadic intervals: blocks of 2 ** ``level`` positions aligned to their length."""
    split_spans_sql = "array(array(start, skipped), array(skipped + 1, end + 1))"
    low_sql = "shiftright(span[0] - 1, level) + 1 AS low"
    high_sql = "shiftright(span[1], level) AS high"
    return (
        candidate_sets.selectExpr(
            "*",
            f"explode(if(skipped IS NULL, array(array(start, end + 1)), {split_spans_sql})) AS span",
        )
        .selectExpr(
            "*", "explode(sequence(0, length(bin(span[1] - span[0])) - 1)) AS level"
        )
        .selectExpr("*", low_sql, high_sql)
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
        .select("swift_id", "rank", *_BLOCK_KEY)
    )


def _resolve_set_conflicts(
    candidate_sets: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Add ``is_granted``, which is true if no better-ranked set contains any of the set's postings.

    Long sets overlap many others. Comparing them by aligned block lists a posting once per level, not once per set.
    """
    blocks = _split_into_aligned_blocks(candidate_sets)
    positions_sql = "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)) AS place"
    best_ranks = (
        blocks.groupBy(*_BLOCK_KEY)
        .agg(F.min("rank").alias("rank"))
        .selectExpr("*", positions_sql)
        .join(
            sequences.select(*_SEQUENCE_KEY, "place", "row_id").hint("merge"),
            [*_SEQUENCE_KEY, "place"],
        )
        .selectExpr(*_BLOCK_KEY, "min(rank) OVER (PARTITION BY row_id) AS best")
        .groupBy(*_BLOCK_KEY)
        .agg(F.min("best").alias("best"))
    )
    blocks_by_line = blocks.join(best_ranks.hint("merge"), _BLOCK_KEY).groupBy(
        "swift_id"
    )
    return candidate_sets.join(
        blocks_by_line.agg(expr("min(rank = best) AS is_granted")), "swift_id"
    )


def _select_best_sets(
    postings: DataFrame, lines: DataFrame, max_days: int, tile_rows: int
) -> DataFrame:
    """Return each line's best set: one row per posting if ``is_granted``, otherwise a single row for the line."""
    sequences = materialize(_build_posting_sequences(postings))
    ranked_sets = with_places(
        materialize(_find_candidate_sets(sequences, lines, max_days, tile_rows)),
        _TARGET_KEY,
        ["rank"],
        "turn",
    )
    assigned_sets = ranked_sets.filter("turn <= lines").join(
        with_places(lines, _TARGET_KEY, ["swift_id"], "turn"), [*_TARGET_KEY, "turn"]
    )
    resolved_sets = materialize(
        _resolve_set_conflicts(materialize(assigned_sets), sequences)
    )
    positions = resolved_sets.filter("is_granted").selectExpr(
        "*", "explode(sequence(start, end)) AS place"
    )
    # Force a sort-merge join: Spark's size estimates ignore set length and could trigger a broadcast.
    members = positions.filter("place IS DISTINCT FROM skipped").join(
        sequences.hint("merge"), [*_SEQUENCE_KEY, "place"]
    )
    assignments = union_by_name([members, resolved_sets.filter("NOT is_granted")])
    return assignments.select(
        *lines.columns, "is_granted", "netted_by", "row_id", "day", "amount"
    )


def match_netted_batches(
    open_items: DataFrame, max_days: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row per posting in a set settled by a line dated within ``max_days`` of all its postings.

    No posting or line is used twice. Lines that lose a conflict are retried against the remaining postings. Each
    distinct line amount is searched from every posting on its account within the date window, in tiles of about
    ``tile_rows`` rows.
    """
    eligible = exclude_shared_references(open_items).filter(
        "account IS NOT NULL AND amount <> 0 AND value_date IS NOT NULL"
    )
    items = materialize(
        eligible.selectExpr(
            *ITEM_KEY, "account", "amount", "unix_date(value_date) AS day", "narrative"
        )
    )
    lines = items.filter(IS_SWIFT).selectExpr(
        "row_id AS swift_id", "account", "day AS line_day", "amount AS net_amount"
    )
    postings, batches = items.filter(IS_GL), []
    while True:
        assignments = run_with_cleanup(
            items.sparkSession,
            partial(_select_best_sets, postings, lines, max_days, tile_rows),
        )
        batches.append(assignments.filter("is_granted"))
        if (rejected := assignments.filter("NOT is_granted")).isEmpty():
            break
        lines = materialize(rejected.select(*lines.columns).distinct())
        retry_postings = lookup_join(
            postings, lines.select("account").distinct(), ["account"], "left_semi"
        )
        postings = materialize(retry_postings.join(batches[-1], "row_id", "left_anti"))
    return with_group_totals(
        union_by_name(batches), ["swift_id"], posting_count="count(1)"
    ).selectExpr(
        "row_id AS gl_id",
        "swift_id",
        "account",
        "date_from_unix_date(day) AS value_date",
        "amount",
        "net_amount",
        "posting_count",
        "abs(day - line_day) AS days_apart",
        "netted_by",
    )
