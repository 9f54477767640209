"""Propose an open line for each open posting that narrowly failed the strict matching rules.

Each proposal reports its candidate count without enumerating the candidates. Lines are aggregated first, so
1,000 postings against 1,000 identical lines cost 2,000 rows rather than a million-row cross product.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, desc, explode, expr

from tallymark.functions.money import count_where, total
from tallymark.functions.text import (
    normalized_reference,
    real_reference,
    normalise_reference,
    words,
)
from tallymark.model import IS_GL, IS_SWIFT, MONEY_TYPE, REFERENCE_PAIRINGS
from tallymark.operators.any_rule import (
    OVERLAPS,
    with_counterparts,
    without_repeated_pairing,
)
from tallymark.operators.date_pairing import (
    GROUP_DAY_KEY,
    GROUP_KEY,
    select_pairable_items,
)
from tallymark.operators.items import (
    BOTH_SIDES_MASK,
    ITEM_KEY,
    REFERENCES,
    SIDE_BITMASK,
    with_references,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import lookup_join, materialize_if_large, salted_join
from tallymark.storage import materialize

FEE_TOLERANCE = Decimal("50.00")


def by_tolerance(
    open_items: DataFrame, tolerance: Decimal = FEE_TOLERANCE
) -> DataFrame:
    """Propose the line closest in amount, within ``tolerance``, with the same account and a non-placeholder reference.

    Uses a sweep line: for each shared reference, the lines and the bounds of each posting's range are sorted by amount.
    A running count gives the number of lines in range, and a running max and min give the nearest line below and above.
    """
    tolerance = f"CAST('{Decimal(tolerance)}' AS {MONEY_TYPE})"
    item_refs = without_repeated_pairing(with_references(open_items, real_reference))
    stack_args = ", ".join(
        f"{term}, {sign}, ref_{pairings[0]}, ref_{pairings[-1]}"
        for term, (pairings, sign) in enumerate(OVERLAPS.items())
    )
    partition_key = ["first_ref", "last_ref", "account", "term"]
    keyed_items = item_refs.selectExpr(
        *ITEM_KEY,
        "account",
        "amount",
        f"stack({len(OVERLAPS)}, {stack_args}) AS (term, sign, first_ref, last_ref)",
    ).dropna(subset=[*partition_key, "amount"])

    # Sweep event types. At equal amounts, this sort order makes both range bounds inclusive.
    range_start, line_event, posting_event, range_end = range(4)

    def sweep_by_amount(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        rows = groups.totals(
            rows, partition_key, sides=f"bit_or({SIDE_BITMASK})"
        ).filter(f"sides = {BOTH_SIDES_MASK}")
        events_sql = f"if({IS_GL}, array({range_start}, {posting_event}, {range_end}), array({line_event}))"
        offset_sql = f"CASE mark WHEN {range_start} THEN -{tolerance} WHEN {range_end} THEN {tolerance} ELSE 0 END"
        rows = rows.selectExpr("*", f"explode({events_sql}) AS mark").selectExpr(
            "*", f"amount + {offset_sql} AS at"
        )
        rows = groups.preceding(
            rows,
            partition_key,
            ["at", "mark", "row_id"],
            lines_before=("sum", f"int(mark = {line_event})"),
            below=(
                "max",
                f"if(mark = {line_event}, struct(at, ~row_id AS lowest_last, row_id), NULL)",
            ),
        )
        rows = groups.preceding(
            rows,
            partition_key,
            [desc("at"), desc("mark"), desc("row_id")],
            above=("min", f"if(mark = {line_event}, struct(at, row_id), NULL)"),
        )
        return rows.filter(IS_GL)

    nearest_lines_sql = ", ".join(
        f"if({neighbor} IS NULL, NULL, struct(abs({neighbor}.at - amount) AS gap, {neighbor}.row_id, {neighbor}.at - amount AS by))"
        for neighbor in ("below", "above")
    )
    return (
        apply_per_group(keyed_items, partition_key, sweep_by_amount)
        .groupBy("row_id")
        .agg(
            total(
                f"sign * lines_before * CASE mark WHEN {range_end} THEN 1 WHEN {range_start} THEN -1 END"
            ).alias("candidates"),
            expr(
                f"min(if(mark = {posting_event}, least({nearest_lines_sql}), NULL)) AS best"
            ),
        )
        .filter("candidates > 0")
        .selectExpr(
            "row_id AS gl_id",
            "best.row_id AS swift_id",
            f"CAST(best.by AS {MONEY_TYPE}) AS difference",
            "candidates AS candidate_count",
        )
    )


def propose_by_date_window(open_items: DataFrame, max_days: int = 3) -> DataFrame:
    """Propose the line closest in date, within ``max_days``, with the posting's account and amount."""
    items = select_pairable_items(open_items)
    best_line_by_day = (
        items.filter(IS_SWIFT)
        .groupBy(*GROUP_DAY_KEY)
        .agg(count_where().alias("lines"), F.min("row_id").alias("swift_id"))
        .selectExpr("*", f"explode(sequence(-{max_days}, {max_days})) AS day_gap")
        .groupBy(*GROUP_KEY, expr("day - day_gap AS day"))
        .agg(
            expr("min(struct(abs(day_gap), swift_id, day_gap)) AS best"),
            F.sum("lines").alias("candidate_count"),
        )
    )
    proposals = salted_join(items.filter(IS_GL), best_line_by_day, GROUP_DAY_KEY)
    return proposals.selectExpr(
        "row_id AS gl_id", "best.swift_id", "best.day_gap", "candidate_count"
    )


def by_normalized_reference(open_items: DataFrame) -> DataFrame:
    """Propose the first line with the posting's account, amount and reference, ignoring case and punctuation."""
    item_refs = with_references(
        open_items.dropna(subset=list(GROUP_KEY)), normalized_reference
    )
    counterpart_counts = with_counterparts(
        item_refs.select(*ITEM_KEY, *GROUP_KEY, *REFERENCES), GROUP_KEY
    )
    best_match_cases = " ".join(
        f"WHEN first_{n} IS NOT NULL THEN struct(first_{n} AS swift_id, {n} AS pairing, ref_{n} AS normalized_ref)"
        for n in REFERENCE_PAIRINGS
    )
    return (
        counterpart_counts.filter(f"{IS_GL} AND counterpart_count > 0")
        .withColumn("best", expr(f"CASE {best_match_cases} END"))
        .selectExpr("row_id AS gl_id", "best.*", "counterpart_count AS candidate_count")
    )


def propose_by_narrative_reference(open_items: DataFrame) -> DataFrame:
    """Propose the account's first line whose narrative contains a posting's reference, preferring equal amounts."""
    items = open_items.filter("account IS NOT NULL")
    reference_tokens = array_distinct(
        array(normalise_reference("trans_num"), normalise_reference("external_tx_num"))
    )
    posting_refs = (
        items.filter(IS_GL)
        .select("row_id", *GROUP_KEY, explode(reference_tokens).alias("word"))
        .filter("word IS NOT NULL")
    )
    line_tokens = items.filter(IS_SWIFT).select(
        col("row_id").alias("swift_id"),
        *GROUP_KEY,
        explode(words("narrative")).alias("word"),
    )
    join_key = ["account", "word"]
    mentions = materialize(
        salted_join(
            line_tokens,
            posting_refs.select(*join_key).distinct(),
            join_key,
            "left_semi",
        )
    )

    lines_by_word = mentions.groupBy(*join_key).agg(
        count_where().alias("lines"), F.min("swift_id").alias("first_id")
    )
    lines_by_amount = mentions.groupBy(*join_key, "amount").agg(
        F.min("swift_id").alias("first_equal_id")
    )
    matched_refs = materialize_if_large(
        lookup_join(posting_refs, lines_by_word, join_key, "inner")
    )
    matches = materialize(
        lookup_join(matched_refs, lines_by_amount, [*join_key, "amount"])
        .groupBy("row_id", "account")
        .agg(
            F.sum("lines").alias("quotes"),
            F.min("first_id").alias("first_id"),
            F.min("first_equal_id").alias("first_equal_id"),
            expr("min(struct(lines, word)).word AS word"),
            expr("max(struct(lines, word)).word AS commoner"),
        )
    )
    # Lines containing both references were double-counted. Find them by joining on the less frequent word first.
    reference_pairs = (
        matches.filter("word <> commoner").select(*join_key, "commoner").distinct()
    )
    double_counted = (
        salted_join(mentions.select(*join_key, "swift_id"), reference_pairs, join_key)
        .join(
            mentions.selectExpr("swift_id", "word AS commoner"),
            ["swift_id", "commoner"],
            "left_semi",
        )
        .groupBy(*join_key, "commoner")
        .agg(count_where().alias("twice"))
    )
    return lookup_join(matches, double_counted, [*join_key, "commoner"]).selectExpr(
        "row_id AS gl_id",
        "coalesce(first_equal_id, first_id) AS swift_id",
        "first_equal_id IS NOT NULL AS same_amount",
        "quotes - coalesce(twice, 0) AS candidate_count",
    )
