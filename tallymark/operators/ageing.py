"""Ageing reports for unmatched items: age buckets, largest outstanding items and month-end trends."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallymark.functions.money import count_where, total
from tallymark.model import HAS_STATUS, IS_KNOWN_SIDE, IS_OPEN, LEDGER_HEADERS
from tallymark.operators.cascade import (
    BLOCKING_KEY,
    DEFAULT_RULES,
    MatchRule,
    label_within_blocks,
)
from tallymark.operators.summary import aggregate_both_sides
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import null_safe_lookup_join, materialize_if_large
from tallymark.sources.tables import require_columns


@dataclass(frozen=True)
class AgeBucket:
    """An inclusive age range in days. If ``high`` is None, it covers any finite age of at least ``low``."""

    low: int
    high: int | None = None

    @property
    def label(self) -> str:
        return f"{self.low}+" if self.high is None else f"{self.low}-{self.high}"

    @property
    def name(self) -> str:
        return f"days_{self.low}_{'plus' if self.high is None else self.high}".replace(
            "-", "minus_"
        )

    def holds(self, age_expr: str = "ageing") -> str:
        """Return a SQL predicate that tests whether the unrounded age falls in this bucket."""
        upper_bound = (
            f"{age_expr} < double('Infinity')"
            if self.high is None
            else f"{age_expr} <= {self.high}"
        )
        return f"({age_expr} >= {self.low} AND {upper_bound})"


AGE_BUCKETS = (AgeBucket(0, 5), AgeBucket(6, 27), AgeBucket(28, 59), AgeBucket(60))
LONG_OUTSTANDING = AgeBucket(28)
AGEING_COLUMNS = (
    "gl_number",
    "side",
    "currency",
    "ageing",
    "matching_status",
    "dc_amount",
)


def ageing_headings(buckets: Sequence[AgeBucket] = AGE_BUCKETS) -> dict[str, str]:
    """Map each ageing report column to its workbook header."""
    titles = {bucket.name: f"{bucket.label} day" for bucket in buckets} | {
        "total": "Total"
    }
    metrics = {"count": "No.", "value": "Value."}
    return LEDGER_HEADERS | {
        f"{name}_{metric}": f"{titles[name]} {metrics[metric]}"
        for name in titles
        for metric in metrics
    }


def aggregate_by_age_bucket(
    ledger: DataFrame, buckets: Sequence[AgeBucket] = AGE_BUCKETS
) -> DataFrame:
    """Aggregate the count and value of unmatched items in each age bucket by account, currency and side."""
    require_columns(ledger, AGEING_COLUMNS, "The consolidated ledger")
    keys = ["gl_number", "currency"]
    bucket_flags = [
        expr(f"{HAS_STATUS['unmatched']} AND {bucket.holds()} AS {bucket.name}")
        for bucket in buckets
    ]
    totals = (
        ledger.filter("gl_number IS NOT NULL")
        .groupBy(*keys, "side", *bucket_flags)
        .agg(count_where().alias("count"), F.sum("dc_amount").alias("value"))
    )
    measures = {
        f"{bucket.name}_{metric}": (metric, bucket.name)
        for bucket in buckets
        for metric in ("count", "value")
    }
    return aggregate_both_sides(totals, keys, measures)


def age_profile(
    ledger: DataFrame, buckets: Sequence[AgeBucket] = AGE_BUCKETS
) -> DataFrame:
    """Return the per-bucket measures and their totals. Totals exclude ages outside all buckets, such as -1 or 5.5."""
    total_exprs = [
        f"{' + '.join(f'{b.name}_{metric}' for b in buckets)} AS total_{metric}"
        for metric in ("count", "value")
    ]
    return aggregate_by_age_bucket(ledger, buckets).selectExpr("*", *total_exprs)


def find_report_omissions(
    ledger: DataFrame, buckets: Sequence[AgeBucket] = AGE_BUCKETS
) -> DataFrame:
    """Return the items excluded from the summary or ageing report, each with the first applicable reason."""
    common_checks = {
        "no_account": "gl_number IS NOT NULL",
        "unknown_side": IS_KNOWN_SIDE,
    }
    summary_checks = common_checks | {
        "unknown_status": " OR ".join(HAS_STATUS.values()),
        "unknown_carry_forward": f"{HAS_STATUS['reversal']} OR carry_forward IN ('Y', 'N')",
    }
    ageing_checks = common_checks | {
        "no_currency": "currency IS NOT NULL",
        "no_bucket": " OR ".join(b.holds() for b in buckets),
    }

    def first_failure_sql(checks: dict[str, str]) -> str:
        return f"CASE {' '.join(f'WHEN ({check}) IS NOT TRUE THEN {reason!r}' for reason, check in checks.items())} END"

    reasons = f"'summary', {first_failure_sql(summary_checks)}, 'ageing', if({HAS_STATUS['unmatched']}, {first_failure_sql(ageing_checks)}, NULL)"
    reasons_df = ledger.selectExpr(
        "item_id",
        f"stack(2, {reasons}) AS (report_name, reason)",
        "gl_number",
        "dc_amount",
    )
    return reasons_df.filter("reason IS NOT NULL")


def top_open_items(
    ledger: DataFrame, top_n: int = 10, bucket: AgeBucket = LONG_OUTSTANDING
) -> DataFrame:
    """Return the largest unmatched items in ``bucket`` per account and currency, with totals over all such items."""
    keys = ["gl_number", "currency"]
    aged_df = ledger.filter(f"{HAS_STATUS['unmatched']} AND {bucket.holds()}").dropna(
        subset=["gl_number", "dc_amount"]
    )
    totals = aged_df.groupBy(*keys).agg(
        count_where().alias("group_count"),
        total("abs(dc_amount)").alias("group_amount"),
    )
    rank_sql = "row_number() OVER (PARTITION BY gl_number, currency ORDER BY abs(dc_amount) DESC, ageing DESC, item_id)"
    # Spark applies the rank limit in each task before the shuffle, so a skewed account shuffles only a few rows.
    ranked_df = aged_df.selectExpr(
        "item_id", *keys, f"{rank_sql} AS place_no", "side", "dc_amount", "ageing"
    )
    top_df = materialize_if_large(ranked_df.filter(col("place_no") <= top_n))
    return null_safe_lookup_join(top_df, totals, keys)


def month_end_trend(
    items: DataFrame,
    dates: Sequence[dt.date],
    buckets: Sequence[AgeBucket] = AGE_BUCKETS,
) -> DataFrame:
    """Compute the age profile as of each date by rerunning the cascade on only the items loaded by that date.

    Items are shuffled once and then exploded by date, with the date added to every rule's match key.
    """
    rules = [
        MatchRule(r.name, [*r.gl_columns, "as_of"], [*r.swift_columns, "as_of"])
        for r in DEFAULT_RULES
    ]

    def label_snapshots(df: DataFrame, groups: GroupStrategy) -> DataFrame:
        snapshots_df = df.withColumn("as_of", explode(lit(sorted(set(dates))))).filter(
            "date(loaded_at) <= as_of"
        )
        return label_within_blocks(snapshots_df, groups, rules)

    cases = " ".join(
        f"WHEN {bucket.holds('datediff(as_of, value_date)')} THEN '{bucket.label}'"
        for bucket in buckets
    )
    return (
        apply_per_group(items, BLOCKING_KEY, label_snapshots, copies=len(set(dates)))
        .filter(IS_OPEN)
        .groupBy(
            "as_of",
            "currency",
            "side",
            expr(f"CASE {cases} ELSE 'none' END AS age_bucket"),
        )
        .agg(count_where().alias("item_count"), total("dc_amount").alias("dc_amount"))
    )
