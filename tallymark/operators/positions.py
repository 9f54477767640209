"""Compute balances and movements over time.

Items are aggregated by day before any window function runs, so each window partition has at most one row per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallymark.functions.money import conditional_counts_and_sums, count_where, total
from tallymark.functions.parsing import to_day
from tallymark.model import FEEDS, IS_GL, IS_OPEN, IS_SWIFT
from tallymark.operators.cascade import BLOCKING_KEY, MATCH_GROUP_KEY, matched_in_blocks
from tallymark.operators.items import opposite_side_measure, per_side_measures
from tallymark.operators.pairing import match_one_to_one
from tallymark.scale.groups import GroupStrategy, apply_per_group


def compute_account_proof(labelled: DataFrame) -> DataFrame:
    """Check, per account and currency, whether open items fully explain the difference between GL and SWIFT totals."""
    open_conditions = {
        f"open_{feed.name}_{entry_type}": f"{IS_OPEN} AND side = '{feed.side}' AND amount {comparison} 0"
        for feed in FEEDS
        for entry_type, comparison in (("debits", "<"), ("credits", ">"))
    }
    sum_conditions = {"gl_total": IS_GL, "swift_total": IS_SWIFT, **open_conditions}
    unexplained = total(f"if({IS_GL}, amount, -amount)", f"NOT {IS_OPEN}").alias(
        "unexplained"
    )
    return (
        labelled.groupBy("account", "currency")
        .agg(
            *(
                total("amount", condition).alias(name)
                for name, condition in sum_conditions.items()
            ),
            unexplained,
        )
        .selectExpr(
            "account",
            "currency",
            "gl_total",
            "swift_total",
            "gl_total - swift_total AS difference",
            *open_conditions,
            "unexplained",
            "unexplained = 0 AS proved",
        )
    )


def compute_daily_position(items: DataFrame) -> DataFrame:
    """Return each account's movement and running position by value date for both sides, and the gap between them."""
    running_window = "OVER (PARTITION BY account, currency ORDER BY value_date)"
    return (
        items.dropna(subset=["account", "value_date"])
        .groupBy("account", "currency", "value_date")
        .agg(
            total("amount", IS_GL).alias("gl_movement"),
            total("amount", IS_SWIFT).alias("swift_movement"),
        )
        .selectExpr(
            "*",
            *(
                f"sum({feed.name}_movement) {running_window} AS {feed.name}_position"
                for feed in FEEDS
            ),
        )
        .selectExpr("*", "gl_position - swift_position AS gap")
    )


def open_item_rollforward(items: DataFrame) -> DataFrame:
    """Roll the open item balance forward by day. A matched item clears once both it and a counterpart are loaded."""

    def add_first_load_times(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        return groups.totals(
            matched_in_blocks(rows, groups),
            MATCH_GROUP_KEY,
            **per_side_measures("since", "min", "loaded_at"),
        )

    cleared_date_sql = f"if({IS_OPEN}, NULL, date(greatest(loaded_at, {opposite_side_measure('since')})))"
    daily_movements = (
        apply_per_group(items, BLOCKING_KEY, add_first_load_times)
        .selectExpr(
            "*",
            f"stack(2, true, date(loaded_at), false, {cleared_date_sql}) AS (is_added, business_day)",
        )
        .filter("business_day IS NOT NULL")
        .groupBy("currency", "side", "business_day")
        .agg(
            *conditional_counts_and_sums(
                "dc_amount", {"added": "is_added", "cleared": "NOT is_added"}
            )
        )
    )
    measures = ("count", "amount")
    running_window = "OVER (PARTITION BY currency, side ORDER BY business_day)"
    balances = daily_movements.selectExpr(
        "*",
        *(
            f"sum(added_{m} - cleared_{m}) {running_window} AS closing_{m}"
            for m in measures
        ),
    )
    opening_exprs = [
        f"closing_{m} - added_{m} + cleared_{m} AS opening_{m}" for m in measures
    ]
    return balances.selectExpr(
        *balances.columns[:3], *opening_exprs, *balances.columns[3:]
    )


def settlement_lag_profile(items: DataFrame, slow_after_days: int = 3) -> DataFrame:
    """Summarize per account the days from a posting's value date to its line's entry date, with exact percentiles."""
    paired = match_one_to_one(
        items.withColumn("entry_date", to_day("entry_date")), "entry_date"
    )
    lag_histogram = (
        paired.filter(IS_GL)
        .groupBy("account", expr("datediff(partner_entry_date, value_date) AS lag"))
        .agg(count_where().alias("pairs"))
        .filter("lag IS NOT NULL")
        .selectExpr(
            "*",
            "sum(pairs) OVER (PARTITION BY account ORDER BY lag) AS pairs_so_far",
            "sum(pairs) OVER (PARTITION BY account) AS pair_count",
        )
    )
    return lag_histogram.groupBy("account", "pair_count").agg(
        expr("sum(lag * pairs) / sum(pairs) AS mean_lag"),
        expr("min(if(100 * pairs_so_far >= 50 * pair_count, lag, NULL)) AS median_lag"),
        expr("min(if(100 * pairs_so_far >= 95 * pair_count, lag, NULL)) AS p95_lag"),
        F.max("lag").alias("max_lag"),
        total("pairs", f"lag > {slow_after_days}").alias("slow_count"),
    )


def find_statement_gaps(items: DataFrame) -> DataFrame:
    """Find each account's runs of consecutive posting days with no bank statement line (gaps and islands)."""
    day = (
        when(expr(IS_GL), col("value_date"))
        .otherwise(to_day("entry_date"))
        .alias("day")
    )
    return (
        items.groupBy("account", day)
        .agg(
            count_where(IS_GL).alias("postings"),
            expr(f"max({IS_SWIFT}) AS is_reported"),
        )
        .filter("postings > 0 AND account IS NOT NULL AND day IS NOT NULL")
        .selectExpr(
            "*",
            "count_if(is_reported) OVER (PARTITION BY account ORDER BY day) AS spell",
        )
        .filter("NOT is_reported")
        .groupBy("account", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count_where().alias("silent_days"),
            F.sum("postings").alias("posting_count"),
        )
        .drop("spell")
    )
