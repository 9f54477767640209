"""Data quality checks that run on the feeds before matching."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, get, lit

from tallymark.frames import union_by_name
from tallymark.functions.money import conditional_counts_and_sums, count_where, total
from tallymark.functions.parsing import to_number
from tallymark.functions.text import fingerprint, quoted, real_reference
from tallymark.model import FEEDS, REFERENCE_PAIRINGS, GL_FEED, FeedSpec
from tallymark.operators.items import (
    ITEM_KEY,
    restore_feed_columns,
    normalize_feed,
    union_feeds,
    to_items,
    with_parsed_values,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import materialize_if_large

_DELIVERY_COLUMNS = ("feed_file_name", "loaded_at")


def with_failed_checks(
    rows: DataFrame, mapping: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Add a ``failed_checks`` array with the name and offending value of each check that the row fails."""
    reference_columns = {
        pair[FEEDS.index(feed)] for pair in REFERENCE_PAIRINGS.values()
    }
    checks = {
        "missing_account": ("account_key IS NULL", "NULL"),
        "missing_amount": ("amount_text IS NULL", "NULL"),
        "missing_date": ("date_text IS NULL", "NULL"),
        "bad_amount": ("amount_text IS NOT NULL AND amount IS NULL", "amount_text"),
        "bad_date": ("date_text IS NOT NULL AND value_date IS NULL", "date_text"),
        "unmapped_account": (
            "account_key IS NOT NULL AND NOT is_mapped",
            "account_key",
        ),
        "no_reference": ("any_reference IS NULL", "NULL"),
    }
    if feed is GL_FEED:
        checks["currency_mismatch"] = ("entity_currency <> currency", "entity_currency")
    failures_sql = ", ".join(
        f"if({fail_condition}, struct('{name}' AS check_name, string({value_expr}) AS found_text), NULL)"
        for name, (fail_condition, value_expr) in checks.items()
    )
    checked = (
        to_items(normalize_feed(rows, feed), mapping)
        .withColumn(
            "any_reference", coalesce(*map(real_reference, sorted(reference_columns)))
        )
        .withColumn("failed_checks", expr(f"array_compact(array({failures_sql}))"))
    )
    return restore_feed_columns(checked, feed, [*rows.columns, "failed_checks"])


def find_duplicate_rows(gl: DataFrame, swift: DataFrame) -> DataFrame:
    """Return each duplicate feed row with the ID of its first occurrence.

    Rows are compared by fingerprint to avoid shuffling their full contents.
    """
    normalized_feeds = []
    for rows, feed in zip((gl, swift), FEEDS):
        content_hash = fingerprint(
            *(name for name in feed.headers if name not in _DELIVERY_COLUMNS)
        )
        normalized_feeds.append(
            normalize_feed(rows.withColumn("content", content_hash), feed)
        )
    hashed_rows = materialize_if_large(
        union_by_name(normalized_feeds).select(
            *ITEM_KEY, "content", "amount_text", *_DELIVERY_COLUMNS
        )
    )
    dedup_key = ["content", "side"]

    def with_prior_occurrences(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        first_occurrence = ("min", "struct(loaded_at, row_id, feed_file_name)")
        return strategy.preceding(
            rows,
            dedup_key,
            ["loaded_at", "row_id"],
            earlier=("sum", "1"),
            original=first_occurrence,
        )

    return (
        apply_per_group(hashed_rows, dedup_key, with_prior_occurrences)
        .filter("earlier > 0")
        .withColumn("amount", to_number("amount_text"))
        .selectExpr(
            *ITEM_KEY,
            "original.row_id AS original_id",
            "earlier + 1 AS copy_no",
            "feed_file_name <=> original.feed_file_name AS same_file",
            "amount",
        )
    )


def control_totals(
    gl: DataFrame, swift: DataFrame, late_after_days: int = 3
) -> DataFrame:
    """Compute row counts, debit and credit totals, late arrivals and the value date range per side and source file."""
    return (
        with_parsed_values(union_feeds(gl, swift))
        .groupBy("side", "feed_file_name")
        .agg(
            count_where().alias("row_count"),
            *conditional_counts_and_sums(
                "dc_amount", {"debit": "amount < 0", "credit": "amount >= 0"}
            ),
            count_where("amount IS NULL").alias("no_amount_count"),
            count_where(
                f"datediff(date(loaded_at), value_date) > {late_after_days}"
            ).alias("late_count"),
            F.min("value_date").alias("first_value_date"),
            F.max("value_date").alias("last_value_date"),
        )
    )


def _value_counts(table_name: str, rows: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    unpivoted = rows.selectExpr(
        f"posexplode(array({', '.join(map(quoted, string_columns))})) AS (position, value)"
    )
    counts = unpivoted.groupBy("position", "value").agg(count_where().alias("uses"))
    # A zero-count null placeholder keeps every column in the profile, even when the table is empty.
    placeholders = rows.sparkSession.range(
        len(string_columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0")
    column_name = get(lit(string_columns), "position")
    return counts.union(placeholders).withColumns(
        {"table_name": lit(table_name), "column_name": column_name}
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column in one scan per table: nulls, padding, exact distinct count and top value."""
    return (
        union_by_name(_value_counts(name, rows) for name, rows in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            total("uses").alias("row_count"),
            total("uses", "value IS NULL").alias("null_count"),
            total("uses", "value = ''").alias("empty_count"),
            total("uses", "startswith(value, ' ') OR endswith(value, ' ')").alias(
                "padded_count"
            ),
            count("value").alias("distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr("min(if(value IS NULL, NULL, struct(-uses AS rank, value))) AS top"),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "coalesce(-top.rank, 0) AS top_count",
        )
    )
