"""Sketch-based estimates, and predictions from models trained on data before the reporting period."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.learning.accounts import segment_accounts
from tallymark.learning.lines import forecast_volumes, predict_types
from tallymark.learning.pairs import score_holdout_pairs, suggest_matches
from tallymark.learning.postings import (
    RISK_COLUMNS,
    predict_break_risk,
    score_posting_anomalies,
)
from tallymark.operators.cascade import build_core_items, reconcile
from tallymark.operators.decisions import discover_rules
from tallymark.operators.items import union_feeds
from tallymark.operators.sketches import (
    find_frequent_amounts,
    estimate_open_item_quantiles,
    estimate_reference_overlap,
)
from tallymark.plans.estimates import estimate_distinct_references, prescreen_postings
from tallymark.queries.defaults import PERIOD, resolve_output_folder
from tallymark.sources.tables import read_feeds, read_ledger, read_sides, read_table


def approx_distinct_references(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct payment references per day, per month and overall from persisted daily sketches."""
    return estimate_distinct_references(
        *read_sides(spark, data_dir), resolve_output_folder(spark, output)
    )


def approx_open_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount and age quantiles of unmatched items per currency."""
    return estimate_open_item_quantiles(read_ledger(spark, data_dir))


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are too frequent to be a reliable match key."""
    return find_frequent_amounts(build_core_items(*read_feeds(spark, data_dir)))


def approx_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value overlap of each pair of reference columns, to evaluate a rule without running it."""
    feed_rows = union_feeds(*read_sides(spark, data_dir))
    swift_columns = ["transaction_ref", "institution_ref", "customer_ref"]
    return estimate_reference_overlap(
        feed_rows, ["trans_num", "external_tx_num"], swift_columns
    )


def approx_match_prescreen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find postings that definitely have no counterpart, using a compact membership filter over statement lines."""
    return prescreen_postings(
        *read_feeds(spark, data_dir), resolve_output_folder(spark, output)
    )


def rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an ordered list of new matching rules from analyst decisions."""
    return discover_rules(
        build_core_items(*read_feeds(spark, data_dir)),
        read_table(spark, data_dir, "match_reviews"),
    )


def learned_pair_scorer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of analyst acceptance for each pair decided in the period."""
    items = build_core_items(*read_feeds(spark, data_dir), "narrative")
    reviews = read_table(spark, data_dir, "match_reviews")
    return score_holdout_pairs(
        items, reviews, PERIOD.start, resolve_output_folder(spark, output)
    )


def learned_match_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest up to three candidate statement lines for each open posting."""
    items = reconcile(*read_feeds(spark, data_dir), "narrative")
    reviews = read_table(spark, data_dir, "match_reviews")
    return suggest_matches(
        items, reviews, PERIOD.start, resolve_output_folder(spark, output)
    )


def learned_break_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each posting in the period fails to match."""
    labelled = reconcile(*read_feeds(spark, data_dir), *RISK_COLUMNS)
    return predict_break_risk(
        labelled, PERIOD.start, resolve_output_folder(spark, output)
    )


def learned_transaction_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the type code of each statement line in the period, and of every line that lacks one."""
    return predict_types(
        read_table(spark, data_dir, "swift_feed"),
        PERIOD.start,
        resolve_output_folder(spark, output),
    )


def learned_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by reconciliation behaviour."""
    return segment_accounts(read_ledger(spark, data_dir))


def learned_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period's forecast and actual statement line counts per currency and business day."""
    swift, mapping = (
        read_table(spark, data_dir, table)
        for table in ("swift_feed", "account_mapping")
    )
    return forecast_volumes(swift, mapping, PERIOD.start, PERIOD.report_date)


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the period's postings against their entity's history and flag unusually large amounts."""
    return score_posting_anomalies(read_table(spark, data_dir, "gl_feed"), PERIOD.start)
