"""Queries that match the feeds and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.frames import union_by_name, select_with_headers
from tallymark.functions.money import count_where, total
from tallymark.functions.text import quoted
from tallymark.model import FEEDS, IS_OPEN, REFERENCE_PAIRINGS, FeedSpec
from tallymark.operators import any_rule, clusters, enrich, match_audit, pairing
from tallymark.operators.cascade import (
    MatchRule,
    build_core_items,
    reconcile,
    reconcile_by_rules,
)
from tallymark.operators.items import ITEM_KEY, union_feeds
from tallymark.operators.replay import replay_daily_runs
from tallymark.plans.loading import update_staged_feeds
from tallymark.plans.reconcile import (
    STATUS_HEADERS,
    publish_named_tables_from_files,
    run_any_rule,
    run_cascade,
    run_cascade_on_files,
)
from tallymark.queries.defaults import CURRENCY, resolve_output_folder
from tallymark.scale.skew import materialize_if_large
from tallymark.sources.tables import read_checked, read_feeds, read_sides, read_table

CUSTOM_RULES = (
    MatchRule(
        "Strict",
        ["trans_num", "account", "amount"],
        ["transaction_ref", "account", "amount"],
    ),
    MatchRule("Ticket", ["deal_ticket"], ["customer_ref"]),
    MatchRule("External", ["external_tx_num"], ["institution_ref"]),
    MatchRule(
        "Same day",
        ["account", "amount", "value_date"],
        ["account", "amount", "value_date"],
    ),
)

_LABEL_COLUMNS = ("amount", "dr_cr", "dc_amount", "matching_rule")


def reconcile_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each posting and statement line with its first matching rule, once per mapping row. Also writes CSV."""
    labelled = run_cascade(
        *read_feeds(spark, data_dir, checked=True),
        f"{resolve_output_folder(spark, output)}/labelled",
    )
    account_cols = [
        "account",
        "account_name",
        "account_currency",
        "swift_code",
        "country",
    ]
    return labelled.selectExpr(*ITEM_KEY, "mapping_id", *account_cols, *_LABEL_COLUMNS)


def reconcile_any_rule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label the rows of one currency as matched or unmatched under any same-account rule, once per counterpart."""
    return run_any_rule(
        *read_feeds(spark, data_dir, checked=True),
        CURRENCY,
        resolve_output_folder(spark, output),
    )


def reconcile_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cascade on input CSV files and write labelled CSV output, quarantining invalid files."""
    files, mapping = (
        read_checked(spark, data_dir, table)
        for table in ("feed_files", "account_mapping")
    )
    labelled = run_cascade_on_files(
        files, mapping, f"{resolve_output_folder(spark, output)}/labelled"
    )
    return labelled.selectExpr(
        "file_id",
        "record_no",
        "mapping_id",
        "side",
        "account",
        "account_currency",
        *_LABEL_COLUMNS,
    )


def reconcile_to_named_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the any-rule matcher on input CSV files and write catalog tables, by default in the current database."""
    files, mapping = (
        read_checked(spark, data_dir, table)
        for table in ("feed_files", "account_mapping")
    )
    namespace = namespace or quoted(spark.catalog.currentDatabase())
    tables = publish_named_tables_from_files(
        files, mapping, CURRENCY, namespace, resolve_output_folder(spark, output)
    )

    def to_common_schema(
        df: DataFrame, feed: FeedSpec, own_ref: str, other_ref: str
    ) -> DataFrame:
        column_aliases = {
            feed.account_key: "account_key",
            feed.value_date: "value_date",
            own_ref: "own_ref",
            other_ref: "other_ref",
            feed.amount: "amount_text",
            feed.narrative: "narrative",
            "feed_file_name": "feed_file_name",
        }
        header_aliases = {
            feed.headers[column]: name for column, name in column_aliases.items()
        }
        renamed = select_with_headers(
            df,
            header_aliases | {header: name for name, header in STATUS_HEADERS.items()},
        )
        return renamed.selectExpr(f"'{feed.name}_with_status' AS table_name", "*")

    return union_by_name(
        map(
            to_common_schema,
            tables,
            FEEDS,
            REFERENCE_PAIRINGS[1],
            REFERENCE_PAIRINGS[2],
        )
    )


def reconciled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade with exactly one typed item per feed row, so that join fan-out does not inflate totals."""
    items = reconcile(*read_feeds(spark, data_dir))
    return items.selectExpr(
        *ITEM_KEY, "account", "currency", "amount", "value_date", "matching_rule"
    )


def rule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cascade's item count and total amount by currency, side and rule."""
    grouped = reconcile(*read_feeds(spark, data_dir)).groupBy(
        "currency", "side", "matching_rule"
    )
    return grouped.agg(
        count_where().alias("item_count"), total("dc_amount").alias("dc_amount")
    )


def cascade_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade with custom rules, one of which is skipped because it references a missing column."""
    return reconcile_by_rules(*read_feeds(spark, data_dir), CUSTOM_RULES).select(
        *ITEM_KEY, "matching_rule"
    )


def enrich_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the staged feeds with account details, direction and absolute amount, preserving the row count."""
    return update_staged_feeds(
        *read_feeds(spark, data_dir, checked=True), resolve_output_folder(spark, output)
    )


def enrich_existing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an extract's account details with the mapping to flag stale values."""
    extract, mapping = (
        read_table(spark, data_dir, table)
        for table in ("swift_extract", "account_mapping")
    )
    return enrich.flag_stale_account_details(extract, mapping)


def any_rule_row_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's any-rule status and counterpart count, across all currencies."""
    return any_rule.row_status(
        build_core_items(*read_feeds(spark, data_dir), "entity_currency")
    )


def matcher_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows on which the cascade and the any-rule matcher disagree."""
    return any_rule.matcher_disagreements(*read_feeds(spark, data_dir), CURRENCY)


def match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key matched by the cascade, with counts and totals for both sides."""
    return match_audit.build_match_groups(
        build_core_items(*read_feeds(spark, data_dir))
    )


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that need review because the cascade ignores accounts, signs and counts."""
    return match_audit.suspect_matches(build_core_items(*read_feeds(spark, data_dir)))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's hit rate and the unmatched remainder per month, currency and side."""
    return match_audit.compute_rule_hit_rates(reconcile(*read_feeds(spark, data_dir)))


def rule_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the result would change under every other permutation of the three rules."""
    return match_audit.rule_order_impact(build_core_items(*read_feeds(spark, data_dir)))


def break_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely reason each open item failed to match."""
    return match_audit.break_reasons(reconcile(*read_feeds(spark, data_dir)))


def one_to_one_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each posting with at most one statement line, so that duplicate entries stay open."""
    return pairing.one_to_one_pairs(build_core_items(*read_feeds(spark, data_dir)))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair open items on the same side that offset each other."""
    return pairing.reversal_pairs(
        materialize_if_large(reconcile(*read_feeds(spark, data_dir)).filter(IS_OPEN))
    )


def carry_forward_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily runs that carry open items forward, and return when each item would have cleared."""
    return replay_daily_runs(
        build_core_items(*read_feeds(spark, data_dir), "loaded_at")
    )


def reference_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feed rows into connected components linked by shared references."""
    return clusters.cluster_by_reference(union_feeds(*read_sides(spark, data_dir)))
