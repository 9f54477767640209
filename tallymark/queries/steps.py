"""Intermediate results of the matchers and reports, for tracing a reported value back through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymark.frames import union_by_name
from tallymark.functions.money import direction, direction_or_null
from tallymark.model import (
    ACCOUNT_DETAIL_COLUMNS,
    FEEDS,
    HAS_STATUS,
    SWIFT_FEED,
    GL_FEED,
    FeedSpec,
)
from tallymark.operators import key_matching, listings
from tallymark.operators.ageing import AGE_BUCKETS, age_profile, aggregate_by_age_bucket
from tallymark.operators.any_rule import in_currency, text_status
from tallymark.operators.cascade import (
    BLOCKING_KEY,
    DEFAULT_RULES,
    MatchRule,
    build_core_items,
    reconcile_by_rules,
)
from tallymark.operators.enrich import (
    UPDATED_COLUMNS,
    update_feed,
    join_all_mappings,
    with_missing_columns,
)
from tallymark.operators.items import (
    ITEM_KEY,
    restore_feed_columns,
    normalize_feed,
    union_feeds,
    with_parsed_values,
)
from tallymark.operators.summary import (
    MEASURES,
    build_account_summary,
    aggregate_both_sides,
)
from tallymark.plans import loading
from tallymark.queries.defaults import CURRENCY, resolve_output_folder
from tallymark.scale.groups import first_per_key
from tallymark.sources.tables import read_feeds, read_ledger, read_sides, read_table

_FIRST_RULE = DEFAULT_RULES[0]


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.union_extracts(
        *(
            read_table(spark, data_dir, table)
            for table in ("gl_extract", "swift_extract")
        )
    )


def _read_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("gl_open_items", "swift_open_items")
    return listings.union_open_items(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def _read_parsed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_parsed_values(union_feeds(*read_sides(spark, data_dir)))


def _read_in_scope_rows(
    spark: SparkSession, data_dir: str, feed: FeedSpec
) -> DataFrame:
    feed_df, mapping = (
        read_table(spark, data_dir, table) for table in (feed.table, "account_mapping")
    )
    return in_currency(update_feed(feed_df, mapping, feed), feed, CURRENCY).select(
        feed.id, *UPDATED_COLUMNS
    )


def _compute_side_status(
    spark: SparkSession, data_dir: str, feed: FeedSpec
) -> DataFrame:
    status = text_status(*read_feeds(spark, data_dir), CURRENCY)
    return restore_feed_columns(
        status, feed, [feed.id, "match_status", "counterpart_count"]
    )


def _summarize_measures(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return build_account_summary(
        read_ledger(spark, data_dir), measures=[m for m in MEASURES if m.name in names]
    )


def rows_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row with its side, source file name and load timestamp."""
    return union_feeds(*read_sides(spark, data_dir)).select(
        *ITEM_KEY, "feed_file_name", "loaded_at"
    )


def account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's join key to the account mapping, preserving leading zeros and padding."""
    return union_feeds(*read_sides(spark, data_dir)).select(*ITEM_KEY, "account_key")


def lenient_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw and parsed amount. Malformed amounts parse to null."""
    return _read_parsed_feeds(spark, data_dir).select(
        *ITEM_KEY, "amount_text", "amount"
    )


def strict_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every posting with its strictly parsed amount, or flagged as quarantined if parsing fails."""
    return loading.strict_amounts(
        read_table(spark, data_dir, GL_FEED.table),
        GL_FEED,
        resolve_output_folder(spark, output),
    )


def absolute_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's absolute amount, which the cascade uses for matching."""
    return _read_parsed_feeds(spark, data_dir).select(*ITEM_KEY, "dc_amount")


def cascade_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's direction as derived by the cascade: credit for a zero or null amount."""
    return _read_parsed_feeds(spark, data_dir).select(
        *ITEM_KEY, direction("amount").alias("dr_cr"), "dc_amount"
    )


def any_rule_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's direction as derived by the any-rule matcher: null for a zero or null amount."""
    return _read_parsed_feeds(spark, data_dir).select(
        *ITEM_KEY, direction_or_null("amount").alias("dr_cr"), "dc_amount"
    )


def first_mapping_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mapping by ledger entity, keeping the row with the lowest ``mapping_id``."""
    mapping = read_table(spark, data_dir, "account_mapping").filter(
        "entity_id IS NOT NULL"
    )
    return first_per_key(
        mapping, ["entity_id"], ["mapping_id"], ["mapping_id", *ACCOUNT_DETAIL_COLUMNS]
    )


def mapped_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed row to every mapping row with the same key."""
    feed_dfs = read_sides(spark, data_dir)
    mapping = read_table(spark, data_dir, "account_mapping")
    mapped_dfs = (
        normalize_feed(join_all_mappings(df, mapping, f.account_key, f.mapping_key), f)
        for df, f in zip(feed_dfs, FEEDS)
    )
    return union_by_name(mapped_dfs).select(
        *ITEM_KEY, "mapping_id", *ACCOUNT_DETAIL_COLUMNS
    )


def widened_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger extract with any missing enrichment columns added as empty columns."""
    return with_missing_columns(
        read_table(spark, data_dir, "gl_extract"), UPDATED_COLUMNS
    )


def postings_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings in scope for the any-rule matcher: those in its currency or with no currency."""
    return _read_in_scope_rows(spark, data_dir, GL_FEED)


def lines_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement lines in scope for the any-rule matcher: only those in its currency."""
    return _read_in_scope_rows(spark, data_dir, SWIFT_FEED)


def posting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the any-rule match status and counterpart count of each posting."""
    return _compute_side_status(spark, data_dir, GL_FEED)


def line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the any-rule match status and counterpart count of each statement line."""
    return _compute_side_status(spark, data_dir, SWIFT_FEED)


def first_rule_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rule's match keys that occur on both sides."""
    return key_matching.find_matched_keys(
        build_core_items(*read_feeds(spark, data_dir)), _FIRST_RULE
    )


def first_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items matched by the first rule."""
    matched = key_matching.get_matched_items(
        build_core_items(*read_feeds(spark, data_dir)), _FIRST_RULE
    )
    return matched.select(*ITEM_KEY, *BLOCKING_KEY, "matching_rule")


def first_rule_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items still unmatched after the first rule, which are the input to the second."""
    return key_matching.get_unmatched_items(
        build_core_items(*read_feeds(spark, data_dir)), _FIRST_RULE
    ).select(*ITEM_KEY, *BLOCKING_KEY)


def labels_with_skipped_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match labels when the second rule is skipped because postings have no ``deal_ticket`` column.

    The other two rules still run.
    """
    rules = [
        DEFAULT_RULES[0],
        MatchRule("Ticket", ["deal_ticket"], ["customer_ref"]),
        DEFAULT_RULES[2],
    ]
    return reconcile_by_rules(*read_feeds(spark, data_dir), rules).select(
        *ITEM_KEY, "matching_rule"
    )


def ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct account and currency pairs in the ledger, regardless of status."""
    return read_ledger(spark, data_dir).select("gl_number", "currency").distinct()


def items_per_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger items per account and side, including sides with no items."""
    counts = read_ledger(spark, data_dir).groupBy("gl_number", "side").count()
    return aggregate_both_sides(
        counts, ["gl_number"], {"item_count": ("count", "true")}
    )


def new_unmatched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items included in the summary's unmatched measure: unmatched and not carried forward."""
    measure = next(measure for measure in MEASURES if measure.name == "unmatched")
    return (
        read_ledger(spark, data_dir)
        .filter(measure.items)
        .select("item_id", "gl_number", "side", "dc_amount")
    )


def items_nearing_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched items in the second-oldest age bucket."""
    items = read_ledger(spark, data_dir).filter(
        f"{HAS_STATUS['unmatched']} AND {AGE_BUCKETS[-2].holds()}"
    )
    return items.select("item_id", "gl_number", "currency", "dc_amount", "ageing")


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's matched and unmatched measures."""
    return _summarize_measures(spark, data_dir, "matched", "unmatched")


def debit_credit_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's matched and unmatched debits and credits."""
    return _summarize_measures(
        spark,
        data_dir,
        "debit_matched",
        "debit_unmatched",
        "credit_matched",
        "credit_unmatched",
    )


def reversal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's reversal measures, each reported on the side opposite to its items."""
    return _summarize_measures(
        spark, data_dir, "reversal", "debit_reversal", "credit_reversal"
    )


def carry_forward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's carry-forward measures."""
    return _summarize_measures(
        spark, data_dir, "carry_forward_matched", "carry_forward_unmatched"
    )


def ageing_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ageing report's buckets, without the totals."""
    return aggregate_by_age_bucket(read_ledger(spark, data_dir))


def ageing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ageing report's totals, without the buckets."""
    profile = age_profile(read_ledger(spark, data_dir))
    return profile.select("gl_number", "currency", "side", "total_count", "total_value")


def aligned_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both extracts under a common schema."""
    return _read_extracts(spark, data_dir)


def extracts_in_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the extracts to the listing currency. Postings use their own currency; lines use their account's."""
    return _read_extracts(spark, data_dir).filter(col("currency") == CURRENCY)


def stacked_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both open-item exports, keeping duplicates."""
    return _read_open_items(spark, data_dir).select(*listings.ITEM_COLUMNS)


def debit_credit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split open-item amounts into debit and credit columns by direction."""
    items = listings.with_debit_and_credit(_read_open_items(spark, data_dir))
    return items.select("side", "item_id", "dr_cr", "debit_amount", "credit_amount")


def listed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts with open items on either side."""
    return listings.get_distinct_accounts(_read_open_items(spark, data_dir))


def listed_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed account's credit and debit totals across both sides."""
    return listings.compute_account_totals(_read_open_items(spark, data_dir))


def extract_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's name in the single-currency listing: from its first posting, else its first line."""
    items = extracts_in_currency(spark, data_dir)
    return listings.with_account_names(listings.get_distinct_accounts(items), items)


def open_item_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's name in the detail listing, looked up by entity and then by account number."""
    items = _read_open_items(spark, data_dir)
    return listings.with_account_names(
        listings.get_distinct_accounts(items), items, "name_key"
    )


def account_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail listing's account banners, without the item rows."""
    return listings.build_account_banners(
        _read_open_items(spark, data_dir), "name_key"
    ).select("account", "banner")


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the extracts' items in all currencies into one numbered section per account."""
    return listings.build_account_sections(
        listings.with_derived_direction(_read_extracts(spark, data_dir))
    )
