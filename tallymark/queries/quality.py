"""Data quality checks for the feeds, statements and account mapping."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import mapping, positions
from tallymark.operators.cascade import build_core_items
from tallymark.operators.feed_quality import (
    profile_columns,
    control_totals,
    find_duplicate_rows,
)
from tallymark.operators.statements import check_page_balances, check_page_continuity
from tallymark.plans.loading import validate_feeds
from tallymark.queries.defaults import resolve_output_folder
from tallymark.sources.tables import FEED_TABLES, read_feeds, read_sides, read_table


def feed_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the failed checks for each feed row, and store valid and invalid rows separately."""
    return validate_feeds(
        *read_feeds(spark, data_dir, checked=True), resolve_output_folder(spark, output)
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the three inputs to identify suitable match keys."""
    return profile_columns(dict(zip(FEED_TABLES, read_feeds(spark, data_dir))))


def feed_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals and arrival lag per source file, for reconciliation with the source system."""
    return control_totals(*read_sides(spark, data_dir))


def duplicate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings and statement lines that were delivered more than once."""
    return find_duplicate_rows(*read_sides(spark, data_dir))


def statement_balance_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered page's opening balance plus its lines equals its closing balance."""
    return check_page_balances(read_table(spark, data_dir, "swift_feed"))


def statement_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing statements and pages from gaps in each account's sequence numbers and balances."""
    return check_page_continuity(read_table(spark, data_dir, "swift_feed"))


def missing_statement_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an account had postings but no bank statement lines."""
    return positions.find_statement_gaps(
        build_core_items(*read_feeds(spark, data_dir), "entry_date")
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate mapping keys and count the feed rows that each would fan out in a join."""
    return mapping.find_mapping_conflicts(*read_feeds(spark, data_dir))


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed account keys missing from the mapping, with their volume and a suggested correction."""
    return mapping.find_unmapped_accounts(*read_feeds(spark, data_dir))


def mapping_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's settlement account and report whether the mapping omits, confirms or contradicts it."""
    return mapping.discover_mapping_links(*read_feeds(spark, data_dir))
