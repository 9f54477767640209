"""Incremental updates to stored tables using merges."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.frames import content_digest
from tallymark.operators.cascade import reconcile
from tallymark.operators.items import ITEM_KEY
from tallymark.operators.mapping import build_current_mapping, join_mapping_as_of
from tallymark.plans.upkeep import (
    IncrementalStatus,
    MappingStore,
    RematchableStatus,
    RerunLedger,
    ResolutionStatus,
    iter_monthly_batches,
)
from tallymark.queries.defaults import resolve_output_folder
from tallymark.sources.tables import read_feeds, read_ledger, read_table
from tallymark.storage import working_tables


def mapping_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all upserts and deletes into the account mapping and return one current row per entity."""
    changes = read_table(spark, data_dir, "mapping_changes")
    store = MappingStore(spark, resolve_output_folder(spark, output))
    store.seed(read_table(spark, data_dir, "account_mapping"), changes)
    store.merge(changes)
    return store.current()


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each posting to the mapping version in effect at its arrival time."""
    tables = ("gl_feed", "account_mapping", "mapping_changes")
    return join_mapping_as_of(*(read_table(spark, data_dir, table) for table in tables))


def rematch_after_mapping_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the items whose account, currency or match label changes under the corrected mapping."""
    gl, swift, mapping = read_feeds(spark, data_dir)
    changes = read_table(spark, data_dir, "mapping_changes")
    status = RematchableStatus(spark, resolve_output_folder(spark, output))
    return status.catch_up(gl, swift, mapping, build_current_mapping(mapping, changes))


def ledger_rerun_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the ledger in monthly batches. A rerun for the same account and day replaces the earlier run."""
    ledger = RerunLedger(spark, resolve_output_folder(spark, output))
    with working_tables():
        for _, batch_df in iter_monthly_batches(
            read_ledger(spark, data_dir), "executed_at"
        ):
            ledger.merge(content_digest(batch_df), batch_df)
    output_columns = [
        "gl_number",
        "statement_date",
        "executed_at",
        "side",
        "matching_status",
        "dc_amount",
    ]
    return ledger.current().select("item_id", *output_columns, "replaced_count")


def incremental_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile in monthly batches and return each item's status and how often late-arriving rows relabelled it."""
    status = IncrementalStatus(spark, resolve_output_folder(spark, output)).catch_up(
        *read_feeds(spark, data_dir)
    )
    return status.select(
        *ITEM_KEY, "first_rule", "matching_rule", "change_count", "changed_in"
    )


def manual_match_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge analyst-accepted matches into the automatic reconciliation result, without applying conflicting ones."""
    reviews = read_table(spark, data_dir, "match_reviews")
    status = ResolutionStatus(spark, resolve_output_folder(spark, output))
    status.seed(reconcile(*read_feeds(spark, data_dir)))
    status.merge(reviews)
    return status.table.read()
