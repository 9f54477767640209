"""Streaming jobs that run until all available input is processed. Reusing an output folder resumes the job."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import FEEDS
from tallymark.queries.defaults import resolve_output_folder
from tallymark.sources.tables import read_table, stream_table
from tallymark.streaming.ingest import file_ingest
from tallymark.streaming.matching import (
    match_pairs,
    open_item_register,
    overdue_postings,
)
from tallymark.streaming.statements import deduplicate_lines, statement_assembly
from tallymark.streaming.totals import hourly_flows, live_account_summary


def _read_streaming_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        *(stream_table(spark, data_dir, f.table) for f in FEEDS),
        read_table(spark, data_dir, "account_mapping"),
    ]


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest valid delivery per file name, with the count and sum of its stored records."""
    return file_ingest(
        stream_table(spark, data_dir, "feed_files"),
        resolve_output_folder(spark, output),
    ).catch_up()


def stream_hourly_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate debits and credits by currency and arrival hour."""
    gl = stream_table(spark, data_dir, "gl_feed")
    mapping = read_table(spark, data_dir, "account_mapping")
    return hourly_flows(gl, mapping, resolve_output_folder(spark, output)).catch_up()


def stream_account_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live status summary per account, currency and side."""
    ledger = stream_table(spark, data_dir, "consolidated_ledger")
    return live_account_summary(ledger, resolve_output_folder(spark, output)).catch_up()


def stream_dedup_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate statement lines, including those on pages that banks resend days later."""
    return deduplicate_lines(
        stream_table(spark, data_dir, "swift_feed"),
        resolve_output_folder(spark, output),
    ).catch_up()


def stream_statement_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track which statements have received all their pages, and when they became complete."""
    return statement_assembly(
        stream_table(spark, data_dir, "swift_feed"),
        resolve_output_folder(spark, output),
    ).catch_up()


def stream_match_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match postings to statement lines that arrived within three days of them."""
    return match_pairs(
        *_read_streaming_inputs(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_overdue_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each posting with no matching statement line within three days."""
    return overdue_postings(
        *_read_streaming_inputs(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_open_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the register of outstanding payments, removing each entry when its counterpart arrives."""
    return open_item_register(
        *_read_streaming_inputs(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()
