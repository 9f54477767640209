"""Streaming aggregations. Spark's state store holds one row per group, and changed groups are upserted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymark.functions.money import conditional_counts_and_sums, count_where
from tallymark.model import HAS_STATUS, IS_KNOWN_SIDE, GL_FEED
from tallymark.operators.items import normalize_feed, to_items
from tallymark.sources.merge_table import MergeTable
from tallymark.streaming.job import StreamJob


def _build_upsert_job(
    totals: DataFrame, keys: Sequence[str], job_dir: str
) -> StreamJob:
    table = MergeTable(
        totals.sparkSession, f"{job_dir}/totals", dict(totals.dtypes), keys
    )
    return StreamJob(
        job_dir,
        totals,
        lambda batch_df, batch_id: table.merge(batch_id, batch_df),
        table.read,
        "update",
    )


def hourly_flows(gl: DataFrame, mapping: DataFrame, job_dir: str) -> StreamJob:
    """Aggregate debits and credits by load hour and mapped currency."""
    hour_start = expr(
        "CAST(date(loaded_at) AS timestamp_ntz) + make_dt_interval(0, hour(loaded_at)) AS hour_start"
    )
    directions = {"debit": "amount < 0", "credit": "(amount < 0) IS NOT TRUE"}
    postings = to_items(normalize_feed(gl, GL_FEED), mapping)
    totals = postings.groupBy(hour_start, "currency").agg(
        *conditional_counts_and_sums("dc_amount", directions)
    )
    return _build_upsert_job(totals, ["hour_start", "currency"], job_dir)


def live_account_summary(ledger: DataFrame, job_dir: str) -> StreamJob:
    """Aggregate counts and amounts by status for each account, currency and side."""
    keys = ["gl_number", "currency", "side"]
    totals = (
        ledger.filter(f"gl_number IS NOT NULL AND {IS_KNOWN_SIDE}")
        .groupBy(*keys)
        .agg(
            *conditional_counts_and_sums("dc_amount", HAS_STATUS),
            count_where(f"({' OR '.join(HAS_STATUS.values())}) IS NOT TRUE").alias(
                "other_count"
            ),
            F.max("executed_at").alias("last_executed_at"),
        )
    )
    return _build_upsert_job(totals, keys, job_dir)
