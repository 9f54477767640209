"""Streaming jobs that handle late, duplicate and out-of-order statement lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, unhex, unix_date

from tallymark.functions.money import count_where
from tallymark.functions.parsing import to_day
from tallymark.functions.text import fingerprint
from tallymark.operators.statements import PAGE_KEY, numbered_lines
from tallymark.scale.groups import with_group_totals
from tallymark.sources.merge_table import MergeTable
from tallymark.sources.tables import text_columns
from tallymark.storage import run_concurrently, materialize
from tallymark.streaming.job import StreamJob

# Lines that match on all of these columns are duplicates.
LINE_DEDUP_KEY = (
    "nostro_account",
    "bank_transaction_ref",
    "transaction_ref",
    "institution_ref",
    "value_date",
    "amount",
    "description",
)


def deduplicate_lines(swift: DataFrame, job_dir: str) -> StreamJob:
    """Deduplicate lines across micro-batches. Duplicates share a value date, so only the batch's date range is read."""
    column_types = text_columns(*LINE_DEDUP_KEY) | {
        "swift_id": "bigint",
        "fingerprint": "binary",
        "day": "int",
    }
    lines_table = MergeTable(swift.sparkSession, f"{job_dir}/lines", column_types)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = batch_df.groupBy(*LINE_DEDUP_KEY, "day").agg(
            F.min("swift_id").alias("swift_id")
        )
        deduped_df = deduped_df.withColumn(
            "fingerprint", unhex(fingerprint(*LINE_DEDUP_KEY))
        )
        min_day, max_day = batch_df.agg(F.min("day"), F.max("day")).first()
        stored_lines = lines_table.read(before=batch_id).filter(
            col("day").between(min_day, max_day) | isnull("day")
        )
        lines_table.merge(
            batch_id,
            deduped_df.join(
                stored_lines.select("fingerprint"), "fingerprint", "left_anti"
            ),
        )

    source = swift.select(
        *LINE_DEDUP_KEY, "swift_id", unix_date(to_day("value_date")).alias("day")
    )
    return StreamJob(
        job_dir,
        source,
        process_batch,
        lambda: lines_table.read().drop("fingerprint", "day"),
    )


def _aggregate_statement_status(pages: DataFrame) -> DataFrame:
    statement_key = PAGE_KEY[:2]
    is_complete = "(count_if(page_no <= last_page) = last_page) IS TRUE"
    return (
        with_group_totals(
            pages, statement_key, last_page="min(if(is_closing, page_no, NULL))"
        )
        .groupBy(*statement_key, "last_page")
        .agg(
            count_where().alias("pages_seen"),
            expr(f"{is_complete} AS is_complete"),
            expr(
                f"if({is_complete}, max(if(page_no <= last_page, arrived_at, NULL)), NULL) AS completed_at"
            ),
        )
    )


def statement_assembly(swift: DataFrame, job_dir: str) -> StreamJob:
    """Track which statements have all their pages. Each micro-batch recomputes only the statements it affects."""
    spark = swift.sparkSession
    key_types = {"nostro_account": "string", "statement_no": "int"}
    page_types = {
        "page_no": "int",
        "arrived_at": "timestamp_ntz",
        "is_closing": "boolean",
    }
    status_types = {
        "pages_seen": "bigint",
        "last_page": "int",
        "is_complete": "boolean",
        "completed_at": "timestamp_ntz",
    }
    pages_table = MergeTable(
        spark,
        f"{job_dir}/pages",
        key_types | page_types,
        PAGE_KEY,
        bucket_by=["statement_no"],
    )
    statements_table = MergeTable(
        spark,
        f"{job_dir}/statements",
        key_types | status_types,
        [*key_types],
        bucket_by=["statement_no"],
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        pages = (
            pages_table.touched_by(batch_df, list(key_types), before=batch_id)
            .unionByName(batch_df)
            .groupBy(*PAGE_KEY)
        )
        pages = materialize(
            pages.agg(
                F.min("arrived_at").alias("arrived_at"),
                F.max("is_closing").alias("is_closing"),
            )
        )
        statuses = _aggregate_statement_status(pages)
        run_concurrently(
            spark,
            partial(pages_table.merge, batch_id, pages),
            partial(statements_table.merge, batch_id, statuses),
        )

    source = (
        numbered_lines(swift)
        .filter("page_no >= 1")
        .selectExpr(
            *PAGE_KEY,
            "loaded_at AS arrived_at",
            "closing_balance IS NOT NULL AS is_closing",
        )
    )
    return StreamJob(job_dir, source, process_batch, statements_table.read)
