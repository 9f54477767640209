"""Ingest CSV deliveries as they arrive. A file redelivered under the same name replaces the previous version."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymark.frames import union_by_name
from tallymark.functions.money import count_where, total
from tallymark.functions.parsing import to_number
from tallymark.functions.text import sql_string_array
from tallymark.model import DELIVERY_HEADERS, FEEDS
from tallymark.scale.skew import lookup_join
from tallymark.sources.deliveries import missing_headers, parse_deliveries
from tallymark.sources.merge_table import MergeTable
from tallymark.sources.tables import SCHEMAS, text_columns
from tallymark.storage import run_concurrently, materialize
from tallymark.streaming.job import StreamJob

_FILE_KEY = ("feed", "file_name")
_RECORD_KEY_TYPES = {"file_id": "bigint", "record_no": "bigint"}
_FILE_COLUMN_TYPES = {
    "feed": "string",
    "file_name": "string",
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
}
_AMOUNT_COLUMN_BY_FEED = {feed.name: feed.amount for feed in FEEDS}


def file_ingest(files_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains one record table per feed, keeping only the latest valid delivery per file name."""
    spark = files_df.sparkSession
    files_table = MergeTable(
        spark,
        f"{folder}/files",
        _FILE_COLUMN_TYPES | {"delivery_count": "bigint"},
        _FILE_KEY,
        bucket_by=_FILE_KEY,
    )
    quarantine_table = MergeTable(
        spark, f"{folder}/quarantine", SCHEMAS["feed_files"] | {"reason": "string"}
    )
    make_record_table = partial(
        MergeTable, spark, keys=list(_RECORD_KEY_TYPES), bucket_by=["file_id"]
    )
    record_tables = {
        feed: make_record_table(
            f"{folder}/{feed}_records", _RECORD_KEY_TYPES | text_columns(*headers)
        )
        for feed, headers in DELIVERY_HEADERS.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deliveries = parse_deliveries(batch_df)
        reason_sql = """CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN missing IS NULL THEN 'unknown_feed'
            WHEN size(missing) > 0 THEN 'missing_header' END AS reason"""
        validated_df = deliveries.files.withColumn(
            "missing", missing_headers()
        ).selectExpr("*", reason_sql)
        valid_df = validated_df.filter("reason IS NULL")
        errors_df = validated_df.filter("reason IS NOT NULL").select(
            "file_id", "reason"
        )
        invalid_df = lookup_join(batch_df, errors_df, ["file_id"], "inner")

        existing_df = files_table.touched_by(
            valid_df, _FILE_KEY, before=batch_id
        ).selectExpr("*", "file_id AS held_id")
        latest_df = materialize(
            union_by_name(
                [
                    existing_df,
                    valid_df.selectExpr(
                        *_FILE_COLUMN_TYPES, "header", "1L AS delivery_count"
                    ),
                ]
            )
            .groupBy(*_FILE_KEY)
            .agg(
                expr("max(struct(received_at, file_id, header)) AS latest"),
                F.sum("delivery_count").alias("delivery_count"),
                F.max("held_id").alias("held_id"),
            )
            .selectExpr(*_FILE_KEY, "latest.*", "delivery_count", "held_id")
        )

        def replace_records(feed: str) -> None:
            changed_files_df = latest_df.filter(
                f"feed = '{feed}' AND NOT file_id <=> held_id"
            )
            inserts_df = deliveries.by_header(changed_files_df, DELIVERY_HEADERS[feed])
            superseded_df = record_tables[feed].touched_by(
                changed_files_df.selectExpr("held_id AS file_id").dropna(),
                ["file_id"],
                batch_id,
            )
            deletes_df = superseded_df.selectExpr(
                *_RECORD_KEY_TYPES, "true AS is_replaced"
            )
            record_tables[feed].merge(
                batch_id, union_by_name([inserts_df, deletes_df]), deleted="is_replaced"
            )

        run_concurrently(
            spark,
            partial(quarantine_table.merge, batch_id, invalid_df),
            partial(files_table.merge, batch_id, latest_df),
            *(partial(replace_records, feed) for feed in record_tables),
        )

    def summarize_files() -> DataFrame:
        amounts_df = union_by_name(
            table.read().select(
                "file_id",
                to_number(_AMOUNT_COLUMN_BY_FEED.get(feed, "string(NULL)")).alias(
                    "amount"
                ),
            )
            for feed, table in record_tables.items()
        )
        totals_df = amounts_df.groupBy("file_id").agg(
            count_where().alias("records"), total("amount").alias("amount")
        )
        has_amounts = (
            f"array_contains({sql_string_array(_AMOUNT_COLUMN_BY_FEED)}, feed)"
        )
        summary_df = files_table.read().join(totals_df, "file_id", "left")
        return summary_df.selectExpr(
            *_FILE_KEY,
            "file_id",
            "delivery_count",
            "coalesce(records, 0) AS record_count",
            f"if({has_amounts}, coalesce(amount, 0), NULL) AS amount_total",
        )

    return StreamJob(folder, files_df, process_batch, summarize_files)
