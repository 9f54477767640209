"""Schemas and readers for the input tables. Each table is stored in the data directory as ``<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import (
    ACCOUNT_DETAIL_COLUMNS,
    FEEDS,
    GL_HEADERS,
    LEDGER_HEADERS,
    MAPPING_HEADERS,
    MONEY_TYPE,
    SWIFT_HEADERS,
)
from tallymark.storage import run_concurrently


def text_columns(*names: str) -> dict[str, str]:
    """Return a schema mapping that declares each column as a string."""
    return dict.fromkeys(names, "string")


SCHEMAS = {
    "gl_feed": {
        "gl_id": "bigint",
        **text_columns(*GL_HEADERS),
        "loaded_at": "timestamp_ntz",
    },
    "swift_feed": {
        "swift_id": "bigint",
        **text_columns(*SWIFT_HEADERS),
        "loaded_at": "timestamp_ntz",
    },
    "account_mapping": {"mapping_id": "bigint", **text_columns(*MAPPING_HEADERS)},
    "mapping_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        **text_columns("change_type", "entity_id", *ACCOUNT_DETAIL_COLUMNS),
    },
    "match_reviews": {
        "review_id": "bigint",
        "gl_id": "bigint",
        "swift_id": "bigint",
        "accepted": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
    "consolidated_ledger": {
        "item_id": "bigint",
        **text_columns("sheet_name", *LEDGER_HEADERS),
        "executed_at": "timestamp_ntz",
        "statement_date": "date",
        "dc_amount": MONEY_TYPE,
        "total_debit": MONEY_TYPE,
        "total_credit": MONEY_TYPE,
        "ageing": "double",
    },
    "gl_extract": {
        "item_id": "bigint",
        **text_columns(
            "account_number",
            "account_name",
            "entity_currency",
            "settle_date",
            "cash_amt",
        ),
    },
    "swift_extract": {
        "item_id": "bigint",
        **text_columns(
            "nostro_account", "account_name", "account_currency", "value_date", "amount"
        ),
    },
    "gl_open_items": {
        "item_id": "bigint",
        **text_columns(
            "gl_number",
            "gl_name",
            "entity_id",
            "currency",
            "drcr_ind",
            "settle_date",
            "dc_amount",
        ),
    },
    "swift_open_items": {
        "item_id": "bigint",
        **text_columns(
            "gl_number",
            "gl_name",
            "account_number",
            "currency",
            "drcr_ind",
            "value_date",
            "dc_amount",
        ),
    },
    "feed_files": {
        "file_id": "bigint",
        **text_columns("feed", "file_name"),
        "received_at": "timestamp_ntz",
        "file_text": "string",
    },
    "workbook_files": {
        "workbook_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
}

FEED_TABLES = ("gl_feed", "swift_feed", "account_mapping")


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has the wrong type."""


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Fail fast with ``SchemaError`` if any required column is missing."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{source_name} lacks the columns: {', '.join(missing_columns)}"
        )


def require_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` unless the DataFrame has all of the table's columns with their declared types."""
    require_columns(df, SCHEMAS[table], table)
    # Whether a stored timestamp is inferred with or without a time zone depends on the session config.
    actual_types = {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in df.dtypes
    }
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in SCHEMAS[table].items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"In {table}, {'; '.join(mismatches)}")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table lazily with its declared schema, skipping schema inference."""
    return spark.read.schema(to_ddl(SCHEMAS[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_checked(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table after validating its Parquet schema against the declared schema."""
    require_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)
    return read_table(spark, data_dir, table)


def read_feeds(
    spark: SparkSession, data_dir: str, checked: bool = False
) -> list[DataFrame]:
    """Read the three reconciliation inputs: GL postings, SWIFT statement lines and the account mapping."""
    if checked:
        return run_concurrently(
            spark,
            *(partial(read_checked, spark, data_dir, table) for table in FEED_TABLES),
        )
    return [read_table(spark, data_dir, table) for table in FEED_TABLES]


def read_sides(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read only the GL postings and SWIFT statement lines."""
    return [read_table(spark, data_dir, feed.table) for feed in FEEDS]


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated ledger, whose items were classified by an upstream system."""
    return read_table(spark, data_dir, "consolidated_ledger")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # By default, Spark ignores new files whose timestamp is more than a week older than the latest file seen.
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams need a directory or glob rather than a plain file path; this glob matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
