"""Read and write CSV in the feed dialect: doubled quotes, no backslash escapes, and null distinct from empty string."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_csv

from tallymark.frames import select_with_headers
from tallymark.functions.text import quoted
from tallymark.scale.groups import with_exclusive_prefix_sum
from tallymark.scale.skew import lookup_join, materialize_if_large
from tallymark.sources.csv_records import read_records
from tallymark.sources.tables import SchemaError, require_columns
from tallymark.storage import materialize, validate_overwrite_target

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, headers: Mapping[str, str]) -> None:
    """Write the columns in ``headers`` as CSV under their header names, overwriting the output directory."""
    validate_overwrite_target(df.sparkSession, output_dir)
    writer = select_with_headers(df, headers).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, lineSep="\n", nullValue="", emptyValue='""').csv(
        output_dir
    )


def _read_options() -> dict:
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    return _CSV_OPTIONS | {"mode": "FAILFAST", "nullValue": uuid.uuid4().hex}


def _csv_reader(spark: SparkSession):
    return spark.read.options(**_read_options(), multiLine=True)


def read_export(spark: SparkSession, export_dir: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, matching columns by position and preserving values."""
    return _csv_reader(spark).option("lineSep", "\n").schema(schema).csv(export_dir)


def with_ids_in_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add sequential IDs from 1, ordered by file path and position, without shuffling the rows.

    ``df`` must come directly from a file source.
    """
    block_key = ["_path", "_start"]
    positioned_df = materialize(
        df.selectExpr(
            "*",
            "_metadata.file_path AS _path",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _position",
        )
    )
    blocks_df = positioned_df.groupBy(*block_key).agg(
        F.min("_position").alias("_first"), count("*").alias("_rows")
    )
    cumulative_df = with_exclusive_prefix_sum(
        materialize_if_large(blocks_df), block_key, "_earlier_rows", "_rows"
    )
    offsets_df = materialize_if_large(
        cumulative_df.selectExpr(*block_key, "_earlier_rows + 1 - _first AS _shift")
    )
    return lookup_join(positioned_df, offsets_df, block_key).selectExpr(
        f"_position + _shift AS {name}", *map(quoted, df.columns)
    )


def _read_text_fields(
    spark: SparkSession, path: str, num_fields: int, same_headers: bool
) -> DataFrame:
    """Read each record as a sequential ID in file order, followed by its fields as strings."""
    headers_df, records_df = read_records(spark, path)
    fields = from_csv(
        "record",
        ", ".join(f"field_{index} string" for index in range(num_fields)),
        _read_options(),
    )
    if same_headers and headers_df.select(fields).distinct().count() > 1:
        raise SchemaError(f"The files in {path} do not all have the same header")
    return materialize(
        records_df.select("record_no", fields.alias("fields")).select(
            "record_no", "fields.*"
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    id_name: str,
    needed: Sequence[str] | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Read CSV files with a common layout into string columns named per ``headers``, adding an ID in file order.

    Columns are matched by header unless ``by_position`` is set. If ``needed`` is given, other columns are optional and
    read as null when missing. Extra columns keep their header names, with a ``_delivered`` suffix on a name collision.
    Large files are split across tasks.
    """
    if by_position:
        return _read_text_fields(spark, path, len(headers), same_headers=False).toDF(
            id_name, *headers
        )
    raw_df = _csv_reader(spark).csv(path)
    require_columns(
        raw_df,
        [headers[name] for name in (headers if needed is None else needed)],
        path,
    )
    if missing_headers := [
        header for header in headers.values() if header not in raw_df.columns
    ]:
        log.warning(
            "%s lacks these columns, so no rule on them can match: %s",
            path,
            ", ".join(missing_headers),
        )
    field_by_header = {
        header: f"field_{index}" for index, header in enumerate(raw_df.columns)
    }
    mapped_exprs = [
        f"{field_by_header.get(header, 'string(NULL)')} AS {name}"
        for name, header in headers.items()
    ]
    extra_exprs = [
        f"{field} AS {quoted(f'{header}_delivered' if header.lower() in (id_name, *headers) else header)}"
        for header, field in field_by_header.items()
        if header not in headers.values()
    ]
    df = _read_text_fields(spark, path, len(field_by_header), same_headers=True)
    return df.selectExpr(f"record_no AS {id_name}", *mapped_exprs, *extra_exprs)
