"""Parse delivered CSV files, stored as one text row per file, into records and per-file validation results.

Spark's CSV reader validates rows rather than files and expects a single schema per read. Each delivery has its own
header and must be accepted or rejected as a whole, so files are parsed with regular expressions inside the JVM.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, expr, isnull, lit

from tallymark.frames import union_by_name
from tallymark.functions.money import count_where
from tallymark.functions.text import sql_string_array
from tallymark.model import DELIVERY_HEADERS
from tallymark.scale.groups import with_group_totals
from tallymark.scale.skew import lookup_join, materialize_if_large
from tallymark.sources.csv_files import with_ids_in_file_order
from tallymark.sources.csv_records import FIELD_PATTERN, ends_inside_quotes_sql
from tallymark.storage import materialize

_RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
_QUOTED_PART_PATTERN = r'\A"((?:[^"]++|"")*+)"?'

_RECORDS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Deliveries:
    """Parsed delivery files and their records.

    ``files`` has ``file_id``, ``feed``, ``file_name``, ``received_at``, ``header``, ``record_count`` and ``fault``,
    which is ``empty``, ``open_quote``, ``field_count`` or null. ``records`` has ``file_id``, ``record_no`` and
    ``fields``.
    """

    files: DataFrame
    records: DataFrame

    def sound(self, feed: str) -> DataFrame:
        """Return the feed's files that parsed without errors."""
        return self.files.filter((col("feed") == feed) & isnull("fault"))

    def by_position(
        self, files_df: DataFrame, column_names: Iterable[str]
    ) -> DataFrame:
        """Return the records of the given files, mapping fields to columns by position."""
        records_df = lookup_join(
            self.records, files_df.select("file_id"), ["file_id"], "left_semi"
        )
        return records_df.selectExpr(
            "file_id",
            "record_no",
            *(f"get(fields, {i}) AS {name}" for i, name in enumerate(column_names)),
        )

    def by_header(self, files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
        """Return the records of the given files, mapping fields by exact header match. Missing columns are null."""
        indices_sql = f"transform({sql_string_array(headers.values())}, name -> int(array_position(header, name)) - 1) AS places"
        records_df = lookup_join(
            self.records,
            files_df.selectExpr("file_id", indices_sql),
            ["file_id"],
            "inner",
        )
        field_exprs = [
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(headers)
        ]
        return records_df.selectExpr("file_id", "record_no", *field_exprs)


def missing_headers() -> Column:
    """Return a column over ``Deliveries.files`` listing each file's missing headers, or null for an unknown feed."""
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN {sql_string_array(headers.values())}"
        for feed, headers in DELIVERY_HEADERS.items()
    )
    return expr(f"array_except(CASE feed {when_clauses} END, header)")


def _split_fields_sql(record: str) -> str:
    """Return SQL that splits a record into fields. An empty field is null if unquoted and an empty string if quoted."""
    unescaped_sql = (
        f"""replace(regexp_extract(field, r'{_QUOTED_PART_PATTERN}', 1), '""', '"')"""
    )
    unquoted_sql = (
        f"concat({unescaped_sql}, regexp_replace(field, r'{_QUOTED_PART_PATTERN}', ''))"
    )
    raw_fields_sql = f"""if(contains({record}, '"'),
        regexp_extract_all(concat(',', {record}), r',({FIELD_PATTERN})', 1),
        split({record}, ',', -1))"""
    return f"""transform({raw_fields_sql}, field -> if(startswith(field, '"'), {unquoted_sql}, nullif(field, '')))"""


def parse_deliveries(files_df: DataFrame) -> Deliveries:
    """Parse each file once. A single task splits a file into records, which are then parsed in parallel chunks."""
    text_sql = r"regexp_replace(file_text, r'\A\x{FEFF}', '')"
    explode_records_sql = f"posexplode_outer(regexp_extract_all({text_sql}, r'{_RECORD_PATTERN}', 0)) AS (record_no, record)"
    # The header is record 0. An empty file produces a single row with a null record.
    parsed_df = materialize(
        files_df.selectExpr(
            "file_id", "feed", "file_name", "received_at", explode_records_sql
        )
        .repartition("file_id", expr(f"record_no div {_RECORDS_PER_CHUNK}"))
        .selectExpr(
            "* EXCEPT (record_no, record)",
            "bigint(record_no) AS record_no",
            f"{_split_fields_sql('record')} AS fields",
            f"{ends_inside_quotes_sql('record')} AS is_open",
        )
        .withColumns(
            {
                "width": array_size("fields"),
                "header": expr("if(record_no = 0, fields, NULL)"),
            }
        )
    )
    fault_sql = """CASE
        WHEN count(record_no) = 0 THEN 'empty'
        WHEN max(is_open) THEN 'open_quote'
        WHEN min(width) < max(width) THEN 'field_count' END AS fault"""
    file_status_df = parsed_df.groupBy(
        "file_id", "feed", "file_name", "received_at"
    ).agg(
        F.max("header").alias("header"),
        count_where("record_no > 0").alias("record_count"),
        expr(fault_sql),
    )
    return Deliveries(
        materialize(file_status_df),
        parsed_df.filter("record_no > 0").select("file_id", "record_no", "fields"),
    )


def find_duplicate_files(deliveries: Deliveries) -> DataFrame:
    """Return files whose header and records duplicate an earlier file of the same feed, regardless of file name.

    A file's digest is the XOR of its numbered records' SHA-256 hashes, so it can be aggregated across partitions.
    """
    hashed_df = deliveries.records.selectExpr(
        "file_id", "sha2(to_json(struct(record_no, fields)), 256) AS hash"
    )
    digest_parts = [
        expr(f"bit_xor(bigint(conv(substr(hash, {start}, 15), 16, 10)))")
        for start in (1, 16, 31, 46)
    ]
    digests_df = hashed_df.groupBy("file_id").agg(array(*digest_parts).alias("digest"))
    valid_files_df = materialize_if_large(
        deliveries.files.filter("fault IS NULL").join(digests_df, "file_id")
    )
    earliest_file_sql = "min(struct(received_at, file_id, file_name))"
    return (
        with_group_totals(
            valid_files_df,
            ["digest", "feed", "header", "record_count"],
            original=earliest_file_sql,
        )
        .filter("file_id <> original.file_id")
        .selectExpr(
            "file_id",
            "feed",
            "original.file_id AS original_file_id",
            "record_count",
            "file_name = original.file_name AS same_name",
        )
    )


def read_whole_files(spark: SparkSession, path: str, id_name: str) -> DataFrame:
    """Read a path or glob as one row per file: an ID in path order, ``file_name``, ``received_at`` and ``file_bytes``."""
    binary_df = spark.read.format("binaryFile").load(path)
    files_df = binary_df.selectExpr(
        "_metadata.file_name",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "content AS file_bytes",
    )
    return with_ids_in_file_order(files_df, id_name)


def read_deliveries(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the UTF-8 files under each feed's path or glob into the schema expected by ``parse_deliveries``."""
    return union_by_name(
        read_whole_files(spark, path, "file_id")
        .withColumn("feed", lit(feed))
        .selectExpr(
            f"file_id * {len(paths)} + {feed_index} AS file_id",
            "feed",
            "file_name",
            "received_at",
            "string(file_bytes) AS file_text",
        )
        for feed_index, (feed, path) in enumerate(paths.items())
    )
