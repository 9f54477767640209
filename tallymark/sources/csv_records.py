"""Split CSV files into records in parallel, with support for multiline quoted fields.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know whether it is inside
quotes. This module speculatively parses each block of lines for both initial quote states, then resolves the actual
state from a summary with one row per block.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallymark.scale.groups import with_exclusive_prefix_sum
from tallymark.scale.skew import lookup_join, materialize_if_large
from tallymark.sources.tables import SchemaError
from tallymark.storage import materialize

# All quantifiers are possessive, so matching never backtracks or recurses, regardless of field length.
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}(?:"|\z))?+{_UNQUOTED_PATTERN}'

_BLOCK_KEY = ["path", "start"]
_RUNNING_WINDOW = (
    "OVER (PARTITION BY path, start ORDER BY position ROWS UNBOUNDED PRECEDING)"
)
_FILE_WINDOW = "PARTITION BY path ORDER BY start"
_IS_BLANK = r"line IN ('', '\r')"


def ends_inside_quotes_sql(text: str) -> str:
    """SQL for whether a text that starts a record ends inside a quoted field."""
    return rf"""(contains({text}, '"') AND {text} RLIKE r'\A(?:{FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z')"""


def _both_quote_states_sql(template: str) -> str:
    """Return a SQL array of ``template`` for both initial block states: outside quotes (0) and inside quotes (1)."""
    return f"array({template.format(0)}, {template.format(1)})"


def _with_quote_state(segments_df: DataFrame, window_sql: str) -> DataFrame:
    """Add ``is_open``, the quote state after each segment (line or block), derived from ``opens`` and ``stays_open``.

    Each segment either sets the state regardless of the incoming state, preserves it, or toggles it.
    """
    return (
        segments_df.selectExpr(
            "*", f"count_if(opens AND NOT stays_open) {window_sql} AS flips"
        )
        .selectExpr(
            "*",
            f"last(if(opens = stays_open, int(opens) + flips, NULL), true) {window_sql} AS settled",
        )
        .selectExpr(
            "*",
            _both_quote_states_sql("(coalesce(settled, {}) + flips) % 2 = 1")
            + " AS is_open",
        )
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their final quote state (``is_open``) and running count of completed records per block (``ended``)."""
    quote_prefixed_sql = """concat('"', value)"""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS position",
        f"{ends_inside_quotes_sql('value')} AS opens",
        f"{ends_inside_quotes_sql(quote_prefixed_sql)} AS stays_open",
    )
    return _with_quote_state(lines_df, _RUNNING_WINDOW).selectExpr(
        *_BLOCK_KEY,
        "position",
        "line",
        "is_open",
        "lag(is_open, 1, array(false, true)) OVER (PARTITION BY path, start ORDER BY position) AS was_open",
        _both_quote_states_sql(
            f"count_if(NOT is_open[{{}}] AND NOT {_IS_BLANK}) {_RUNNING_WINDOW}"
        )
        + " AS ended",
    )


def _compute_block_starts(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote ``state`` and the number of preceding records in its file and in earlier files."""
    last_lines_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        expr("max_by(struct(is_open, ended), position) AS last")
    )
    block_ends_df = last_lines_df.selectExpr(
        *_BLOCK_KEY,
        "last.is_open[0] AS opens",
        "last.is_open[1] AS stays_open",
        "last.ended",
    )
    blocks_df = materialize(
        _with_quote_state(block_ends_df, f"OVER ({_FILE_WINDOW})")
        .selectExpr("*", f"lag(int(is_open[0]), 1, 0) OVER ({_FILE_WINDOW}) AS state")
        .selectExpr(
            *_BLOCK_KEY, "state", "is_open[0] AS is_open", "ended[state] AS records"
        )
        .selectExpr("*", f"sum(records) OVER ({_FILE_WINDOW}) - records AS in_file")
        .selectExpr("*", f"lead(start) OVER ({_FILE_WINDOW}) IS NULL AS is_last")
    )
    if unterminated_block := blocks_df.filter("is_last AND is_open").first():
        raise SchemaError(f"{unterminated_block.path} ends inside a quoted field")
    files_df = blocks_df.filter("is_last").selectExpr(
        "path", "greatest(in_file + records - 1, 0) AS below_header"
    )
    offsets_df = with_exclusive_prefix_sum(
        files_df, ["path"], "in_earlier_files", "below_header"
    )
    return materialize_if_large(
        blocks_df.join(offsets_df, "path").select(
            *_BLOCK_KEY, "state", "in_file", "in_earlier_files"
        )
    )


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the headers and data records as raw ``record`` text. Data records have a ``record_no`` from 1 across files."""
    lines_df = materialize(_lines(spark, path))
    numbered_df = (
        lookup_join(lines_df, _compute_block_starts(lines_df), _BLOCK_KEY, "inner")
        .filter(f"is_open[state] OR NOT {_IS_BLANK}")
        .selectExpr("*", "in_file + ended[state] - int(NOT is_open[state]) AS place")
        .selectExpr(
            "*", "place = 0 AS is_header", "in_earlier_files + place AS record_no"
        )
    )
    record_key = ["path", "is_header", "record_no"]
    is_multiline = expr("was_open[state] OR is_open[state]")
    concat_lines = expr(
        r"array_join(sort_array(collect_list(struct(start, position, line))).line, '\n') AS line"
    )
    assembled_df = (
        numbered_df.filter(~is_multiline)
        .select(*record_key, "line")
        .unionByName(
            numbered_df.filter(is_multiline).groupBy(*record_key).agg(concat_lines)
        )
    )
    records_df = assembled_df.selectExpr(
        "*", r"regexp_replace(line, r'\r\z', '') AS record"
    )
    return records_df.filter("is_header").select("record"), records_df.filter(
        "NOT is_header"
    ).select("record_no", "record")
