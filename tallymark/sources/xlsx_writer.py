"""Write workbooks from the executors. Spark renders and sorts the rows; tasks stream them into files."""

import itertools
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from operator import itemgetter
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, format_string, lit, replace
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallymark.functions.text import quoted
from tallymark.scale.groups import sliced_numbering
from tallymark.sources.xlsx_package import (
    BANNER_STYLE,
    DATE_STYLE,
    HEADING_STYLE,
    ROW_NUMBER_PLACEHOLDER,
    MAX_SHEET_ROWS,
    TIME_STYLE,
    SheetLayout,
    compress_sheets,
    save_workbook,
)
from tallymark.storage import drafts_folder, latest_run, new_run, qualify_path

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXCEL_EPOCH = "DATE '1899-12-30'"
MAX_ROWS_PER_WORKBOOK = 100_000

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\\r": "&#13;"}
_ROW_START = f'<row r="{ROW_NUMBER_PLACEHOLDER}>'
_TEXT_START = ' t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"


def _cell_start_tag(column_index: int, style: int = 0) -> str:
    letters = ""
    while column_index >= 0:
        letters = chr(ord("A") + column_index % 26) + letters
        column_index = column_index // 26 - 1
    return f'<c r="{letters}{ROW_NUMBER_PLACEHOLDER}' + (
        f' s="{style}"' if style else ""
    )


def _text_cell_sql(column_index: int, text_sql: str, style: int = 0) -> str:
    for character, entity in _XML_ESCAPES.items():
        text_sql = f"replace({text_sql}, '{character}', '{entity}')"
    return f"concat('{_cell_start_tag(column_index, style)}{_TEXT_START}', {text_sql}, '{_TEXT_END}')"


def _cell_sql(column_index: int, field: StructField) -> str:
    """Build the SQL expression for a cell's XML. It evaluates to null for null values, so the cell is omitted."""
    value, style = quoted(field.name), 0
    if isinstance(field.dataType, DateType):
        value = f"datediff({value}, {EXCEL_EPOCH})"
        style = DATE_STYLE
    elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        seconds = f"hour({value}) * 3600 + minute({value}) * 60 + double(extract(SECOND FROM {value}))"
        value = f"datediff({value}, {EXCEL_EPOCH}) + ({seconds}) / 86400"
        style = TIME_STYLE
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        value = f"if(abs({value}) < double('Infinity'), {value}, NULL)"
    elif not isinstance(field.dataType, NumericType):
        return _text_cell_sql(column_index, f"string({value})")
    return f"concat('{_cell_start_tag(column_index, style)}><v>', string({value}), '</v></c>')"


def data_row_xml(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Render the columns as the XML of one sheet row, using text, number or date cells according to data type."""
    cells = ", ".join(
        _cell_sql(index, rows.schema[name]) for index, name in enumerate(columns)
    )
    return expr(f"concat_ws('', '{_ROW_START}', {cells}, '</row>')")


def banner_row_xml(text: Column, layout: SheetLayout) -> Column:
    """Render the text as the XML of a highlighted row spanning all columns."""
    empty_cells = "".join(
        _cell_start_tag(index, BANNER_STYLE) + "/>"
        for index in range(1, layout.column_count)
    )
    for character, entity in _XML_ESCAPES.items():
        text = replace(text, expr(f"'{character}'"), lit(entity))
    prefix = _ROW_START + _cell_start_tag(0, BANNER_STYLE) + _TEXT_START
    return concat(lit(prefix), text, lit(f"{_TEXT_END}{empty_cells}</row>"))


def build_header_layout(
    sheet_name: str, headers: Sequence[str], max_sheet_rows: int = MAX_SHEET_ROWS
) -> SheetLayout:
    """Build a sheet layout with the given column headers."""
    cells = (
        _cell_start_tag(index, HEADING_STYLE)
        + _TEXT_START
        + escape(header, {'"': "&quot;"})
        + _TEXT_END
        for index, header in enumerate(headers)
    )
    return SheetLayout(
        sheet_name, f"{_ROW_START}{''.join(cells)}</row>", len(headers), max_sheet_rows
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def pack_sheets(blocks_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Compress the row XML in the ``block`` arrays into one row per sheet, grouped by ``file_name`` and ``part``.

    The rows of each part must be sorted and contiguous within a single partition.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file_name, part), rows in itertools.groupby(
            _rows(batches), itemgetter("file_name", "part")
        ):
            for sheet in compress_sheets(map(itemgetter("block"), rows), layout):
                yield pa.RecordBatch.from_pylist(
                    [{"file_name": file_name, "part": part, "sheet": sheet}]
                )

    schema = "file_name string, part bigint, sheet binary"
    return blocks_df.select("file_name", "part", "block").mapInArrow(
        compress_partition, schema
    )


def save_workbooks(
    sheets_df: DataFrame, staging_dir: str, layout: SheetLayout
) -> DataFrame:
    """Write one workbook per ``file_name`` to the parent of ``staging_dir`` and return each workbook's sheet count.

    ``staging_dir`` comes from ``drafts_folder``. Each file's compressed sheets must be sorted and contiguous within
    a single partition. Files are written lazily, when an action runs on the result.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, file_rows in itertools.groupby(
            _rows(batches), itemgetter("file_name")
        ):
            sheet_count = save_workbook(
                staging_dir,
                file_name,
                map(itemgetter("sheet"), file_rows),
                layout.sheet_name,
            )
            yield pa.record_batch(
                {
                    "file_name": [file_name],
                    "sheet_count": pa.array([sheet_count], pa.int32()),
                }
            )

    return sheets_df.mapInArrow(write_partition, "file_name string, sheet_count int")


def _add_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    return sliced_numbering(
        rows.withColumn("_report", lit(0)), ["_report"], order, name
    )


def write_report_workbooks(
    rows: DataFrame,
    render_block: Callable[[Column], Column],
    order: Sequence[str],
    folder: str,
    layout: SheetLayout,
    rows_per_workbook: int = MAX_ROWS_PER_WORKBOOK,
    add_row_number: Callable[
        [DataFrame, Sequence[str], str], DataFrame
    ] = _add_global_row_number,
) -> list[str]:
    """Write a materialized DataFrame as a sorted report and return the workbook paths.

    Parts are written in parallel to ``<folder>/run-<n>/<name>-part-<i>-of-<k>.xlsx``, regardless of report size;
    ``<folder>/LATEST`` points to the run once it completes. ``render_block`` renders a row, given a flag for whether
    it is the first row of a part. ``add_row_number`` adds a 1-based row number in sort order; override it if the
    number can be derived without a sort.
    """
    spark = rows.sparkSession
    folder = qualify_path(spark, folder)
    row_count = rows.count()
    num_parts = max(math.ceil(row_count / rows_per_workbook), 1)
    if num_parts > 1:
        parts_df = add_row_number(rows, order, "_place").selectExpr(
            "*",
            f"int((_place - 1) div {rows_per_workbook}) AS part",
            f"(_place - 1) % {rows_per_workbook} = 0 AS _opens",
        )
    else:
        parts_df = rows.selectExpr("*", "0 AS part", "false AS _opens")
    if row_count:
        sorted_df = parts_df.repartitionById(num_parts, "part").sortWithinPartitions(
            *order
        )
        blocks_df = sorted_df.select("part", render_block(col("_opens")).alias("block"))
    else:
        header_block = array(lit(layout.heading))
        blocks_df = spark.range(1, numPartitions=1).select(
            lit(0).alias("part"), header_block.alias("block")
        )
    name = folder.rpartition("/")[2].removesuffix(".xlsx")
    file_name = format_string(
        f"%s-part-%0{len(str(num_parts))}d-of-{num_parts}.xlsx",
        lit(name),
        col("part") + 1,
    )
    with new_run(spark, folder) as run_name, drafts_folder(
        spark, f"{folder}/{run_name}"
    ) as staging_dir:
        saved_workbooks = save_workbooks(
            pack_sheets(blocks_df.withColumn("file_name", file_name), layout),
            staging_dir,
            layout,
        ).collect()
    return sorted(
        f"{folder}/{run_name}/{workbook.file_name}" for workbook in saved_workbooks
    )


def write_table_report(
    rows: DataFrame,
    order: Sequence[str],
    folder: str,
    headers: Mapping[str, str],
    sheet_name: str = "Report",
) -> list[str]:
    """Write all columns of a materialized DataFrame with the given headers, using ``write_report_workbooks``."""
    layout = build_header_layout(
        sheet_name, [headers.get(name, name) for name in rows.columns]
    )
    return write_report_workbooks(
        rows, lambda _: array(data_row_xml(rows, rows.columns)), order, folder, layout
    )


def read_report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks from a report's latest run as ``workbook_id`` and ``file_bytes``."""
    files_df = spark.read.format("binaryFile").load(latest_run(spark, folder))
    return files_df.selectExpr("xxhash64(path) AS workbook_id", "content AS file_bytes")
