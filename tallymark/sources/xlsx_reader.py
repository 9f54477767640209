"""Read workbooks in parallel. Python only extracts raw cell values; Spark handles headers, types and validation."""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from tallymark.functions.text import sql_string_array
from tallymark.scale.skew import lookup_join, spread
from tallymark.storage import materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_ARROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_name": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
    }
)
_ROWS_DDL = "workbook_id bigint, sheet_name string, row_no bigint, cells array<string>, is_number array<boolean>"
_ROWS_PER_BATCH = 10_000
_MAX_SHEET_COLUMNS = 16_384
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile("_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

# Sentinel row numbers that mark a sheet as found or a workbook as unreadable. Real rows start at 1.
_SHEET_FOUND, _UNREADABLE = 0, -1


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each element with the given tag name in an XML part, with its namespace. Elements are cleared after use."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith("}" + name):
                yield element, element.tag.removesuffix(name)
                element.clear()


def _text(element: ElementTree.Element, namespace: str) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    text = element.findtext(namespace + "t", "")
    for run in element.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_no <= _MAX_SHEET_COLUMNS:
        raise ValueError(f"No such cell: {cell_ref}")
    return column_no - 1


def _parse_cells(
    row: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple[list, list]:
    """Return a row's raw values by column position, and flags indicating which are numeric."""
    values = {}
    numeric_indexes = set()
    column_index = -1
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    for cell in row:
        column_index = (
            _column_index(cell_ref) if (cell_ref := cell.get("r")) else column_index + 1
        )
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        if (
            cell_type == "inlineStr"
            and (inline_string := cell.find(inline_tag)) is not None
        ):
            values[column_index] = _text(inline_string, namespace)
        elif value or (cell_type == "str" and value is not None):
            values[column_index] = (
                shared_strings[int(value)] if cell_type == "s" else value
            )
            if cell_type == "n":
                numeric_indexes.add(column_index)
    indexes = range(max(values, default=-1) + 1)
    return list(map(values.get, indexes)), [
        index in numeric_indexes for index in indexes
    ]


def _iter_sheet_rows(
    content: bytes, sheet_names: Sequence[str] | None
) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts, shared_strings = {}, []
        for rel, _ in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = parts[rel.attrib["Id"]] = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _text(*item) for item in _iter_elements(archive, part, "si")
                ]
        for sheet, _ in _iter_elements(archive, "xl/workbook.xml", "sheet"):
            name = sheet.attrib["name"]
            if sheet_names is not None and name not in sheet_names:
                continue
            yield name, _SHEET_FOUND, None, None
            rel = {
                key.rpartition("}")[2]: value for key, value in sheet.attrib.items()
            }["id"]
            row_no = 0
            for row, namespace in _iter_elements(archive, parts[rel], "row"):
                row_no = int(row.get("r", row_no + 1))
                cells, is_number = _parse_cells(row, namespace, shared_strings)
                if cells:
                    yield name, row_no, cells, is_number


def _iter_workbook_rows(
    batches: Iterator[pa.RecordBatch], sheet_names: Sequence[str] | None
) -> Iterator[tuple]:
    for batch in batches:
        for workbook_id, content in zip(
            batch["workbook_id"].to_pylist(), batch["file_bytes"]
        ):
            try:
                for row in _iter_sheet_rows(content.as_py(), sheet_names):
                    yield workbook_id, *row
            except _CORRUPT_FILE_ERRORS:
                yield workbook_id, None, _UNREADABLE, None, None


def read_sheet_cells(
    workbooks_df: DataFrame, sheet_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the non-empty rows of the given sheets (default: all) as arrays of raw values. ``row_no`` is 1-based."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_workbook_rows(batches, sheet_names)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_ROWS_ARROW_SCHEMA
            )

    return workbooks_df.select("workbook_id", "file_bytes").mapInArrow(
        parse_batches, _ROWS_DDL
    )


def aggregate_sheet_cells(
    workbooks_df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Read all sheets like ``read_sheet_cells``, but fail the job if any workbook cannot be fully read.

    Only the output of ``transform``, such as aggregated totals, is materialized and returned.
    """
    row_filter = f"if(row_no = {_UNREADABLE}, raise_error('A workbook is damaged'), row_no > {_SHEET_FOUND})"
    return materialize(transform(read_sheet_cells(workbooks_df).filter(row_filter)))


@dataclass(frozen=True)
class ParsedSheets:
    """Parsed sheets whose first row is a header.

    ``books`` has the columns ``workbook_id``, ``is_readable`` and ``sheets`` (the name and header of each sheet found).
    """

    books: DataFrame
    cells: DataFrame
    sheet_names: Sequence[str]

    def problems(self, headers: Sequence[str]) -> DataFrame:
        """Return one row per validation error: ``unreadable``, ``missing_sheet`` or ``missing_column``."""
        missing_sheets_sql = f"""transform(array_except({sql_string_array(self.sheet_names)}, sheets.sheet_name),
            name -> struct('missing_sheet' AS reason, name AS detail))"""
        missing_columns_sql = f"""flatten(transform(sheets, sheet -> transform(
            array_except({sql_string_array(headers)}, coalesce(sheet.header, array())),
            name -> struct('missing_column' AS reason, concat(sheet.sheet_name, ': ', name) AS detail))))"""
        unreadable_sql = "array(struct('unreadable' AS reason, string(NULL) AS detail))"
        errors_sql = f"inline(if(is_readable, concat({missing_sheets_sql}, {missing_columns_sql}), {unreadable_sql}))"
        return self.books.selectExpr("workbook_id", errors_sql)

    def by_header(self, headers: Mapping[str, str]) -> DataFrame:
        """Return the data rows of readable workbooks, with the raw text and a ``<name>_is_number`` flag per column."""
        indexes_sql = f"transform({sql_string_array(headers.values())}, name -> int(array_position(header, name)) - 1) AS places"
        join_keys = ["workbook_id", "sheet_name"]
        layouts_df = (
            self.books.filter("is_readable")
            .selectExpr("workbook_id", "inline(sheets)")
            .selectExpr(*join_keys, indexes_sql)
        )
        return lookup_join(
            self.cells.filter("row_no > 1"), layouts_df, join_keys, "inner"
        ).selectExpr(
            *join_keys,
            "row_no",
            *(
                f"get(cells, places[{index}]) AS {name}"
                for index, name in enumerate(headers)
            ),
            *(
                f"get(is_number, places[{index}]) AS {name}_is_number"
                for index, name in enumerate(headers)
            ),
        )


def read_sheets(workbooks_df: DataFrame, sheet_names: Sequence[str]) -> ParsedSheets:
    """Parse each workbook once. A workbook found to be corrupt partway through yields no data rows."""
    cells_df = materialize(
        read_sheet_cells(spread(workbooks_df, "workbook_id"), sheet_names)
    )
    metadata_df = (
        cells_df.filter("row_no <= 1")
        .groupBy("workbook_id", "sheet_name")
        .agg(F.max("cells").alias("header"), F.min("row_no").alias("first_row"))
        .groupBy("workbook_id")
        .agg(
            expr(f"min(first_row) > {_UNREADABLE} AS is_readable"),
            collect_list(struct("sheet_name", "header")).alias("sheets"),
        )
    )
    joined_df = workbooks_df.select("workbook_id").join(
        metadata_df, "workbook_id", "left"
    )
    filled_df = joined_df.selectExpr(
        "workbook_id",
        "is_readable IS NOT FALSE AS is_readable",
        "coalesce(sheets, array()) AS sheets",
    )
    return ParsedSheets(materialize(filled_df), cells_df, sheet_names)
