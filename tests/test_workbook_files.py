"""Tests for reading and writing XLSX workbooks."""

import datetime as dt
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from xml.dom import minidom

import pytest

from tallymark.frames import create_small_dataframe
from tallymark.model import FEEDS, GL, LEDGER_HEADERS, MONEY_TYPE, SIDES, SWIFT
from tallymark.operators.listings import detail_listing
from tallymark.plans.reports import (
    write_account_workbooks,
    write_ageing,
    write_sections,
    write_summary,
)
from tallymark.sources.tables import read_ledger, read_table
from tallymark.sources.xlsx_package import compress_sheets, save_workbook
from tallymark.sources.xlsx_reader import read_sheets, aggregate_sheet_cells
from tallymark.sources.xlsx_writer import build_header_layout, write_table_report
from tallymark.storage import drafts_folder
from tests.support import DEFAULT_ARRIVAL_TIME, make_table_df, rows_of, read_table_rows
from tests.workbooks import (
    parse_workbook,
    list_report_parts,
    read_report_sheets,
    read_sheet_values,
    zip_workbook,
)


def test_reads_rich_text_formulas_and_cells_without_references(spark):
    shared_strings = "<si><r><t>GL_</t></r><r><t>NAME</t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b</t></si>"
    rows_xml = """
        <row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>GL_NUMBER</v></c></row>
        <row><c t="s"><v>1</v></c><c><v>1200</v></c></row>
        <row r="5"><c r="A5" s="1"/></row>
        <row r="7"><c r="B7" t="inlineStr"><is><t/></is></c><c r="AB7"><v>1</v></c></row>"""
    # The second workbook's second sheet is deliberately truncated.
    workbooks = [
        zip_workbook({GL: rows_xml}, shared_strings),
        zip_workbook({GL: rows_xml, SWIFT: "<row><c>"}, shared_strings),
    ]
    sheets = read_sheets(
        make_table_df(
            spark,
            "workbook_files",
            [{"file_bytes": workbook} for workbook in workbooks],
        ),
        SIDES,
    )
    items_df = sheets.by_header(LEDGER_HEADERS).select(
        "workbook_id", "row_no", "gl_name", "gl_number"
    )
    assert sorted(items_df.collect()) == [(1, 2, "a\rb", "1200"), (1, 7, None, "")]
    assert set(sheets.problems(["GL_NAME", "SOURCE"]).collect()) == {
        (1, "missing_sheet", SWIFT),
        (1, "missing_column", f"{GL}: SOURCE"),
        (2, "unreadable", None),
    }


def test_corrupt_workbook_raises_instead_of_returning_partial_data(spark):
    # Deliberately truncated after the first row.
    workbook = zip_workbook({"Report": "<row><c><v>1</v></c></row><row><c>"})
    with pytest.raises(Exception, match="A workbook is damaged"):
        aggregate_sheet_cells(
            make_table_df(spark, "workbook_files", [{"file_bytes": workbook}])
        )


def test_write_preserves_cell_types_and_text(spark, tmp_path):
    texts = ["007", " <a & 'b'> ", '#"', "cr\r\nlf", "\x01", "_x0041_", "=1+1", "商事"]
    rows = [
        (n, text, Decimal("-0.0001"), dt.date(2024, 3, 11), DEFAULT_ARRIVAL_TIME, None)
        for n, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        f"n int, text string, amount {MONEY_TYPE}, day date, at timestamp_ntz, age double",
    )
    write_table_report(df, ["n"], f"{tmp_path}/odd name 100%", {"text": "<Text>"})
    (path,) = list_report_parts(tmp_path / "odd name 100%")
    assert path.name == "odd name 100%-part-1-of-1.xlsx"
    header, *actual_rows = read_sheet_values(path)["Report"]
    assert header == ["n", "<Text>", "amount", "day", "at", "age"]
    assert actual_rows == [
        [n, text, Decimal("-0.0001"), 45362, Decimal("45352.5")]
        for n, text in enumerate(texts)
    ]
    with zipfile.ZipFile(path) as archive:
        assert all(
            minidom.parseString(archive.read(part)) for part in archive.namelist()
        )


def test_report_headers(spark, awkward_dir, tmp_path):
    summary_df = write_summary(read_ledger(spark, awkward_dir), f"{tmp_path}/summary")
    header, *rows = read_report_sheets(tmp_path / "summary")["Summary"]
    assert header[:4] == [
        "GL_NUMBER",
        "SOURCE",
        "Matched_DC_Amount",
        "Matched_DC_Count",
    ]
    assert (
        header[-1] == "Carry-ForwardUnmatchedCount" and len(rows) == summary_df.count()
    )
    write_ageing(read_ledger(spark, awkward_dir).limit(0), f"{tmp_path}/ageing")
    (header,) = read_report_sheets(tmp_path / "ageing")["Ageing"]
    assert header[2:4] + header[-3:] == [
        "SOURCE",
        "0-5 day No.",
        "60+ day Value.",
        "Total No.",
        "Total Value.",
    ]


@pytest.fixture(scope="module")
def listing(spark, awkward_dir):
    return detail_listing(
        *(read_table(spark, awkward_dir, f"{feed.name}_open_items") for feed in FEEDS)
    )


def test_paginated_sections_repeat_banner_and_keep_all_items(listing, tmp_path):
    written_df = write_sections(
        listing, f"{tmp_path}/open", rows_per_volume=50, sheet_rows=20
    )
    parts = list_report_parts(tmp_path / "open")
    assert [part.name for part in parts] == [
        f"open-part-{number}-of-3.xlsx" for number in (1, 2, 3)
    ]
    assert all(
        max(rows) <= 20
        for part in parts
        for rows in parse_workbook(part.read_bytes()).values()
    )
    actual_rows = []
    for sheet in (rows for part in parts for rows in read_sheet_values(part).values()):
        assert len(sheet[0]) == 1 and sheet[1][0] == "Side"
        for row in sheet:
            if len(row) == 1:
                (banner,) = row
            elif row[0] != "Side":
                actual_rows.append([banner, *row[:3]])
    items = written_df.orderBy("account", "line_no").collect()
    banners = {item.account: item.banner for item in items if item.line_no == 1}
    assert actual_rows == [
        [banners[item.account], item.side, item.value_date, item.account]
        for item in items
    ]


def test_rerun_with_fewer_rows_leaves_no_stale_parts(listing, tmp_path):
    write_sections(listing, f"{tmp_path}/open", rows_per_volume=50)
    write_sections(
        listing.filter("line_no = 1"), f"{tmp_path}/open", rows_per_volume=50
    )
    assert list_report_parts(tmp_path / "open") == [
        tmp_path / "open" / "run-0002" / "open-part-1-of-1.xlsx"
    ]


def test_writes_one_workbook_per_account_and_omits_cleared_accounts(
    either_session, awkward_dir, tmp_path
):
    ledger_df = read_ledger(either_session, awkward_dir)
    later_cleared_df = make_table_df(
        either_session,
        "consolidated_ledger",
        [{"gl_number": "X", "matching_status": "UNMATCHED"}],
    )
    write_account_workbooks(ledger_df.union(later_cleared_df), str(tmp_path))
    manifest = rows_of(write_account_workbooks(ledger_df, str(tmp_path), sheet_rows=11))
    assert list_report_parts(tmp_path) == sorted(
        tmp_path / row["file_name"] for row in manifest
    )
    assert len({row["file_name"].lower() for row in manifest}) == len(manifest)
    items_by_account = defaultdict(list)
    for item in read_table_rows(awkward_dir, "consolidated_ledger"):
        if item["matching_status"] == "UNMATCHED" and item["gl_number"] is not None:
            items_by_account[item["gl_number"]].append(item)
    for row in manifest:
        account_items, sheets = (
            items_by_account.pop(row["gl_number"]),
            read_sheet_values(tmp_path / row["file_name"]).values(),
        )
        expected_ids = sorted(item["item_id"] for item in account_items)
        assert [cells[0] for rows in sheets for cells in rows[1:]] == list(
            map(str, expected_ids)
        )
        assert row["sheet_count"] == len(sheets) == -(-len(account_items) // 10)
        assert (row["item_count"], row["dc_amount_total"]) == (
            len(account_items),
            sum(item["dc_amount"] or 0 for item in account_items),
        )
    assert not items_by_account


def test_failed_write_and_retry_leave_no_partial_files(spark, tmp_path):
    layout = build_header_layout("Sheet", ["a"])
    sheets = list(compress_sheets([[layout.heading]], layout))

    def yield_sheets_then_fail() -> Iterator[bytes]:
        yield from sheets
        raise ConnectionError("made-up outage")

    with drafts_folder(spark, str(tmp_path)) as staging_dir:
        with pytest.raises(ConnectionError):
            save_workbook(
                staging_dir, "book.xlsx", yield_sheets_then_fail(), layout.sheet_name
            )
        assert not (tmp_path / "book.xlsx").exists()
        save_workbook(staging_dir, "book.xlsx", sheets, layout.sheet_name)
    assert [read_sheet_values(path) for path in tmp_path.iterdir()] == [
        {"Sheet": [["a"]]}
    ]
