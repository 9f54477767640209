"""Excel writers for the summary, ageing, currency and detail reports, and for per-account workbooks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_append, col, concat, expr, lit, when

from tallymark.functions.money import count_where, total
from tallymark.model import HAS_STATUS, LEDGER_HEADERS
from tallymark.operators.ageing import (
    AGE_BUCKETS,
    AgeBucket,
    age_profile,
    ageing_headings,
)
from tallymark.operators.listings import banner, currency_listing, detail_listing
from tallymark.operators.summary import SUMMARY_HEADINGS, build_account_summary
from tallymark.scale.groups import sliced_numbering, with_exclusive_prefix_sum
from tallymark.scale.skew import lookup_join
from tallymark.sources.xlsx_package import MAX_SHEET_ROWS
from tallymark.sources.xlsx_writer import (
    MAX_ROWS_PER_WORKBOOK,
    banner_row_xml,
    data_row_xml,
    build_header_layout,
    pack_sheets,
    save_workbooks,
    write_table_report,
    write_report_workbooks,
)
from tallymark.storage import (
    drafts_folder,
    materialize,
    new_run,
    replace_table,
    working_tables,
)

_BLANK_ROW = ""


def write_summary(ledger: DataFrame, path: str) -> DataFrame:
    """Write the account summary report to the folder ``path`` and return its rows."""
    report = materialize(build_account_summary(ledger))
    write_table_report(report, ["gl_number", "side"], path, SUMMARY_HEADINGS, "Summary")
    return report


def write_ageing(
    ledger: DataFrame, path: str, buckets: Sequence[AgeBucket] = AGE_BUCKETS
) -> DataFrame:
    """Write the ageing report for unmatched items to the folder ``path`` and return its rows."""
    report = materialize(age_profile(ledger, buckets))
    write_table_report(
        report,
        ["gl_number", "currency", "side"],
        path,
        ageing_headings(buckets),
        "Ageing",
    )
    return report


def listing_headings(
    account_header: str = "Account_Number", amount_header: str = "Amount"
) -> dict[str, str]:
    """Return the mapping from column name to header for a listing section."""
    return {
        "side": "Side",
        "value_date": "Value_Date",
        "account": account_header,
        "currency": "Currency",
        "dr_cr": "Dr/Cr",
        "amount": amount_header,
        "debit_amount": "Debit_Amount",
        "credit_amount": "Credit_Amount",
    }


def _with_listing_row_numbers(
    sections: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a global row number: the item's line number plus the row count of all preceding sections."""
    section_col, line_no_col = order
    section_counts = materialize(
        sections.groupBy(section_col).agg(count_where().alias("_lines"))
    )
    offsets = with_exclusive_prefix_sum(
        section_counts, [section_col], "_before", "_lines"
    )
    numbered = lookup_join(sections, offsets, [section_col]).withColumn(
        name, col("_before") + col(line_no_col)
    )
    return numbered.drop("_lines", "_before")


def write_sections(
    sections: DataFrame,
    path: str,
    currency: str | None = None,
    rows_per_volume: int = MAX_ROWS_PER_WORKBOOK,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write a listing for one or all currencies, with a banner, header row and ordered items for each account.

    If a section overflows into the next sheet or part, its banner and header row are repeated there.
    """
    if currency is None:
        title, headers = "Unmatched Data", listing_headings(
            LEDGER_HEADERS["gl_number"], LEDGER_HEADERS["dc_amount"]
        )
    else:
        title, headers = f"Unmatched Data ({currency})", listing_headings()
    layout = build_header_layout(title, list(headers.values()), sheet_rows)
    materialized = materialize(sections)
    blank_row = lit(_BLANK_ROW)
    section_header = array(
        blank_row,
        blank_row,
        banner_row_xml(banner(), layout),
        blank_row,
        lit(layout.heading),
    )

    def build_row_block(is_first_in_part: Column) -> Column:
        header_rows = when(
            is_first_in_part | expr("line_no = 1"), section_header
        ).otherwise(array())
        return array_append(header_rows, data_row_xml(materialized, list(headers)))

    write_report_workbooks(
        materialized,
        build_row_block,
        ["account", "line_no"],
        path,
        layout,
        rows_per_volume,
        _with_listing_row_numbers,
    )
    return materialized


def write_currency_listing(
    gl: DataFrame, swift: DataFrame, currency: str, path: str
) -> DataFrame:
    """Write a report of both extracts' open items in one currency to the folder ``path`` and return its rows."""
    listing = write_sections(currency_listing(gl, swift, currency), path, currency)
    return listing.withColumnRenamed("account", "account_number")


def write_detail_listing(gl: DataFrame, swift: DataFrame, path: str) -> DataFrame:
    """Write a report of the exported open items in all currencies to the folder ``path`` and return its rows."""
    listing = write_sections(detail_listing(gl, swift), path)
    return listing.withColumnsRenamed({"account": "gl_number", "amount": "dc_amount"})


def _account_file_name() -> Column:
    """Build an account's workbook file name.

    The hash prevents collisions between accounts that differ only in case or in characters invalid in a file name.
    """
    slug_sql = (
        "array_join(regexp_extract_all(left(gl_number, 60), '[A-Za-z0-9]+', 0), '-')"
    )
    return expr(
        f"concat('unmatched_', {slug_sql}, '_', left(sha2(gl_number, 256), 24), '.xlsx') AS file_name"
    )


def write_account_workbooks(
    ledger: DataFrame, folder: str, sheet_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write one workbook of unmatched items per account and return the persisted ``manifest`` table.

    Each run writes to its own subfolder, which prefixes ``file_name``, and the manifest is replaced last.
    The sheets of a multi-sheet account are built in parallel; only their compressed bytes are shuffled to one task.
    """
    items = ledger.filter(f"{HAS_STATUS['unmatched']} AND gl_number IS NOT NULL")
    layout = build_header_layout(
        "Unmatched",
        [LEDGER_HEADERS.get(name, name) for name in items.columns],
        sheet_rows,
    )
    items_per_sheet = sheet_rows - 1

    def build_sheets(df: DataFrame) -> DataFrame:
        ordered = df.repartition("gl_number", "part").sortWithinPartitions(
            "gl_number", "part", "item_id"
        )
        # Excel keeps only 15 significant digits, so cast the ID to a string.
        formatted = ordered.withColumn("item_id", expr("string(item_id)"))
        row_block = array(data_row_xml(formatted, items.columns)).alias("block")
        return pack_sheets(
            formatted.select(_account_file_name(), "part", row_block), layout
        )

    spark = ledger.sparkSession
    with working_tables(), new_run(spark, folder) as run, drafts_folder(
        spark, f"{folder}/{run}"
    ) as staging_dir:
        account_totals = materialize(
            items.groupBy("gl_number").agg(
                count_where().alias("item_count"),
                total("dc_amount").alias("dc_amount_total"),
            )
        )
        large_accounts = account_totals.filter(
            col("item_count") > items_per_sheet
        ).select("gl_number")
        sheets = build_sheets(
            lookup_join(items, large_accounts, ["gl_number"], "left_anti").withColumn(
                "part", lit(0)
            )
        )
        if not large_accounts.isEmpty():
            large_account_items = lookup_join(
                items, large_accounts, ["gl_number"], "left_semi"
            )
            numbered = sliced_numbering(
                large_account_items, ["gl_number"], ["item_id"], "place"
            )
            split_sheets = build_sheets(
                numbered.withColumn("part", expr(f"(place - 1) div {items_per_sheet}"))
            )
            sheets = sheets.unionByName(
                split_sheets.repartition("file_name").sortWithinPartitions(
                    "file_name", "part"
                )
            )
        saved_files = materialize(save_workbooks(sheets, staging_dir, layout))
        manifest = account_totals.select("*", _account_file_name()).join(
            saved_files, "file_name"
        )
        prefixed_manifest = manifest.withColumn(
            "file_name", concat(lit(f"{run}/"), "file_name")
        )
        columns = [
            "gl_number",
            "file_name",
            "sheet_count",
            "item_count",
            "dc_amount_total",
        ]
        return replace_table(prefixed_manifest.select(*columns), folder, "manifest")
