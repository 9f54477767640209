"""Ingest consolidated workbooks and report on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from tallymark.functions.parsing import is_bad_number, to_number
from tallymark.model import LEDGER_HEADERS, SIDES
from tallymark.operators.ageing import AGE_BUCKETS, AGEING_COLUMNS, AgeBucket
from tallymark.plans.reports import write_ageing, write_summary
from tallymark.scale.skew import lookup_join
from tallymark.sources.xlsx_reader import read_sheets
from tallymark.sources.xlsx_writer import EXCEL_EPOCH
from tallymark.storage import qualify_path, replace_table

AMOUNT_COLUMNS = ("dc_amount", "total_debit", "total_credit")

_ROW_KEY = ("workbook_id", "sheet_name", "row_no")
# Excel date serials for 0001-01-01 (inclusive) and the day after 9999-12-31 (exclusive).
_FIRST_SERIAL, _END_SERIAL = -693_593, 2_958_466


def _date_serial_sql(column: str) -> str:
    number = f"try_cast({column} AS double)"
    return f"if({column}_is_number AND {number} >= {_FIRST_SERIAL} AND {number} < {_END_SERIAL}, {number}, NULL)"


def _typed(cells: DataFrame) -> DataFrame:
    serial = _date_serial_sql("executed_at")
    epoch_offset = f"make_dt_interval(int(floor({serial})), 0, 0, round(({serial} - floor({serial})) * 86400))"
    typed_cols = {
        "executed_at": expr(f"CAST({EXCEL_EPOCH} AS timestamp_ntz) + {epoch_offset}"),
        "statement_date": expr(
            f"date_add({EXCEL_EPOCH}, int(floor({_date_serial_sql('statement_date')})))"
        ),
        **{name: to_number(name) for name in AMOUNT_COLUMNS},
    }
    return cells.withColumns(typed_cols).select(*_ROW_KEY, *LEDGER_HEADERS)


def _write_problems(
    workbooks: DataFrame, problems: DataFrame, folder: str, name: str
) -> DataFrame:
    return replace_table(
        workbooks.select("workbook_id", "file_name").join(problems, "workbook_id"),
        folder,
        name,
    )


def ingest_workbooks(workbooks: DataFrame, output: str) -> DataFrame:
    """Return typed items from all readable workbooks, recording anything missing in ``workbook_problems``."""
    sheets = read_sheets(workbooks, SIDES)
    _write_problems(
        workbooks,
        sheets.problems(list(LEDGER_HEADERS.values())),
        output,
        "workbook_problems",
    )
    return _typed(sheets.by_header(LEDGER_HEADERS)).withColumn(
        "ageing", to_number("ageing")
    )


def _load_valid_items(
    workbooks: DataFrame,
    required_cols: Sequence[str],
    numeric_cols: Sequence[str],
    path: str,
) -> DataFrame:
    """Return items from workbooks that have all required columns and no malformed numbers.

    Rejected workbooks are listed in ``<path>.refused``.
    """
    sheets = read_sheets(workbooks, SIDES)
    cells = sheets.by_header(LEDGER_HEADERS)
    first_invalid_header = coalesce(
        *(when(is_bad_number(name), LEDGER_HEADERS[name]) for name in numeric_cols)
    )
    parse_errors = (
        cells.withColumn("header", first_invalid_header)
        .filter("header IS NOT NULL")
        .groupBy("workbook_id")
        .agg(expr("min(struct(sheet_name, row_no, header)) AS bad"))
        .selectExpr(
            "workbook_id",
            "'bad_number' AS reason",
            "concat(bad.sheet_name, ' row ', bad.row_no, ': ', bad.header) AS detail",
        )
    )
    problems = sheets.problems(
        [LEDGER_HEADERS[name] for name in required_cols]
    ).unionByName(parse_errors)
    folder, _, name = qualify_path(workbooks.sparkSession, path).rpartition("/")
    rejected = _write_problems(workbooks, problems, folder, f"{name}.refused")
    return _typed(
        lookup_join(cells, rejected.select("workbook_id"), ["workbook_id"], "left_anti")
    )


def summarize_workbooks(workbooks: DataFrame, path: str) -> DataFrame:
    """Write the account summary of all valid workbooks to ``path`` and return its rows."""
    required_cols = [name for name in LEDGER_HEADERS if name != "ageing"]
    return write_summary(
        _load_valid_items(workbooks, required_cols, AMOUNT_COLUMNS, path), path
    )


def age_workbooks(
    workbooks: DataFrame, path: str, buckets: Sequence[AgeBucket] = AGE_BUCKETS
) -> DataFrame:
    """Write the ageing report of all valid workbooks to ``path`` and return its rows."""
    items = _load_valid_items(workbooks, AGEING_COLUMNS, ["ageing", "dc_amount"], path)
    return write_ageing(
        items.withColumn("ageing", expr("try_cast(ageing AS double)")), path, buckets
    )
