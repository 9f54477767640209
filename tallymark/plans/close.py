"""Period close job: build the consolidated ledger and all four reports from the feeds, resumable at every stage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymark.frames import content_digest, union_by_name
from tallymark.functions.money import count_where, total
from tallymark.model import HAS_STATUS, TOTAL_TYPE
from tallymark.operators.ageing import age_profile
from tallymark.operators.ledger import Period, build_consolidated_ledger
from tallymark.operators.listings import build_account_sections
from tallymark.operators.summary import MEASURES
from tallymark.plans.reports import (
    listing_headings,
    write_ageing,
    write_sections,
    write_summary,
)
from tallymark.sources.tables import FEED_TABLES, require_schema
from tallymark.sources.xlsx_reader import aggregate_sheet_cells
from tallymark.sources.xlsx_writer import read_report_workbooks
from tallymark.storage import (
    children,
    run_concurrently,
    read_text,
    replace_table,
    working_tables,
    write_text,
)


class InputsChangedError(RuntimeError):
    """Raised when a close is resumed with inputs that differ from those used by its completed stages."""


def store_ledger(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, period: Period, output: str
) -> DataFrame:
    """Overwrite the consolidated ledger partition for the period's report date, leaving other partitions unchanged."""
    with working_tables():
        return replace_table(
            build_consolidated_ledger(gl, swift, mapping, period),
            output,
            _ledger_table_name(period),
        )


def _ledger_table_name(period: Period) -> str:
    return f"consolidated/report_date={period.report_date}"


def _build_open_sections(ledger: DataFrame, currency: str | None) -> DataFrame:
    items = ledger.filter(HAS_STATUS["unmatched"]).selectExpr(
        "side",
        "row_id AS item_id",
        "gl_number AS account",
        "gl_name AS account_name",
        "value_date",
        "currency" if currency is None else "booked_currency AS currency",
        "drcr_ind AS dr_cr",
        "dc_amount AS amount",
    )
    return build_account_sections(
        items if currency is None else items.filter(col("currency") == currency)
    )


def _write_open_items(
    ledger: DataFrame, path: str, currency: str | None = None
) -> DataFrame:
    return write_sections(_build_open_sections(ledger, currency), path, currency)


@dataclass(frozen=True)
class _ReportSpec:
    """A report's writer function and the indices of the sheet columns summed for its control total."""

    write: Callable[[DataFrame, str], DataFrame]
    amount_places: Sequence[int]


def _build_report_specs(ledger: DataFrame, currency: str) -> dict[str, _ReportSpec]:
    summary_columns = [
        "gl_number",
        "side",
        *(f"{m.name}_{suffix}" for m in MEASURES for suffix in ("amount", "count")),
    ]
    summary_indices = [
        summary_columns.index(f"{measure.name}_amount")
        for measure in MEASURES
        if measure.amount == "dc_amount"
    ]
    listing_indices = [list(listing_headings()).index("amount")]
    return {
        "summary": _ReportSpec(write_summary, summary_indices),
        "ageing": _ReportSpec(
            write_ageing, [age_profile(ledger).columns.index("total_value")]
        ),
        "open_all": _ReportSpec(_write_open_items, listing_indices),
        f"open_{currency.lower()}": _ReportSpec(
            partial(_write_open_items, currency=currency), listing_indices
        ),
    }


def _compute_control_total(name: str, df: DataFrame, amount: str) -> DataFrame:
    return df.agg(
        lit(name).alias("output_name"),
        count_where().alias("row_count"),
        total(amount).alias("amount_total"),
    )


def _read_workbook_total(
    spark: SparkSession, name: str, path: str, places: Sequence[int]
) -> DataFrame:
    """Compute a report's control total from its workbooks, skipping rows with no numeric cells (banners and headers)."""
    amount = " + ".join(
        f"coalesce(try_cast(get(cells, {index}) AS {TOTAL_TYPE}), 0)"
        for index in places
    )
    return aggregate_sheet_cells(
        read_report_workbooks(spark, path),
        lambda df: _compute_control_total(
            name, df.filter("array_contains(is_number, true)"), amount
        ),
    )


def close_period(
    gl: DataFrame,
    swift: DataFrame,
    mapping: DataFrame,
    period: Period,
    output: str,
    currency: str = "USD",
) -> DataFrame:
    """Write a period's ledger and reports, and return each output's row count and total as read back from storage.

    Outputs are written to ``<output>/<start>_<report date>``. A stage is complete only once its marker file exists in
    the ``finished`` subfolder, and reruns skip completed stages. Resuming with different inputs raises
    ``InputsChangedError`` to avoid mixing two closes; use a new output path to close the period again.
    """
    for df, table in zip((gl, swift, mapping), FEED_TABLES):
        require_schema(df, table)
    spark = gl.sparkSession
    folder = f"{output}/{period.start}_{period.report_date}"
    completed_stages = children(spark, f"{folder}/finished")
    input_digest = content_digest(gl, swift, mapping)
    if not completed_stages:
        write_text(spark, f"{folder}/inputs", input_digest)
    elif read_text(spark, f"{folder}/inputs") != input_digest:
        raise InputsChangedError(
            f"{folder} was closed from other inputs. Use a new output to close the period anew."
        )

    def run_stage(name: str, stage_fn: Callable[[], DataFrame]) -> None:
        if name not in completed_stages:
            with working_tables():
                stage_fn()
            write_text(spark, f"{folder}/finished/{name}")

    run_stage("consolidated", partial(store_ledger, gl, swift, mapping, period, folder))
    ledger = spark.read.parquet(f"{folder}/{_ledger_table_name(period)}")

    def run_report(name: str, report: _ReportSpec) -> DataFrame:
        path = f"{folder}/{name}"
        run_stage(name, partial(report.write, ledger, path))
        return _read_workbook_total(spark, name, path, report.amount_places)

    totals = run_concurrently(
        spark,
        *(
            partial(run_report, *report)
            for report in _build_report_specs(ledger, currency).items()
        ),
    )
    return union_by_name(
        [_compute_control_total("consolidated", ledger, "dc_amount"), *totals]
    )
