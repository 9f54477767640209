"""Reports on the consolidated ledger, open items and positions."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import ageing, positions
from tallymark.operators.cascade import build_core_items, reconcile
from tallymark.operators.ledger import monetary_unit_sample
from tallymark.operators.summary import build_status_rollup
from tallymark.plans.close import close_period, store_ledger
from tallymark.plans.reports import (
    write_account_workbooks,
    write_ageing,
    write_currency_listing,
    write_detail_listing,
    write_summary,
)
from tallymark.plans.workbooks import age_workbooks, summarize_workbooks
from tallymark.queries.defaults import (
    CURRENCY,
    MONTH_ENDS,
    PERIOD,
    resolve_output_folder,
)
from tallymark.sources.tables import read_checked, read_feeds, read_ledger, read_table


def account_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return matched, unmatched, reversal and carry-forward measures per account and side, and write a workbook."""
    ledger = read_checked(spark, data_dir, "consolidated_ledger")
    return write_summary(ledger, f"{resolve_output_folder(spark, output)}/summary")


def ageing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate unmatched items into four age buckets per account, currency and side, and write a workbook."""
    ledger = read_checked(spark, data_dir, "consolidated_ledger")
    return write_ageing(ledger, f"{resolve_output_folder(spark, output)}/ageing")


def unmatched_currency_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List one currency's open items by account, deriving direction from the amount's sign, and write a workbook."""
    gl, swift = (
        read_checked(spark, data_dir, table)
        for table in ("gl_extract", "swift_extract")
    )
    return write_currency_listing(
        gl,
        swift,
        CURRENCY,
        f"{resolve_output_folder(spark, output)}/open_items_{CURRENCY}",
    )


def unmatched_detail_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List open items in all currencies by account, using the source direction and amount, and write a workbook."""
    gl, swift = (
        read_checked(spark, data_dir, table)
        for table in ("gl_open_items", "swift_open_items")
    )
    return write_detail_listing(
        gl, swift, f"{resolve_output_folder(spark, output)}/open_items"
    )


def workbook_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the account summary from all valid input workbooks."""
    workbooks = read_checked(spark, data_dir, "workbook_files")
    return summarize_workbooks(
        workbooks, f"{resolve_output_folder(spark, output)}/summary"
    )


def workbook_ageing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the ageing report from all valid input workbooks."""
    workbooks = read_checked(spark, data_dir, "workbook_files")
    return age_workbooks(workbooks, f"{resolve_output_folder(spark, output)}/ageing")


def xlsx_partitioned_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one workbook of unmatched items per account for the account owner, and return the manifest."""
    return write_account_workbooks(
        read_checked(spark, data_dir, "consolidated_ledger"),
        resolve_output_folder(spark, output),
    )


def consolidated_ledger_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the feeds into a consolidated ledger with reversal, carry-forward and age columns populated."""
    ledger = store_ledger(
        *read_feeds(spark, data_dir, checked=True),
        PERIOD,
        resolve_output_folder(spark, output),
    )
    return ledger.drop("booked_currency")


def period_close_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the period close end to end, from the feeds to all four reports, and return its control totals."""
    return close_period(
        *read_feeds(spark, data_dir, checked=True),
        PERIOD,
        resolve_output_folder(spark, output),
        CURRENCY,
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reconciliation status from account to country to currency."""
    return build_status_rollup(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "account_mapping")
    )


def report_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger items excluded from the summary or the ageing report, with the reason."""
    return ageing.find_report_omissions(read_ledger(spark, data_dir))


def top_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest long-outstanding items per account and currency."""
    return ageing.top_open_items(read_ledger(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of matched items, weighted by amount."""
    return monetary_unit_sample(read_ledger(spark, data_dir))


def ageing_month_end_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age profile of open items as of each past month end."""
    return ageing.month_end_trend(
        build_core_items(*read_feeds(spark, data_dir), "loaded_at"), MONTH_ENDS
    )


def open_item_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily roll-forward of open items: brought forward, added, cleared and carried forward."""
    return positions.open_item_rollforward(
        build_core_items(*read_feeds(spark, data_dir), "loaded_at")
    )


def account_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each account's open items explain the difference between its ledger and its statements."""
    return positions.compute_account_proof(reconcile(*read_feeds(spark, data_dir)))


def daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running position in the ledger and at the correspondent bank."""
    return positions.compute_daily_position(
        build_core_items(*read_feeds(spark, data_dir))
    )


def settlement_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement lag per account: the number of days its bank takes to book a payment."""
    return positions.settlement_lag_profile(
        build_core_items(*read_feeds(spark, data_dir), "entry_date")
    )
