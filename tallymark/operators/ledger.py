"""Build the consolidated ledger, which turns matching results into the input for reports."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymark.frames import union_by_name
from tallymark.functions.money import split_debit_credit, direction, total
from tallymark.model import HAS_STATUS, IS_GL, IS_OPEN, LEDGER_STATUS
from tallymark.operators.cascade import reconcile
from tallymark.operators.items import ITEM_KEY
from tallymark.operators.pairing import reversal_pairs
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import null_safe_lookup_join, materialize_if_large
from tallymark.storage import materialize_split


@dataclass(frozen=True)
class Period:
    """A reporting period. Items dated before ``start`` are carried forward, and ageing is as of ``report_date``."""

    start: dt.date
    report_date: dt.date

    def __post_init__(self):
        if self.start > self.report_date:
            raise ValueError("A period cannot start after its report date")


def build_consolidated_ledger(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, period: Period
) -> DataFrame:
    """Return one ledger item per feed row, classified by matching status.

    ``booked_currency`` is the entity currency for GL postings and the account currency for statement lines.
    """
    items = reconcile(gl, swift, mapping, "account_name", "entity_currency")
    unmatched, matched = (
        gl.sparkSession.read.schema(items.schema).parquet(path)
        for path in materialize_split(items, IS_OPEN)
    )
    reversal_ids = reversal_pairs(unmatched).selectExpr(
        "side", "explode(array(debit_id, credit_id)) AS row_id", "true AS is_reversal"
    )
    status_expr = f"""CASE
        WHEN NOT {IS_OPEN} THEN '{LEDGER_STATUS["matched"]}'
        WHEN is_reversal THEN '{LEDGER_STATUS["reversal"]}'
        ELSE '{LEDGER_STATUS["unmatched"]}' END"""
    debit, credit = split_debit_credit("dc_amount", "drcr_ind")
    return (
        union_by_name([unmatched.join(reversal_ids, list(ITEM_KEY), "left"), matched])
        .withColumn("drcr_ind", direction("amount"))
        .withColumns({"total_debit": debit, "total_credit": credit})
        .selectExpr(
            *ITEM_KEY,
            "account AS gl_number",
            "account_name AS gl_name",
            "currency",
            "value_date",
            "dc_amount",
            "drcr_ind",
            "total_debit",
            "total_credit",
            f"{status_expr} AS matching_status",
            f"if(value_date < DATE '{period.start}', 'Y', 'N') AS carry_forward",
            f"datediff(DATE '{period.report_date}', value_date) AS ageing",
            f"if({IS_GL}, entity_currency, currency) AS booked_currency",
        )
    )


def monetary_unit_sample(ledger: DataFrame, sample_size: int = 50) -> DataFrame:
    """Return a deterministic sample of each currency's matched items, weighted by amount.

    Absolute amounts are accumulated in ID order and the total is divided into ``sample_size`` equal intervals. An
    item is selected when its cumulative range contains an interval midpoint, so a large item can be hit repeatedly.
    """
    population = ledger.filter(f"{HAS_STATUS['matched']} AND dc_amount <> 0")
    population = population.select("item_id", "gl_number", "currency", "dc_amount")
    currency_totals = population.groupBy("currency").agg(
        total("abs(dc_amount)").alias("population_amount")
    )
    with_totals = null_safe_lookup_join(
        population, materialize_if_large(currency_totals), ["currency"]
    )

    def with_start_offset(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return strategy.preceding(
            rows, ["currency"], ["item_id"], start=("sum", "abs(dc_amount)")
        )

    def cumulative_hits_sql(offset: str) -> str:
        return f"(({offset}) * {2 * sample_size} + population_amount) div (population_amount * 2)"

    start_offset = "coalesce(start, 0)"
    hit_count_expr = f"int({cumulative_hits_sql(f'{start_offset} + abs(dc_amount)')} - {cumulative_hits_sql(start_offset)}) AS hit_count"
    with_offsets = apply_per_group(with_totals, ["currency"], with_start_offset)
    return with_offsets.selectExpr(
        *population.columns, hit_count_expr, "population_amount"
    ).filter("hit_count > 0")
