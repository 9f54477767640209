"""Status summaries of the consolidated ledger."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymark.functions.money import conditional_counts_and_sums, count_where, total
from tallymark.functions.text import sql_string_array
from tallymark.model import GL, HAS_STATUS, LEDGER_HEADERS, SIDES, SWIFT
from tallymark.operators.enrich import join_first_mapping
from tallymark.scale.skew import materialize_if_large
from tallymark.sources.tables import require_columns


@dataclass(frozen=True)
class Measure:
    """A sum of the ``amount`` column and a row count, both filtered by the SQL condition in ``items``."""

    name: str
    heading: str
    items: str
    amount: str = "dc_amount"


# Count condition for each amount column. Debit and credit sums include all values; their counts only positive ones.
_COUNT_CONDITIONS = {
    "dc_amount": "true",
    "total_debit": "total_debit > 0",
    "total_credit": "total_credit > 0",
}

_MATCHED, _UNMATCHED = (
    f"{HAS_STATUS[status]} AND carry_forward = 'N'"
    for status in ("matched", "unmatched")
)
_OLD_MATCHED, _OLD_UNMATCHED = (
    f"{HAS_STATUS[status]} AND carry_forward = 'Y'"
    for status in ("matched", "unmatched")
)
_IS_REVERSAL = HAS_STATUS["reversal"]

# Summary measures in report order. Each heading is suffixed with "Amount" or "Count".
MEASURES = (
    Measure("matched", "Matched_DC_", _MATCHED),
    Measure("unmatched", "Unmatched_DC_", _UNMATCHED),
    Measure("debit_matched", "Debit_Matched_", _MATCHED, "total_debit"),
    Measure("debit_unmatched", "Debit_Unmatched_", _UNMATCHED, "total_debit"),
    Measure("credit_matched", "Credit_Matched_", _MATCHED, "total_credit"),
    Measure("credit_unmatched", "Credit_Unmatched_", _UNMATCHED, "total_credit"),
    Measure("reversal", "Reversal", _IS_REVERSAL),
    Measure("debit_reversal", "Debit-Reversal", _IS_REVERSAL, "total_debit"),
    Measure("credit_reversal", "Credit-Reversal", _IS_REVERSAL, "total_credit"),
    Measure("carry_forward_matched", "Carry-ForwardMatched", _OLD_MATCHED),
    Measure("carry_forward_unmatched", "Carry-ForwardUnmatched", _OLD_UNMATCHED),
)
SUMMARY_HEADINGS = {
    **LEDGER_HEADERS,
    **{
        f"{m.name}_{suffix.lower()}": m.heading + suffix
        for m in MEASURES
        for suffix in ("Amount", "Count")
    },
}
SUMMARY_COLUMNS = (
    "gl_number",
    "side",
    "matching_status",
    "carry_forward",
    *_COUNT_CONDITIONS,
)


def aggregate_both_sides(
    totals: DataFrame, keys: Sequence[str], measures: dict[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate to one row per key and side, with zeros where a side has no rows or the key contains a null.

    Each measure is a conditional sum of a column of ``totals``. Rows are exploded to both sides but contribute only
    to their own, which fills in missing sides without a second scan or a join.
    """
    base_condition = " AND ".join(
        ["own_side = side", *(f"{key} IS NOT NULL" for key in keys)]
    )
    exploded = totals.withColumnRenamed("side", "own_side").selectExpr(
        "*", f"explode({sql_string_array(SIDES)}) AS side"
    )
    sums = (
        total(column, f"{base_condition} AND {condition}").alias(name)
        for name, (column, condition) in measures.items()
    )
    return exploded.groupBy(*keys, "side").agg(*sums)


def build_account_summary(
    ledger: DataFrame,
    keys: Sequence[str] = ("gl_number",),
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Aggregate matched, unmatched, reversal and carry-forward measures per account and side.

    Reversals are reported on the opposite side. Amounts are summed across currencies unless ``keys`` includes currency.
    """
    require_columns(ledger, [*keys, *SUMMARY_COLUMNS], "The consolidated ledger")
    opposite_side_sql = (
        f"CASE side WHEN '{GL}' THEN '{SWIFT}' WHEN '{SWIFT}' THEN '{GL}' END"
    )
    report_side = expr(f"if({_IS_REVERSAL}, {opposite_side_sql}, side) AS side")
    totals = ledger.groupBy(*keys, report_side, "matching_status", "carry_forward").agg(
        *(F.sum(amount).alias(amount) for amount in _COUNT_CONDITIONS),
        *(
            count_where(condition).alias(f"{amount}_count")
            for amount, condition in _COUNT_CONDITIONS.items()
        ),
    )
    measure_specs = {}
    for measure in measures:
        measure_specs[f"{measure.name}_amount"] = (measure.amount, measure.items)
        measure_specs[f"{measure.name}_count"] = (
            f"{measure.amount}_count",
            measure.items,
        )
    return aggregate_both_sides(totals, keys, measure_specs)


def build_status_rollup(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up counts, amounts and match rate by account, country and currency, never summing across currencies."""
    account_totals = ledger.groupBy("currency", "gl_number").agg(
        count_where().alias("item_count"),
        *conditional_counts_and_sums("dc_amount", HAS_STATUS),
    )
    measures = account_totals.columns[2:]
    keys = ["currency", "country", "gl_number"]
    with_country = join_first_mapping(
        materialize_if_large(account_totals),
        mapping,
        "gl_number",
        "account_number",
        ["country"],
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'account' WHEN 1 THEN 'country' ELSE 'currency' END AS level_name"
    return (
        with_country.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(expr(level_sql), *(total(name).alias(name) for name in measures))
        .selectExpr(
            "level_name", *keys, *measures, "matched_count / item_count AS match_rate"
        )
    )
