"""Match items one-to-one by rank: within a key, the k-th item of one FIFO queue pairs with the k-th of the other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from tallymark.functions.text import real_reference
from tallymark.model import IS_GL, IS_OPEN, REFERENCE_PAIRINGS, UNMATCHED
from tallymark.operators.cascade import BLOCKING_KEY, DEFAULT_RULES
from tallymark.operators.items import (
    opposite_side_measure,
    pairing_reference_sql,
    per_side_measures,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group

REVERSAL_KEY = ("own_ref", "account", "dc_amount", "side")


def _fifo_order() -> list:
    return [asc_nulls_last("value_date"), "row_id"]


def match_one_to_one(items: DataFrame, *partner_cols: str) -> DataFrame:
    """Apply the default rules one-to-one in FIFO order; unmatched items fall through to the next rule.

    Adds ``matching_rule``, ``partner_row_id`` and the partner's value of each of ``partner_cols`` as ``partner_<name>``.
    """
    partner_cols = ("row_id", *partner_cols)

    def pair_by_rank(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        rows = rows.selectExpr(
            "*",
            f"'{UNMATCHED}' AS matching_rule",
            *(f"if(false, {name}, NULL) AS partner_{name}" for name in partner_cols),
        )
        side_aggs = {
            alias: expr
            for name in partner_cols
            for alias, expr in per_side_measures(f"_{name}", "max", name).items()
        }
        is_paired = (
            "_ref IS NOT NULL AND gl__row_id IS NOT NULL AND swift__row_id IS NOT NULL"
        )
        is_eligible = " AND ".join(
            [IS_OPEN, *(f"{name} IS NOT NULL" for name in BLOCKING_KEY)]
        )
        for pairing, rule in zip(REFERENCE_PAIRINGS, DEFAULT_RULES):
            rows = rows.withColumn(
                "_ref",
                F.expr(f"if({is_eligible}, {pairing_reference_sql(pairing)}, NULL)"),
            )
            rows = groups.numbered(
                rows, [*BLOCKING_KEY, "_ref", "side"], _fifo_order(), "_place"
            )
            rows = groups.totals(rows, [*BLOCKING_KEY, "_ref", "_place"], **side_aggs)
            updates = {
                f"partner_{name}": opposite_side_measure(f"_{name}")
                for name in partner_cols
            }
            updates["matching_rule"] = f"'{rule.name}'"
            rows = rows.withColumns(
                {
                    name: F.expr(f"if({is_paired}, {expr}, {name})")
                    for name, expr in updates.items()
                }
            )
            rows = rows.drop("_ref", "_place", *side_aggs)
        return rows

    return apply_per_group(items, BLOCKING_KEY, pair_by_rank)


def one_to_one_pairs(items: DataFrame) -> DataFrame:
    """Return one row per matched pair and one per unmatched item, so every item appears exactly once."""
    return (
        match_one_to_one(items)
        .filter(f"{IS_GL} OR {IS_OPEN}")
        .selectExpr(
            f"if({IS_GL}, row_id, NULL) AS gl_id",
            f"if({IS_GL}, partner_row_id, row_id) AS swift_id",
            "matching_rule",
            *BLOCKING_KEY,
        )
    )


def reversal_pairs(open_items: DataFrame) -> DataFrame:
    """Pair open items with the same side, account and reference whose amounts offset, in FIFO order."""
    candidates = (
        open_items.withColumn("own_ref", real_reference(pairing_reference_sql(1)))
        .filter("account IS NOT NULL AND own_ref IS NOT NULL AND amount <> 0")
        .selectExpr(*REVERSAL_KEY, "row_id", "value_date", "amount < 0 AS is_debit")
    )
    ranked = apply_per_group(
        candidates,
        REVERSAL_KEY,
        lambda rows, groups: groups.numbered(
            rows, [*REVERSAL_KEY, "is_debit"], _fifo_order(), "place"
        ),
    )
    return (
        ranked.groupBy(*REVERSAL_KEY, "place")
        .agg(
            F.expr("max(if(is_debit, row_id, NULL)) AS debit_id"),
            F.expr("max(if(is_debit, NULL, row_id)) AS credit_id"),
            F.expr(
                "if(count(value_date) = 2, datediff(max(value_date), min(value_date)), NULL) AS days_apart"
            ),
        )
        .filter("debit_id IS NOT NULL AND credit_id IS NOT NULL")
        .select(
            "side",
            "debit_id",
            "credit_id",
            "account",
            "own_ref",
            "dc_amount",
            "days_apart",
        )
    )
