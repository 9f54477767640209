"""Audit the rule cascade: match groups, suspect matches, rule statistics and break reasons."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, trunc

from tallymark.functions.money import count_where, total
from tallymark.functions.text import real_reference
from tallymark.model import (
    IS_GL,
    IS_OPEN,
    IS_SWIFT,
    REFERENCE_PAIRINGS,
    PLACEHOLDER_REFERENCE,
)
from tallymark.operators.cascade import (
    BLOCKING_KEY,
    DEFAULT_RULES,
    MATCH_GROUP_KEY,
    apply_cascades,
    matched_in_blocks,
)
from tallymark.operators.items import (
    BOTH_SIDES_MASK,
    ITEM_KEY,
    SIDE_BITMASK,
    opposite_side_measure,
    per_side_measures,
    with_references,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import materialize_if_large


def build_match_groups(items: DataFrame) -> DataFrame:
    """Return one row per match group under the default rules, with counts and totals for both sides."""
    matched = apply_per_group(items, BLOCKING_KEY, matched_in_blocks).filter(
        f"NOT {IS_OPEN}"
    )
    match_groups = matched.groupBy("matching_rule", "match_ref", *BLOCKING_KEY).agg(
        count_where(IS_GL).alias("gl_count"),
        count_where(IS_SWIFT).alias("swift_count"),
        total("amount", IS_GL).alias("gl_total"),
        total("amount", IS_SWIFT).alias("swift_total"),
        count_distinct("account").alias("account_count"),
    )
    return match_groups.selectExpr("*", "gl_total = swift_total AS balanced")


def suspect_matches(items: DataFrame) -> DataFrame:
    """Return items matched on a placeholder reference, or whose group's sides differ in account, sign or item count."""

    def add_match_group_stats(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        rows = matched_in_blocks(rows, groups).filter(f"NOT {IS_OPEN}")
        rows = groups.totals(
            rows, [*MATCH_GROUP_KEY, "account"], account_sides=f"bit_or({SIDE_BITMASK})"
        )
        return groups.totals(
            rows,
            MATCH_GROUP_KEY,
            debit_sides=f"bit_or(if(amount < 0, {SIDE_BITMASK}, 0))",
            credit_sides=f"bit_or(if(amount < 0, 0, {SIDE_BITMASK}))",
            surplus=f"sum(if({IS_GL}, 1, -1))",
        )

    flags = {
        "on_placeholder": f"match_ref IN ('', '{PLACEHOLDER_REFERENCE}')",
        "other_account": f"account IS NULL OR account_sides <> {BOTH_SIDES_MASK}",
        "opposite_sign": f"if(amount < 0, debit_sides, credit_sides) <> {BOTH_SIDES_MASK}",
        "uneven": "surplus <> 0",
    }
    flagged = apply_per_group(items, BLOCKING_KEY, add_match_group_stats).selectExpr(
        *ITEM_KEY,
        "matching_rule",
        "account",
        "amount",
        *(f"{condition} AS {name}" for name, condition in flags.items()),
    )
    return flagged.filter(" OR ".join(flags))


def compute_rule_hit_rates(labelled: DataFrame) -> DataFrame:
    """Return each matching rule's item count, amount and share of items per month, currency and side."""
    month = trunc("value_date", "month").alias("value_month")
    rule_totals = labelled.groupBy(month, "currency", "side", "matching_rule").agg(
        count_where().alias("item_count"), total("dc_amount").alias("dc_amount")
    )
    return rule_totals.selectExpr(
        "*",
        "item_count / sum(item_count) OVER (PARTITION BY value_month, currency, side) AS item_share",
    )


def rule_order_impact(items: DataFrame) -> DataFrame:
    """Summarize every permutation of the default rules, counting items labelled differently from the default order."""
    rules = dict(zip(map(str, REFERENCE_PAIRINGS), DEFAULT_RULES))
    rule_orders = ["".join(order) for order in itertools.permutations(rules)]
    cascades = {
        f"label_{order}": [rules[pairing] for pairing in order] for order in rule_orders
    }
    labelled = apply_per_group(
        items, BLOCKING_KEY, lambda rows, groups: apply_cascades(rows, groups, cascades)
    )
    outcomes = labelled.groupBy("side", *cascades).agg(
        count_where().alias("items"), total("dc_amount").alias("dc_amount")
    )
    stack_args = ", ".join(f"'{order}', label_{order}" for order in rule_orders)
    return (
        outcomes.selectExpr(
            "*",
            f"stack({len(rule_orders)}, {stack_args}) AS (rule_order, matching_rule)",
        )
        .groupBy("rule_order", "side", "matching_rule")
        .agg(
            total("items").alias("item_count"),
            total("dc_amount").alias("dc_amount"),
            total("items", f"matching_rule <> label_{rule_orders[0]}").alias(
                "moved_count"
            ),
        )
    )


# Break reasons that involve a near match, most likely first, mapped to the columns the near match must agree on.
_NEAR_MATCH_KEYS = {
    "counterpart_taken": BLOCKING_KEY,
    "currency_differs": ("dc_amount",),
    "amount_differs": (),
}


def break_reasons(labelled: DataFrame) -> DataFrame:
    """Return each open item's most likely break reason, using near matches (opposite-side items with its reference)."""
    missing_field_sql = """CASE
        WHEN amount IS NULL THEN 'no_amount'
        WHEN currency IS NULL THEN 'no_currency'
        WHEN coalesce(ref_1, ref_2) IS NULL THEN 'no_reference' END"""
    reference_args = ", ".join(
        f"{pairing}, ref_{pairing}" for pairing in REFERENCE_PAIRINGS
    )
    # Keep one row for an item without references, using a pairing value that cannot match the opposite side.
    fallback_args = (
        f"-{SIDE_BITMASK}, if(coalesce(ref_1, ref_2) IS NULL, string(row_id), NULL)"
    )
    item_refs = with_references(
        materialize_if_large(labelled), real_reference
    ).selectExpr(
        *ITEM_KEY,
        *BLOCKING_KEY,
        f"{IS_OPEN} AS is_open",
        f"{missing_field_sql} AS own_fault",
        f"stack({len(REFERENCE_PAIRINGS) + 1}, {reference_args}, {fallback_args}) AS (pairing, ref)",
    )

    def find_near_matches(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        # Go from the coarsest key to the finest, so groups without an open item are filtered out early.
        for reason, key_cols in reversed(_NEAR_MATCH_KEYS.items()):
            rows = groups.totals(
                rows,
                ["ref", "pairing", *key_cols],
                has_open="max(is_open)",
                **per_side_measures(reason, "min"),
            )
            rows = rows.filter("has_open").drop("has_open")
        return rows.filter("is_open")

    near_matches = (
        apply_per_group(
            item_refs.filter("ref IS NOT NULL"), ["ref", "pairing"], find_near_matches
        )
        .groupBy(*ITEM_KEY, "own_fault")
        .agg(
            *(
                expr(f"min({opposite_side_measure(reason)}) AS {reason}")
                for reason in _NEAR_MATCH_KEYS
            )
        )
    )
    reason_cases = " ".join(
        f"WHEN {reason} IS NOT NULL THEN '{reason}'" for reason in _NEAR_MATCH_KEYS
    )
    return near_matches.selectExpr(
        *ITEM_KEY,
        f"coalesce(own_fault, CASE {reason_cases} END, 'no_counterpart') AS reason",
        f"if(own_fault IS NULL, coalesce({', '.join(_NEAR_MATCH_KEYS)}), NULL) AS relative_id",
    )
