"""Many-to-one matching: find open items settled by a single item on the other side with the same reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymark.functions.text import real_reference
from tallymark.model import MONEY_TYPE
from tallymark.operators.items import (
    BOTH_SIDES_MASK,
    ITEM_KEY,
    SIDE_BITMASK,
    explode_pairings,
    per_side_measures,
    with_references,
)
from tallymark.scale.groups import with_group_totals
from tallymark.scale.skew import salted_join

_SHARED_REFERENCE_KEY = ("ref", "account", "pairing")


def _explode_real_references(open_items: DataFrame) -> DataFrame:
    return explode_pairings(
        with_references(open_items.dropna(subset=["account", "amount"]), real_reference)
    )


def find_split_payments(open_items: DataFrame) -> DataFrame:
    """Find groups with the same account and valid reference where one item equals the sum of several opposite items."""
    measures = {
        **per_side_measures("count", "count"),
        **per_side_measures("first", "min"),
        **per_side_measures("total", "sum", "amount"),
    }
    return (
        _explode_real_references(open_items)
        .groupBy(*_SHARED_REFERENCE_KEY)
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .filter(
            "least(gl_count, swift_count) = 1 AND gl_count + swift_count > 2 AND gl_total = swift_total"
        )
        .selectExpr(
            "pairing",
            "account",
            "ref AS shared_ref",
            "gl_count",
            "swift_count",
            "gl_first AS first_gl_id",
            "swift_first AS first_swift_id",
            f"CAST(gl_total AS {MONEY_TYPE}) AS amount",
        )
    )


def exclude_shared_references(open_items: DataFrame) -> DataFrame:
    """Drop items that share an account and a valid reference with an open item on the other side."""
    item_references = _explode_real_references(open_items).select(
        *ITEM_KEY, *_SHARED_REFERENCE_KEY
    )
    shared_references = with_group_totals(
        item_references, _SHARED_REFERENCE_KEY, sides=f"bit_or({SIDE_BITMASK})"
    ).filter(f"sides = {BOTH_SIDES_MASK}")
    return open_items.join(
        shared_references.select(*ITEM_KEY), list(ITEM_KEY), "left_anti"
    )


def split_members(open_items: DataFrame, pairing: int) -> DataFrame:
    """Return the items in split payments for one pairing, each with its group's first GL and SWIFT IDs."""
    split_payments = (
        find_split_payments(open_items)
        .filter(f"pairing = {pairing}")
        .withColumnRenamed("shared_ref", "ref")
    )
    members = salted_join(
        _explode_real_references(open_items).filter(f"pairing = {pairing}"),
        split_payments.drop("amount"),
        _SHARED_REFERENCE_KEY,
    )
    return members.select(*ITEM_KEY, "first_gl_id", "first_swift_id")
