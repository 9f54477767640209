"""Debit/credit indicators and amount aggregates. Arguments are column names or other SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallymark.model import CREDIT, DEBIT


def direction(amount: str) -> Column:
    """Return ``Dr`` for a negative amount and ``Cr`` otherwise, including for zero and null."""
    return expr(f"if({amount} < 0, '{DEBIT}', '{CREDIT}')")


def direction_or_null(amount: str) -> Column:
    """Return ``Dr`` for a negative amount, ``Cr`` for a positive amount, and null for zero or null."""
    return expr(
        f"CASE WHEN {amount} < 0 THEN '{DEBIT}' WHEN {amount} > 0 THEN '{CREDIT}' END"
    )


def split_debit_credit(amount: str, indicator: str) -> tuple[Column, Column]:
    """Split an amount into debit and credit columns, with 0 in the unused one. An unknown indicator gives 0 in both."""
    return expr(f"if({indicator} = '{DEBIT}', {amount}, 0)"), expr(
        f"if({indicator} = '{CREDIT}', {amount}, 0)"
    )


def total(amount: str, condition: str = "true") -> Column:
    """Sum the amounts of the rows that match the condition, returning 0 if there are none."""
    return expr(f"coalesce(sum(if({condition}, {amount}, NULL)), 0)")


def count_where(condition: str = "true") -> Column:
    """Count the rows that match the condition."""
    return expr(f"count(if({condition}, 1, NULL))")


def conditional_counts_and_sums(
    amount: str, conditions: dict[str, str]
) -> list[Column]:
    """Build ``<name>_count`` and ``<name>_amount`` aggregates for each named condition."""
    return [
        aggregate
        for name, condition in conditions.items()
        for aggregate in (
            count_where(condition).alias(f"{name}_count"),
            total(amount, condition).alias(f"{name}_amount"),
        )
    ]
