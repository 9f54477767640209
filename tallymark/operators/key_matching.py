"""Apply a single match rule using set operations, to evaluate it before adding it to a cascade."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallymark.functions.text import quoted
from tallymark.operators.cascade import MatchRule, with_rule_key
from tallymark.operators.items import BOTH_SIDES_MASK, SIDE_BITMASK
from tallymark.scale.skew import lookup_join


def find_matched_keys(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the rule's distinct keys that occur on both sides, using the GL column names."""
    keyed_items, key_columns = with_rule_key(items, rule)
    side_masks = (
        keyed_items.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(expr(f"bit_or({SIDE_BITMASK}) AS sides"))
    )
    return (
        side_masks.filter(f"sides = {BOTH_SIDES_MASK}")
        .select(*key_columns)
        .toDF(*rule.gl_columns)
    )


def _filter_by_keys(items: DataFrame, rule: MatchRule, how: str) -> DataFrame:
    keyed_items, key_columns = with_rule_key(items, rule)
    return lookup_join(
        keyed_items, find_matched_keys(items, rule).toDF(*key_columns), key_columns, how
    ).select(*map(quoted, items.columns))


def get_matched_items(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the items from both sides that the rule matches, tagged with the rule name."""
    return _filter_by_keys(items, rule, "left_semi").withColumn(
        "matching_rule", lit(rule.name)
    )


def get_unmatched_items(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the items from both sides that the rule does not match."""
    return _filter_by_keys(items, rule, "left_anti")
