"""Jobs that persist sketches and Bloom filters of the feeds and answer queries from them."""

from pyspark.sql import DataFrame

from tallymark.operators.items import build_feed_items, union_feeds
from tallymark.operators.sketches import (
    daily_reference_sketches,
    estimate_reference_counts,
    find_unmatchable_postings,
    line_filter,
)
from tallymark.storage import replace_table


def estimate_distinct_references(
    gl: DataFrame, swift: DataFrame, output: str
) -> DataFrame:
    """Write the ``daily_reference_sketches`` table and use it to estimate distinct reference counts per period."""
    daily_sketches = daily_reference_sketches(union_feeds(gl, swift))
    return estimate_reference_counts(
        replace_table(daily_sketches, output, "daily_reference_sketches")
    )


def prescreen_postings(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, output: str
) -> DataFrame:
    """Write the statement lines' Bloom filter to ``line_filter`` for reuse, and return the postings it rules out."""
    items = build_feed_items(gl, swift, mapping)
    return find_unmatchable_postings(
        items, replace_table(line_filter(items), output, "line_filter")
    )
