"""Fallback matching queries for items that the cascade left open."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import IS_OPEN
from tallymark.operators import narratives
from tallymark.operators.cascade import open_items, reconcile
from tallymark.operators.date_pairing import best_first_pairs, find_maximum_matching
from tallymark.operators.many_to_one import find_split_payments
from tallymark.operators.netting import match_netted_batches
from tallymark.operators.proposals import (
    propose_by_date_window,
    propose_by_narrative_reference,
    by_normalized_reference,
    by_tolerance,
)
from tallymark.operators.typos import by_mistyped_reference
from tallymark.plans.clearing import run_clearing
from tallymark.queries.defaults import resolve_output_folder
from tallymark.scale.skew import materialize_if_large
from tallymark.sources.tables import read_feeds, read_table
from tallymark.storage import run_with_cleanup


def tolerance_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose statement lines with an open posting's reference whose amount differs by a fee or rounding."""
    return by_tolerance(open_items(*read_feeds(spark, data_dir)))


def date_window_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose statement lines for open postings by account, amount and value date window, ignoring references."""
    return propose_by_date_window(open_items(*read_feeds(spark, data_dir)))


def normalized_reference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose statement lines whose reference differs from an open posting's only in case, spacing or punctuation."""
    return by_normalized_reference(open_items(*read_feeds(spark, data_dir)))


def narrative_reference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose statement lines that contain an open posting's reference only in their free-text narrative."""
    return propose_by_narrative_reference(
        open_items(*read_feeds(spark, data_dir), "narrative")
    )


def mistyped_reference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose statement lines with an open posting's amount whose reference differs by a typo."""
    return by_mistyped_reference(open_items(*read_feeds(spark, data_dir)))


def similar_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement lines whose narrative is a near-duplicate of an open posting's, ignoring amount and reference."""
    return narratives.similar_narratives(
        open_items(*read_feeds(spark, data_dir), "narrative")
    )


def split_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-to-many and many-to-one matches between postings and statement lines that share a reference."""
    return find_split_payments(reconcile(*read_feeds(spark, data_dir)).filter(IS_OPEN))


def netted_batch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of open postings settled as a net amount by one statement line that does not reference them."""
    return run_with_cleanup(
        spark,
        lambda: match_netted_batches(
            open_items(*read_feeds(spark, data_dir), "narrative")
        ),
    )


def best_first_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily pair competing open items one-to-one, smallest date difference first."""
    return best_first_pairs(
        materialize_if_large(reconcile(*read_feeds(spark, data_dir)).filter(IS_OPEN))
    )


def maximum_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a maximum bipartite matching of open items by amount and date window."""
    return find_maximum_matching(open_items(*read_feeds(spark, data_dir)))


def open_item_clearing_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each item with the rule, decision or fallback matcher that cleared it. Stores remaining breaks separately."""
    reviews = read_table(spark, data_dir, "match_reviews")
    return run_clearing(
        *read_feeds(spark, data_dir, checked=True),
        reviews,
        resolve_output_folder(spark, output)
    )
