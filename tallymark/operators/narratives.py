"""Fuzzy-match open postings to open lines on the same account by narrative similarity.

Similarity is the Jaccard index of the word sets. Candidates are generated in two ways, then verified exactly:

* Two similar short texts each have at most two words the other lacks, so they are joined on the hash of their shared
  words. The shortest line under a hash is the best match for every posting, which avoids enumerating all pairs.
* Longer texts are joined on MinHash LSH bands. About 2 in 1,000 pairs exactly at the threshold share no band.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sort_array

from tallymark.functions.money import count_where
from tallymark.functions.text import words
from tallymark.model import IS_GL, IS_SWIFT
from tallymark.operators.items import (
    BOTH_SIDES_MASK,
    ITEM_KEY,
    SIDE_BITMASK,
    join_pair_items,
)
from tallymark.scale.groups import with_group_totals
from tallymark.scale.skew import lookup_join, salted_join, spread
from tallymark.storage import materialize

_MAX_DROPPED_WORDS = 2
# For a pair at the threshold: the collision probability sets the band width, the false negative rate the band count.
_BAND_COLLISION_PROBABILITY = 0.1
_FALSE_NEGATIVE_RATE = 0.002
_MAX_BAND_WIDTH = 32


def _min_overlap_sql(size: str, threshold: Fraction) -> str:
    return f"(({size}) * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"


def _meets_threshold_sql(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    union_size = f"{size} + {other_size} - {overlap}"
    return f"bigint({overlap}) * {threshold.denominator} >= bigint({union_size}) * {threshold.numerator}"


def _find_subset_candidates(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs among short texts. A set's hash is the XOR of its word hashes, so dropping a word is O(1)."""
    subsets = (
        texts.selectExpr(
            *ITEM_KEY,
            "account",
            "size",
            f"size - {_min_overlap_sql('size', threshold)} AS spare",
            "transform(words, word -> xxhash64(word)) AS hashes",
        )
        .withColumn(
            "whole",
            expr(
                "aggregate(hashes, xxhash64(account, 0), (hash, word) -> hash ^ word)"
            ),
        )
        # Positions are 1-based; 0 means no word is dropped.
        .withColumn("first", expr("explode(sequence(0, if(spare > 0, size, 0)))"))
        .withColumn(
            "second",
            expr("explode(sequence(0, if(spare > 1, greatest(first - 1, 0), 0)))"),
        )
        .selectExpr(
            *ITEM_KEY,
            "size",
            "size - int(first > 0) - int(second > 0) AS shared",
            "whole ^ coalesce(get(hashes, first - 1), 0) ^ coalesce(get(hashes, second - 1), 0) AS subset",
        )
    )
    shortest_lines = (
        subsets.filter(IS_SWIFT)
        .groupBy("subset")
        .agg(expr("min(struct(size, row_id)) AS line"))
    )
    return (
        # Force a sort-merge join: Spark's size estimates ignore the subset fan-out and could trigger a broadcast.
        salted_join(subsets.filter(IS_GL), shortest_lines.hint("merge"), ["subset"])
        .filter(_meets_threshold_sql("shared", "size", "line.size", threshold))
        .selectExpr("row_id AS gl_id", "line.row_id AS swift_id")
    )


def _build_lsh_bands(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per text and LSH ``band``.

    ``rest`` counts the text's words that also occur on the account's opposite side, an upper bound on its overlap.
    """
    tokens = texts.select(*ITEM_KEY, "account", explode("words").alias("word"))
    shared_tokens = with_group_totals(
        tokens, ["word", "account"], sides=f"bit_or({SIDE_BITMASK})"
    ).filter(f"sides = {BOTH_SIDES_MASK}")
    overlapping_texts = texts.join(
        shared_tokens.groupBy(*ITEM_KEY).agg(count_where().alias("rest")),
        list(ITEM_KEY),
    )
    band_width = min(
        max(round(math.log(_BAND_COLLISION_PROBABILITY, threshold)), 1), _MAX_BAND_WIDTH
    )
    num_bands = math.ceil(math.log(_FALSE_NEGATIVE_RATE, 1 - threshold**band_width))
    minhashes = ", ".join(
        f"array_min(transform(words, word -> xxhash64(band_no, {seed}, word)))"
        for seed in range(band_width)
    )
    return (
        spread(
            overlapping_texts.filter(f"rest >= {_min_overlap_sql('size', threshold)}"),
            "row_id",
        )
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band_no")
        .selectExpr(
            *ITEM_KEY, "size", "rest", f"xxhash64(account, {minhashes}) AS band"
        )
    )


def _best_verified(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    return (
        join_pair_items(candidates.distinct(), texts)
        .withColumn("shared", expr("size(array_intersect(posting.words, line.words))"))
        .filter(
            f"posting.account = line.account AND {_meets_threshold_sql('shared', 'posting.size', 'line.size', threshold)}"
        )
        .groupBy("gl_id")
        .agg(
            expr(
                "min(struct(-shared / (posting.size + line.size - shared) AS rank, swift_id)) AS best"
            )
        )
        .selectExpr("gl_id", "best.swift_id", "-best.rank AS similarity")
    )


def similar_narratives(open_items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return one line and its exact Jaccard similarity for each open posting with a match at or above the threshold."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    threshold = Fraction(threshold).limit_denominator(10_000)
    min_long_size = math.ceil((_MAX_DROPPED_WORDS + 1) / (1 - threshold))
    tokenized = materialize(
        open_items.filter(
            "account IS NOT NULL AND narrative RLIKE '[A-Za-z0-9]'"
        ).select(*ITEM_KEY, "account", sort_array(words("narrative")).alias("words"))
    )
    # Deduplicate word sets per side and account, keeping the lowest row_id as the representative.
    deduplicated = tokenized.groupBy("side", "account", "words").agg(
        F.min("row_id").alias("row_id")
    )
    texts = materialize(deduplicated.withColumn("size", F.size("words")))
    short_candidates = _find_subset_candidates(
        texts.filter(f"size < {min_long_size}"), threshold
    )

    bands = materialize(
        _build_lsh_bands(
            texts.filter(f"size >= {math.ceil(min_long_size * threshold)}"), threshold
        )
    )
    bucket_key = ["band", "line_size", "line_rest"]
    line_bands = bands.filter(IS_SWIFT).selectExpr(
        "band", "size AS line_size", "rest AS line_rest", "row_id AS swift_id"
    )
    buckets = line_bands.groupBy(*bucket_key).agg(
        F.min("swift_id").alias("first_id"), count_where().alias("lines")
    )
    bucket_hits = (
        lookup_join(bands.filter(IS_GL), buckets, ["band"], "inner")
        .filter(f"greatest(size, line_size) >= {min_long_size}")
        .filter(
            _meets_threshold_sql(
                "least(rest, line_rest)", "size", "line_size", threshold
            )
        )
        .withColumnRenamed("row_id", "gl_id")
    )
    # A bucket's first line resolves clusters of near-duplicates; only postings still unmatched try its other lines.
    first_candidates = bucket_hits.selectExpr("gl_id", "first_id AS swift_id")
    matches = materialize(
        _best_verified(short_candidates.unionByName(first_candidates), texts, threshold)
    )
    unmatched = bucket_hits.filter("lines > 1").join(matches, "gl_id", "left_anti")
    fallback_candidates = salted_join(
        unmatched.select("gl_id", *bucket_key), line_bands, bucket_key
    ).select("gl_id", "swift_id")
    matches = matches.unionByName(
        _best_verified(fallback_candidates, texts, threshold)
    ).withColumnRenamed("gl_id", "row_id")
    matches_by_words = (
        texts.filter(IS_GL)
        .join(matches, "row_id")
        .select("account", "words", "swift_id", "similarity")
    )
    proposals = lookup_join(
        tokenized.filter(IS_GL),
        materialize(matches_by_words),
        ["account", "words"],
        "inner",
    )
    return proposals.selectExpr("row_id AS gl_id", "swift_id", "similarity")
