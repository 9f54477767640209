"""Cluster near-duplicate documents into connected components by the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node. Nodes are assigned to LSH buckets, one per band of their
HyperMinHash registers, and edges are found in two passes. Neither enumerates all pairs in a cluster of duplicates:

1. Compare each bucket member with the bucket's pivot, its most representative node. This resolves nearly every bucket.
2. In buckets that still span multiple components, compare members of different components. For members of large
   buckets, an exact prefix filter on their rarest shingles prunes pairs that cannot reach the threshold.

Each candidate pair is filtered by its estimated similarity from the sketches, then verified on the full shingle sets.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, monotonically_increasing_id

from tallymark.llm import hyperminhash
from tallymark.llm.arrays import to_list_array, flatten_binary
from tallymark.llm.corpus import (
    KEEP_ORDER_FIELDS,
    select_keyed_texts,
    map_blocks,
    select_one_row_per_key,
)
from tallymark.llm.words import tokenize_on_whitespace
from tallymark.scale.components import replace_with_roots, connected_components
from tallymark.scale.skew import salted_join
from tallymark.storage import run_with_cleanup, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two texts match if the Jaccard similarity of their shingles is at least ``threshold``.

    Buckets with more than ``crowd`` members use the prefix filter. This affects performance, not the matches.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    crowd: int = 16

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def _unpack_registers(column: pa.Array) -> np.ndarray:
    return (
        flatten_binary(column)[0]
        .view(np.uint16)
        .reshape(-1, hyperminhash.NUM_REGISTERS)
    )


def _compute_sketches(
    likeness: SimilarityConfig, keys: pa.Array, ids: pa.Array, texts: pa.Array
) -> tuple:
    shingle_sets = tokenize_on_whitespace(texts).shingle_sets(likeness.shingle_words)
    digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
    return (
        keys,
        ids,
        [len(shingles) for shingles in shingle_sets],
        digests,
        [row.tobytes() for row in hyperminhash.sketch(shingle_sets)],
    )


def _compute_shingle_sets(
    likeness: SimilarityConfig, nodes: pa.Array, texts: pa.Array
) -> tuple:
    shingle_sets = tokenize_on_whitespace(texts).shingle_sets(likeness.shingle_words)
    return nodes, to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        np.array([len(shingles) for shingles in shingle_sets]),
    )


def _compute_band_keys(
    likeness: SimilarityConfig, nodes: pa.Array, registers: pa.Array
) -> tuple:
    keys = hyperminhash.band_keys(
        _unpack_registers(registers), hyperminhash.band_width(likeness.threshold)
    )
    return keys.ravel(), np.repeat(nodes.to_numpy(), keys.shape[1])


def _filter_candidate_pairs(
    likeness: SimilarityConfig,
    ones: pa.Array,
    others: pa.Array,
    *sketches: pa.StructArray,
) -> tuple:
    left, right = (
        (
            _unpack_registers(side.field("registers")),
            side.field("n_shingles").to_numpy(),
        )
        for side in sketches
    )
    is_candidate = hyperminhash.may_reach_threshold(
        likeness.threshold, *hyperminhash.estimate_jaccard(*left, *right)
    )
    return ones.filter(is_candidate), others.filter(is_candidate)


def _bucket_members(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per ``bucket`` and ``node``, with the bucket's size (``members``) and ``pivot``.

    Singleton buckets are dropped. The pivot is the member whose buckets have the largest total size.
    """
    banded = map_blocks(
        nodes.select("node", "registers"),
        partial(_compute_band_keys, likeness),
        "bucket long, node long",
    )
    banded = materialize(banded)
    bucket_sizes = materialize(
        banded.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    total_bucket_size = expr("sum(members) OVER (PARTITION BY node)")
    members = materialize(
        salted_join(banded, bucket_sizes, ["bucket"]).withColumn(
            "company", total_bucket_size
        )
    )
    pivots = materialize(
        members.groupBy("bucket").agg(expr("max(struct(company, node)).node AS pivot"))
    )
    return salted_join(members.drop("company"), pivots, ["bucket"])


def _join_endpoint_values(pairs: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    """Join ``value`` onto both endpoints of each pair. The ``other`` join is salted because pivots can be hot keys."""
    with_other = salted_join(
        pairs, nodes.selectExpr("node AS other", f"{value} AS of_other"), ["other"]
    )
    with_both = with_other.join(
        nodes.selectExpr("node AS one", f"{value} AS of_one"), "one"
    )
    return with_both.select("one", "other", "of_one", "of_other")


def _confirmed(
    pairs: DataFrame, profiles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold. Full shingle sets are joined only for pairs that pass the sketch filter."""
    with_sketches = _join_endpoint_values(
        materialize(pairs.distinct()), profiles, "struct(registers, n_shingles)"
    )
    candidates = materialize(
        map_blocks(
            with_sketches,
            partial(_filter_candidate_pairs, likeness),
            "one long, other long",
        )
    )
    numerator, denominator = likeness.ratio
    meets_threshold = f"{numerator + denominator}L * size(array_intersect(of_one, of_other)) >= {numerator}L * (size(of_one) + size(of_other))"
    return materialize(
        _join_endpoint_values(candidates, profiles, "shingles")
        .filter(meets_threshold)
        .select("one", "other")
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return replace_with_roots(
        df.withColumn("component", col("node")), "component", roots
    )


def _build_prefix_index(profiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build an inverted index of each node's prefix: the shingles that could be the rarest it shares with a match.

    ``room`` is the size of the largest set that can still match using this shingle and the more frequent ones (Xiao
    et al., "Efficient similarity joins for near duplicate detection", 2008). Nodes with too many unique shingles to
    match anything are not indexed.
    """
    postings = profiles.selectExpr(
        "node", "component", "n_shingles AS size", "explode(shingles) AS list"
    )
    shared_shingles = materialize(
        postings.groupBy("list").agg(count("*").alias("holders")).filter("holders > 1")
    )
    numerator, denominator = likeness.ratio
    suffix_length = "row_number() OVER (PARTITION BY node ORDER BY holders DESC, list)"
    entries = salted_join(postings, shared_shingles, ["list"]).selectExpr(
        "list",
        "node",
        "component",
        "size",
        f"{suffix_length} * {numerator + denominator}L DIV {numerator} - size AS room",
    )
    return entries.filter(f"room * {denominator} >= size * {numerator}")


def _cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Return pairs from different components that share a posting list and fit each other's size bound (``room``).

    Only nodes outside a list's largest component probe the index, so a single-component list generates no pairs.
    """
    component_stats = entries.groupBy("list", "component").agg(
        count("*").alias("nodes"), F.min("size").alias("size")
    )
    list_stats = component_stats.groupBy("list").agg(
        expr("max(struct(nodes, component)).component AS largest"),
        F.min("size").alias("smallest"),
        count("*").alias("components"),
    )
    probes = materialize(
        salted_join(entries, materialize(list_stats.filter("components > 1")), ["list"])
        .filter("component <> largest AND room >= smallest")
        .selectExpr("list", "largest", "struct(node, component, size, room) AS seeker")
    )
    return (
        salted_join(entries, probes, ["list"])
        .filter(
            "(component = largest OR component < seeker.component) AND size <= seeker.room AND seeker.size <= room"
        )
        .selectExpr("seeker.node AS one", "node AS other")
    )


def _remaining_candidate_pairs(
    non_pivots: DataFrame,
    profiles: DataFrame,
    roots: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the candidate pairs that could still merge two components after the pivot comparisons."""
    assigned = materialize(
        _with_component(non_pivots.filter("members > 2").drop("pivot"), roots)
    )
    mixed_buckets = (
        assigned.groupBy("bucket")
        .agg(expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    unresolved = materialize(
        salted_join(
            assigned, materialize(mixed_buckets), ["bucket"], "left_semi"
        ).selectExpr(
            "*", f"max(members) OVER (PARTITION BY node) > {likeness.crowd} AS in_crowd"
        )
    )
    large_bucket_profiles = materialize(
        profiles.join(
            unresolved.filter("in_crowd").select("node", "component").distinct(), "node"
        )
    )
    # The prefix filter covers all pairs of its nodes, so skip small buckets that contain only those nodes.
    small_bucket_entries = (
        unresolved.filter(col("members") <= likeness.crowd)
        .selectExpr("*", "min(in_crowd) OVER (PARTITION BY bucket) AS is_covered")
        .filter("NOT is_covered")
        .selectExpr("bucket AS list", "node", "component", "0L AS size", "0L AS room")
    )
    return _cross_component_pairs(
        materialize(
            small_bucket_entries.unionByName(
                _build_prefix_index(large_bucket_profiles, likeness)
            )
        )
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each node's ``set_key``, ``first`` row and connected ``component``."""
    members = run_with_cleanup(
        texts.sparkSession, partial(_bucket_members, nodes, likeness)
    )
    candidate_nodes = materialize(
        nodes.join(members, "node", "left_semi").drop("set_key")
    )
    shingle_sets = map_blocks(
        texts.join(candidate_nodes.select("node", "first.row_key"), "row_key")
        .select("node", "text")
        .dropDuplicates(["node"]),
        partial(_compute_shingle_sets, likeness),
        "node long, shingles array<long>",
    )
    profiles = materialize(shingle_sets.join(candidate_nodes.drop("first"), "node"))

    non_pivots = members.filter("node <> pivot")
    edges = _confirmed(
        non_pivots.selectExpr("node AS one", "pivot AS other"), profiles, likeness
    )
    roots = materialize(connected_components(edges))
    extra_edges = _confirmed(
        _remaining_candidate_pairs(non_pivots, profiles, roots, likeness),
        profiles,
        likeness,
    )
    if not extra_edges.isEmpty():
        roots = materialize(connected_components(edges.unionByName(extra_edges)))
    return materialize(_with_component(nodes.select("node", "set_key", "first"), roots))


def _assign_duplicate_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    schema = (
        "row_key binary, doc_id long, n_shingles long, set_key binary, registers binary"
    )
    sketches = materialize(
        map_blocks(texts, partial(_compute_sketches, likeness), schema)
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(
            expr(f"min(struct({KEEP_ORDER_FIELDS})) AS first"),
            first("registers").alias("registers"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(texts, nodes, likeness)
    canonical_rows = materialize(
        components.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    canonical_by_set = salted_join(
        components.select("set_key", "component"), canonical_rows, ["component"]
    )
    return salted_join(
        sketches.drop("registers"), canonical_by_set, ["set_key"], "left"
    ).selectExpr(
        "row_key",
        "doc_id",
        "n_shingles",
        "if(keeper IS NULL, doc_id, keeper.doc_id) AS component_id",
        "keeper IS NULL OR keeper.row_key = row_key AS stays",
    )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` (whether the row
    has that id).

    Text is split on ASCII whitespace and only A-Z are lowercased. Shingles are compared as 64-bit hashes. Every match
    is verified; the false negative rate is a few per million at the threshold and far lower for more similar pairs.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no shingles, matches nothing
    and is kept. Duplicate rows get identical results. Null ids sort last. Other columns are ignored. Empty input
    produces empty output.
    """
    assignments = run_with_cleanup(
        docs.sparkSession, partial(_assign_duplicate_groups, docs, likeness)
    )
    return assignments.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id, even when ids or entire rows are duplicated."""
    return select_one_row_per_key(
        docs,
        run_with_cleanup(
            docs.sparkSession, partial(_assign_duplicate_groups, docs, likeness)
        ).filter("stays"),
    )
