"""Fuzzy-match postings to statement lines whose reference is at edit distance 1 or 2.

References are deduplicated first. Account and amount groups that still have many distinct references are joined on
*signatures*: when a line's reference is split into segments, two edits can change at most two of them. A signature
hashes the reference with two given segments removed, so only near-duplicate references are compared.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymark.functions.money import count_where
from tallymark.functions.text import real_reference
from tallymark.model import IS_GL, IS_SWIFT
from tallymark.operators.date_pairing import GROUP_KEY
from tallymark.operators.items import (
    PAIR_KEY,
    pairing_reference_sql,
    per_side_measures,
    join_pair_items,
)
from tallymark.scale.groups import with_group_totals
from tallymark.scale.skew import key_hash_sql, lookup_join, materialize_if_large, spread
from tallymark.storage import materialize

_SEGMENT_COUNT = 12
# Up to this many references per side, pairwise comparison is cheaper than generating signatures.
SMALL_GROUP_REFERENCE_LIMIT = 64


def _build_signatures(
    references: DataFrame, max_length_delta: int, id_column: str
) -> DataFrame:
    """Return (id, signature) rows, allowing each omitted segment's length to vary by up to ``max_length_delta``."""
    omitted_pairs_sql = ", ".join(
        f"struct({i}, {j})" for i, j in itertools.combinations(range(_SEGMENT_COUNT), 2)
    )
    length_deltas_sql = f"explode(sequence(-{max_length_delta}, {max_length_delta}))"

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * size div {_SEGMENT_COUNT})"

    prefix = f"left(ref, {offset_sql('first')})"
    middle = f"substr(ref, {offset_sql('first + 1')} + 1 + first_growth, {offset_sql('second')} - {offset_sql('first + 1')})"
    suffix = f"right(ref, size - {offset_sql('second + 1')})"
    keyed = references.selectExpr(
        f"first_id AS {id_column}",
        f"{key_hash_sql(GROUP_KEY)} AS signature",
        "ref",
        "is_few",
    )
    large_group_signatures = (
        spread(keyed.filter("NOT is_few"), id_column)
        .selectExpr("*", f"{length_deltas_sql} AS first_growth")
        .selectExpr("*", f"{length_deltas_sql} AS second_growth")
        .selectExpr("*", "length(ref) - first_growth - second_growth AS size")
        .selectExpr("*", f"inline(array({omitted_pairs_sql})) AS (first, second)")
        .selectExpr(
            id_column,
            f"xxhash64(signature, size, first, second, {prefix}, {middle}, {suffix}) AS signature",
        )
    )
    return (
        keyed.filter("is_few")
        .select(*large_group_signatures.columns)
        .unionByName(large_group_signatures)
    )


def by_mistyped_reference(
    open_items: DataFrame, few_references: int = SMALL_GROUP_REFERENCE_LIMIT
) -> DataFrame:
    """For each posting, propose the line with the same account and amount and the closest reference (1 or 2 edits)."""
    items = open_items.withColumn(
        "ref", real_reference(pairing_reference_sql(1))
    ).dropna(subset=[*GROUP_KEY, "ref"])
    deduplicated = items.groupBy(*GROUP_KEY, "side", "ref").agg(
        count_where().alias("items"), F.min("row_id").alias("first_id")
    )
    references = materialize(
        with_group_totals(
            materialize_if_large(deduplicated),
            GROUP_KEY,
            **per_side_measures("refs", "count", "ref"),
        )
        .filter("gl_refs > 0 AND swift_refs > 0")
        .selectExpr(
            *deduplicated.columns,
            f"greatest(gl_refs, swift_refs) <= {few_references} AS is_few",
        )
    )
    gl_refs = references.filter(IS_GL)
    swift_refs = references.filter(IS_SWIFT)
    # Force a sort-merge join: Spark's size estimates ignore the signature fan-out and could trigger a broadcast.
    candidates = _build_signatures(gl_refs, 1, "gl_id").join(
        _build_signatures(swift_refs, 0, "swift_id").hint("merge"), "signature"
    )
    same_group = " AND ".join(f"posting.{name} = line.{name}" for name in GROUP_KEY)
    best_matches = (
        join_pair_items(
            candidates.select(*PAIR_KEY).distinct(),
            references.withColumnRenamed("first_id", "row_id"),
        )
        .withColumn("edit_distance", expr("levenshtein(posting.ref, line.ref, 2)"))
        .filter(f"edit_distance > 0 AND {same_group}")
        .groupBy(*(f"posting.{name}" for name in (*GROUP_KEY, "ref")))
        .agg(
            expr("min(struct(edit_distance, swift_id)) AS best"),
            F.sum("line.items").alias("candidate_count"),
        )
    )
    return lookup_join(
        items.filter(IS_GL), materialize(best_matches), [*GROUP_KEY, "ref"], "inner"
    ).selectExpr(
        "row_id AS gl_id", "best.swift_id", "best.edit_distance", "candidate_count"
    )
