"""Test near deduplication against all-pairs comparison, and check the statistical properties of the sketches."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallymark.llm import hyperminhash, near_duplicates, queries, sql
from tallymark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    run_duckdb,
    replace_random_words,
    random_text,
    shingles,
)
from tests.support import assert_same_rows, rows_of


def brute_force_near_duplicates(rows):
    shingle_sets = [
        shingles(re.findall(r"[^ \t-\r]+", ascii_lower(text))) for _, text in rows
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 4 * len(shingle_sets[i] & shingle_sets[j]) >= 3 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components):
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }


def assert_matches_brute_force(spark, rows, config=SimilarityConfig()):
    assert_same_rows(
        rows_of(near_duplicate_groups(documents(spark, rows), config)),
        brute_force_near_duplicates(rows),
    )


def build_sketch_pairs(n_pairs, n_shared, n_exclusive):
    hashes = np.random.default_rng(n_shared).integers(
        0, 1 << 64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    sides = (hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:])
    return [hyperminhash.sketch(list(np.sort(side))) for side in sides], np.full(
        n_pairs, n_shared + n_exclusive
    )


@pytest.mark.parametrize("shared", [6, 60, 600, 6000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(shared):
    (left, right), sizes = build_sketch_pairs(400, shared, shared // 6)
    estimates, buckets = hyperminhash.estimate_jaccard(left, sizes, right, sizes)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert hyperminhash.may_reach_threshold(0.75, estimates, buckets).all()
    width = hyperminhash.band_width(0.75)
    assert (
        (hyperminhash.band_keys(left, width) == hyperminhash.band_keys(right, width))
        .any(axis=1)
        .all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    (left, right), sizes = build_sketch_pairs(4000, 0, 1000)
    collisions = ((left == right) & (left > 0)).sum()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes).sum(), rel=0.2
    )
    assert not hyperminhash.may_reach_threshold(
        0.75, *hyperminhash.estimate_jaccard(left, sizes, right, sizes)
    ).any()


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = random_text(1, 400).split()
    chain_rows = [
        (100 + step, " ".join(words[12 * step : 12 * step + 100])) for step in range(20)
    ]
    boundary_rows = [
        (50, random_text(2, 104)),
        (51, random_text(2, 79)),
        (52, random_text(3, 104)),
        (53, random_text(3, 78)),
    ]
    extreme_length_rows = [
        (60, "ONE"),
        (61, "one two"),
        (62, "One\ttwo"),
        (63, "É"),
        (64, "é"),
        (65, replace_random_words(LONG_TEXT, 1, 500)),
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + chain_rows + boundary_rows + extreme_length_rows
    )


@pytest.mark.parametrize("crowd", [2, 1000], ids=["prefix filter", "buckets"])
def test_finds_pairs_not_connected_through_a_pivot(spark, crowd, monkeypatch):
    monkeypatch.setattr(
        hyperminhash,
        "band_keys",
        lambda registers, _: np.zeros((len(registers), 1), np.int64),
    )
    dissimilar_texts = [
        replace_random_words(random_text(1, 150), seed, 9) for seed in range(25)
    ]
    texts = dissimilar_texts + [
        replace_random_words(text, 100 + seed, seed % 6)
        for seed, text in enumerate(dissimilar_texts)
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts + [text[:800] for text in dissimilar_texts[:9]])),
        SimilarityConfig(crowd=crowd),
    )


def test_comparison_count_is_bounded_for_skewed_group(cluster_like, monkeypatch):
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def verify_pairs_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_pairs_spy)
    rng = random.Random(0)
    rows = [
        (doc_id, replace_random_words(random_text(1, 120), doc_id, rng.randint(0, 7)))
        for doc_id in range(500)
    ]
    assert_matches_brute_force(cluster_like, rows)
    assert sum(pair_counts) < SimilarityConfig().crowd * len(rows)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    expected = [(1, random_text(1, 90)), (4, random_text(2, 90)), (5, None), (6, None)]
    docs = documents(
        spark,
        [
            *expected,
            expected[0],
            (2, replace_random_words(random_text(1, 90), 1, 1)),
            (None, random_text(2, 88)),
        ],
    )
    assert_same_rows(
        rows_of(drop_near_duplicates(docs)), rows_of(documents(spark, expected))
    )


def test_query_matches_duckdb_on_sample_data(spark, sample_dir):
    result = queries.minhash_near_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(rows_of(result), run_duckdb(sample_dir, sql.NEAR_DUPLICATE_GROUPS))
