"""Test exact deduplication against brute-force grouping by normalised text."""

import hashlib
import re
from collections import defaultdict

import pytest

from tallymark.llm import queries, sql
from tallymark.llm.exact_duplicates import (
    PolynomialHashConfig,
    drop_exact_duplicates,
    exact_duplicate_groups,
    compute_fingerprints,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    run_duckdb,
    random_text,
)
from tests.support import assert_same_rows, rows_of

WHITESPACE_ROWS = [
    (20, "a b"),
    (21, "a \t\r\n b"),
    (22, "a\x0bb"),
    (23, " a b"),
    (24, "a b"),
    (25, "A b"),
    (26, "\n"),
]
LONG_ROWS = [(30, LONG_TEXT.replace(" ", " \n")), (31, LONG_TEXT[:-1] + "!")]


def normalise_whitespace(text):
    return re.sub(r"[ \t-\r]+", " ", text or "").encode()


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256(normalise_whitespace(text)).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield dict(
                doc_id=doc_id,
                keep_id=ids[0],
                group_size=len(ids),
                kept=rank == 0,
                text_sha256=digest,
            )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + WHITESPACE_ROWS + LONG_ROWS, []], ids=["odd", "none"]
)
def test_duplicate_groups_match_brute_force(spark, rows):
    assert_same_rows(
        rows_of(exact_duplicate_groups(documents(spark, rows))),
        brute_force_duplicates(rows),
    )


def test_combined_chunk_hashes_equal_full_text_hash(spark):
    rows = [(size, random_text(size, size)) for size in (0, 1, 2, 50, 400)]
    config = PolynomialHashConfig(chunk_bytes=7)
    fingerprints = dict(
        compute_fingerprints(documents(spark, rows * 2), config)
        .select("doc_id", "fingerprint")
        .collect()
    )
    for doc_id, text in rows:
        full_hash = sum(
            byte * pow(config.base, offset, config.modulus)
            for offset, byte in enumerate(normalise_whitespace(text))
        )
        assert fingerprints[doc_id] == full_hash % config.modulus


def test_resolves_fingerprint_collisions_in_skewed_group(cluster_like):
    rows = list(
        enumerate(
            ["same start, end 1", "same start, end 2", "same start, end 3"]
            + ["same start, end 2"] * 60
        )
    )
    result = exact_duplicate_groups(
        documents(cluster_like, rows), PolynomialHashConfig(chunk_bytes=4, modulus=1)
    )
    assert_same_rows(rows_of(result), brute_force_duplicates(rows))


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs = documents(
        spark, [(2, "a  b"), (2, "a  b"), (3, "a b"), (None, "c"), (5, None), (4, "")]
    )
    expected = documents(spark, [(2, "a  b"), (None, "c"), (4, "")])
    assert_same_rows(rows_of(drop_exact_duplicates(docs)), rows_of(expected))


def test_query_matches_duckdb_on_sample_data(spark, sample_dir):
    result = queries.exact_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert_same_rows(
        rows_of(result), run_duckdb(sample_dir, sql.EXACT_DUPLICATE_GROUPS)
    )
