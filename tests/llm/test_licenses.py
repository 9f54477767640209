"""Test license scanning against a brute-force phrase search and on modified notices."""

import re

import pytest

from tallymark.llm import queries
from tallymark.llm.license_notices import LICENSE_NOTICES, LICENSE_PHRASES
from tallymark.llm.licenses import find_license_spans, scan_licenses, standard_templates
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    random_text,
)
from tests.support import assert_same_rows, rows_of, read_table_rows

TEMPLATE_SCHEMA = "label string, text string, is_phrase boolean"
PHRASE_ROWS = [
    (20, "CC BY"),
    (21, "cc-by cc_by, CC\nby cc cc by"),
    (22, "All rights reserved; ALL RIGHTS RESERVED. General Public License"),
    (22, "All rights reserved; ALL RIGHTS RESERVED. General Public License"),
    (
        23,
        "acc by ccé by cc by all rights are reserved, general public licenses, a license",
    ),
    (None, f"{LONG_TEXT} all rights reserved"),
]


def brute_force_phrase_search(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(label, phrase.split()) for label, phrase in LICENSE_PHRASES]
    matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def assert_phrases_match_brute_force(result, rows):
    actual = rows_of(result)
    for row in actual:
        labels = row.pop("labels")
        score = row.pop("score")
        assert set(row["base_labels"].split(",")) - {""} <= set(labels.split(","))
        assert 0.75 <= score <= 1 if labels else score == 0
    assert_same_rows(actual, [brute_force_phrase_search(*row) for row in rows])


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + PHRASE_ROWS, []], ids=["odd", "none"]
)
def test_phrase_search_matches_brute_force(either_session, rows):
    assert_phrases_match_brute_force(
        scan_licenses(
            documents(either_session, rows), standard_templates(either_session)
        ),
        rows,
    )


def test_merges_adjacent_alignment_diagonals_and_verifies_spans(spark):
    words = random_text(1, 40).split()
    variants = [
        words,
        [*words[:10], "two", "more", *words[10:25], "one", *words[25:]],
        words[:15] + words[18:],
        words[:29],
        words[20:] + words[:20],
        [*words[:20], *random_text(2, 30).split(), *words[20:]],
        [
            word
            for start in range(0, 40, 8)
            for word in words[start + 4 : start + 8] + words[start : start + 4]
        ],
        words + words,
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"lead in {' '.join(variant)} end")
            for doc_id, variant in enumerate(variants)
        ],
    )
    edge_case_templates = [(None, "lead in", True), ("blank", None, None)]
    spans = find_license_spans(
        docs,
        documents(
            spark,
            [("own", " ".join(words), False)] * 2 + edge_case_templates,
            TEMPLATE_SCHEMA,
        ),
    )
    assert sorted(
        spans.select("doc_id", "start_word", "end_word", "similarity").collect()
    ) == [
        (0, 2, 42, 1),
        (1, 2, 45, 40 / 43),
        (2, 2, 39, 37 / 40),
        (7, 2, 42, 1),
        (7, 42, 82, 1),
    ]


def test_detects_all_notices_and_distinguishes_short_notices(spark):
    texts = [text for _, text in LICENSE_NOTICES] + [
        "Released under the MIT License",
        "GNU General Public License, version 3",
    ]
    actual = sorted(
        scan_licenses(
            documents(spark, enumerate(texts)), standard_templates(spark)
        ).collect()
    )
    assert all(
        label in row.labels.split(",")
        for (label, _), row in zip(LICENSE_NOTICES, actual)
    )
    assert [row.labels for row in actual[-2:]] == ["mit", "gpl,gpl-3.0"]


def test_returns_no_spans_without_templates(spark):
    assert find_license_spans(
        documents(spark, PHRASE_ROWS[:2]), documents(spark, [], TEMPLATE_SCHEMA)
    ).isEmpty()


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    find_license_spans(
        documents(spark, PHRASE_ROWS[:2]), standard_templates(spark)
    ).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    result = queries.license_scan(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 5 + [
        "string",
        "string",
        "double",
    ]
    assert_phrases_match_brute_force(
        result,
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ],
    )
