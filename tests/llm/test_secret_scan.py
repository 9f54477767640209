"""Test secret scanning on held-out findings. All credentials here are synthetic test data."""

import hashlib
import random
import string

import pytest

from tallymark.llm.secret_scan import (
    SecretScanner,
    find_candidate_spans,
    build_corpus_dictionary,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text

FINDINGS_SCHEMA = "path string, text string, begin int, end int, is_secret boolean"
SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WORDS = random_text(0, 60, string.ascii_lowercase).split()


def finding(seed: int) -> tuple:
    """Generate a labelled finding. Each secret/non-secret pair of cases differs in only one feature group."""
    rng = random.Random(seed)

    def random_string(alphabet, length=32):
        return "".join(rng.choices(alphabet, k=length))

    alphanumeric = string.ascii_letters + string.digits
    path, assignment, value, is_secret = [
        ("src/app.py", "token = ", random_string("0123456789abcdef"), True),
        ("src/app.py", "commit = ", random_string("0123456789abcdef"), False),
        ("src/app.py", "key = ", random_string(alphanumeric), True),
        ("tests/app.py", "key = ", random_string(alphanumeric), False),
        ("src/app.py", "secret = ", random_string(string.ascii_lowercase), True),
        ("src/app.py", "secret = ", random_string(WORDS)[:32], False),
        ("src/app.py", "auth = ", random_string(alphanumeric), True),
        ("src/app.py", "auth = ", "".join(sorted(random_string(alphanumeric))), False),
    ][seed % 8]
    prefix = f"{random_text(seed, 6)} {assignment}"
    return (
        path,
        f"{prefix}{value} {random_text(-seed - 1, 6)}",
        len(prefix),
        len(prefix) + len(value),
        is_secret,
    )


def train_scanner(spark, findings):
    training_df = (
        documents(spark, findings, FINDINGS_SCHEMA)
        .drop("start")
        .withColumnRenamed("begin", "start")
    )
    return SecretScanner.train(training_df, frozenset(WORDS), trees=20)


@pytest.fixture(scope="module")
def scanner(spark):
    invalid_findings = [
        (None, None, 0, 5, True),
        ("a", "short", 2, 99, True),
        ("a", "short", None, 3, False),
    ]
    return train_scanner(
        spark,
        [
            *map(finding, range(800)),
            finding(1),
            (*finding(0)[:4], None),
            *invalid_findings,
        ],
    )


def test_finds_candidate_spans():
    text = f'plain words, pwd: "hunter2!x" at db://me:s3cr3t!@host/x see https://example.com {"Ab1" * 6}== end'
    assert [text[start:end] for start, end in find_candidate_spans(text)] == [
        "hunter2!x",
        "s3cr3t!",
        "Ab1" * 6 + "==",
    ]


def test_each_feature_group_filters_false_positives(spark, scanner):
    held_out = {seed: finding(seed) for seed in range(1000, 1400)}
    docs = documents(
        spark,
        [(seed, text, path) for seed, (path, text, *_) in held_out.items()],
        SOURCE_DOCUMENT_SCHEMA,
    )
    detected_spans = {
        row.doc_id: (row.start, row.end) for row in scanner.scan(docs).collect()
    }
    for case_index in range(8):
        case_findings = {
            seed: row for seed, row in held_out.items() if seed % 8 == case_index
        }
        correct = [
            detected_spans.get(seed) == (row[2:4] if row[4] else None)
            for seed, row in case_findings.items()
        ]
        assert sum(correct) / len(correct) >= 0.94


def test_handles_edge_case_rows_and_empty_input(spark, scanner):
    _, text, start, end, _ = finding(2000)
    rows = [
        *((*row, None) for row in EDGE_CASE_ROWS),
        *[(None, f"{LONG_TEXT} {text}", "src/app.py")] * 2,
    ]
    offset = len(LONG_TEXT) + 1
    digest = hashlib.sha256(text[start:end].encode()).hexdigest()
    actual = (
        scanner.scan(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA))
        .drop("probability")
        .collect()
    )
    assert actual == [(None, offset + start, offset + end, digest)] * 2
    assert scanner.scan(documents(spark, [], SOURCE_DOCUMENT_SCHEMA)).isEmpty()


@pytest.mark.parametrize("findings", [[], [finding(1)]])
def test_reports_all_candidates_when_training_data_lacks_a_class(spark, findings):
    docs = documents(spark, [(1, finding(1)[1], None)], SOURCE_DOCUMENT_SCHEMA)
    assert [
        row.probability for row in train_scanner(spark, findings).scan(docs).collect()
    ] == [1]


def test_corpus_dictionary_contains_frequent_words(spark):
    docs = documents(
        spark, [(1, "Common " * 90 + "an " * 5), (2, "rare rare once"), (3, None)]
    )
    assert build_corpus_dictionary(docs, min_share=0.03) == {"common"}
    assert build_corpus_dictionary(docs) == {"common", "rare"}
    assert build_corpus_dictionary(documents(spark, [])) == set()
