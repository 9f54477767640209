"""Test quality ranking on clean and corrupted synthetic text, and on held-out labels."""

import zlib

import numpy as np
import pytest

from tallymark.frames import create_small_dataframe
from tallymark.llm import queries
from tallymark.llm.quality import Ranker, score_quality
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import read_table_rows

# Apply one of these corruptions to every fourth document to create low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: f"{text[:6]} " * 80,
)
ROWS = [
    (
        n,
        (
            TEXT_CORRUPTIONS[n % 3](random_text(n, 40 + n))
            if n % 4 == 0
            else random_text(n, 40 + n)
        ),
    )
    for n in range(100, 300)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(100, 220)]


def collect_quality_scores(spark, rows, labels, **options):
    labels_df = documents(spark, labels, "doc_id long, quality int")
    return score_quality(documents(spark, rows), labels_df, **options).collect()


def test_ranker_recovers_weights_from_pairwise_preferences(spark):
    rng = np.random.default_rng(0)
    weights = np.array([3.0, -2.0, 0.0])
    features, (left, right) = rng.random((300, 3)), rng.integers(0, 300, (2, 8000))
    left_wins = rng.random(8000) < 1 / (
        1 + np.exp((features[right] - features[left]) @ weights)
    )
    pairs = zip(
        np.where(left_wins, left, right).tolist(),
        np.where(left_wins, right, left).tolist(),
    )
    features_df = create_small_dataframe(
        spark, enumerate(features.tolist()), "doc_id long, features array<float>"
    )
    ranker = Ranker.fit(
        features_df,
        create_small_dataframe(spark, pairs, "better long, worse long"),
        pairs=8000,
    )
    assert ranker.weights == pytest.approx(weights, abs=0.3)


def test_rejects_unlabelled_low_quality_docs_despite_edge_case_rows_and_labels(spark):
    edge_case_labels = [
        (None, 0),
        (1, 1),
        (6, 1),
        (6, 1),
        (7, None),
        (101, 1),
        (4, 0),
        (4, 1),
        (5000, 0),
    ]
    scored_rows = collect_quality_scores(
        spark, ROWS + EDGE_CASE_ROWS, LABELS + edge_case_labels
    )
    assert len(scored_rows) == len(ROWS + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert all(
        row.predicted == (row.doc_id % 4 > 0)
        for row in scored_rows
        if (row.doc_id or 0) >= 100
    )
    assert [row.score for row in scored_rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]


def test_drop_share_controls_rejected_fraction(spark):
    scored_rows = collect_quality_scores(spark, ROWS, LABELS, drop_share=0.6)
    assert sum(not row.predicted for row in scored_rows) == pytest.approx(
        0.6 * len(ROWS), abs=8
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(101, 1)], 1), ([(100, 0)], 0)]
)
def test_empty_or_single_class_labels_yield_constant_prediction(
    spark, labels, predicted
):
    assert {
        row.predicted for row in collect_quality_scores(spark, ROWS[:8], labels)
    } == {predicted}


def test_handles_empty_input(spark):
    assert collect_quality_scores(spark, [], LABELS) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result = queries.quality_classifier(spark, sample_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result.collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(correct) / len(correct) >= 0.9
