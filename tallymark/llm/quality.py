"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's strength is a weighted sum of its text features. The model prefers one document over another with
probability ``sigmoid(strength - other strength)``, so the weights are fitted by logistic regression on the feature
differences between preferred and rejected documents. Strengths only define a ranking; a corpus-wide quantile turns
that ranking into a pass/fail decision.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from tallymark.frames import create_small_dataframe
from tallymark.llm.arrays import (
    to_list_array,
    parent_indices,
    find_runs,
    sorted_unique,
    flatten_binary,
)
from tallymark.llm.corpus import map_column_blocks, text_or_empty
from tallymark.llm.words import KINDS, classify_characters, tokenize_on_whitespace
from tallymark.scale.skew import lookup_join
from tallymark.storage import materialize

PASS_SCORE = 0.3

_PUNCTUATION_BYTES = np.frombuffer((string.punctuation + "\n\t").encode(), np.uint8)
_WORD_LENGTH_BINS = (3, 5, 8, 12, 20)
_NEWTON_STEPS = 30
# Strengths are clipped and rounded down to this grid to bound the size of the corpus-wide histogram.
_STEPS_PER_UNIT = 1024
_MAX_STRENGTH = 64


def _count_per_text(
    rows: np.ndarray, values: np.ndarray, texts: int, num_categories: int
) -> np.ndarray:
    return np.bincount(
        rows * num_categories + values, minlength=texts * num_categories
    ).reshape(texts, num_categories)


def _compute_features(texts: pa.Array) -> tuple:
    (data, offsets), words, num_texts = (
        flatten_binary(texts),
        tokenize_on_whitespace(texts),
        len(texts),
    )
    byte_rows = parent_indices(np.diff(offsets))
    byte_counts = np.maximum(np.diff(offsets), 1)[:, None]
    word_rows = parent_indices(words.counts)
    word_counts = np.maximum(words.counts, 1)

    def pack_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return rows << 40 | (hashes >> 24).astype(np.int64)

    word_keys = pack_keys(word_rows, words.hashes())
    run_starts, word_freqs = find_runs(np.sort(word_keys))
    max_word_freq = np.zeros(num_texts)
    np.maximum.at(max_word_freq, word_rows[run_starts], word_freqs.astype(float))
    trigrams, trigram_counts = words.shingles(3)
    distinct_trigrams = np.bincount(
        sorted_unique(pack_keys(parent_indices(trigram_counts), trigrams)) >> 40,
        minlength=num_texts,
    )
    length_bins = np.searchsorted(_WORD_LENGTH_BINS, words.ends - words.starts)

    features = np.column_stack(
        [
            np.sqrt(
                _count_per_text(
                    byte_rows, classify_characters(data), num_texts, len(KINDS)
                )
                / byte_counts
            ),
            np.sqrt(
                _count_per_text(byte_rows, data, num_texts, 256)[:, _PUNCTUATION_BYTES]
                / byte_counts
            ),
            _count_per_text(
                word_rows, length_bins, num_texts, len(_WORD_LENGTH_BINS) + 1
            )
            / word_counts[:, None],
            np.bincount(word_rows[run_starts], minlength=num_texts) / word_counts,
            np.minimum(
                2
                * np.bincount(word_rows[1:], word_keys[1:] == word_keys[:-1], num_texts)
                / word_counts,
                1,
            ),
            np.maximum(max_word_freq - 1, 0) / word_counts,
            (trigram_counts - distinct_trigrams) / np.maximum(trigram_counts, 1),
            np.tanh(np.log(word_counts) / 8),
            word_counts**-0.5,
        ]
    )
    has_words = words.counts > 0
    return (
        to_list_array(
            features[has_words].astype(np.float32).ravel(),
            has_words * features.shape[1],
        ),
    )


def text_features(text: str | Column = "text") -> Column:
    """Compute features in [0, 1] over the full text: character classes, punctuation, word lengths, repetition, length.

    Returns an empty array for text that is null or has no words.
    """
    return map_column_blocks(
        text_or_empty(text), _compute_features, "features array<float>"
    )["features"]


def majority_vote_labels(labels: DataFrame, label: str = "quality") -> DataFrame:
    """Reduce each ``doc_id``'s 0/1 labels to a ``good`` flag by majority vote. Nulls and ties are dropped."""
    votes = labels.select("doc_id", col(label).alias("vote")).filter(
        "doc_id IS NOT NULL AND vote IN (0, 1)"
    )
    positive_rates = votes.groupBy("doc_id").agg(avg("vote").alias("share"))
    return positive_rates.filter("share <> 0.5").selectExpr(
        "doc_id", "share > 0.5 AS good"
    )


def sample_preference_pairs(majority_labels: DataFrame, pairs: int) -> DataFrame:
    """Deterministically sample up to ``pairs`` pairs of a good (``better``) and a bad (``worse``) document."""
    samples = (
        majority_labels.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(pairs)
        for condition in ("good", "NOT good")
    )
    ids_by_class = [sample.toArrow()["doc_id"].to_numpy() for sample in samples]
    num_pairs = min(pairs, math.prod(map(len, ids_by_class)))
    rng = np.random.default_rng(0)
    better, worse = (
        rng.permutation(np.resize(ids, num_pairs)).tolist() for ids in ids_by_class
    )
    return create_small_dataframe(
        majority_labels.sparkSession, zip(better, worse), "better long, worse long"
    )


@dataclass(frozen=True)
class Ranker:
    """A linear Bradley-Terry model. ``weights`` is empty if there was no usable training data."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        doc_features: DataFrame,
        preferences: DataFrame,
        pairs: int,
        ridge: float = 1e-4,
    ) -> "Ranker":
        """Minimise the logistic loss on a sample of at most ``pairs`` preferences (``better``, ``worse``).

        ``doc_features`` has ``doc_id`` and ``features``. Pairs involving a document without features are skipped.
        """
        sample = (
            preferences.select("better", "worse")
            .distinct()
            .orderBy(xxhash64("better", "worse"))
            .limit(pairs)
        )
        sample = materialize(sample)
        sampled_ids = materialize(
            sample.selectExpr("explode(array(better, worse)) AS doc_id").distinct()
        )
        features = lookup_join(
            doc_features.filter("size(features) > 0"),
            sampled_ids,
            ["doc_id"],
            "left_semi",
        )
        table = (
            features.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
        features_by_id = dict(
            zip(table["doc_id"].to_pylist(), table["features"].to_numpy())
        )
        valid_pairs = sorted(
            pair
            for pair in sample.collect()
            if pair.better in features_by_id and pair.worse in features_by_id
        )
        if not valid_pairs:
            return cls(())
        differences = np.array(
            [
                features_by_id[better] - features_by_id[worse]
                for better, worse in valid_pairs
            ],
            np.float64,
        )
        weights = np.zeros(differences.shape[1])
        for _ in range(_NEWTON_STEPS):
            error_probs = np.exp(-np.logaddexp(0, differences @ weights))
            gradient = ridge * weights - error_probs @ differences / len(valid_pairs)
            hessian = (
                (differences.T * error_probs * (1 - error_probs))
                @ differences
                / len(valid_pairs)
            )
            weights -= np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        return cls(tuple(weights.tolist()))

    def strength(self, features: str = "features") -> Column:
        """Return the document's clipped, quantised strength, or null if it has no features."""
        terms = (
            get(features, index) * weight for index, weight in enumerate(self.weights)
        )
        clipped = greatest(
            least(sum(terms, lit(0.0)), lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH)
        )
        return when(
            size(features) > 0, floor(clipped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
        )


def compute_quantile_threshold(
    ranked: DataFrame, majority_labels: DataFrame, drop_share: float | None
) -> float:
    """Return the minimum passing strength: the ``drop_share`` quantile of all ranked documents' strengths.

    If ``drop_share`` is None, use the quantile that misclassifies the fewest labelled documents.
    """
    histogram = (
        lookup_join(ranked.filter("strength IS NOT NULL"), majority_labels, ["doc_id"])
        .groupBy("strength")
        .agg(count("*"), count_if("good"), count_if(~col("good")))
    )
    strengths, doc_counts, good_counts, bad_counts = (
        np.array(sorted(histogram.collect())).reshape(-1, 4).T
    )
    if not len(strengths):
        return 0.0
    thresholds = np.concatenate(
        [strengths[:1] - 1, (strengths[:-1] + strengths[1:]) / 2, strengths[-1:] + 1]
    )
    cdf = np.cumsum([0, *doc_counts]) / doc_counts.sum()
    if drop_share is None:
        errors = np.cumsum([0, *(good_counts - bad_counts)])
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (thresholds[best_indices[0]] + thresholds[best_indices[-1]]) / 2
        drop_share = cdf[
            best_indices[np.abs(thresholds[best_indices] - midpoint).argmin()]
        ]
    return float(thresholds[np.searchsorted(cdf, drop_share, "right") - 1])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    pairs: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` in [0, 1] and ``predicted``: 1 if it passes the threshold, else 0.

    ``labels`` has ``doc_id`` and ``quality``. The weights are fitted on at most ``pairs`` preferences sampled from the
    labels; the quantile is computed over all documents. Scores increase with strength and are shifted so that the
    threshold maps to 0.3.

    Text that is null or has no words scores 0 and is excluded from the quantile. Documents of equal strength pass or
    fail together, and duplicate rows are counted separately. If the labels contain only one class, no ranking is
    learned and all texts are assigned that class; with no labels, all pass. Other columns are ignored. Empty input
    produces empty output.
    """
    doc_features = materialize(docs.select("doc_id", text_features().alias("features")))
    majority_labels = materialize(majority_vote_labels(labels))
    ranker = Ranker.fit(
        doc_features, sample_preference_pairs(majority_labels, pairs), pairs
    )
    ranked = doc_features.select("doc_id", ranker.strength().alias("strength"))
    odds = exp(
        col("strength")
        - compute_quantile_threshold(ranked, majority_labels, drop_share)
    ) * (PASS_SCORE / (1 - PASS_SCORE))
    scored = ranked.select(
        "doc_id", coalesce(odds / (1 + odds), lit(0.0)).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))
