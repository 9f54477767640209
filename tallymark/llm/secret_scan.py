"""Detect credentials in documents using high-recall regexes and a random forest that filters out false positives.

The forest is trained on manually reviewed findings. Its features include a candidate's length, character class
transitions, dictionary word coverage, document path and surrounding words.
"""

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, xxhash64

from tallymark.llm.corpus import map_blocks, text_or_empty
from tallymark.llm.words import word_counts
from tallymark.storage import run_with_cleanup, materialize, working_tables

# A candidate is a long base64-like token, a value in an assignment, or a password embedded in a URL.
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]{16,})*={0,2}")
_ASSIGNED_VALUE = re.compile(
    r"""[:=](?://[^\s:/@]+:([^\s/@]{6,})@|(?!//)[ \t]*["']?([^\s"',;]{8,}))"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Context words that suggest a credential or a non-secret value, and path words that suggest test or example data.
_CREDENTIAL_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passphrase passwd password private "
    "pwd secret token".split()
)
_NON_SECRET_WORDS = frozenset(
    "build checksum commit digest etag hash id integrity md revision sha uuid version".split()
)
_SAMPLE_PATH_WORDS = frozenset(
    "doc docs example examples fixture fixtures mock sample samples spec test tests".split()
)

_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CLASS_BY_CHARACTER = {
    character: class_id
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1)
    for character in characters
}
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_SHORTEST_WORD, _LONGEST_WORD = 3, 16
_CONTEXT_CHARS = 48
_NEIGHBOURS = 3
_HASHED_SLOTS = 8


def build_corpus_dictionary(docs: DataFrame, min_share: float = 5e-6) -> frozenset[str]:
    """Return the words that occur at least twice and have a relative frequency of at least ``min_share``.

    The result contains at most ``1 / min_share`` words.
    """
    with working_tables():
        counts = run_with_cleanup(docs.sparkSession, lambda: word_counts(docs, lit("")))
        min_count = max(min_share * (counts.agg(F.sum("uses")).first()[0] or 0), 2)
        frequent_words = counts.filter(
            (col("uses") >= min_count)
            & length("word").between(_SHORTEST_WORD, _LONGEST_WORD)
        )
        return frozenset(frequent_words.select("word").toArrow()["word"].to_pylist())


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted character spans of candidate secrets, excluding spans contained in another."""
    spans = [match.span() for match in _LONG_TOKEN.finditer(text)]
    spans += [match.span(match.lastindex) for match in _ASSIGNED_VALUE.finditer(text)]
    maximal_spans = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not maximal_spans or end > maximal_spans[-1][1]:
            maximal_spans.append((start, end))
    return maximal_spans


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy longest-match."""
    value, position, covered = value.lower(), 0, 0
    while position < len(value):
        sizes = range(min(_LONGEST_WORD, len(value) - position), _SHORTEST_WORD - 1, -1)
        size = next(
            (size for size in sizes if value[position : position + size] in dictionary),
            0,
        )
        covered += size
        position += size or 1
    return covered / len(value)


def _transition_features(value: str) -> list[float]:
    """Return the rates of each character class transition, of class changes, and of repeated or sequential characters."""
    classes = [_CLASS_BY_CHARACTER.get(character, 0) for character in value]
    num_transitions = max(len(value) - 1, 1)
    rates = [0.0] * _NUM_CHARACTER_CLASSES**2
    for current_class, next_class in zip(classes, classes[1:]):
        rates[current_class * _NUM_CHARACTER_CLASSES + next_class] += (
            1 / num_transitions
        )
    num_sequential = sum(
        0 <= ord(next_character) - ord(character) <= 1
        for character, next_character in zip(value, value[1:])
    )
    return [
        *rates,
        1 - sum(rates[:: _NUM_CHARACTER_CLASSES + 1]),
        num_sequential / num_transitions,
    ]


def _split_identifier(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(text)]


def _hash_word_features(words: Iterable[str]) -> list[bool]:
    slots = {zlib.crc32(word.encode()) % _HASHED_SLOTS for word in words}
    return [slot in slots for slot in range(_HASHED_SLOTS)]


def _extract_features(
    dictionary: frozenset[str], path: str, text: str, start: int, end: int
) -> np.ndarray:
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
    words_before = _split_identifier(left_context)[-_NEIGHBOURS:]
    words_after = _split_identifier(text[end : end + _CONTEXT_CHARS])[:_NEIGHBOURS]
    path_words = _split_identifier(path)
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    features = [
        len(value),
        entropy,
        *_transition_features(value),
        _dictionary_coverage(value, dictionary),
        not _SAMPLE_PATH_WORDS.isdisjoint(path_words),
        *_hash_word_features(path_words),
        left_context.rstrip("\"' \t").endswith(("=", ":")),
        left_context.endswith(("'", '"')),
        text.startswith("@", end),
        *(
            not keywords.isdisjoint(context)
            for keywords in (_CREDENTIAL_WORDS, _NON_SECRET_WORDS)
            for context in (words_before[-1:], words_before)
        ),
        *_hash_word_features(words_before),
        *_hash_word_features(words_after),
    ]
    return np.array(features, np.float32)


def _featurise_findings(
    dictionary: frozenset[str], labels: pa.Array, *findings: pa.Array
) -> tuple:
    return labels, [
        _extract_features(dictionary, *finding)
        for finding in zip(*(column.to_pylist() for column in findings))
    ]


def _featurise_candidates(
    dictionary: frozenset[str], ids: pa.Array, paths: pa.Array, texts: pa.Array
) -> list:
    candidates = [
        (
            doc_id,
            start,
            end,
            text[start:end],
            _extract_features(dictionary, path, text, start, end),
        )
        for doc_id, path, text in zip(
            ids.to_pylist(), paths.to_pylist(), texts.to_pylist()
        )
        for start, end in find_candidate_spans(text)
    ]
    return list(zip(*candidates)) or [[]] * 5


@dataclass(frozen=True)
class SecretScanner:
    """Classify candidate secrets with a dictionary and a random forest. Without a forest, every candidate is reported."""

    dictionary: frozenset[str]
    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: frozenset[str],
        max_findings: int = 100_000,
        trees: int = 50,
    ) -> "SecretScanner":
        """Train on a sample of at most ``max_findings`` reviewed findings.

        A finding has a ``path``, a ``text``, a character span (``start`` inclusive, ``end`` exclusive) and an
        ``is_secret`` label. Findings are deduplicated, and those with a null label or an invalid span are skipped.
        No forest is fitted unless both classes are present.
        """
        valid_findings = findings.filter(
            "is_secret IS NOT NULL AND 0 <= start AND start < end AND end <= length(text)"
        )
        labelled = valid_findings.select(
            col("is_secret").cast("double").alias("label"),
            text_or_empty("path"),
            text_or_empty(),
            "start",
            "end",
        )
        featurised = map_blocks(
            labelled,
            partial(_featurise_findings, dictionary),
            "label double, features array<float>",
        )
        with working_tables():
            sample = materialize(
                featurised.distinct()
                .orderBy(xxhash64("label", "features"))
                .limit(max_findings)
            )
            if sample.select("label").distinct().count() < 2:
                return cls(dictionary, None)
            forest = RandomForestClassifier(
                numTrees=trees, maxDepth=10, featureSubsetStrategy="onethird", seed=0
            )
            return cls(
                dictionary,
                forest.fit(sample.withColumn("features", array_to_vector("features"))),
            )

    def candidates(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return all candidates in each full text: ``doc_id``, ``start``, ``end``, ``value`` and ``probability``."""
        featurised = map_blocks(
            docs.select(
                "doc_id", text_or_empty(col(path).cast("string")), text_or_empty()
            ),
            partial(_featurise_candidates, self.dictionary),
            "doc_id long, start long, end long, value string, features array<float>",
        )
        if self.forest is None:
            return featurised.drop("features").withColumn("probability", lit(1.0))
        predictions = self.forest.transform(
            featurised.withColumn("features", array_to_vector("features"))
        )
        return predictions.select(
            "doc_id",
            "start",
            "end",
            "value",
            vector_to_array("probability")[1].alias("probability"),
        )

    def scan(
        self, docs: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per secret: ``doc_id``, character offsets ``start`` and ``end`` (exclusive), and ``probability``.

        The secret itself appears only as ``value_sha256``, so the result can be shared. ``path`` names the column that
        holds each document's source path. A null path is treated as empty, and null or empty text yields no secrets.
        Rows are scanned independently, so duplicate rows and null ids are allowed. Other columns are ignored. Empty
        input produces empty output.
        """
        secrets = self.candidates(docs, path).filter(col("probability") >= threshold)
        return secrets.select(
            "doc_id",
            "start",
            "end",
            "probability",
            sha2("value", 256).alias("value_sha256"),
        )
