"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

Each word is scored at the first backoff level with a match: the whole word, or else the longest n-gram size with at
least one known n-gram (Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification", 2016). A term's score in a language is its log relative frequency in that language.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from tallymark.llm.arrays import (
    hash_spans,
    join_sorted,
    offsets,
    parent_indices,
    ranges,
    flatten_binary,
)
from tallymark.llm.corpus import map_blocks, map_column_blocks, text_or_empty
from tallymark.llm.words import (
    CAPITAL,
    classify_characters,
    tokenize_words,
    word_counts,
)
from tallymark.scale.skew import lookup_join
from tallymark.storage import run_with_cleanup, materialize, working_tables

UNDETERMINED = "und"

_WHOLE_WORD = 0
# Backoff order: the whole word first, then character n-grams of these sizes.
_NGRAM_LEVELS = (_WHOLE_WORD, 5, 4, 3, 2, 1)
# A term unseen in a language is treated as this many times rarer than the model's minimum term frequency.
_UNSEEN_PENALTY = 4


def _hash_terms(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one level's term hashes and each term's source word index. N-grams (n > 1) include word boundaries."""
    data, word_offsets = flatten_binary(
        pc.binary_join_element_wise(" ", words, " ", "") if level > 1 else words
    )
    if level == _WHOLE_WORD:
        return hash_spans(data, word_offsets[:-1], word_offsets[1:]).view(
            np.int64
        ), np.arange(len(words))
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first_chars = np.searchsorted(char_offsets, word_offsets)
    counts = np.maximum(np.diff(first_chars) - level + 1, 0)
    starts = ranges(first_chars[:-1], counts)
    return hash_spans(data, char_offsets[starts], char_offsets[starts + level]).view(
        np.int64
    ), parent_indices(counts)


def _has_letter(words: pa.Array) -> np.ndarray:
    data, word_offsets = flatten_binary(words)
    return np.diff(offsets(classify_characters(data) <= CAPITAL)[word_offsets]) > 0


@dataclass(frozen=True)
class _TermIndex:
    """Parallel arrays of (term, language, gain), sorted by term. Gain is the score relative to an unseen term."""

    terms: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Model returned by ``train``. ``languages`` is sorted alphabetically, which is also the tie-break order."""

    languages: list[str]
    levels: dict[int, _TermIndex]

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the mean gain of known terms per language and word, using the first backoff level with a match."""
        gains = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for level, index in self.levels.items():
            terms, word_ids = _hash_terms(words.take(unscored), level)
            matched_terms, entries = join_sorted(index.terms, terms)
            is_known = np.bincount(matched_terms, minlength=len(terms)) > 0
            n_known = np.bincount(word_ids[is_known], minlength=len(unscored))
            matched_words = word_ids[matched_terms]
            np.add.at(
                gains,
                (index.languages[entries], unscored[matched_words]),
                index.gains[entries] / n_known[matched_words],
            )
            unscored = unscored[n_known == 0]
        return gains

    def _identify(self, texts: pa.Array) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = tokenize_words(texts)
        (vocabulary, codes), row_ids = words.distinct(), parent_indices(words.counts)
        totals = np.array(
            [
                np.bincount(row_ids, gains[codes], len(texts))
                for gains in self._word_gains(vocabulary)
            ]
        )
        has_letters = (
            np.bincount(row_ids, _has_letter(vocabulary)[codes], len(texts)) > 0
        )
        # Words in a text are not independent, so assume evidence grows with the square root of the word count.
        odds = np.exp(
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.counts, 1))
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letters, totals.argmax(axis=0), len(totals))
        )
        return predictions, (has_letters & totals.any(axis=0)) / odds.sum(axis=0)

    def identify(self, text: str | Column = "text") -> Column:
        """Return a struct with the predicted ``language`` of the whole text and a confidence ``score`` from 0 to 1.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. A text
        with no known terms gets the first language with score 0. Rows are processed independently, so duplicate rows
        and empty input are supported. Other columns are unaffected.
        """
        return map_column_blocks(
            text_or_empty(text), self._identify, "language string, score double"
        )


def _count_terms(labels: pa.Array, words: pa.Array, uses: pa.Array) -> list:
    tables = []
    for level in _NGRAM_LEVELS:
        terms, word_ids = _hash_terms(words.cast(pa.string()), level)
        occurrences = pa.table(
            {"label": labels.take(word_ids), "term": terms, "uses": uses.take(word_ids)}
        )
        level_counts = occurrences.group_by(
            ["label", "term"], use_threads=False
        ).aggregate([("uses", "sum")])
        tables.append(
            level_counts.append_column("level", pa.repeat(level, len(level_counts)))
        )
    counts = pa.concat_tables(tables)
    return [
        counts[name].combine_chunks() for name in ("label", "level", "term", "uses_sum")
    ]


def _frequent_terms(docs: DataFrame, label: str, model_terms: int) -> DataFrame:
    words = word_counts(docs, col(label))
    counts = materialize(
        map_blocks(
            words,
            _count_terms,
            "label string, level int, term long, uses long",
            block_bytes=4 << 20,
        )
        .groupBy("label", "level", "term")
        .agg(F.sum("uses").alias("uses"))
    )
    totals = materialize(
        counts.groupBy("label", "level").agg(F.sum("uses").alias("total"))
    )
    # Relative frequencies sum to 1 per language and level, so at most ``model_terms`` terms meet this threshold.
    min_freq = max(totals.count(), 1) / model_terms
    freq = col("uses") / col("total")
    frequent = lookup_join(counts, totals, ["label", "level"]).filter(freq >= min_freq)
    return frequent.select(
        "label", "level", "term", log(freq / min_freq * _UNSEEN_PENALTY).alias("gain")
    )


def train(
    docs: DataFrame, label: str = "lang", model_terms: int = 4_000_000
) -> LanguageModel:
    """Train a model on all words in texts with a non-null label. If there are none, the model has no languages.

    The model is shipped to every executor, so a frequency threshold limits it to at most ``model_terms`` terms.
    Rarer words are scored by their n-grams. Duplicate rows are counted each time they occur.
    """
    with working_tables():
        table = run_with_cleanup(
            docs.sparkSession, partial(_frequent_terms, docs, label, model_terms)
        ).toArrow()
    languages = pc.unique(table["label"]).sort()
    table = table.append_column(
        "language", pc.index_in(table["label"], languages)
    ).sort_by("term")
    levels = {
        level: table.filter(pc.field("level") == level).select(
            ["term", "language", "gain"]
        )
        for level in _NGRAM_LEVELS
    }
    return LanguageModel(
        languages.to_pylist(),
        {
            level: _TermIndex(*(column.to_numpy() for column in entries.columns))
            for level, entries in levels.items()
        },
    )


def filter_identified_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose text is identified as a trained language with a score above ``min_score``.

    All columns are preserved. If the model has no languages, no rows are filtered out.
    """
    return (
        docs.filter(model.identify()["score"] > min_score) if model.languages else docs
    )
