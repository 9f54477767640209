"""Vectorized tokenization and shingling of text blocks, without creating a Python object per token."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    extract_spans,
    hash_spans,
    mix64,
    odd_multipliers,
    offsets,
    ranges,
    find_runs,
    sorted_unique,
    flatten_binary,
)
from tallymark.llm.corpus import map_blocks, text_or_empty

# Character classes. Order matters: word characters are the classes up to MARK, or up to DIGIT if digits are included.
LETTER, CAPITAL, MARK, DIGIT, SPACE, SYMBOL = KINDS = range(6)


def _classify_code_point(code_point: int) -> int:
    character = chr(code_point)
    category = unicodedata.category(character)
    if category == "Lu":
        return CAPITAL
    return (
        SPACE
        if character.isspace()
        else {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
    )


_ASCII_CLASSES = np.array([_classify_code_point(byte) for byte in range(256)], np.uint8)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of valid UTF-8, the class of the character it belongs to."""
    classes = _ASCII_CLASSES.take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        positions = lead_positions[widths == width]
        code_points = data[positions].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = (code_points << 6) | (data[positions + offset] & 0x3F)
        distinct = sorted_unique(code_points)
        multibyte_classes = np.array(
            [_classify_code_point(cp) for cp in distinct.tolist()], np.uint8
        )[np.searchsorted(distinct, code_points)]
        for offset in range(width):
            classes[positions + offset] = multibyte_classes
    return classes


@dataclass
class WordSpans:
    """The words in a block of texts, stored as byte spans. ``counts`` holds the number of words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct strings and each word's index into them."""
        encoded = pc.dictionary_encode(pa.array(self.hashes()))
        codes = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[codes] = np.arange(len(codes))
        return (
            extract_spans(
                self.data, self.starts[representatives], self.ends[representatives]
            ).cast(pa.string()),
            codes,
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``size``-word shingles in text order, and the shingle count per text.

        A text with fewer than ``size`` words yields a single shingle, and a text with no words yields none.
        """
        hashes = self.hashes()
        bounds = offsets(self.counts)
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        shingle_starts = ranges(bounds[:-1], counts)
        text_lengths = np.repeat(self.counts, counts)
        combined = np.zeros(len(shingle_starts), np.uint64)
        for offset, multiplier in enumerate(odd_multipliers(size)):
            combined += (
                hashes.take(shingle_starts + offset, mode="clip")
                * multiplier
                * (text_lengths > offset)
            )
        return mix64(combined), counts

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        shingles, counts = self.shingles(size)
        return [
            sorted_unique(text_shingles)
            for text_shingles in np.split(shingles, offsets(counts)[1:])[:-1]
        ]


def _build_word_spans(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.diff(np.searchsorted(starts, bounds)))


def tokenize_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    data, bounds = flatten_binary(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return _build_word_spans(
        data + is_upper * np.uint8(ord("a") - ord("A")), bounds, ~is_space
    )


def tokenize_words(texts: pa.Array, digits: bool = False) -> WordSpans:
    """Tokenize texts into lowercase runs of Unicode letters and combining marks, optionally including digits."""
    data, bounds = flatten_binary(pc.utf8_lower(texts))
    return _build_word_spans(
        data, bounds, classify_characters(data) <= (DIGIT if digits else MARK)
    )


def _count_words(labels: pa.Array, texts: pa.Array) -> tuple:
    words = tokenize_words(texts)
    encoded_labels = pc.dictionary_encode(labels)
    vocabulary, codes = words.distinct()
    keys = np.sort(
        np.repeat(encoded_labels.indices.to_numpy().astype(np.int64), words.counts)
        << 32
        | codes
    )
    run_starts, counts = find_runs(keys)
    return (
        encoded_labels.dictionary.take(keys[run_starts] >> 32),
        vocabulary.take(keys[run_starts] & 0xFFFFFFFF),
        counts,
    )


def word_counts(docs: DataFrame, label: Column) -> DataFrame:
    """Count the occurrences (``uses``) of each ``word`` per non-null ``label`` over the full text of all documents."""
    labelled_df = docs.select(
        label.cast("string").alias("label"), text_or_empty()
    ).filter("label IS NOT NULL")
    partial_counts = map_blocks(
        labelled_df,
        _count_words,
        "label string, word string, uses long",
        block_bytes=4 << 20,
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("uses").alias("uses"))
