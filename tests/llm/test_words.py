"""Test vectorized tokenization and shingling against plain Python implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm.arrays import hash_spans, flatten_binary
from tallymark.llm.words import WordSpans, tokenize_words, tokenize_on_whitespace
from tests.llm.corpora import ascii_lower, shingles

TEXTS_STRATEGY = st.lists(
    st.text("aAbÉé漢🙂1- ́ \t\n", max_size=40), min_size=1, max_size=6
)


def to_word_lists(words: WordSpans) -> list[list[str]]:
    vocabulary, codes = words.distinct()
    return [
        vocabulary.take(text_codes).to_pylist()
        for text_codes in np.split(codes, np.cumsum(words.counts))[:-1]
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokens_do_not_cross_text_boundaries(texts):
    batch = pa.array(["left out", *texts]).slice(1)
    assert to_word_lists(tokenize_on_whitespace(batch)) == [
        re.findall(r"[^ \t\n]+", ascii_lower(text)) for text in texts
    ]
    assert to_word_lists(tokenize_words(batch)) == [
        re.findall("[abé漢́]+", text.lower()) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in tokenize_on_whitespace(pa.array(texts)).shingle_sets(3)
    ]
    reference_sets = [
        shingles(re.findall(r"[^ \t\n]+", ascii_lower(text)), 3) for text in texts
    ]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_span_hash_depends_on_every_byte():
    values = [b"a" * offset + b"b" + b"a" * (99 - offset) for offset in range(100)] + [
        b"\0" * n for n in range(1, 30)
    ]
    data, bounds = flatten_binary(pa.array(values))
    assert len(set(hash_spans(data, bounds[:-1], bounds[1:]))) == len(values)
