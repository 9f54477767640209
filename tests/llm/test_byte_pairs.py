"""Test byte pair encoding (BPE) against tiktoken as the reference implementation."""

import hashlib
import random
import sys
import unicodedata
from itertools import batched

import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from tallymark.llm import byte_pairs, queries
from tallymark.llm.byte_pairs import SPLIT_PATTERN, Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, rows_of, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def generate_edge_case_texts():
    rng = random.Random(0)
    yield from (
        "it's  I'LL 'd\n\n x \n",
        "<|endoftext|>",
        "a\x1c\x1f\x85   　b",
        "ab" * 3000,
    )
    yield from (char * count for char in "a0 .=é" for count in (*range(1, 12), 1001))
    yield from ("".join(rng.choices("aeitn  '\n1.-é漢🙂", k=200)) for _ in range(100))
    assigned_chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if unicodedata.category(chr(codepoint)) not in ("Cn", "Cs")
    ]
    yield "".join(
        f" {char}a{char}1"
        for char in assigned_chars[:12_000] + rng.sample(assigned_chars, 3000)
    )


@pytest.mark.parametrize("replay_bytes", [5000, byte_pairs.REPLAY_BYTES])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, library_ids, replay_bytes
):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(), 100)]
    encoded = byte_pairs.encode(documents(spark, rows), vocabulary, replay_bytes)
    assert_same_rows(
        [{"doc_id": doc_id, "ids": tuple(ids)} for doc_id, ids in encoded.collect()],
        [
            {"doc_id": doc_id, "ids": tuple(library_ids(text or ""))}
            for doc_id, text in rows
        ],
    )
    decoded = byte_pairs.decode(encoded, vocabulary).collect()
    assert_same_rows(
        [
            {"doc_id": doc_id, "text": text_bytes.decode()}
            for doc_id, text_bytes in decoded
        ],
        [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows],
    )


def test_recent_unicode_letters_and_digits_match_tiktoken(
    spark, vocabulary, library_ids
):
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode)))
    )
    recent_chars = [
        char for char in alphanumeric_chars if unicodedata.category(char) == "Cn"
    ]
    # An apostrophe starts a new pre-token after a letter or digit; otherwise it extends the current one.
    texts = [
        " ".join(f"{char}'s" for char in batch)
        for batch in batched(["a", *recent_chars], 500)
    ]
    encoded = byte_pairs.encode(
        documents(spark, enumerate(texts)), vocabulary
    ).collect()
    assert len(encoded) == len(texts)
    assert not [doc_id for doc_id, ids in encoded if ids != library_ids(texts[doc_id])]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_input_and_null_text(spark, vocabulary, rows):
    assert byte_pairs.round_trip(documents(spark, rows), vocabulary).collect() == [
        (1, [], b"")
    ] * len(rows)


def test_decode_handles_null_arrays_and_rejects_unknown_ids(spark, vocabulary):
    def decode_ids(ids):
        encoded = documents(spark, [(1, ids)], "doc_id long, token_ids array<int>")
        return byte_pairs.decode(encoded, vocabulary).collect()

    assert decode_ids(None) == [(1, b"")]
    with pytest.raises(PythonException):
        decode_ids([10**6])


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})


def test_byte_bpe_query_matches_tiktoken_on_sample_data(spark, sample_dir, library_ids):
    def build_expected_row(row):
        ids = library_ids(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }

    result = queries.byte_bpe(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert_same_rows(
        rows_of(result),
        map(build_expected_row, read_table_rows(sample_dir, "documents")),
    )
