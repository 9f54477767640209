"""Test repeated-passage removal against brute-force counts of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import queries, repeated_passages
from tallymark.llm.arrays import flatten_binary
from tallymark.llm.repeated_passages import remove_repeated_passages
from tallymark.llm.suffix_buckets import split_by_anchor, bucket_pointers
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, rows_of, read_table_rows


def brute_force_repeated_passages(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[offset : offset + window])
        for _, data in encoded_docs
        for offset in range(len(data) - window + 1)
    )
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if window_counts[hash(data[offset : offset + window])] > 1:
                removal_mask[offset : offset + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": spans,
            "remaining": remaining,
        }


def assert_matches_brute_force(spark, rows, window=200, **options):
    result = rows_of(
        remove_repeated_passages(documents(spark, rows), window, **options)
    )
    actual = [row | {"removed": tuple(map(tuple, row["removed"]))} for row in result]
    assert_same_rows(actual, brute_force_repeated_passages(rows, window))


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=120), st.integers(1, 30))
def test_bucket_pointers_order_suffixes_up_to_depth(text, depth):
    pointers = bucket_pointers(np.frombuffer(text.encode(), np.uint8), depth)
    ranked = sorted(
        (text[offset : offset + depth], pointers[offset])
        for offset in range(len(text) - depth + 1)
    )
    for (prefix, pointer), (next_prefix, next_pointer) in zip(ranked, ranked[1:]):
        assert (
            pointer == next_pointer if prefix == next_prefix else pointer < next_pointer
        )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=5), st.integers(1, 12))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    segments = split_by_anchor(*flatten_binary(pa.array(texts)), 12, anchor_bytes)
    anchor_by_window = {}
    seen = []
    for text_index, start, end, anchor in zip(
        segments.texts, segments.starts, segments.ends, segments.anchors
    ):
        for offset in range(start, end - 11):
            seen.append((text_index, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + 12], anchor
                )
                == anchor
            )
    assert seen == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]


def test_handles_edge_case_rows_and_window_boundaries(spark):
    at_threshold, below_threshold, split_passage = (
        random_text(seed, 99, "abcdefgh") for seed in range(3)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *((10 + n, f"{n}{at_threshold[:200]}{n}") for n in range(2)),
        *((20 + n, f"{n}{below_threshold[:199]}{n}") for n in range(2)),
        (30, split_passage[:150]),
        (31, split_passage[150:300]),
        (32, split_passage[:300]),
        (40, "x" * 200),
        (41, "y" * 201),
        (42, "tick tock " * 3000),
        (43, f"{random_text(5, 60)} between {random_text(5, 60)}"),
        (44, "é" + LONG_TEXT[200_000:200_300] + "è"),
    ]
    assert_matches_brute_force(spark, rows)


def test_splits_skewed_anchors_without_changing_result(cluster_like, monkeypatch):
    group_sizes = []
    sort_segments = repeated_passages._sorted_out

    def sort_segments_spy(segments, *args):
        group_sizes.extend(
            row["count"] for row in segments.groupBy("anchor").count().collect()
        )
        return sort_segments(segments, *args)

    monkeypatch.setattr(repeated_passages, "_sorted_out", sort_segments_spy)
    rng = random.Random(0)
    line = random_text(1, 5)[:22]
    passage = random_text(2, 12)
    contexts = ["".join(rng.choices("ab", k=12)) for _ in range(40)]
    rows = [
        (n, rng.choice(contexts) + rng.choice([line, passage]) + rng.choice(contexts))
        for n in range(300)
    ]
    assert_matches_brute_force(
        cluster_like,
        rows + [(1000 + n, random_text(3, 30)) for n in range(150)],
        36,
        pieces_per_sort=20,
    )
    assert max(group_sizes) <= 20


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    reference_rows = brute_force_repeated_passages(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ],
        200,
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["remaining"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["remaining"]).hexdigest(),
        }
        for row in reference_rows
    ]
    result = queries.suffix_array_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert_same_rows(rows_of(result), expected)
