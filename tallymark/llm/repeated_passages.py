"""Remove every passage that occurs more than once in the corpus, using suffix sorting.

A single suffix array would be many times the size of the corpus. Instead, suffixes are partitioned by anchor (see
``split_by_anchor``), which co-locates identical windows, and each partition is sorted independently by bucket-pointer
refinement. A window with a unique anchor cannot repeat, so most text is never sorted. Hashes are used only for
partitioning; duplicates are detected by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct

from tallymark.frames import union_by_name
from tallymark.llm.arrays import (
    to_binary_array,
    extract_spans,
    to_list_array,
    join_sorted,
    parent_indices,
    ranges,
    find_runs,
    flatten_binary,
)
from tallymark.llm.corpus import select_keyed_texts, map_blocks
from tallymark.llm.suffix_buckets import split_by_anchor, bucket_pointers
from tallymark.scale.skew import salted_join
from tallymark.storage import run_with_cleanup, materialize

WINDOW_BYTES = 200
PIECES_PER_SORT = 2048

# A segment (all or part of a document) is identified by its row key and starting byte offset.
_SEGMENT_KEY = ["row_key", "origin"]


def _flatten_spans(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices followed by one array per struct field."""
    rows = parent_indices(pc.list_value_length(column).fill_null(0).to_numpy())
    return rows, *(field.to_numpy() for field in column.flatten().flatten())


def _locate_pieces(
    window_bytes: int,
    anchor_bytes: int,
    keys: pa.Array,
    origins: pa.Array,
    bodies: pa.Array,
) -> tuple:
    pieces = split_by_anchor(*flatten_binary(bodies), window_bytes, anchor_bytes)
    return (
        keys.take(pieces.texts),
        origins.take(pieces.texts),
        pieces.starts,
        pieces.ends,
        pieces.anchors,
        pieces.occurrences,
    )


def _extract_pieces(
    keys: pa.Array, origins: pa.Array, bodies: pa.Array, wanted: pa.Array
) -> tuple:
    data, offsets = flatten_binary(bodies)
    rows, starts, ends, anchors, anchor_counts = _flatten_spans(wanted)
    pieces = extract_spans(data, offsets[rows] + starts, offsets[rows] + ends)
    return (
        keys.take(rows),
        origins.to_numpy()[rows] + starts,
        pieces,
        anchors,
        anchor_counts,
    )


def _find_shared_pieces(
    stretches: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the pieces, with their bytes, whose anchor occurs more than once (``uses``) across the input segments."""
    piece_spans = materialize(
        map_blocks(
            stretches,
            partial(_locate_pieces, window_bytes, anchor_bytes),
            "row_key binary, origin long, start int, end int, anchor long, uses int",
        )
    )
    shared_anchors = materialize(
        piece_spans.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    spans_to_extract = materialize(
        salted_join(piece_spans.drop("uses"), shared_anchors, ["anchor"])
        .groupBy(*_SEGMENT_KEY)
        .agg(expr("collect_set(struct(start, end, anchor, uses)) AS wanted"))
    )
    schema = "row_key binary, origin long, body binary, anchor long, uses long"
    return map_blocks(
        stretches.join(spans_to_extract, _SEGMENT_KEY),
        _extract_pieces,
        schema,
        block_bytes=1 << 18,
    )


def _find_repeats_in_partition(window_bytes: int, pieces: pa.Table) -> pa.Table:
    """Return the byte ranges covered by repeated windows. ``pieces`` must contain every piece for each of its anchors."""
    encoded = pc.dictionary_encode(pieces["body"].combine_chunks())
    data, offsets = flatten_binary(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    window_counts = np.diff(offsets) - window_bytes + 1
    windows = ranges(offsets[:-1], window_counts)
    window_codes = parent_indices(window_counts)

    buckets = bucket_pointers(data, window_bytes)[windows]
    is_repeated = np.bincount(buckets, np.bincount(codes)[window_codes])[buckets] > 1
    windows = windows[is_repeated]
    window_codes = window_codes[is_repeated]

    run_starts, run_lengths = find_runs(window_codes, windows - np.arange(len(windows)))
    rows, run_indices = join_sorted(window_codes[run_starts], codes)
    starts = (
        pieces["origin"].to_numpy()[rows]
        + (windows[run_starts] - offsets[window_codes[run_starts]])[run_indices]
    )
    ends = starts + run_lengths[run_indices] + window_bytes - 1
    return pa.table(
        {"row_key": pieces["row_key"].take(rows), "start": starts, "end": ends}
    )


def _sorted_out(
    pieces: DataFrame, window_bytes: int, pieces_per_sort: int
) -> DataFrame:
    num_partitions = pieces.count() // pieces_per_sort + 1
    grouped = pieces.select(
        *_SEGMENT_KEY, "body", pmod("anchor", lit(num_partitions)).alias("share")
    ).groupBy("share")
    return grouped.applyInArrow(
        lambda partition: _find_repeats_in_partition(window_bytes, partition),
        "row_key binary, start long, end long",
    )


def _anchor_lengths(window_bytes: int) -> list[int]:
    """Return increasing anchor lengths, from a third of the window up to the full window."""
    slack = window_bytes * 2 // 3
    return sorted(
        {window_bytes - slack // divisor for divisor in (1, 5, 25)} | {window_bytes}
    )


def _find_repeated_ranges(
    texts: DataFrame, window_bytes: int, pieces_per_sort: int
) -> DataFrame:
    """Return the possibly overlapping byte ranges covered by repeated windows, for each row that has any.

    A skewed anchor, with too many pieces for one sort, is subdivided: its pieces are deduplicated and split again
    using longer anchors. The last anchor is the full window, so any remaining skew comes only from exact duplicates.
    """
    segments = texts.selectExpr("row_key", "0L AS origin", "binary(text) AS body")
    sortable = []
    range_dfs = []
    for anchor_bytes in _anchor_lengths(window_bytes):
        pieces = run_with_cleanup(
            texts.sparkSession,
            partial(_find_shared_pieces, segments, window_bytes, anchor_bytes),
        )
        is_skewed = col("uses") > pieces_per_sort
        sortable.append(pieces.filter(~is_skewed))
        skewed_pieces = pieces.filter(is_skewed)
        if skewed_pieces.isEmpty():
            break
        distinct_pieces = materialize(
            skewed_pieces.groupBy("anchor", "body")
            .agg(
                count("*").alias("copies"), F.min(struct(*_SEGMENT_KEY)).alias("first")
            )
            .select("first.*", "body", "anchor", "copies")
        )
        duplicates = salted_join(
            skewed_pieces,
            distinct_pieces.filter("copies > 1").select("body"),
            ["body"],
            "left_semi",
        )
        range_dfs.append(
            materialize(
                duplicates.selectExpr(
                    "row_key", "origin AS start", "origin + length(body) AS end"
                )
            )
        )
        segments = distinct_pieces.select(*_SEGMENT_KEY, "body")
    else:
        sortable.append(distinct_pieces)
    range_dfs.append(
        _sorted_out(union_by_name(sortable), window_bytes, pieces_per_sort)
    )
    return (
        union_by_name(range_dfs)
        .groupBy("row_key")
        .agg(expr("sort_array(collect_set(struct(start, end))) AS ranges"))
    )


def _remove_ranges(ids: pa.Array, texts: pa.Array, covered: pa.Array) -> tuple:
    data, offsets = flatten_binary(texts)
    rows, starts, ends = _flatten_spans(covered)
    running_max_end = np.maximum.accumulate(offsets[rows] + ends)
    interval_ids = np.cumsum(offsets[rows] + starts > np.roll(running_max_end, 1))
    run_starts, run_lengths = find_runs(rows, interval_ids)
    rows = rows[run_starts]
    starts = starts[run_starts]
    ends = running_max_end[run_starts + run_lengths - 1] - offsets[rows]

    boundaries = np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    removed_bytes = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        np.bincount(rows, minlength=len(texts)),
    )
    return (
        ids,
        np.diff(offsets),
        spans,
        to_binary_array(data[keep_mask], np.diff(offsets) - removed_bytes),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    pieces_per_sort: int = PIECES_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a window of ``window_bytes`` that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones, and windows never span documents. Returns each row's
    ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges (``start`` inclusive, ``end`` exclusive) and the
    ``remaining`` bytes, which are binary because a range may split a multi-byte character. ``pieces_per_sort`` bounds
    memory per task and does not affect the result.

    Null text is treated as empty, and text shorter than the window is unchanged. A duplicate row counts as another
    occurrence of its text. Ids are only passed through, so they may be null or non-unique. Other columns are ignored.
    Empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    repeated_ranges = run_with_cleanup(
        docs.sparkSession,
        partial(_find_repeated_ranges, texts, window_bytes, pieces_per_sort),
    )
    return map_blocks(
        texts.join(repeated_ranges, "row_key", "left").select(
            "doc_id", "text", "ranges"
        ),
        _remove_ranges,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, remaining binary",
    )
