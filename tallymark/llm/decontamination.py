"""Detect benchmark contamination in documents, even when the documents are much longer than the benchmark items.

An item contaminates a document that contains most of its shingles. MinHash estimates similarity, not containment, so
items are partitioned by size and each partition is compared with document windows of a matching size (see Zhu et al.,
"LSH Ensemble", 2016). Within a partition, containment implies a minimum similarity to some window, which determines
the number of hash functions required. Candidates are then verified against the shingles of the whole document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, size, sort_array, xxhash64

from tallymark.frames import union_by_name
from tallymark.llm.arrays import (
    to_list_array,
    join_sorted,
    odd_multipliers,
    offsets,
    parent_indices,
    ranges,
    find_runs,
    sorted_unique,
)
from tallymark.llm.corpus import (
    select_keyed_texts,
    map_blocks,
    text_or_empty,
    drop_rows_by_key,
)
from tallymark.llm.words import tokenize_words
from tallymark.storage import run_with_cleanup, materialize

# Partitions hold items of up to 4, 8, 16, ... shingles. Their windows are twice that length, with 50% overlap.
_MIN_STRIDE = 4
_MAX_CELL_SHINGLES = 16
_FALSE_NEGATIVE_RATE = 1e-7
_SIGNATURE_BYTES = 2048


@dataclass(frozen=True)
class ContaminationConfig:
    """Detection settings. An item matches a document that contains at least ``threshold`` of its distinct shingles.

    The item index is sent to every executor. If its estimated size exceeds ``index_bytes``, the benchmark is sharded
    and the corpus is scanned once per shard. Sharding does not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    index_bytes: int = 128 << 20

    def hash_count(self, min_item_size: int, stride: int) -> int:
        """Return the number of hash functions needed for a contained item to almost surely collide with its window."""
        min_similarity = (
            self.threshold
            * min_item_size
            / (2 * stride + (1 - self.threshold) * min_item_size)
        )
        return math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-min_similarity))


def _hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return odd_multipliers(count).astype(np.uint32)


def _keys(hash_indices: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
    return hash_indices.astype(np.int64) << 32 | minhashes


@dataclass(frozen=True)
class _Partition:
    """Similarly sized items indexed by sorted MinHash key. ``sieve`` is a bitmap prefilter that rejects most misses."""

    hash_count: int
    keys: np.ndarray
    items: np.ndarray
    sieve: np.ndarray

    @classmethod
    def build(
        cls, items: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, hash_count: int
    ) -> "_Partition":
        starts, shingles = offsets(sizes)[:-1], shingles.astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in _hash_multipliers(hash_count)
            ]
        )
        keys = _keys(np.arange(hash_count)[:, None], minhashes).ravel()
        order = np.argsort(keys)
        prefilter = np.zeros(1 << min(len(keys).bit_length() + 6, 23), bool)
        prefilter[minhashes & (len(prefilter) - 1)] = True
        return cls(
            hash_count,
            keys[order],
            np.tile(items.astype(np.int32), hash_count)[order],
            prefilter,
        )

    def hits(
        self, window_signatures: np.ndarray, window_counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching text's row index and the items that share a MinHash value with any of its windows."""
        window_indices, hash_indices = np.nonzero(
            self.sieve.take(window_signatures & (len(self.sieve) - 1))
        )
        keys = _keys(hash_indices, window_signatures[window_indices, hash_indices])
        is_match = self.keys.take(np.searchsorted(self.keys, keys), mode="clip") == keys
        rows = parent_indices(window_counts)[window_indices[is_match]]
        keys = keys[is_match]
        for start, length in zip(*find_runs(rows)):
            yield rows[start], sorted_unique(
                self.items[
                    join_sorted(self.keys, sorted_unique(keys[start : start + length]))[
                        1
                    ]
                ]
            )


def _cell_signatures(
    shingles: np.ndarray, counts: np.ndarray, cell_size: int, hash_count: int
) -> tuple[np.ndarray, ...]:
    """Return the MinHash signature of each cell of ``cell_size`` consecutive shingles, and each text's cell count."""
    cell_counts = -(-counts // cell_size)
    bounds = offsets(counts)
    starts = np.repeat(bounds[:-1], cell_counts) + cell_size * ranges(0, cell_counts)
    cell_shingles = shingles.astype(np.uint32)[
        np.minimum(
            starts + np.arange(cell_size)[:, None],
            np.repeat(bounds[1:], cell_counts) - 1,
        )
    ]
    return (
        np.array(
            [
                (cell_shingles * multiplier).min(axis=0)
                for multiplier in _hash_multipliers(hash_count)
            ]
        ).T.copy(),
        cell_counts,
    )


@dataclass(frozen=True)
class _Index:
    """Benchmark index holding item ids, shingle sets and size partitions keyed by stride."""

    search: ContaminationConfig
    item_ids: pa.Array
    shingles: np.ndarray
    bounds: np.ndarray
    partitions: dict[int, _Partition]

    @classmethod
    def build(cls, items: pa.Table, search: ContaminationConfig) -> "_Index":
        shingle_sets = items["shingles"].combine_chunks()
        shingles = shingle_sets.flatten().to_numpy().view(np.uint64)
        sizes = shingle_sets.value_lengths().to_numpy()
        bounds = offsets(sizes)
        strides = 1 << np.ceil(np.log2(np.maximum(sizes, _MIN_STRIDE))).astype(np.int64)
        partitions = {}
        for stride in sorted_unique(strides).tolist():
            item_indices = np.flatnonzero(strides == stride)
            item_shingles = shingles[ranges(bounds[item_indices], sizes[item_indices])]
            partitions[stride] = _Partition.build(
                item_indices,
                item_shingles,
                sizes[item_indices],
                search.hash_count(sizes[item_indices].min(), stride),
            )
        return cls(
            search, items["item_id"].combine_chunks(), shingles, bounds, partitions
        )

    def _candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate items by row. A window spans two cells; alternate windows become the next stride's cells."""
        stride = min(_MAX_CELL_SHINGLES, *self.partitions)
        signatures, cell_counts = _cell_signatures(
            shingles,
            counts,
            stride,
            max(p.hash_count for p in self.partitions.values()),
        )
        while stride <= max(self.partitions):
            cell_indices = ranges(0, cell_counts)
            window_signatures = np.minimum(
                signatures,
                signatures[
                    np.arange(len(signatures))
                    + (cell_indices + 1 < np.repeat(cell_counts, cell_counts))
                ],
            )
            if partition := self.partitions.get(stride):
                yield from partition.hits(
                    window_signatures[:, : partition.hash_count], cell_counts
                )
            signatures = window_signatures[cell_indices % 2 == 0]
            cell_counts = -(-cell_counts // 2)
            stride = 2 * stride

    def _containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        sizes = self.bounds[items + 1] - self.bounds[items]
        item_shingles = self.shingles[ranges(self.bounds[items], sizes)]
        return (
            np.bincount(
                parent_indices(sizes),
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles,
            )
            / sizes
        )

    def leaks(self, keys: pa.Array, texts: pa.Array) -> tuple:
        shingles, counts = tokenize_words(texts, digits=True).shingles(
            self.search.shingle_words
        )
        bounds = offsets(counts)
        matched_rows = []
        matched_items = []
        scores = []
        for row, items in self._candidates(shingles, counts) if self.partitions else ():
            containment = self._containment(
                items, sorted_unique(shingles[bounds[row] : bounds[row + 1]])
            )
            is_match = containment >= self.search.threshold
            matched_rows += [row] * is_match.sum()
            matched_items += items[is_match].tolist()
            scores += containment[is_match].tolist()
        return (
            keys.take(np.array(matched_rows, int)),
            self.item_ids.take(np.array(matched_items, int)),
            scores,
        )


def _item_shingle_sets(
    search: ContaminationConfig, ids: pa.Array, texts: pa.Array
) -> tuple:
    shingle_sets = tokenize_words(texts, digits=True).shingle_sets(search.shingle_words)
    return ids, to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        np.array([len(shingles) for shingles in shingle_sets]),
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return the matched ``item_ids`` and maximum ``containment`` for each contaminated ``row_key``."""
    texts = benchmark.select("item_id", text_or_empty())
    shingle_sets = map_blocks(
        texts, partial(_item_shingle_sets, search), "item_id long, shingles array<long>"
    )
    items = materialize(
        shingle_sets.filter("size(shingles) > 0")
        .groupBy("shingles")
        .agg(F.min("item_id").alias("item_id"))
    )
    estimated_bytes = (
        items.agg(F.sum(8 * size("shingles") + _SIGNATURE_BYTES)).first()[0] or 0
    )
    num_shards = estimated_bytes // search.index_bytes + 1
    shard_matches = []
    for shard in range(num_shards):
        index = _Index.build(
            items.filter(
                pmod(xxhash64("shingles"), lit(num_shards)) == shard
            ).toArrow(),
            search,
        )
        schema = "row_key binary, item_id long, containment double"
        shard_matches.append(
            materialize(
                map_blocks(select_keyed_texts(docs).drop("doc_id"), index.leaks, schema)
            )
        )
    return (
        union_by_name(shard_matches)
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and maximum ``containment``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, so
    matching ignores punctuation and formatting. Items with identical shingle sets are deduplicated to the smallest id;
    an item with a null id flags documents but is omitted from ``item_ids``. An item shorter than one shingle only
    matches a document made up of the same words. Null or empty text on either side never matches.

    Rows are evaluated independently, so duplicates are allowed. Clean rows have empty ``item_ids`` and containment 0.
    An empty benchmark leaves all rows clean, and empty ``docs`` returns an empty DataFrame. Other columns are ignored.
    """
    contaminated = run_with_cleanup(
        docs.sparkSession, partial(_find_contaminated_rows, docs, benchmark, search)
    )
    return (
        select_keyed_texts(docs)
        .join(contaminated, "row_key", "left")
        .selectExpr(
            "doc_id",
            "containment IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(containment, 0) AS containment",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows, preserving all columns."""
    return drop_rows_by_key(
        docs,
        run_with_cleanup(
            docs.sparkSession, partial(_find_contaminated_rows, docs, benchmark, search)
        ),
    )
