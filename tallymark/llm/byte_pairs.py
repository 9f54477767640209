"""Byte-level BPE encoding and decoding, vectorised by replaying a vocabulary's merges over many documents at once.

Instead of encoding word by word, each task collects the distinct words in a large block of the corpus, indexes the
positions of every mergeable token pair, and applies each merge once, in rank order, at all of its positions. Only
pairs adjacent to a merge are looked up again. No shuffle is required.
"""

import base64
import heapq
import sys
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymark.llm.arrays import (
    to_binary_array,
    to_list_array,
    offsets,
    ranges,
    find_runs,
    sorted_unique,
    flatten_binary,
)
from tallymark.llm.corpus import map_blocks, text_or_empty

# Pre-tokenization pattern that GPT-2 family vocabularies use to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 8 << 20

_NO_MERGE = -1
_MAX_RANK_FILE_BYTES = 64 << 20
_UNASSIGNED_CHAR = chr(sys.maxunicode)


def _get_unassigned_chars() -> str:
    """Return the characters to treat as unassigned even though ``regex`` classifies them as letters or digits.

    The ``regex`` package adopts new Unicode versions before tokenizers do. Arrow's tables match the tokenizers'.
    """
    regex_alnum = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode))))
    )
    return (
        "".join(
            regex_alnum.filter(pc.invert(pc.utf8_is_alnum(regex_alnum))).to_pylist()
        )
        + _UNASSIGNED_CHAR
    )


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, plus a sorted lookup from token pair to merge rank (also the merged token's id)."""

    tokens: pa.Array
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str
    unassigned: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from BPE-trained ranks, which must cover every byte and rank tokens after their parts."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, pair_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        return cls(
            tokens,
            pair_keys.copy(),
            pair_ranks.astype(np.int32),
            pattern,
            _get_unassigned_chars(),
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with a base64 token and its rank on each line. Only the driver needs the file."""
        if Path(path).stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor.")
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )

    def ids_of(self, values: pa.Array) -> np.ndarray:
        """Return the token id of each value, or -1 if it is not in the vocabulary."""
        return (
            pc.index_in(values.cast(pa.large_binary()), self.tokens)
            .fill_null(-1)
            .to_numpy()
        )


class _MergeReplay:
    """Applies BPE merges to words stored as linked lists, using an inverted index from merge rank to pair positions."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self.bounds = flatten_binary(words)
        self.vocabulary = vocabulary
        # Sentinel position past the last byte. It holds no token and terminates every word's list at both ends.
        self.nowhere = len(data)
        byte_ids = vocabulary.ids_of(pa.array([bytes([byte]) for byte in range(256)]))
        self.tokens = np.append(byte_ids[data], np.int32(-1))
        self.after = np.arange(1, len(data) + 2, dtype=np.int32)
        self.before = self.after - 2
        self.after[self.bounds[1:] - 1] = self.before[self.bounds[:-1]] = self.nowhere
        self.ranks = np.full(len(data) + 1, _NO_MERGE, np.int32)
        self.places: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, len(data), 1 << 18):
            self._index(
                np.arange(start, min(start + (1 << 18), len(data)), dtype=np.int32)
            )

    def _index(self, positions: np.ndarray) -> None:
        """Index the token pairs that currently start at the given positions."""
        self.ranks[positions] = ranks = self.vocabulary.merge_ranks(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        mergeable = np.flatnonzero(ranks != _NO_MERGE)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        run_bounds = [
            0,
            *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(),
            len(ranks),
        ]
        for start, end in zip(run_bounds, run_bounds[1:]):
            rank = int(ranks[start])
            if rank not in self.places:
                heapq.heappush(self.due, rank)
            self.places.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left_pos = np.concatenate(self.places.pop(rank))
        left_pos = np.sort(left_pos[self.ranks[left_pos] == rank])
        if not len(left_pos):
            return
        right_pos = self.after[left_pos]
        overlaps = left_pos[1:] == right_pos[:-1]
        if overlaps.any():
            # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
            _, run_lengths = find_runs(np.concatenate([[0], np.cumsum(~overlaps)]))
            should_merge = ranges(0, run_lengths) % 2 == 0
            left_pos = left_pos[should_merge]
            right_pos = right_pos[should_merge]
        self.tokens[left_pos], self.tokens[right_pos], self.ranks[right_pos] = (
            rank,
            -1,
            _NO_MERGE,
        )
        self.after[left_pos] = next_pos = self.after[right_pos]
        self.before[next_pos] = left_pos
        prev_pos = self.before[left_pos]
        self._index(
            sorted_unique(
                np.concatenate([left_pos, prev_pos[prev_pos != self.nowhere]])
            )
        )

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self.due:
            self._merge(heapq.heappop(self.due))
        token_positions = np.flatnonzero(self.tokens >= 0)
        return to_list_array(
            self.tokens[token_positions],
            np.diff(np.searchsorted(token_positions, self.bounds)),
        )


def _pretokenize(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.DictionaryArray, list[int]]:
    """Split the texts into words, returning the dictionary-encoded words and the word count of each text."""
    pattern = regex.compile(vocabulary.pattern)
    word_counts = []
    mask_table = dict.fromkeys(map(ord, vocabulary.unassigned), _UNASSIGNED_CHAR)

    def split_words(value: pa.Scalar, needs_mask: bool) -> list[str]:
        text = value.as_py()
        if needs_mask:
            words = [
                text[match.start() : match.end()]
                for match in pattern.finditer(text.translate(mask_table))
            ]
        else:
            words = pattern.findall(text)
        word_counts.append(len(words))
        return words

    rows = zip(
        texts, pc.match_substring_regex(texts, f"[{vocabulary.unassigned}]").to_pylist()
    )
    chunks = [
        pa.array(list(chain.from_iterable(starmap(split_words, batch))), pa.string())
        for batch in batched(rows, 32)
    ]
    return (
        pa.chunked_array(chunks, pa.string()).dictionary_encode().combine_chunks(),
        word_counts,
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    words, word_counts = _pretokenize(vocabulary, texts)
    encoded = _MergeReplay(vocabulary, words.dictionary).run().take(words.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(offsets(word_counts)), encoded.values
    )


def _decode(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    tokens = vocabulary.tokens.take(token_ids.flatten())
    if tokens.null_count:
        raise ValueError("Some ids are not in the vocabulary.")
    data, bounds = flatten_binary(tokens)
    return to_binary_array(
        data,
        np.diff(
            bounds[offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())]
        ),
    )


def _round_trip(vocabulary: Vocabulary, doc_ids: pa.Array, texts: pa.Array) -> tuple:
    token_ids = _encode(vocabulary, texts)
    return doc_ids, token_ids, _decode(vocabulary, token_ids)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id`` and ``token_ids``. Special tokens are treated as plain text.

    ``replay_bytes`` sets how much text is encoded per block. Larger values are faster and use more memory, but do not
    affect the output. Null or empty text yields an empty list. Rows are encoded independently, so duplicate rows and
    null ids pass through. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return map_blocks(
        docs.select("doc_id", text_or_empty()),
        lambda doc_ids, texts: (doc_ids, _encode(vocabulary, texts)),
        "doc_id long, token_ids array<int>",
        replay_bytes,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes. An unknown id fails the job.

    The output is binary because a slice of token ids may end mid-character. A null list decodes to empty bytes.
    """
    return map_blocks(
        encoded.select("doc_id", col("token_ids").cast("array<int>")),
        lambda doc_ids, token_ids: (doc_ids, _decode(vocabulary, token_ids)),
        "doc_id long, decoded binary",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes."""
    schema = "doc_id long, token_ids array<int>, decoded binary"
    return map_blocks(
        docs.select("doc_id", text_or_empty()),
        partial(_round_trip, vocabulary),
        schema,
        replay_bytes,
    )
