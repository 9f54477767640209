"""Exact deduplication of documents whose texts are identical after whitespace normalisation.

A text's fingerprint is a polynomial hash of its bytes, modulo a prime. Fingerprints are composable: the fingerprint of
``a + b`` is ``f(a) + base ** len(a) * f(b)``. Very large texts can therefore be hashed in chunks across executors by
summing the shifted chunk hashes. Fingerprints only identify candidates, which are then verified chunk by chunk.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
)

from tallymark.frames import union_by_name
from tallymark.llm.arrays import to_binary_array, parent_indices, ranges, flatten_binary
from tallymark.llm.corpus import (
    KEEP_ORDER_FIELDS,
    select_keyed_texts,
    map_blocks,
    select_one_row_per_key,
)
from tallymark.scale.skew import salted_join
from tallymark.storage import run_with_cleanup, materialize

# Matches runs of ASCII whitespace other than a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_LIMB_BITS = 31
_FINGERPRINT_COLUMNS = ["fingerprint", "n_bytes"]


@dataclass(frozen=True)
class PolynomialHashConfig:
    """Fingerprint settings. They affect performance but never the resulting duplicate groups."""

    chunk_bytes: int = 1 << 16
    modulus: int = (1 << 61) - 1
    base: int = 1_181_783_497_276_652_981

    def __post_init__(self):
        if not (
            0 < self.chunk_bytes <= 1 << 24 and 0 < self.modulus <= 1 << 2 * _LIMB_BITS
        ):
            raise ValueError(
                "Chunks of up to 16 MiB and a modulus of up to 62 bits keep the sums within 64 bits."
            )

    def power_limbs(self) -> np.ndarray:
        """Return the low and high limbs of ``base ** i % modulus`` for each byte position ``i`` in a chunk."""
        positions = range(1, self.chunk_bytes)
        powers = np.array(
            list(
                accumulate(
                    positions,
                    lambda power, _: power * self.base % self.modulus,
                    initial=1,
                )
            )
        )
        return np.stack([powers % (1 << _LIMB_BITS), powers >> _LIMB_BITS])


def _normalise_texts(texts: DataFrame) -> DataFrame:
    body = regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")
    return texts.select("row_key", "doc_id", body.alias("body"))


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Normalise each text and split it into chunks, each with its starting byte ``offset``."""

    def split_block(keys: pa.Array, bodies: pa.Array) -> tuple:
        data, bounds = flatten_binary(bodies)
        chunk_counts = -(-np.diff(bounds) // chunk_bytes)
        rows = parent_indices(chunk_counts)
        starts = ranges(0, chunk_counts) * chunk_bytes
        return (
            keys.take(rows),
            starts,
            to_binary_array(
                data, np.minimum(np.diff(bounds)[rows] - starts, chunk_bytes)
            ),
        )

    return map_blocks(
        _normalise_texts(texts).drop("doc_id"),
        split_block,
        "row_key binary, offset long, chunk binary",
    )


def _with_hash_terms(chunks: DataFrame, polynomial: PolynomialHashConfig) -> DataFrame:
    """Replace each ``chunk`` with its fingerprint ``term``: the chunk's hash multiplied by ``base ** offset``."""
    limbs = polynomial.power_limbs()
    base = polynomial.base
    modulus = polynomial.modulus

    def compute_term(chunk: bytes, offset: int) -> int:
        low, high = (
            limbs[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8).astype(np.int64)
        ).tolist()
        return (low + (high << _LIMB_BITS)) * pow(base, offset, modulus) % modulus

    def hash_block(
        chunk_values: pa.Array, starts: pa.Array, *passthrough: pa.Array
    ) -> tuple:
        return (
            list(map(compute_term, chunk_values.to_pylist(), starts.to_pylist())),
            starts,
            *passthrough,
        )

    passthrough = chunks.drop("chunk", "offset")
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [("term", "long"), ("offset", "long"), *passthrough.dtypes]
    )
    return map_blocks(
        chunks.select("chunk", "offset", *passthrough.columns), hash_block, schema
    )


def compute_fingerprints(
    docs: DataFrame, polynomial: PolynomialHashConfig = PolynomialHashConfig()
) -> DataFrame:
    """Compute the ``fingerprint``, ``n_bytes`` and ``text_sha256`` of each row's normalised text.

    The first chunk of each text is hashed in its input partition. Only the remaining chunks of long texts are shuffled.
    """
    texts = select_keyed_texts(docs)
    chunk_bytes = polynomial.chunk_bytes
    head_chunks = _normalise_texts(texts).selectExpr(
        "row_key",
        "doc_id",
        "bigint(length(body)) AS n_bytes",
        "sha2(body, 256) AS text_sha256",
        "0L AS offset",
        f"substring(body, 1, {chunk_bytes}) AS chunk",
    )
    tail_chunks = _split_into_chunks(
        texts.filter(octet_length("text") > chunk_bytes), chunk_bytes
    ).filter("offset > 0")
    tail_sums = (
        _with_hash_terms(tail_chunks.dropDuplicates(["row_key", "offset"]), polynomial)
        .groupBy("row_key")
        .agg(expr("sum(CAST(term AS decimal(28, 0))) AS rest"))
    )
    fingerprint = expr(f"bigint((term + coalesce(rest, 0)) % {polynomial.modulus})")
    joined = _with_hash_terms(head_chunks, polynomial).join(
        materialize(tail_sums), "row_key", "left"
    )
    return joined.withColumn("fingerprint", fingerprint).drop("term", "offset", "rest")


def _find_hash_collisions(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the keys of rows that differ from their ``keeper`` in any chunk. The join streams chunks pair by pair."""
    pairs = (
        candidates.filter("row_key <> keeper.row_key")
        .selectExpr("row_key", "keeper.row_key AS keeper")
        .distinct()
    )
    candidate_chunks = materialize(chunks.join(pairs, "row_key"))
    keeper_chunks = chunks.selectExpr(
        "row_key AS keeper", "offset", "chunk AS kept_chunk"
    )
    return (
        salted_join(candidate_chunks, keeper_chunks, ["keeper", "offset"])
        .filter("chunk <> kept_chunk")
        .select("row_key")
        .distinct()
    )


def _with_group_aggregates(
    df: DataFrame, keys: list[str], *agg_exprs: str
) -> DataFrame:
    return salted_join(
        df, materialize(df.groupBy(*keys).agg(*map(expr, agg_exprs))), keys
    )


def _assign_duplicate_groups(
    docs: DataFrame, polynomial: PolynomialHashConfig
) -> DataFrame:
    """Group rows by fingerprint, regrouping those that differ from their ``keeper`` until no collisions remain."""
    fingerprints = materialize(
        compute_fingerprints(docs, polynomial).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    agg_exprs = (
        f"min(struct({KEEP_ORDER_FIELDS}, serial)) AS keeper",
        "count(*) AS group_size",
    )
    candidates = materialize(
        _with_group_aggregates(fingerprints, _FINGERPRINT_COLUMNS, *agg_exprs)
    )
    texts_to_verify = select_keyed_texts(docs).join(
        candidates.filter("group_size > 1"), "row_key", "left_semi"
    )
    chunks = materialize(
        _split_into_chunks(texts_to_verify, polynomial.chunk_bytes).dropDuplicates(
            ["row_key", "offset"]
        )
    )

    verified_groups = []
    while not (
        collisions := materialize(_find_hash_collisions(candidates, chunks))
    ).isEmpty():
        verified = materialize(
            candidates.join(collisions, "row_key", "left_anti").drop("group_size")
        )
        verified_groups.append(
            _with_group_aggregates(
                verified, _FINGERPRINT_COLUMNS, "count(*) AS group_size"
            )
        )
        candidates = materialize(
            _with_group_aggregates(
                fingerprints.join(collisions, "row_key", "left_semi"),
                _FINGERPRINT_COLUMNS,
                *agg_exprs,
            )
        )
    return union_by_name([*verified_groups, candidates]).selectExpr(
        "row_key",
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
    )


def exact_duplicate_groups(
    docs: DataFrame, polynomial: PolynomialHashConfig = PolynomialHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (its group's smallest id), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Text is not
    trimmed, and null text is treated as empty. Exactly one row per group is kept, even when ids or entire rows are
    duplicated, and every row counts towards ``group_size``. Null ids sort last. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    return run_with_cleanup(
        docs.sparkSession, partial(_assign_duplicate_groups, docs, polynomial)
    ).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, polynomial: PolynomialHashConfig = PolynomialHashConfig()
) -> DataFrame:
    """Keep one row per duplicate group, preserving its original text and all columns."""
    return select_one_row_per_key(
        docs,
        run_with_cleanup(
            docs.sparkSession, partial(_assign_duplicate_groups, docs, polynomial)
        ).filter("kept"),
    )
