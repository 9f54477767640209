"""Shared helpers for corpus operators: text sanitising, row keys and block-wise Arrow processing."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.llm.arrays import offsets, find_runs

BLOCK_BYTES = 1 << 20

# SQL sort fields for choosing which row to keep: ascending id, nulls last, with the row key as tie-breaker.
KEEP_ORDER_FIELDS = "doc_id IS NULL AS unnumbered, doc_id, row_key"


def text_or_empty(column: str | Column = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def row_key() -> Column:
    """Return a 128-bit digest of id and text that identifies a row across passes, even with null or duplicate ids."""
    id_and_text = concat(
        text_or_empty(col("doc_id").cast("string")), lit(":"), text_or_empty()
    )
    return unhex(substring(sha2(id_and_text, 256), 1, 32))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key``, ``doc_id`` and ``text`` for every row."""
    return docs.select(
        row_key().alias("row_key"),
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row_key"), struct("*").alias("row"))


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in ``keys_to_drop``, preserving all columns."""
    return (
        _pack_rows(docs)
        .join(keys_to_drop.select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )


def select_one_row_per_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in ``keys_to_keep``, with all columns. A content hash breaks ties."""
    deduplicated = (
        _pack_rows(docs)
        .groupBy("row_key")
        .agg(expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return deduplicated.join(
        keys_to_keep.select("row_key"), "row_key", "left_semi"
    ).select("row.*")


def _split_batch(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices of approximately ``block_bytes`` each. Oversized rows are never split."""
    row_bytes = np.full(len(batch), 64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_bytes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
    for start, length in zip(*find_runs(offsets(row_bytes)[:-1] // block_bytes)):
        yield batch.slice(start, length)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_blocks(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each block of rows. It must return output columns, with any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, block_bytes):
                yield _to_record_batch(func(*block.columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_column_blocks(
    column: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> Column:
    """Map each value to a struct. ``func`` takes a block of values and returns one equal-length array per field."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_values(values: pa.Array) -> pa.Array:
        blocks = _split_batch(pa.record_batch([values], ["value"]), BLOCK_BYTES)
        results = [
            _to_record_batch(func(block["value"]), arrow_schema).to_struct_array()
            for block in blocks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return arrow_udf(process_values, struct_type)(column)
