"""General-purpose DataFrame utilities."""

import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.functions.text import quoted

_MIN_COLUMNS_TO_PACK = 12


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_with_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``headers`` in order, aliasing each to its header."""
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(header)}" for name, header in headers.items())
    )


def with_unused_columns_packed(
    df: DataFrame, used_cols: Iterable[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that reads only ``used_cols``, packing the rest into a struct that a sort copies as a unit."""
    used_cols = set(used_cols)
    unused_cols = [quoted(name) for name in df.columns if name not in used_cols]
    if len(unused_cols) < _MIN_COLUMNS_TO_PACK:
        return transform(df)
    top_level_cols = [quoted(name) for name in df.columns if name in used_cols]
    packed = df.selectExpr(
        *top_level_cols, f"struct({', '.join(unused_cols)}) AS _rest"
    )
    return transform(packed).selectExpr("* EXCEPT (_rest)", "_rest.*")


def content_digest(*tables: DataFrame) -> str:
    """Return a short checksum of the tables' contents that is independent of row order and partitioning."""

    def hash_rows(table_index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, including nested ones, so encode their positions with null flags and JSON.
        values = [
            f"to_json({quoted(name)})" if "<" in dtype else quoted(name)
            for name, dtype in df.dtypes
        ]
        hash_inputs = [
            f"{zlib.crc32(repr((table_index, df.columns)).encode())}L",
            *(f"{v} IS NULL, {v}" for v in values),
        ]
        return df.selectExpr(
            f"CAST(xxhash64({', '.join(hash_inputs)}) AS decimal(28, 0)) AS hash"
        )

    row_hashes = union_by_name(
        hash_rows(table_index, df) for table_index, df in enumerate(tables)
    )
    row_count, hash_sum = row_hashes.selectExpr("count(1)", "sum(hash)").first()
    return f"{row_count}_{int(hash_sum or 0) % 2**64:016x}"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives Spark exact size statistics and starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
