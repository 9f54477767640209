"""Test helpers for building input tables, running queries and comparing rows."""

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymark.model import MONEY_TYPE
from tallymark.queries.catalog import QUERIES
from tallymark.scale.skew import HOT_GROUP_ROWS_SETTING, SMALL_INPUT_BYTES_SETTING
from tallymark.sources.tables import SCHEMAS, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(28, 4),
}
DEFAULT_ARRIVAL_TIME = dt.datetime(2024, 3, 1, 12)
NON_EMPTY_CASES = ("sample", "awkward", "awkward_split")

# Force large-scale query plans on small inputs: disable broadcast joins and split skewed groups.
CLUSTER_LIKE_SETTINGS = {
    SMALL_INPUT_BYTES_SETTING: "0",
    HOT_GROUP_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table. IDs default to 1..n, arrival times to ``DEFAULT_ARRIVAL_TIME`` and other columns to null."""
    columns = SCHEMAS[table]
    default_timestamps = dict.fromkeys(
        ("loaded_at", "received_at", "changed_at", "reviewed_at"), DEFAULT_ARRIVAL_TIME
    )
    filled_rows = [
        {next(iter(columns)): row_id, **default_timestamps, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        filled_rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_table_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema and the same defaults as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table, rows), to_ddl(SCHEMAS[table]))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet and return the directory path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows_of(result: DataFrame) -> list[dict]:
    return [row.asDict() for row in result.collect()]


def count_input_file_rows(df: DataFrame) -> int:
    """Count the rows in a DataFrame's input Parquet files, ignoring any filters."""
    return sum(pq.read_metadata(path).num_rows for path in df.inputFiles())


def run_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, with floats rounded to nine decimal places."""

    def to_multiset(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(
                (name, round(value, 9) if isinstance(value, float) else value)
                for name, value in sorted(row.items())
            )
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


class QueryResultCache(ThreadPoolExecutor):
    """Runs each catalog query at most once per case (session settings and a data directory) and caches the result."""

    def __init__(
        self, spark: SparkSession, cases: Mapping[str, tuple[Mapping[str, str], str]]
    ):
        super().__init__(max_workers=6)
        self.spark = spark
        self.cases = cases
        self.started: dict[tuple[str, str], Future] = {}

    def __exit__(self, *_):
        self.shutdown(cancel_futures=True)

    def start(self, query: str, case: str) -> Future:
        if (query, case) not in self.started:
            self.started[query, case] = self.submit(self._run, query, *self.cases[case])
        return self.started[query, case]

    def _run(
        self, query: str, settings: Mapping[str, str], data_dir: str
    ) -> tuple[list[dict], list]:
        session = create_session(self.spark, settings)
        namespace = f"run_{uuid.uuid4().hex}"
        session.sql(f"CREATE NAMESPACE {namespace}")
        session.catalog.setCurrentDatabase(namespace)
        result = QUERIES[query](session, data_dir)
        return rows_of(result), result.dtypes

    def rows(self, query: str, case: str) -> list[dict]:
        return self.start(query, case).result()[0]

    def columns(self, query: str, case: str) -> list[tuple[str, str]]:
        return self.start(query, case).result()[1]

    def folder(self, case: str) -> str:
        return self.cases[case][1]


def parametrize_queries(*queries: str, cases: Sequence[str] = NON_EMPTY_CASES):
    """Parametrize a test over every combination of query and case."""
    return pytest.mark.parametrize(
        ("query", "case"), [(query, case) for query in queries for case in cases]
    )
