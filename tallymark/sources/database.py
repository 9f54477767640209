"""Publish tables to a relational database over JDBC. Processing runs in Spark; the database is used only for storage."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from tallymark.storage import is_local

URL_SETTING = "spark.tallymark.jdbc.url"
CONNECTIONS_SETTING = "spark.tallymark.jdbc.connections"

_MAX_ATTEMPTS = 3
# Five tables are published concurrently, and databases commonly allow 100 connections.
_DEFAULT_MAX_CONNECTIONS = 16


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` may hold credentials; they are passed to Spark as is and excluded from ``repr``.

    ``connections`` is the number of tasks per table. It defaults to the session setting if present, otherwise to the
    session's default parallelism, capped at ``_DEFAULT_MAX_CONNECTIONS``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int | None = None
    identifier_quote: str = '"'

    def _settings(self) -> dict[str, str]:
        return {
            "url": self.url,
            "batchsize": "5000",
            "fetchsize": "5000",
            **self.options,
        }

    def _connections(self, spark: SparkSession) -> int:
        default_connections = min(
            spark.sparkContext.defaultParallelism, _DEFAULT_MAX_CONNECTIONS
        )
        return self.connections or int(
            spark.conf.get(CONNECTIONS_SETTING, str(default_connections))
        )

    def _first_row(self, spark: SparkSession, query: str) -> Row:
        return (
            spark.read.format("jdbc")
            .options(**self._settings(), query=query)
            .load()
            .collect()[0]
        )

    def replace(self, df: DataFrame, table: str, id_column: str) -> None:
        """Drop and recreate a table, then load it over parallel connections. ``df`` should be cheap to evaluate twice.

        Each task commits once, on completion. If its executor is lost just after the commit, the retry inserts
        duplicate rows, so the row count is validated and the table is rewritten on a mismatch.
        """
        expected_count = df.count()
        repartitioned_df = df.repartition(self._connections(df.sparkSession), id_column)
        writer = repartitioned_df.write.format("jdbc").mode("overwrite")
        for _ in range(_MAX_ATTEMPTS):
            writer.options(**self._settings(), dbtable=table).save()
            (actual_count,) = self._first_row(
                df.sparkSession, f"SELECT COUNT(*) AS row_count FROM {table}"
            )
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def read(self, spark: SparkSession, table: str, id_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on ``id_column``."""
        quoted_id = f"{self.identifier_quote}{id_column}{self.identifier_quote}"
        min_id, max_id = self._first_row(
            spark,
            f"SELECT MIN({quoted_id}) AS low, MAX({quoted_id}) AS high FROM {table}",
        )
        partition_options = {
            "partitionColumn": id_column,
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
        }
        reader = spark.read.format("jdbc").options(
            **self._settings(),
            **partition_options,
            numPartitions=self._connections(spark),
        )
        return reader.option("dbtable", table).load()


def get_session_database(spark: SparkSession) -> Database:
    """Return the session's configured database. Local sessions fall back to an embedded in-memory Derby database."""
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING}: executors cannot reach a database embedded in another process."
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    spark.conf.set(
        URL_SETTING, f"jdbc:derby:memory:tallymark_{uuid.uuid4().hex};create=true"
    )
    return Database(spark.conf.get(URL_SETTING))
