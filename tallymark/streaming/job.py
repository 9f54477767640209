"""Shared runner for streaming jobs.

Statements can arrive weeks late and no row may be dropped, so watermarks are not used. Small, bounded state lives in
Spark's state store. State that grows with the feeds is persisted in tables. Each micro-batch reads the buckets
containing its keys, or the time range it can affect.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymark.storage import materialize, working_tables


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler, and a function that reads the result.

    ``apply`` receives the batch DataFrame and batch ID. On restart, Spark may replay the last batch with the same ID.
    The replay is idempotent as long as ``apply`` reads its tables as they were ``before`` that batch.
    """

    folder: str
    source: DataFrame
    apply: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, or resume from the checkpoint in ``folder``, with a trigger such as ``processingTime``."""
        spark = self.source.sparkSession

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with working_tables():
                self.apply(materialize(batch_df, spark), str(batch_id))

        writer = self.source.writeStream.outputMode(self.output_mode).foreachBatch(
            run_batch
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
