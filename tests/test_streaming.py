"""Tests that streaming results are independent of batching, arrival order and restarts."""

import os
import random
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallymark.queries.catalog import QUERIES
from tallymark.queries.cross_check import load_sql
from tallymark.sources.tables import stream_table
from tallymark.streaming.statements import LINE_DEDUP_KEY, deduplicate_lines
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import get_latest_deliveries
from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    make_arrow_table,
    assert_same_rows,
    run_duckdb,
    rows_of,
    read_table_rows,
)

_STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
_ARRIVAL_ORDER_COLUMNS = {
    "gl_feed": "loaded_at",
    "swift_feed": "loaded_at",
    "consolidated_ledger": "item_id",
    "feed_files": "received_at",
}
_NUM_BATCHES = 3


def _simulate_partial_commit(job_dir: Path) -> None:
    """Delete commit markers to simulate a crash just after the job's first table committed batch 1."""
    markers = sorted(job_dir.glob("*/commits/0*-1"))
    for marker in [job_dir / "checkpoint" / "commits" / "1", *markers[1:]]:
        marker.unlink()
        marker.with_name(f".{marker.name}.crc").unlink(missing_ok=True)


def _run_in_batches(spark: SparkSession, name: str, folder: Path) -> list[dict]:
    """Run a query on batches in arrival order, with about 25% of rows batched at random and one simulated crash."""
    tables = generate_edge_case_tables()
    rng = random.Random(1)
    data_dir = folder / "data"
    job_dir = folder / "job"
    data_dir.mkdir()
    pq.write_table(
        make_arrow_table("account_mapping", tables["account_mapping"]),
        data_dir / "account_mapping.parquet",
    )
    batches = defaultdict(list)
    for table, order_column in _ARRIVAL_ORDER_COLUMNS.items():
        (data_dir / f"{table}.parquet").mkdir()
        for index, row in enumerate(
            sorted(tables[table], key=lambda row: row[order_column])
        ):
            on_time_batch = index * _NUM_BATCHES // len(tables[table])
            batches[
                table,
                on_time_batch if rng.random() < 0.75 else rng.randrange(_NUM_BATCHES),
            ].append(row)
    for batch_id in range(_NUM_BATCHES):
        for table in _ARRIVAL_ORDER_COLUMNS:
            pq.write_table(
                make_arrow_table(table, batches[table, batch_id]),
                data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            )
        result_df = QUERIES[name](spark, str(data_dir), str(job_dir))
        if batch_id == 1:
            _simulate_partial_commit(job_dir)
    return rows_of(result_df)


@pytest.fixture(scope="module")
def batched(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    with ThreadPoolExecutor(len(_STREAMING_QUERIES)) as pool:
        yield {
            name: pool.submit(
                _run_in_batches, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in _STREAMING_QUERIES
        }


@pytest.mark.parametrize(
    "name",
    sorted(set(_STREAMING_QUERIES) - {"stream_dedup_lines", "stream_file_ingest"}),
)
def test_results_are_independent_of_batching(batched, awkward_dir, name):
    assert_same_rows(
        batched[name].result(), run_duckdb(awkward_dir, load_sql(QUERIES[name]))
    )


def test_later_delivery_replaces_records_from_earlier_batch(batched, awkward_dir):
    assert_same_rows(
        batched["stream_file_ingest"].result(), get_latest_deliveries(awkward_dir)
    )


def test_deduplication_emits_one_row_per_key(batched, awkward_dir):
    ids_by_key = defaultdict(set)
    for line in read_table_rows(awkward_dir, "swift_feed"):
        ids_by_key[tuple(line[column] for column in LINE_DEDUP_KEY)].add(
            line["swift_id"]
        )
    for row in batched["stream_dedup_lines"].result():
        assert row["swift_id"] in ids_by_key.pop(
            tuple(row[column] for column in LINE_DEDUP_KEY)
        )
    assert not ids_by_key


def test_running_stream_ingests_new_files_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "swift_feed.parquet"
    landing_dir.mkdir()

    def write_feed_file(name: str, *amounts: str, days_old: int = 0) -> None:
        staging_path = landing_dir / f".{name}"
        pq.write_table(
            make_arrow_table("swift_feed", [{"amount": amount} for amount in amounts]),
            staging_path,
        )
        os.utime(staging_path, (staging_path.stat().st_mtime - days_old * 86_400,) * 2)
        staging_path.rename(landing_dir / name)

    write_feed_file("first", "1", "2")
    job = deduplicate_lines(
        stream_table(spark, str(tmp_path), "swift_feed", files_per_batch=1),
        f"{tmp_path}/job",
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        write_feed_file("second", "2", "3", days_old=90)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.amount for row in job.catch_up().collect()) == ["1", "2", "3"]


def test_false_alert_is_retracted_but_kept_in_history(spark, tmp_path):
    mapping = [{"entity_id": "S", "account_number": "1", "account_currency": "USD"}]
    pq.write_table(
        make_arrow_table("account_mapping", mapping),
        tmp_path / "account_mapping.parquet",
    )

    def write_feed_row(table: str, row_id: int, reference: str, day: int) -> None:
        row = dict.fromkeys(("gl_id", "swift_id"), row_id) | dict.fromkeys(
            ("trans_num", "transaction_ref"), reference
        )
        row |= {"entity_id": "S", "nostro_account": "1", "cash_amt": "5", "amount": "5"}
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(
                table, [row | {"loaded_at": DEFAULT_ARRIVAL_TIME.replace(day=day)}]
            ),
            folder / str(row_id),
        )

    def get_active_alert_ids() -> list[int]:
        alerts_df = QUERIES["stream_overdue_postings"](
            spark, str(tmp_path), f"{tmp_path}/job"
        )
        return sorted(row.gl_id for row in alerts_df.collect())

    for row_id, reference, day in (
        (1, "in time", 1),
        (2, "too late", 1),
        (3, "recent", 20),
    ):
        write_feed_row("gl_feed", row_id, reference, day)
    write_feed_row("swift_feed", 1, "recent", 20)
    assert get_active_alert_ids() == [1, 2]
    write_feed_row("swift_feed", 2, "in time", 2)
    write_feed_row("swift_feed", 3, "too late", 9)
    assert get_active_alert_ids() == [2]
    for table, expected_ids in (("alerts", [1, 2]), ("withdrawals", [1])):
        assert (
            sorted(
                row.gl_id
                for row in spark.read.parquet(
                    f"{tmp_path}/job/{table}/0*/*/_b*"
                ).collect()
            )
            == expected_ids
        )
