"""Tests for batch job outputs, idempotency, failure recovery and invalid input handling."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallymark.frames import create_small_dataframe
from tallymark.model import FEEDS, SIDES, UNMATCHED
from tallymark.operators.cascade import reconcile
from tallymark.operators.enrich import update_feed
from tallymark.operators.items import ITEM_KEY
from tallymark.operators.mapping import IS_VALID_CHANGE, build_current_mapping
from tallymark.plans import close
from tallymark.plans.close import close_period
from tallymark.plans.reports import write_ageing
from tallymark.plans.upkeep import (
    IncrementalStatus,
    MappingStore,
    RematchableStatus,
    RerunLedger,
    ResolutionStatus,
)
from tallymark.queries.catalog import QUERIES
from tallymark.queries.cross_check import load_sql
from tallymark.queries.defaults import PERIOD
from tallymark.sources.database import get_session_database
from tallymark.sources.tables import (
    SCHEMAS,
    SchemaError,
    read_checked,
    read_feeds,
    read_ledger,
    read_table,
)
from tallymark.storage import children
from tests.brute_force import parse_csv
from tests.support import (
    assert_same_rows,
    run_duckdb,
    make_table_df,
    rows_of,
    read_table_rows,
    write_tables,
)


def _stored(directory: Path) -> list[dict]:
    return pq.read_table(directory).to_pylist()


def _read_csv_records(directory: Path) -> list[dict]:
    records = []
    for part_file in directory.glob("part-*"):
        (header, *rows), error = parse_csv(part_file.read_bytes().decode())
        assert error is None
        records += [dict(zip(header, row)) for row in rows]
    return records


def _expected_rows(data_dir: str, query: str) -> list[dict]:
    return run_duckdb(data_dir, load_sql(QUERIES[query]))


def test_read_checked_rejects_schema_mismatch(spark, tmp_path):
    make_table_df(spark, "gl_feed", [{}]).withColumn("entity_id", lit(7)).write.parquet(
        f"{tmp_path}/gl_feed.parquet"
    )
    with pytest.raises(SchemaError, match="entity_id is int"):
        read_checked(spark, str(tmp_path), "gl_feed")


def test_database_replace_overwrites_table_and_preserves_text(spark):
    database = get_session_database(spark.newSession())
    df = make_table_df(
        spark,
        "gl_feed",
        [{"trade_remarks": text} for text in (None, "", "商事 🙂 " * 20_000)],
    )
    database.replace(df, "postings", "gl_id")
    database.replace(df, "postings", "gl_id")
    assert_same_rows(rows_of(database.read(spark, "postings", "gl_id")), rows_of(df))


def test_interrupted_close_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_mid_write(ledger: DataFrame, path: str) -> DataFrame:
        """Fail only for this test's output path, since other tests may run a period close concurrently."""
        if not path.startswith(str(tmp_path)):
            return write_ageing(ledger, path)
        Path(path, "run-0001").mkdir(parents=True)
        Path(path, "run-0001", "ageing-part-1-of-2.xlsx").write_bytes(
            b"half a workbook"
        )
        raise ConnectionError("made-up outage")

    run_close = partial(
        close_period, *read_feeds(spark, awkward_dir), PERIOD, str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(close, "write_ageing", fail_mid_write)
        run_close()
    output_dir = next(tmp_path.iterdir())
    assert children(spark, f"{output_dir}/finished") == [
        "consolidated",
        "open_all",
        "open_usd",
        "summary",
    ]
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in [*output_dir.glob("summary/*/*"), *output_dir.rglob("part-*")]
    }
    assert_same_rows(
        rows_of(run_close()), _expected_rows(awkward_dir, "period_close_run")
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    gl, *other_inputs = read_feeds(spark, awkward_dir)
    with pytest.raises(close.InputsChangedError):
        close_period(
            gl.withColumn("cash_amt", lit("1")), *other_inputs, PERIOD, str(tmp_path)
        )


def test_mapping_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    changes = read_table(spark, awkward_dir, "mapping_changes")
    store = MappingStore(spark, str(tmp_path))
    store.merge(changes.filter("month(changed_at) = 4"))
    store.seed(read_table(spark, awkward_dir, "account_mapping"))
    for _ in range(2):
        store.merge(changes.filter("month(changed_at) < 4"))
    assert_same_rows(
        rows_of(store.current()), _expected_rows(awkward_dir, "mapping_upsert")
    )
    assert (
        store.rejected.read().count()
        == changes.filter(f"NOT ({IS_VALID_CHANGE})").distinct().count()
        > 0
    )


def test_ledger_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    items = read_ledger(spark, awkward_dir)
    ledger = RerunLedger(spark, str(tmp_path))
    for batch_id, predicate in {
        "odd": "item_id % 2 = 1",
        "even": "item_id % 2 = 0",
        "again": "item_id % 3 = 0",
    }.items():
        ledger.merge(batch_id, items.filter(predicate))
    expected = _expected_rows(awkward_dir, "ledger_rerun_upsert")
    assert_same_rows(rows_of(ledger.current().select(*expected[0])), expected)
    assert not list(max(tmp_path.glob("ledger/0*")).rglob("part-*"))
    ledger.merge("corrected", items.withColumn("dc_amount", lit(7)))
    assert_same_rows(
        rows_of(ledger.current().select(*expected[0])),
        [row | {"dc_amount": 7} for row in expected],
    )


def test_incremental_status_resumes_from_first_unprocessed_month(
    spark, awkward_dir, tmp_path
):
    gl, swift, mapping = read_feeds(spark, awkward_dir)
    early_feeds = [df.filter("month(loaded_at) < 3") for df in (gl, swift)]
    status_columns = [*ITEM_KEY, "matching_rule"]
    partial_status = IncrementalStatus(spark, str(tmp_path)).catch_up(
        *early_feeds, mapping
    )
    assert_same_rows(
        rows_of(partial_status.select(*status_columns)),
        rows_of(reconcile(*early_feeds, mapping).select(*status_columns)),
    )
    expected = _expected_rows(awkward_dir, "incremental_reconcile")
    resumed = IncrementalStatus(spark, str(tmp_path))
    assert_same_rows(
        rows_of(resumed.catch_up(gl, swift, mapping).select(*expected[0])), expected
    )
    assert resumed.table.batches() == [f"2024-0{month}-01" for month in (1, 2, 3, 4)]


def test_incremental_status_includes_late_arriving_rows(spark, awkward_dir, tmp_path):
    *feed_dfs, mapping = read_feeds(spark, awkward_dir)
    gl, swift = (df.filter("month(loaded_at) = 4") for df in feed_dfs)
    status = IncrementalStatus(spark, str(tmp_path))
    expected = reconcile(gl, swift, mapping)
    status.catch_up(gl, swift.filter("day(loaded_at) < 4"), mapping)
    assert_same_rows(
        rows_of(status.catch_up(gl, swift, mapping).select(*expected.columns)),
        rows_of(expected),
    )


def test_update_feed_is_idempotent(spark, awkward_dir):
    *feed_dfs, mapping = read_feeds(spark, awkward_dir)
    for df, feed in zip(feed_dfs, FEEDS):
        updated_df = update_feed(df, mapping, feed)
        assert_same_rows(
            rows_of(update_feed(updated_df, mapping, feed)), rows_of(updated_df)
        )


def test_rematch_equals_full_recompute(spark, awkward_dir, tmp_path):
    gl, swift, mapping = read_feeds(spark, awkward_dir)
    corrected_mapping = build_current_mapping(
        mapping, read_table(spark, awkward_dir, "mapping_changes")
    )
    status = RematchableStatus(spark, str(tmp_path))
    status.seed(gl, swift, mapping)
    assert (
        status.rematch("correction", corrected_mapping).count()
        == status.rematch("correction", corrected_mapping).count()
        > 0
    )
    expected = reconcile(
        gl, swift, corrected_mapping.withColumn("mapping_id", col("entity_id"))
    )
    assert_same_rows(
        rows_of(status.table.read().select(*expected.columns)), rows_of(expected)
    )


def test_withdrawn_acceptance_reopens_items(spark, tmp_path):
    status = ResolutionStatus(spark, str(tmp_path))
    schema = "side string, row_id bigint, matching_rule string"
    status.seed(
        create_small_dataframe(spark, [(side, 1, UNMATCHED) for side in SIDES], schema)
    )
    reviews = [
        {"gl_id": 1, "swift_id": 1, "accepted": accepted} for accepted in (True, False)
    ]
    for count, resolution in ((1, "manual"), (2, "open")):
        status.merge(make_table_df(spark, "match_reviews", reviews[:count]))
        assert [row.resolution for row in status.table.read().collect()] == [
            resolution
        ] * 2


@pytest.fixture(scope="module")
def earlier_dir(awkward_dir, tmp_path_factory) -> str:
    """Write an earlier snapshot of the edge-case tables, before some rows were inserted, deleted or updated."""
    tables = {}
    for table, columns in SCHEMAS.items():
        rows, id_column = read_table_rows(awkward_dir, table), next(iter(columns))
        rows_by_id = {row[id_column]: row for row in rows if row[id_column] % 3}
        rows_by_id |= {
            row_id: rows[row_id % len(rows)] | {id_column: row_id}
            for row_id in [*list(rows_by_id)[::5], 9001, 9002]
        }
        tables[table] = list(rows_by_id.values())
    return write_tables(tmp_path_factory.mktemp("earlier"), tables)


@pytest.mark.parametrize(
    "name", ["manual_match_merge", "mapping_upsert", "rematch_after_mapping_change"]
)
def test_rerun_applies_changed_input_and_skips_unchanged_input(
    spark, earlier_dir, awkward_dir, tmp_path, name
):
    QUERIES[name](spark, earlier_dir, str(tmp_path))
    assert_same_rows(
        rows_of(QUERIES[name](spark, awkward_dir, str(tmp_path))),
        _expected_rows(awkward_dir, name),
    )
    files = set(tmp_path.rglob("*"))
    assert_same_rows(
        rows_of(QUERIES[name](spark, awkward_dir, str(tmp_path))),
        _expected_rows(awkward_dir, name),
    )
    assert set(tmp_path.rglob("*")) == files
