"""Tests for working tables, output overwrites and merge tables."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymark.frames import create_small_dataframe
from tallymark.sources.database import URL_SETTING, get_session_database
from tallymark.sources.merge_table import BUCKETS_SETTING, MergeTable
from tallymark.storage import (
    CHECKPOINT_DIR_SETTING,
    children,
    run_concurrently,
    run_with_cleanup,
    materialize,
    qualify_path,
    replace_table,
    get_scratch_dir,
    working_tables,
)
from tests.support import create_session


def _make_key_value_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "key string, value int")


def test_working_tables_use_scratch_dir_and_are_deleted_on_exit(spark):
    def get_table_dir(df: DataFrame) -> str:
        return qualify_path(spark, df.inputFiles()[0].rpartition("/")[0])

    retained_dir = get_table_dir(materialize(spark.range(3)))
    with working_tables():
        scoped_dir = get_table_dir(
            *run_concurrently(spark, partial(materialize, spark.range(5)))
        )
        assert children(spark, scoped_dir)
    assert children(spark, retained_dir) and not children(spark, scoped_dir)
    assert retained_dir.startswith(qualify_path(spark, get_scratch_dir(spark)))


def test_run_with_cleanup_deletes_intermediate_tables(spark):
    intermediate_dirs = []

    def build() -> DataFrame:
        intermediate_df = materialize(spark.range(5).repartition(2))
        intermediate_dirs.append(intermediate_df.inputFiles()[0].rpartition("/")[0])
        return intermediate_df.filter("id > 2")

    original_conf = spark.conf.getAll
    assert run_with_cleanup(spark, build).count() == 2
    assert (
        not children(spark, intermediate_dirs[0])
        and spark.conf.getAll.items() >= original_conf.items()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_database_url(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session_with_dir = SimpleNamespace(
        conf={CHECKPOINT_DIR_SETTING: "/shared/"}, sparkContext=context
    )
    assert get_scratch_dir(session_with_dir) == "/shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
    with pytest.raises(RuntimeError, match=URL_SETTING):
        get_session_database(session_with_dir)


def test_replace_table_overwrites_only_previous_output(spark, tmp_path):
    replace_table(spark.range(5), str(tmp_path), "numbers")
    assert replace_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    (tmp_path / "numbers" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(spark.range(1), str(tmp_path), "numbers")


@pytest.mark.parametrize(
    ("fold_every", "bucket_by"), [(1, ["key"]), (2, []), (50, ["key"])]
)
def test_merge_upserts_deletes_and_skips_replayed_batches(
    spark, tmp_path, fold_every, bucket_by
):
    table = MergeTable(
        spark,
        str(tmp_path),
        {"key": "string", "value": "int"},
        ["key"],
        fold_every,
        bucket_by,
    )
    assert table.read().collect() == []
    batches = {
        "first": [("a", 1), ("b", 1), (None, 1)],
        "2024-03-01": [("a", 2), (None, 2), ("c", 2)],
        "late/odd name": [("b", None), ("c", None)],
        "last": [("c", 4)],
    }
    for batch_id, rows in batches.items():
        table.merge(batch_id, _make_key_value_df(spark, rows), deleted="value IS NULL")
    table.merge("first", _make_key_value_df(spark, [("a", 9)]))
    assert table.batches() == list(batches)
    assert Counter(table.read().collect()) == Counter([("a", 2), (None, 2), ("c", 4)])
    assert dict(table.read(before="late/odd name").collect()) == {
        "a": 2,
        "b": 1,
        None: 2,
        "c": 2,
    }
    assert table.touched_by(
        _make_key_value_df(spark, [(None, 0), ("b", 0)]), ["key"]
    ).collect() == [(None, 2)]


def test_align_writes_only_changed_rows(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), {"key": "string", "value": "int"}, ["key"])
    target_rows = [("a", 1), (None, None), ("c", 1)]
    for rows in ([("a", 1), ("b", 1), (None, 1)], target_rows, target_rows):
        table.align(_make_key_value_df(spark, rows))
    assert Counter(table.read().collect()) == Counter(target_rows)
    assert (
        len(table.batches()) == 2
        and spark.read.parquet(f"{tmp_path}/0000000001-*/changes").count() == 3
    )


def test_small_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    session = create_session(spark, {BUCKETS_SETTING: "64"})
    table = MergeTable(
        session,
        str(tmp_path),
        {"key": "string", "value": "int"},
        ["key"],
        2,
        bucket_by=["key"],
    )
    table.merge("history", session.range(20_000).selectExpr("id AS key", "0 AS value"))
    updates_df = session.range(3).selectExpr("id AS key", "1 AS value")
    assert (
        len(table.touched_by(updates_df, ["key"]).inputFiles())
        <= 3
        < 64
        <= len(table.read().inputFiles())
    )
    for batch_id in ("second", "third"):
        table.merge(batch_id, updates_df)
    assert 0 < session.read.parquet(f"{tmp_path}/0000000002-*/folds").count() < 1_200
    assert table.read().selectExpr("count(1)", "sum(value)").first() == (20_000, 3)


def test_appends_are_compacted_without_loss_or_duplicates(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), {"key": "string", "value": "int"}, fold_every=3
    )
    for batch_id in range(7):
        table.merge(str(batch_id), _make_key_value_df(spark, [("a", batch_id)]))
    assert sorted(row.value for row in table.read().collect()) == list(range(7))
    assert sorted(row.value for row in table.read(before="4").collect()) == list(
        range(4)
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_batch_without_commit_marker_is_ignored(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), {"key": "string", "value": "int"})
    table.merge("1", _make_key_value_df(spark, [("a", 1)]))
    table.merge("2", _make_key_value_df(spark, [("a", 2)]))
    next(tmp_path.glob("commits/0*-2")).unlink()
    assert table.read().collect() == [("a", 1)]
    table.merge("2", _make_key_value_df(spark, [("a", 2)]))
    assert sorted(table.read().collect()) == [("a", 1), ("a", 2)]
