"""Test the read and write cost of incremental feed processing. All payment data is synthetic."""

import datetime as dt

from tallymark.frames import create_small_dataframe
from tallymark.plans import upkeep
from tallymark.scale import skew
from tallymark.sources.merge_table import MergeTable
from tallymark.storage import materialize
from tests.support import CLUSTER_LIKE_SETTINGS, make_table_df, create_session


def test_new_items_are_materialized_once_before_merge(spark, tmp_path, monkeypatch):
    session = create_session(spark, {skew.SMALL_INPUT_BYTES_SETTING: "0"})
    materialized_row_counts = []

    def materialize_spy(df, **options):
        materialized_df = materialize(df, **options)
        if df.sparkSession is session:
            materialized_row_counts.append(materialized_df.count())
        return materialized_df

    for module in (upkeep, skew):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    late_line = {
        "nostro_account": "A",
        "amount": "7",
        "transaction_ref": "T7",
        "loaded_at": dt.datetime(2024, 4, 2),
    }
    status_df = upkeep.IncrementalStatus(session, str(tmp_path)).catch_up(
        make_table_df(
            session,
            "gl_feed",
            [
                {"entity_id": "E", "cash_amt": str(n), "trans_num": f"T{n}"}
                for n in range(50)
            ],
        ),
        make_table_df(session, "swift_feed", [late_line]),
        make_table_df(
            session,
            "account_mapping",
            [{"entity_id": "E", "account_number": "A", "account_currency": "USD"}],
        ),
    )
    assert dict(status_df.groupBy("matching_rule").count().collect()) == {
        "Rule 1": 2,
        "Unmatched": 49,
    }
    # 51 new items, plus the one existing posting affected by the late-arriving line.
    assert sum(materialized_row_counts) == 52


def test_hot_block_detection_runs_once_for_all_batches(spark, tmp_path, monkeypatch):
    session = create_session(
        spark,
        {
            skew.SMALL_INPUT_BYTES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    original_hot_hashes = skew._hot_hashes
    scanned_row_counts = []

    def hot_hashes_spy(df, key_hash):
        if df.sparkSession is session and "_keys" in df.columns:
            scanned_row_counts.append(df.count())
        return original_hot_hashes(df, key_hash)

    monkeypatch.setattr(skew, "_hot_hashes", hot_hashes_spy)
    postings = [
        {
            "entity_id": "E",
            "cash_amt": amount,
            "trans_num": "T7",
            "loaded_at": dt.datetime(2024, month, 2),
        }
        for month, amount in ((1, "7"), (1, None), (2, "8"))
    ]
    status_df = upkeep.IncrementalStatus(session, str(tmp_path)).catch_up(
        make_table_df(session, "gl_feed", postings),
        make_table_df(
            session,
            "swift_feed",
            [{"nostro_account": "A", "amount": "7", "transaction_ref": "T7"}],
        ),
        make_table_df(
            session,
            "account_mapping",
            [{"entity_id": "E", "account_number": "A", "account_currency": "USD"}],
        ),
    )
    assert dict(status_df.groupBy("matching_rule").count().collect()) == {
        "Rule 1": 2,
        "Unmatched": 2,
    }
    assert scanned_row_counts == [3]


def test_precomputed_hot_keys_match_keys_detected_at_lookup(
    spark, tmp_path, monkeypatch
):
    session = create_session(spark, CLUSTER_LIKE_SETTINGS)
    original_join = skew._join_with_salt
    salted_hashes = []

    def salted_join_spy(left_df, right_df, keys, how, hashes, *args):
        if left_df.sparkSession is session:
            salted_hashes.append(sorted(hashes))
        return original_join(left_df, right_df, keys, how, hashes, *args)

    monkeypatch.setattr(skew, "_join_with_salt", salted_join_spy)
    table = MergeTable(
        session,
        str(tmp_path),
        {"id": "int", "block": "bigint"},
        ["id"],
        bucket_by=["block"],
    )
    first_batch = create_small_dataframe(
        session, [*((n, 5) for n in range(20)), (0, 5), (20, 6)], "id int, block int"
    )
    second_batch = create_small_dataframe(
        session, [(n, None) for n in range(30, 50)], "id int, block int"
    )
    table.merge("first", first_batch)
    hot_keys = table.hot_keys_with([second_batch], ["block"])
    table.merge("second", second_batch)
    lookup_df = create_small_dataframe(session, [(5,), (5,), (None,)], "block int")
    assert [
        table.touched_by(lookup_df, ["block"], hot=precomputed).count()
        for precomputed in (hot_keys, None)
    ] == [41, 41]
    assert len(hot_keys) == 2 and salted_hashes == [sorted(hot_keys)] * 2


def test_monthly_batches_handle_null_timestamps_duplicates_and_empty_input(spark):
    timestamps = [
        dt.datetime(2024, 2, 29),
        None,
        dt.datetime(2023, 12, 31, 23),
        dt.datetime(2024, 2, 29),
    ]
    df = create_small_dataframe(
        spark, [(1, timestamp) for timestamp in timestamps], "id int, at timestamp_ntz"
    )
    batch_counts = [
        (month, batch.count()) for month, batch in upkeep.iter_monthly_batches(df, "at")
    ]
    assert batch_counts == [("undated", 1), ("2023-12-01", 1), ("2024-02-01", 2)]
    assert not list(upkeep.iter_monthly_batches(df.limit(0), "at"))
