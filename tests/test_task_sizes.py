"""Tests that larger inputs increase the task count, not the task size. All payments are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallymark.plans import upkeep
from tallymark.queries.catalog import QUERIES
from tallymark.scale.groups import (
    WindowGroupStrategy,
    apply_per_group,
    with_places,
    with_group_totals,
)
from tallymark.scale.skew import (
    HOT_GROUP_ROWS_SETTING,
    SMALL_INPUT_BYTES_SETTING,
    TASK_ROWS_SETTING,
    detect_hot_groups,
    null_safe_lookup_join,
)
from tallymark.sources.tables import read_feeds
from tests.support import make_table_df, create_session, write_tables

_SMALL_TASK_SETTINGS = {
    SMALL_INPUT_BYTES_SETTING: "0",
    HOT_GROUP_ROWS_SETTING: "100",
    TASK_ROWS_SETTING: "100",
}
_NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_SORTING_QUERIES = [
    "rule_order_impact",
    "ageing_month_end_trend",
    "rematch_after_mapping_change",
    "settlement_lag_profile",
    "any_rule_row_status",
    "one_to_one_pairs",
    "suspect_matches",
    "split_payment_match",
    "best_first_pairing",
    "date_window_match",
    "reversal_pairs",
    "maximum_pairing",
    "mistyped_reference_match",
    "open_item_rollforward",
    "matcher_disagreements",
    "tolerance_match",
    "reconciled_items",
    "manual_match_merge",
]


def _max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("count", [1000, 3000])
def test_partition_size_stays_bounded_as_input_grows(spark, count):
    df = (
        create_session(spark, _SMALL_TASK_SETTINGS)
        .range(count)
        .selectExpr("id", "id div 2 AS key")
    )
    for result_df in (
        apply_per_group(
            df,
            ["key"],
            lambda subset_df, strategy: strategy.totals(
                subset_df, ["key"], figure="count(1)"
            ),
        ),
        with_group_totals(df, ["key"], figure="count(1)"),
        with_places(df, ["key"], ["id"], "figure"),
    ):
        assert _max_partition_rows(result_df.filter("figure > 0")) < 200


def test_groups_far_above_task_size_are_hot_regardless_of_input_share(spark):
    df = (
        create_session(spark, _SMALL_TASK_SETTINGS | {TASK_ROWS_SETTING: "10"})
        .range(3000)
        .selectExpr("id % 20 AS key")
    )
    assert df.filter(detect_hot_groups(df, ["key"])).count() == 3000


@pytest.fixture(scope="module")
def payments_dir(tmp_path_factory) -> str:
    tables = {
        "gl_feed": [
            {"entity_id": "E", "cash_amt": str(n), "trans_num": f"T{n}"}
            for n in range(1000)
        ],
        "swift_feed": [
            {"nostro_account": "A", "amount": str(n), "transaction_ref": f"T{n}"}
            for n in range(1000)
        ],
        "account_mapping": [
            {"entity_id": "E", "account_number": "A", "account_currency": "USD"}
        ],
    }
    return write_tables(tmp_path_factory.mktemp("payments"), tables)


class _SortIntercepted(Exception):
    """Raised to abort a query at its first window operation. Holds the DataFrame about to be sorted."""


@pytest.mark.parametrize("name", _SORTING_QUERIES)
def test_queries_sort_feeds_in_small_partitions(spark, payments_dir, monkeypatch, name):
    session = create_session(spark, _SMALL_TASK_SETTINGS)
    original_add = WindowGroupStrategy._add

    def intercept_sort(df: DataFrame, *args) -> DataFrame:
        if df.sparkSession is session:
            raise _SortIntercepted(df)
        return original_add(df, *args)

    monkeypatch.setattr(WindowGroupStrategy, "_add", staticmethod(intercept_sort))
    with pytest.raises(_SortIntercepted) as exc_info:
        QUERIES[name](session, payments_dir)
    assert _max_partition_rows(*exc_info.value.args) < 200


@pytest.mark.parametrize("null_count", [10, 600])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_without_broadcast_uses_small_partitions(spark, how, null_count):
    session = create_session(spark, _SMALL_TASK_SETTINGS | _NO_BROADCAST_SETTINGS)
    df = session.range(3000).selectExpr("id", f"if(id < {null_count}, NULL, id) AS key")
    lookup_df = session.range(0, 3000, 2).selectExpr(
        "nullif(id, 0) AS key", "id AS found"
    )
    joined_df = null_safe_lookup_join(df, lookup_df, ["key"], how)
    matches_by_id = dict.fromkeys(range(null_count), 0) | {
        n: n for n in range(null_count, 3000, 2)
    }
    expected = [
        (n, matches_by_id.get(n))
        for n in range(3000)
        if how == "left" or n in matches_by_id
    ]
    assert sorted(map(tuple, joined_df.select("id", "found").collect())) == expected
    assert _max_partition_rows(joined_df) < 400


def test_rematch_finds_affected_items_in_small_partitions(
    spark, payments_dir, tmp_path, monkeypatch
):
    session = create_session(spark, _SMALL_TASK_SETTINGS | _NO_BROADCAST_SETTINGS)
    original_materialize = upkeep.materialize_if_large
    max_partition_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        if df.sparkSession is session and "row_id" in df.columns:
            max_partition_sizes.append(_max_partition_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(upkeep, "materialize_if_large", materialize_spy)
    eur_mapping = [{"entity_id": "E", "account_number": "A", "account_currency": "EUR"}]
    status = upkeep.RematchableStatus(session, str(tmp_path))
    changes_df = status.catch_up(
        *read_feeds(session, payments_dir),
        make_table_df(session, "account_mapping", eur_mapping),
    )
    counts = (
        changes_df.groupBy("old_currency", "new_currency", "new_rule").count().collect()
    )
    assert list(map(tuple, counts)) == [("USD", "EUR", "Rule 1", 2000)]
    assert max(max_partition_sizes) < 200
