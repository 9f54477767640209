"""Tests for skew detection and mitigation, equivalence of both execution paths, and physical plan regressions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tallymark.frames import create_small_dataframe
from tallymark.model import GL, MONEY_TYPE, SWIFT
from tallymark.operators import date_pairing, narratives, replay
from tallymark.operators.cascade import (
    REFERENCE_COLUMNS,
    cascade,
    build_core_items,
    open_items,
)
from tallymark.operators.date_pairing import best_first_pairs
from tallymark.operators.items import build_feed_items
from tallymark.operators.sketches import find_unmatchable_postings, line_filter
from tallymark.operators.typos import by_mistyped_reference
from tallymark.queries.catalog import QUERIES
from tallymark.queries.cross_check import load_sql
from tallymark.scale import groups as groups_module
from tallymark.scale.components import connected_components
from tallymark.scale.groups import (
    GroupStrategy,
    SkewedGroupStrategy,
    WindowGroupStrategy,
    apply_per_group,
    sliced_numbering,
    with_places,
    with_exclusive_prefix_sum,
    with_group_totals,
)
from tallymark.scale.skew import (
    HOT_GROUP_ROWS_SETTING,
    two_sided_salted_join,
    detect_hot_groups,
    lookup_join,
    salted_join,
)
from tallymark.sources.tables import read_feeds
from tallymark.storage import materialize
from tests.brute_force import find_candidate_pairs, match_greedily
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    run_duckdb,
    rows_of,
    create_session,
)


def _get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _largest_partition_fraction(rows: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which half the rows have key 0 and a quarter have a null key."""
    session = create_session(
        spark,
        CLUSTER_LIKE_SETTINGS
        | {"spark.sql.adaptive.enabled": "false", HOT_GROUP_ROWS_SETTING: "400"},
    )
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 97 END AS key"
    return session.range(4000, numPartitions=8).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 7), 3) AS value"
    )


def test_detects_only_large_groups_as_hot(skewed):
    assert {
        row.key for row in skewed.filter(detect_hot_groups(skewed, ["key"])).collect()
    } == {0, None}
    assert detect_hot_groups(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_unsalted_join(skewed, how):
    lookup_df = skewed.sparkSession.range(60).selectExpr(
        "int(id % 50) AS key", "id AS found"
    )
    assert_same_rows(
        rows_of(salted_join(skewed, lookup_df, ["key"], how)),
        rows_of(skewed.join(lookup_df, "key", how)),
    )


def test_salting_distributes_hot_keys_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last")).filter("last > 0")
    assert _largest_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert (
        _largest_partition_fraction(lookup_join(skewed, lookup_df, ["key"], "inner"))
        < 0.35
    )


def _apply_group_operations(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
    rows = groups.totals(rows, ["key"], members="count(1)", largest="max(value)")
    running_aggs = {agg_name: (agg_name, "value") for agg_name in ("sum", "min", "max")}
    rows = groups.preceding(rows, ["key"], [desc("id")], **running_aggs)
    return groups.numbered(rows, ["key"], ["value", "id"], "place")


def test_skewed_group_strategy_equals_window_strategy(skewed):
    expected = rows_of(_apply_group_operations(skewed, WindowGroupStrategy()))
    assert_same_rows(
        rows_of(_apply_group_operations(skewed, SkewedGroupStrategy())), expected
    )
    assert_same_rows(
        rows_of(apply_per_group(skewed, ["key"], _apply_group_operations)), expected
    )


def test_sliced_numbering_equals_window_numbering(skewed):
    numbered_dfs = (
        number_rows(skewed, ["key"], ["value", "id"], "place")
        for number_rows in (sliced_numbering, WindowGroupStrategy().numbered)
    )
    assert_same_rows(*map(rows_of, numbered_dfs))


def test_group_totals_avoid_partition_skew(skewed):
    assert (
        _largest_partition_fraction(
            with_group_totals(skewed, ["key"], members="count(1)").filter("members > 0")
        )
        < 0.2
    )


def test_row_numbering_avoids_partition_skew(skewed):
    assert (
        _largest_partition_fraction(
            with_places(skewed, ["key"], ["id"], "place").filter("place > 0")
        )
        < 0.2
    )


def test_prefix_sum_is_distributed_across_partitions(skewed):
    prefix_sums_df = with_exclusive_prefix_sum(skewed, ["id"], "before", "id")
    assert {row.id: row.before for row in prefix_sums_df.collect()} == {
        n: n * (n - 1) // 2 for n in range(4000)
    }
    assert _largest_partition_fraction(prefix_sums_df) < 0.25


def test_streaming_join_avoids_skew_when_lookup_is_too_large_to_broadcast(
    skewed, tmp_path
):
    session = skewed.sparkSession
    rows = []
    partition_fractions = []
    lookup_df = session.range(50).selectExpr("id AS key", "string(id) AS name")
    skewed.write.parquet(f"{tmp_path}/rows")

    def collect_batch(batch_df: DataFrame, _: int) -> None:
        rows.extend(rows_of(batch_df))
        partition_fractions.append(_largest_partition_fraction(batch_df))

    joined_df = lookup_join(
        session.readStream.schema(skewed.schema).parquet(f"{tmp_path}/rows"),
        lookup_df,
        ["key"],
    )
    writer = joined_df.writeStream.foreachBatch(collect_batch).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(rows, rows_of(skewed.join(lookup_df, "key", "left")))
    assert max(partition_fractions) < 0.35


def test_lookup_table_is_broadcast_only_within_threshold(spark, sample_dir):
    def get_plan(threshold: int) -> str:
        session = create_session(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
        )
        return _get_executed_plan(build_feed_items(*read_feeds(session, sample_dir)))

    assert "BroadcastHashJoin" in get_plan(10_000_000)
    assert "Broadcast" not in get_plan(1_000)


@pytest.mark.parametrize(
    "name",
    ["reconciled_items", "one_to_one_pairs", "suspect_matches", "any_rule_row_status"],
)
def test_matchers_scan_and_shuffle_feeds_once(spark, sample_dir, name):
    plan = _get_executed_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\((?!side)", plan)) == 1
    assert plan.count("FileScan") == 3
    assert "trade_remarks" not in plan and "opening_balance" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "summary_rollup",
        "ageing_totals",
        "enrich_as_of",
        "break_reasons",
        "audit_sample",
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        _get_executed_plan(QUERIES[name](spark, sample_dir)),
    )


def test_top_items_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        _get_executed_plan(QUERIES["top_open_items"](spark, sample_dir)),
    )


@pytest.fixture(scope="module")
def awkward_open_items(spark, awkward_dir) -> DataFrame:
    return open_items(*read_feeds(spark, awkward_dir))


def test_sliced_pairing_equals_greedy_matching(awkward_open_items, awkward_dir):
    pairs = best_first_pairs(awkward_open_items, items_per_task=4).select(
        "days_apart", "gl_id", "swift_id"
    )
    assert sorted(pairs.collect()) == match_greedily(find_candidate_pairs(awkward_dir))


def test_signature_blocking_finds_all_mistyped_references(
    awkward_open_items, awkward_dir
):
    expected = run_duckdb(awkward_dir, load_sql(QUERIES["mistyped_reference_match"]))
    assert_same_rows(
        rows_of(by_mistyped_reference(awkward_open_items, few_references=0)), expected
    )


def test_contraction_alone_finds_chain_and_star_components(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(40)]
    star = [("hub", f"s{n}") for n in range(40)]
    edges = create_small_dataframe(
        spark, [*chain, *star, ("x", "y")], "one string, other string"
    )
    component_labels = connected_components(edges, links_per_task=0).collect()
    assert sorted(Counter(row.leader for row in component_labels).values()) == [
        2,
        41,
        41,
    ]


@pytest.fixture
def stored_rows(monkeypatch):
    """Return a helper that records the row count of each DataFrame a module materializes in a given session."""

    def install_spy(module, session) -> list[int]:
        row_counts = []

        def materialize_spy(rows: DataFrame) -> DataFrame:
            materialized_df = materialize(rows)
            if rows.sparkSession is session:
                row_counts.append(materialized_df.count())
            return materialized_df

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return row_counts

    return install_spy


def _make_items_df(session, num_rows: int, **overrides: str) -> DataFrame:
    """Build alternating GL postings and SWIFT lines for one account.

    All rows share an amount by default. Pass SQL expressions to override reference, amount or value_date.
    """
    column_exprs = {
        "reference": "string(id div 2)",
        "amount": "25",
        "value_date": "DATE '2024-03-01'",
    } | overrides
    return session.range(num_rows, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, '{GL}', '{SWIFT}') AS side",
        "id AS row_id",
        *(f"'same' AS {name}" for name in ("account", "currency", "entity_currency")),
        *(f"{column_exprs['reference']} AS {name}" for name in REFERENCE_COLUMNS),
        *(
            f"CAST({column_exprs['amount']} AS {MONEY_TYPE}) AS {name}"
            for name in ("amount", "dc_amount")
        ),
        f"{column_exprs['value_date']} AS value_date",
    )


def test_cascade_materializes_hot_rows_once_and_does_not_group_null_amounts(
    spark, stored_rows
):
    session = create_session(spark, CLUSTER_LIKE_SETTINGS)
    row_counts = stored_rows(groups_module, session)
    items = _make_items_df(
        session,
        6000,
        amount="if(id < 3000, 25, NULL)",
        reference="string(if(id < 3000, id div 60, id))",
    )
    assert dict(cascade(items).groupBy("matching_rule").count().collect()) == {
        "Rule 1": 3000,
        "Unmatched": 3000,
    }
    assert row_counts == [6000, 50, 50, 50]


def test_two_sided_salted_join_reduces_right_side_skew(skewed):
    small_df = skewed.sparkSession.range(97).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        rows_of(two_sided_salted_join(small_df, skewed, ["key"])),
        rows_of(small_df.join(skewed, "key")),
    )
    assert (
        _largest_partition_fraction(two_sided_salted_join(small_df, skewed, ["key"]))
        < _largest_partition_fraction(small_df.join(skewed, "key")) / 2
    )


def test_long_narratives_with_small_vocabulary_generate_few_candidates(
    spark, monkeypatch
):
    session = spark.newSession()
    candidate_counts = []
    original_best_verified = narratives._best_verified

    def best_verified_spy(pairs: DataFrame, *args) -> DataFrame:
        if pairs.sparkSession is session:
            candidate_counts.append(pairs.distinct().count())
        return original_best_verified(pairs, *args)

    monkeypatch.setattr(narratives, "_best_verified", best_verified_spy)
    rng = random.Random(0)
    postings = [rng.sample(range(60), 20) for _ in range(1000)]
    lines = [rng.sample(range(60), 20) for _ in range(800)] + [
        tokens[:16] for tokens in postings[:200]
    ]
    rows = [
        (side, row_id, "same", " ".join(f"w{token}" for token in tokens))
        for side, token_lists in ((GL, postings), (SWIFT, lines))
        for row_id, tokens in enumerate(token_lists)
    ]
    items = create_small_dataframe(
        session, rows, "side string, row_id bigint, account string, narrative string"
    )
    assert narratives.similar_narratives(items).filter("gl_id < 200").count() >= 197
    assert sum(candidate_counts) < len(postings)


def test_replay_of_long_daily_chain_uses_fixed_number_of_materializations(
    spark, stored_rows
):
    session = spark.newSession()
    row_counts = stored_rows(replay, session)
    chained_items = _make_items_df(session, 60).withColumns(
        {
            "trans_num": expr(f"if(side = '{GL}', string(row_id div 2), NULL)"),
            "external_tx_num": expr(
                f"if(side = '{GL}', string(row_id div 2 + 1), NULL)"
            ),
            "loaded_at": expr("date_add(value_date, -int(row_id))"),
        }
    )
    assert (
        replay.replay_daily_runs(chained_items).filter("cleared_on IS NOT NULL").count()
        == 60
    )
    assert len(row_counts) == 3


def test_fixed_point_replay_equals_default_replay(spark, awkward_dir):
    items = build_core_items(*read_feeds(spark, awkward_dir), "loaded_at")
    assert_same_rows(
        *(
            rows_of(replay.replay_daily_runs(items, limit))
            for limit in (0, replay.MAX_LINKS_PER_TASK)
        )
    )


def test_large_group_with_few_dates_is_paired_by_rank_without_iteration(
    spark, monkeypatch
):
    session = spark.newSession()
    calling_sessions = []
    original_pair_in_slices = date_pairing._pair_in_slices

    def pair_in_slices_spy(items: DataFrame, *args) -> DataFrame:
        calling_sessions.append(items.sparkSession)
        return original_pair_in_slices(items, *args)

    monkeypatch.setattr(date_pairing, "_pair_in_slices", pair_in_slices_spy)
    items = _make_items_df(
        session,
        600,
        value_date="date_add(DATE '2024-03-01', int(if(id % 2 = 0, 1, id % 4 - 1)))",
    )
    pairs = best_first_pairs(items, items_per_task=10).select(
        "gl_id", "swift_id", "days_apart"
    )
    assert sorted(pairs.collect()) == [
        (row_id, row_id + 1, 1) for row_id in range(0, 600, 2)
    ]
    assert session not in calling_sessions


def test_bloom_filter_stays_compact_with_skewed_amounts(spark):
    amount_expr = "if(id % 6 < 2, 25, id div 2)"
    reference_expr = "string(if(id % 10 = 0, -id - 1, id div 2))"
    items = _make_items_df(spark, 60_000, amount=amount_expr, reference=reference_expr)
    bloom_filter = materialize(line_filter(items))
    total_bits, max_pages = bloom_filter.selectExpr(
        "sum(8 * length(bits))", "max(pages)"
    ).first()
    assert total_bits / 60_000 < 16 and max_pages > 1
    unmatchable_ids = {
        row.gl_id for row in find_unmatchable_postings(items, bloom_filter).collect()
    }
    assert (
        unmatchable_ids <= set(range(0, 60_000, 10))
        and len(unmatchable_ids) > 0.97 * 6000
    )
