"""Test sketch error bounds and model performance on held-out data."""

import bisect
import datetime as dt
import itertools
import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Sequence
from pathlib import Path

import pytest

from tallymark.learning.accounts import SHARE_FEATURES, segment_accounts
from tallymark.learning.lines import business_days, forecast_volumes, predict_types
from tallymark.model import (
    FEEDS,
    GL,
    MONEY_TYPE,
    REFERENCE_PAIRINGS,
    PLACEHOLDER_REFERENCE,
    SWIFT,
)
from tallymark.operators.sketches import find_frequent_amounts
from tallymark.queries.catalog import QUERIES
from tallymark.queries.defaults import PERIOD
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import all_items, iter_open_pairs, open_sides
from tests.support import (
    parametrize_queries,
    make_table_df,
    rows_of,
    read_table_rows,
    write_tables,
)


def _is_valid_reference(reference: str | None) -> bool:
    return reference not in (None, "", PLACEHOLDER_REFERENCE)


def _area_under_curve(rows: Sequence[dict], label_col: str, score_col: str) -> float:
    negative_scores = sorted(row[score_col] for row in rows if not row[label_col])
    positive_scores = [row[score_col] for row in rows if row[label_col]]
    u_statistic = (
        sum(
            bisect.bisect_left(negative_scores, score)
            + bisect.bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


@parametrize_queries("approx_distinct_references")
def test_distinct_references(runs, query, case):
    references_by_group = defaultdict(list)
    for item in all_items(runs.folder(case)):
        if _is_valid_reference(item.references[0]):
            day = item.row["loaded_at"].date().isoformat()
            for period in (day, day[:7], "all"):
                references_by_group[item.side, period].append(item.references[0])
    actual = {(row["side"], row["period_name"]): row for row in runs.rows(query, case)}
    assert actual.keys() == references_by_group.keys()
    for key, references in references_by_group.items():
        assert actual[key]["row_count"] == len(references)
        assert actual[key]["distinct_estimate"] == pytest.approx(
            len(set(references)), rel=0.05, abs=2
        )


@parametrize_queries("approx_open_quantiles")
def test_quantiles_are_within_rank_error_bound(runs, query, case):
    values = defaultdict(list)
    for item in read_table_rows(runs.folder(case), "consolidated_ledger"):
        for measure in ("dc_amount", "ageing"):
            if (
                item["matching_status"] == "UNMATCHED"
                and item[measure] is not None
                and math.isfinite(item[measure])
            ):
                values[item["currency"], measure].append(float(item[measure]))
    rows = runs.rows(query, case)
    assert len(rows) == 3 * len(values)
    for row in rows:
        sorted_values = sorted(values[row["currency"], row["measure_name"]])
        assert (
            row["value_count"] == len(sorted_values)
            and row["estimate"] in sorted_values
        )
        assert 100 * bisect.bisect_right(sorted_values, row["estimate"]) >= (
            row["percent_level"] - 0.5
        ) * len(sorted_values)
        assert 100 * bisect.bisect_left(sorted_values, row["estimate"]) <= (
            row["percent_level"] + 0.5
        ) * len(sorted_values)


def _assert_frequency_estimates(rows: Sequence[dict], exact_counts: Counter) -> None:
    actual = {(row["currency"], row["dc_amount"]): row for row in rows}
    total_count = exact_counts.total()
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.001 * total_count
    }
    for key, row in actual.items():
        assert (
            exact_counts[key] >= 0.0005 * total_count
            and row["item_total"] == total_count
        )
        assert abs(row["count_estimate"] - exact_counts[key]) <= 0.0005 * total_count


@parametrize_queries("approx_frequent_amounts")
def test_frequent_amounts(runs, query, case):
    items = [
        item
        for item in all_items(runs.folder(case))
        if None not in (item.currency, item.amount)
    ]
    _assert_frequency_estimates(
        runs.rows(query, case),
        Counter((item.currency, abs(item.amount)) for item in items),
    )


def test_frequent_amounts_when_sketch_capacity_is_exceeded(spark):
    amount_expr = f"CAST(if(id % 10 = 0, floor(sqrt(id % 40000)), 1000 + id) AS {MONEY_TYPE}) AS dc_amount"
    items = spark.range(300_000, numPartitions=5).selectExpr(
        amount_expr, "'US D' AS currency"
    )
    exact_counts = Counter(
        ("US D", math.isqrt(n % 40000) if n % 10 == 0 else 1000 + n)
        for n in range(300_000)
    )
    rows = rows_of(find_frequent_amounts(items))
    assert rows
    _assert_frequency_estimates(rows, exact_counts)


@parametrize_queries("approx_rule_overlap")
def test_reference_column_overlap(runs, query, case):
    gl, swift = (read_table_rows(runs.folder(case), feed.table) for feed in FEEDS)
    rows = runs.rows(query, case)
    assert len({(row["gl_column"], row["swift_column"]) for row in rows}) == 6
    for row in rows:
        gl_refs = set(
            filter(_is_valid_reference, (posting[row["gl_column"]] for posting in gl))
        )
        swift_refs = set(
            filter(_is_valid_reference, (line[row["swift_column"]] for line in swift))
        )
        assert row["gl_estimate"] == pytest.approx(len(gl_refs), rel=0.05, abs=2)
        assert row["swift_estimate"] == pytest.approx(len(swift_refs), rel=0.05, abs=2)
        assert abs(row["shared_estimate"] - len(gl_refs & swift_refs)) <= max(
            2, 0.03 * len(gl_refs | swift_refs)
        )


@parametrize_queries("approx_match_prescreen")
def test_prescreen_has_one_sided_error(runs, query, case):
    items = all_items(runs.folder(case))
    swift_keys = {
        (n, item.key(n))
        for item in items
        if item.side == SWIFT
        for n in REFERENCE_PAIRINGS
        if item.key(n)
    }
    unmatchable_ids = {
        item.id
        for item in items
        if item.side == GL
        and not {(n, item.key(n)) for n in REFERENCE_PAIRINGS} & swift_keys
    }
    reported_ids = {row["gl_id"] for row in runs.rows(query, case)}
    assert reported_ids <= unmatchable_ids
    assert len(unmatchable_ids - reported_ids) <= max(10, 0.03 * len(unmatchable_ids))


@parametrize_queries("learned_pair_scorer", cases=["sample"])
def test_pair_scorer_meets_holdout_auc_threshold(runs, query, case):
    assert _area_under_curve(runs.rows(query, case), "accepted", "score") >= 0.9


@parametrize_queries("learned_break_risk", cases=["sample"])
def test_break_risk_meets_holdout_auc_threshold(runs, query, case):
    assert _area_under_curve(runs.rows(query, case), "is_open", "risk") >= 0.7


@parametrize_queries("learned_break_risk")
def test_every_holdout_posting_has_risk_score(runs, query, case):
    postings = [item for item in all_items(runs.folder(case)) if item.side == GL]
    open_postings = set(open_sides(runs.folder(case))[0])
    holdout_labels = {
        (item.id, item in open_postings)
        for item in postings
        if item.row["loaded_at"].date() >= PERIOD.start
    }
    rows = runs.rows(query, case)
    assert sorted((row["gl_id"], row["is_open"]) for row in rows) == sorted(
        holdout_labels
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)


@parametrize_queries("learned_match_suggestions")
def test_suggestions_are_ranked_open_lines_from_same_account(runs, query, case):
    candidate_pairs = {
        (posting.id, line.id) for posting, line in iter_open_pairs(runs.folder(case))
    }
    ranks_by_posting = defaultdict(list)
    for row in sorted(
        runs.rows(query, case), key=lambda row: (-row["score"], row["swift_id"])
    ):
        assert (row["gl_id"], row["swift_id"]) in candidate_pairs and 0 <= row[
            "score"
        ] <= 1
        ranks_by_posting[row["gl_id"]].append(row["place_no"])
    assert ranks_by_posting and all(
        ranks in ([1], [1, 2], [1, 2, 3]) for ranks in ranks_by_posting.values()
    )


@parametrize_queries("learned_match_suggestions", cases=["sample"])
def test_suggestions_meet_holdout_recall_threshold(runs, query, case):
    reviews = sorted(
        read_table_rows(runs.folder(case), "match_reviews"),
        key=lambda r: (r["reviewed_at"], r["review_id"]),
    )
    latest_decisions = {
        (r["gl_id"], r["swift_id"]): r for r in reviews if r["accepted"] is not None
    }
    accepted_pairs = {
        pair
        for pair, r in latest_decisions.items()
        if r["accepted"] and r["reviewed_at"].date() >= PERIOD.start
    }
    accepted_pairs &= {
        (posting.id, line.id) for posting, line in iter_open_pairs(runs.folder(case))
    }
    suggested_pairs = {
        (row["gl_id"], row["swift_id"]) for row in runs.rows(query, case)
    }
    assert len(accepted_pairs & suggested_pairs) >= 0.85 * len(accepted_pairs) > 0


@parametrize_queries(
    "learned_pair_scorer", "learned_match_suggestions", cases=["awkward"]
)
def test_holdout_labels_do_not_leak_into_scores(runs, query, case, spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["match_reviews"] = [
        (
            review | {"accepted": not review["accepted"]}
            if review["accepted"] is not None
            and review["reviewed_at"].date() >= PERIOD.start
            else review
        )
        for review in tables["match_reviews"]
    ]
    baseline_scores, flipped_label_scores = (
        {(row["gl_id"], row["swift_id"]): row["score"] for row in rows}
        for rows in (
            runs.rows(query, case),
            rows_of(QUERIES[query](spark, write_tables(tmp_path, tables))),
        )
    )
    assert baseline_scores and flipped_label_scores == pytest.approx(
        baseline_scores, abs=1e-6
    )


@parametrize_queries("learned_transaction_type", cases=["sample"])
def test_type_classifier_meets_holdout_accuracy_threshold(runs, query, case):
    labelled_rows = [
        row for row in runs.rows(query, case) if row["transaction_id"] is not None
    ]
    assert (
        statistics.mean(
            row["predicted_type"] == row["transaction_id"] for row in labelled_rows
        )
        >= 0.75
    )


@parametrize_queries("learned_transaction_type")
def test_type_classifier_predicts_known_code_for_every_non_training_line(
    runs, query, case
):
    lines = read_table_rows(runs.folder(case), "swift_feed")
    historical_lines = (
        line for line in lines if line["loaded_at"].date() < PERIOD.start
    )
    training_labels = {
        line["swift_id"]: line["transaction_id"]
        for line in historical_lines
        if line["transaction_id"] is not None
    }
    rows = runs.rows(query, case)
    assert sorted(row["swift_id"] for row in rows) == sorted(
        {line["swift_id"] for line in lines} - training_labels.keys()
    )
    assert {row["predicted_type"] for row in rows} <= set(training_labels.values())


@parametrize_queries("learned_account_segments")
def test_accounts_are_assigned_to_nearest_centroid(runs, query, case):
    points_by_segment = defaultdict(list)
    for row in runs.rows(query, case):
        points_by_segment[row["segment_no"]].append(
            [row[feature] for feature in SHARE_FEATURES]
        )
    assert sorted(points_by_segment) == [1, 2, 3, 4]
    centroids = {
        segment: [statistics.mean(axis) for axis in zip(*points)]
        for segment, points in points_by_segment.items()
    }
    assigned_to_nearest = [
        math.dist(point, centroids[segment])
        <= min(math.dist(point, centroid) for centroid in centroids.values()) + 0.001
        for segment, points in points_by_segment.items()
        for point in points
    ]
    assert statistics.mean(assigned_to_nearest) >= 0.98


def test_fewer_distinct_accounts_than_segments(spark):
    statuses = {"A": "MATCHED", "B": "MATCHED", "C": "UNMATCHED"}
    ledger_df = make_table_df(
        spark,
        "consolidated_ledger",
        [{"gl_number": n, "matching_status": s} for n, s in statuses.items()],
    )
    segments = {
        row.gl_number: row.segment_no for row in segment_accounts(ledger_df).collect()
    }
    assert segments["A"] == segments["B"] and sorted(set(segments.values())) == [1, 2]


def test_forecast_error_is_within_tolerance_for_high_volume_month(spark, sample_dir):
    rows = rows_of(
        QUERIES["learned_volume_forecast"](
            spark, str(Path(sample_dir).with_name("sf0.1"))
        )
    )
    assert set(Counter(row["currency"] for row in rows).values()) == {22}
    total_abs_error = sum(
        abs(row["forecast_count"] - row["actual_count"]) for row in rows
    )
    assert total_abs_error <= 0.15 * sum(row["actual_count"] for row in rows)


def test_type_classifier_handles_high_cardinality_labels(spark, tmp_path):
    days = [dt.datetime(2024, month, 5) for month in (1, 2, 4, 4, 4)]
    type_codes = [
        "".join(letters)
        for letters in itertools.product("ABCDEFGHIJKLMNOPQRST", repeat=2)
    ]
    lines = [
        {"transaction_id": code, "description": f"fee {code}", "loaded_at": day}
        for code in type_codes
        for day in days
    ]
    predictions_df = predict_types(
        make_table_df(spark, "swift_feed", lines), PERIOD.start, str(tmp_path)
    )
    assert predictions_df.filter("predicted_type = transaction_id").count() == 1200


def test_forecast_includes_currency_without_recent_history(spark):
    days_by_account = {"old": business_days(dt.date(2023, 6, 1), dt.date(2023, 10, 1))}
    days_by_account["busy"] = business_days(dt.date(2023, 6, 1), PERIOD.start)
    lines = [
        {"nostro_account": account, "entry_date": str(day)}
        for account, days in days_by_account.items()
        for day in days
    ]
    mapping_df = make_table_df(
        spark,
        "account_mapping",
        [
            {"account_number": name, "account_currency": name}
            for name in days_by_account
        ],
    )
    forecasts_df = forecast_volumes(
        make_table_df(spark, "swift_feed", lines),
        mapping_df,
        PERIOD.start,
        PERIOD.report_date,
    )
    min_forecasts = dict(
        forecasts_df.groupBy("currency").min("forecast_count").collect()
    )
    assert 0 < min_forecasts["old"] < 0.5 < min_forecasts["busy"]


def test_break_risk_uses_last_token_of_remarks(spark, tmp_path):
    gl = [
        {
            "entity_id": "S",
            "cash_amt": "5",
            "trans_num": f"T{n}",
            "loaded_at": dt.datetime(2024, 3 + n // 100, 5),
        }
        | {"trade_remarks": f"payment for goods {'booked' if n % 2 else 'disputed'}"}
        for n in range(120)
    ]
    swift = [
        {"nostro_account": "1", "amount": "5", "transaction_ref": f"T{n}"}
        for n in range(1, 120, 2)
    ]
    mapping = [{"entity_id": "S", "account_number": "1", "account_currency": "USD"}]
    data_dir = write_tables(
        tmp_path, {"gl_feed": gl, "swift_feed": swift, "account_mapping": mapping}
    )
    assert all(
        (row.risk > 0.5) == row.is_open
        for row in QUERIES["learned_break_risk"](spark, data_dir).collect()
    )
