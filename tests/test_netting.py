"""Tests for matching netted batches among unrelated postings. All payments are synthetic."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tallymark.frames import create_small_dataframe
from tallymark.model import GL, MONEY_TYPE, SWIFT
from tallymark.operators import netting
from tallymark.operators.cascade import REFERENCE_COLUMNS
from tallymark.operators.netting import match_netted_batches
from tallymark.operators.run_search import TILE_ROWS, find_matching_runs
from tallymark.storage import materialize

_SCHEMA = f"side string, row_id bigint, account string, value_date date, amount {MONEY_TYPE}, narrative string, ref string"


def _run_netting(
    spark, postings: list[tuple], lines: list[tuple]
) -> dict[int, tuple[str, list[int]]]:
    """Map each matched line ID to its netting method and posting IDs.

    Input items are (account, day, amount, narrative, reference) tuples; the last two fields are optional.
    """
    rows = [
        (
            side,
            row_id,
            account,
            dt.date(2024, 3, 1) + dt.timedelta(day),
            Decimal(amount),
            *[*optional_fields, None, None][:2],
        )
        for side, items in ((GL, postings), (SWIFT, lines))
        for row_id, (account, day, amount, *optional_fields) in enumerate(items)
    ]
    items = create_small_dataframe(spark, rows, _SCHEMA).selectExpr(
        "* EXCEPT (ref)", *(f"ref AS {name}" for name in REFERENCE_COLUMNS)
    )
    matches = defaultdict(list)
    for row in sorted(match_netted_batches(items).collect()):
        matches[row.swift_id, row.netted_by].append(row.gl_id)
    return {
        swift_id: (method, gl_ids) for (swift_id, method), gl_ids in matches.items()
    }


def test_matches_batches_with_each_netting_method(spark):
    postings = [
        *(("beside a stray", 0, amount) for amount in (10, 20, 777)),
        *(
            ("two days", day, amount)
            for day, amount in ((0, 555), (0, 10), (1, -3), (1, 888))
        ),
        *(("around a stray", 0, amount) for amount in (10, 777, 20)),
        *(
            ("mixed", 0, amount, text)
            for amount, text in ((10, "pay"), (100, None), (555, "x"), (-3, "pay"))
        ),
        *(("whole", 0, amount) for amount in (1, 2)),
        *(("cited", 0, amount, None, "X1") for amount in (4, 5)),
        *(("too late", 0, amount) for amount in (1, 1)),
    ]
    lines = [
        ("beside a stray", 0, 30),
        ("two days", 2, 7),
        ("around a stray", 1, 30),
        ("mixed", 1, 7),
        ("whole", 3, 3),
    ]
    assert _run_netting(
        spark, postings, [*lines, ("cited", 0, 9, None, "X1"), ("too late", 4, 2)]
    ) == {
        0: ("run", [0, 1]),
        1: ("run", [4, 5]),
        2: ("day_but_one", [7, 9]),
        3: ("same_narrative", [10, 13]),
        4: ("whole_day", [14, 15]),
    }


def test_lines_are_retried_after_batch_conflict(spark):
    matches = _run_netting(
        spark, [("A", 0, 10)] * 12, [("A", 0, 20)] * 2 + [("A", 1, 20)] * 2
    )
    assert (
        len(matches) == 4
        and len({gl_id for _, gl_ids in matches.values() for gl_id in gl_ids}) == 8
    )


def test_finds_all_generated_batches(spark):
    rng, postings, lines, expected_batches = random.Random(0), [], [], []

    def random_amount() -> Decimal:
        return Decimal(rng.randint(-(10**8), 10**8)) / 100

    for batch_index in range(120):
        account, day, has_narrative = (
            f"A{batch_index % 4}",
            batch_index // 4 * 2,
            batch_index % 3 == 0,
        )
        postings += [(account, day, random_amount()) for _ in range(rng.randint(0, 4))]
        batch_size, gl_ids = rng.choice([2, 3, 8, 60]), []
        for day_offset in sorted(rng.choices([0, batch_index % 2], k=batch_size)):
            gl_ids.append(len(postings))
            postings.append(
                (
                    account,
                    day + day_offset,
                    random_amount(),
                    f"batch {batch_index}" if has_narrative else None,
                )
            )
            postings += [(account, day + day_offset, random_amount())] * has_narrative
        postings += [
            (account, day + 1, random_amount()) for _ in range(rng.randint(0, 4))
        ]
        lines.append(
            (
                account,
                day + rng.randint(0, 3),
                sum(postings[gl_id][2] for gl_id in gl_ids),
            )
        )
        expected_batches.append(gl_ids)
    matches = _run_netting(spark, postings, lines)
    assert {swift_id: gl_ids for swift_id, (_, gl_ids) in matches.items()} == dict(
        enumerate(expected_batches)
    )


def test_large_overlapping_batches_are_not_materialized_per_posting(spark, monkeypatch):
    session = spark.newSession()
    row_counts = []
    rng = random.Random(0)

    def materialize_spy(df):
        materialized_df = materialize(df)
        if df.sparkSession is session:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(netting, "materialize", materialize_spy)
    amounts = [rng.randint(1, 10**12) for _ in range(600)]
    spans = [*((start, 2 * start + 201) for start in range(100)), (399, 600)]
    lines = [("A", 0, sum(amounts[start:stop])) for start, stop in spans]
    matches = _run_netting(session, [("A", 0, amount) for amount in amounts], lines)
    assert matches == {
        0: ("run", list(range(201))),
        100: ("run", list(range(399, 600))),
    }
    assert max(row_counts) <= len(amounts) + len(lines)


@pytest.mark.parametrize("tile_rows", [TILE_ROWS, 15])
def test_finds_each_run_once_regardless_of_tile_size(spark, tile_rows):
    rng, rows = random.Random(0), []
    for sequence_id in (0, -77):
        running_total = Decimal(-(10**20))
        for position in range(60):
            amount = Decimal(rng.randint(-5, 5)) / 4
            rows.append(
                (
                    "A",
                    sequence_id,
                    position,
                    position // 10,
                    0,
                    0,
                    running_total,
                    running_total := running_total + amount,
                )
            )
    # The last amount has the same remainder as the first, but no run sums to it.
    amounts = [
        Decimal(1),
        Decimal("-0.25"),
        Decimal("2.5"),
        1 + Decimal(3**38).scaleb(-4),
    ]
    targets = [("A", day, amount) for day in (0, 3, 20) for amount in amounts]
    base_schema = "account string, strand bigint, place bigint, day int, day_start bigint, day_end bigint"
    sequences_df = create_small_dataframe(
        spark, rows, f"{base_schema}, before decimal(36,4), after decimal(36,4)"
    )
    targets_df = create_small_dataframe(
        spark, targets, f"account string, line_day int, net_amount {MONEY_TYPE}"
    )
    runs_df = find_matching_runs(sequences_df, targets_df, 2, tile_rows).select(
        "line_day", "net_amount", "strand", "start", "end"
    )
    postings = sequences_df.collect()
    assert sorted(runs_df.collect()) == sorted(
        (day, amount, first.strand, first.place, last.place)
        for _, day, amount in targets
        for first in postings
        for last in postings
        if first.strand == last.strand
        and first.place < last.place
        and last.after - first.before == amount
        if day - 2 <= first.day and last.day <= day + 2
    )
