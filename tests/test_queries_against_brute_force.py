"""Compare queries that cannot be expressed in SQL with brute-force Python implementations on the same tables."""

import itertools
import re
from collections import Counter, defaultdict

import pytest

from tallymark.model import (
    FEEDS,
    GL,
    LEDGER_HEADERS,
    REFERENCE_PAIRINGS,
    GL_FEED,
    SIDES,
    SWIFT,
    UNMATCHED,
    FeedSpec,
)
from tallymark.operators.ageing import AGEING_COLUMNS
from tallymark.plans.workbooks import AMOUNT_COLUMNS
from tallymark.queries.catalog import QUERIES
from tallymark.queries.cross_check import load_sql
from tests.brute_force import (
    all_items,
    is_invalid_number,
    max_matching_size,
    get_latest_deliveries,
    make_item,
    mapping_rows,
    match_by_rules,
    iter_open_pairs,
    open_sides,
    parse_csv,
    parsed_files,
    find_candidate_pairs,
    match_greedily,
    typed_cells,
    iter_workbook_sheets,
)
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    run_duckdb,
    read_table_rows,
    write_tables,
)


@parametrize_queries("carry_forward_replay")
def test_replay_equals_sequential_daily_runs(runs, query, case):
    items_by_load_date = defaultdict(list)
    for item in all_items(runs.folder(case)):
        items_by_load_date[item.row["loaded_at"].date()].append(item)
    open_items, outcomes = [], {}
    for day in sorted(items_by_load_date):
        open_items += items_by_load_date[day]
        outcomes |= {
            item: (rule, day) for item, rule in match_by_rules(open_items).items()
        }
        open_items = [item for item in open_items if item not in outcomes]
    expected = []
    for item in all_items(runs.folder(case)):
        rule, day = outcomes.get(item, (UNMATCHED, None))
        days_open = (
            (day or max(items_by_load_date)) - item.row["loaded_at"].date()
        ).days
        status = {"matching_rule": rule, "cleared_on": day, "days_open": days_open}
        expected.append(
            {
                "side": item.side,
                "row_id": item.id,
                "carry_forward": "Y" if days_open else "N",
            }
            | status
        )
    assert_same_rows(runs.rows(query, case), expected)


@parametrize_queries("best_first_pairing")
def test_best_first_pairing_equals_greedy_matching(runs, query, case):
    actual = sorted(
        (row["days_apart"], row["gl_id"], row["swift_id"])
        for row in runs.rows(query, case)
    )
    assert actual == match_greedily(find_candidate_pairs(runs.folder(case)))


@parametrize_queries("maximum_pairing")
def test_maximum_pairing_is_valid_and_has_maximum_cardinality(runs, query, case):
    rows = runs.rows(query, case)
    candidate_pairs = find_candidate_pairs(runs.folder(case))
    assert {(row["gl_id"], row["swift_id"]) for row in rows} <= {
        pair[1:] for pair in candidate_pairs
    }
    assert (
        len({row["gl_id"] for row in rows})
        == len({row["swift_id"] for row in rows})
        == len(rows)
    )
    assert len(rows) == max_matching_size(candidate_pairs)
    pair_numbers_by_group = defaultdict(list)
    for row in rows:
        pair_numbers_by_group[row["account"], row["amount"], row["pair_count"]].append(
            row["pair_no"]
        )
    assert all(
        sorted(pair_numbers) == list(range(1, count + 1))
        for (*_, count), pair_numbers in pair_numbers_by_group.items()
    )


@parametrize_queries("similar_narratives")
def test_matches_every_posting_with_similar_narrative(runs, query, case):
    tokens = {
        item: {
            word.upper() for word in re.findall("[A-Za-z0-9]+", item.narrative or "")
        }
        for item in all_items(runs.folder(case))
    }
    similarities = {}
    for posting, line in iter_open_pairs(runs.folder(case)):
        intersection_size = len(tokens[posting] & tokens[line])
        union_size = len(tokens[posting] | tokens[line])
        if intersection_size and 5 * intersection_size >= 4 * union_size:
            similarities[posting.id, line.id] = intersection_size / union_size
    rows = runs.rows(query, case)
    assert sorted(row["gl_id"] for row in rows) == sorted(
        {gl_id for gl_id, _ in similarities}
    )
    assert all(
        row["similarity"] == pytest.approx(similarities[row["gl_id"], row["swift_id"]])
        for row in rows
    )


@parametrize_queries("netted_batch_match")
def test_netted_batches_are_disjoint_and_sum_to_line_amount(runs, query, case):
    postings, lines = (
        {item.id: item for item in side} for side in open_sides(runs.folder(case))
    )
    rows = runs.rows(query, case)
    assert len({row["gl_id"] for row in rows}) == len(rows) > 0
    batches = defaultdict(list)
    for row in rows:
        batches[lines[row["swift_id"]]].append(postings[row["gl_id"]])
    for line, members in batches.items():
        assert len(members) > 1
        assert sum(member.amount for member in members) == line.amount
        assert all(
            m.account == line.account and abs((m.day - line.day).days) <= 3
            for m in members
        )


@parametrize_queries("rule_discovery")
def test_rule_discovery_equals_greedy_search(runs, query, case):
    items = {(item.side, item.id): item for item in all_items(runs.folder(case))}
    reviews = sorted(
        read_table_rows(runs.folder(case), "match_reviews"),
        key=lambda r: (r["reviewed_at"], r["review_id"]),
    )
    latest_decisions = {
        (r["gl_id"], r["swift_id"]): r["accepted"]
        for r in reviews
        if r["accepted"] is not None
    }
    pairs = []
    for (gl_id, swift_id), accepted in latest_decisions.items():
        if (posting := items.get((GL, gl_id))) and (
            line := items.get((SWIFT, swift_id))
        ):
            amount_diff = (
                999
                if None in (posting.amount, line.amount)
                else abs(posting.amount - line.amount)
            )
            days_apart = (
                999
                if None in (posting.day, line.day)
                else abs((posting.day - line.day).days)
            )
            same_ref = (
                posting.references[0] is not None
                and posting.references[0] == line.references[0]
            )
            results = {
                "amount": amount_diff == 0,
                "close": amount_diff <= 50,
                "day": days_apart == 0,
                "near": days_apart <= 3,
                "ref": same_ref,
            }
            pairs.append(
                (
                    {predicate for predicate, passed in results.items() if passed},
                    accepted,
                )
            )
    rules = [
        rule
        for n in (1, 2, 3)
        for rule in itertools.combinations(["amount", "close", "day", "near", "ref"], n)
    ]
    expected = []
    while True:
        counts = {
            rule: Counter(accepted for passed, accepted in pairs if passed >= set(rule))
            for rule in rules
        }
        eligible_rules = [
            rule
            for rule, count in counts.items()
            if count and 10 * count[True] >= 9 * count.total()
        ]
        if not eligible_rules:
            break
        best_rule = min(
            eligible_rules,
            key=lambda rule: (-counts[rule][True], len(rule), "+".join(rule)),
        )
        expected.append(
            (
                len(expected) + 1,
                "+".join(best_rule),
                counts[best_rule][True],
                counts[best_rule][False],
            )
        )
        pairs = [pair for pair in pairs if not pair[0] >= set(best_rule)]
    assert sorted(tuple(row.values()) for row in runs.rows(query, case)) == expected


def _get_accepted_records(data_dir: str, feed: FeedSpec) -> list[dict]:
    files = [
        f
        for f in parsed_files(data_dir)
        if f["feed"] == feed.name and not f["fault"] and not f["lacking"]
    ]
    if feed is GL_FEED:
        files = [
            file
            for file in files
            if not any(
                is_invalid_number(record["cash_amt"]) for record in file["named"]
            )
        ]
    return [record for file in files for record in file["named"]]


@parametrize_queries("stream_file_ingest")
def test_stream_ingest_keeps_latest_valid_delivery(runs, query, case):
    assert_same_rows(runs.rows(query, case), get_latest_deliveries(runs.folder(case)))


@parametrize_queries("reconcile_csv_files")
def test_csv_reconciliation_equals_brute_force_cascade(runs, query, case):
    mapping_by_item = {}
    for feed in FEEDS:
        mapping = mapping_rows(runs.folder(case), feed)
        for record in _get_accepted_records(runs.folder(case), feed):
            mapping_by_item |= {
                make_item(record, feed, mapping_row): mapping_row
                for mapping_row in mapping.get(record[feed.account_key], [{}])
            }
    rule_by_item = match_by_rules(list(mapping_by_item))
    expected = [
        {
            "file_id": item.row["file_id"],
            "record_no": item.row["record_no"],
            "mapping_id": mapping_row.get("mapping_id"),
            "side": item.side,
            "account": item.account,
            "account_currency": item.currency,
            "amount": item.amount,
            "dr_cr": "Dr" if (item.amount or 0) < 0 else "Cr",
            "dc_amount": item.amount and abs(item.amount),
            "matching_rule": rule_by_item.get(item, UNMATCHED),
        }
        for item, mapping_row in mapping_by_item.items()
    ]
    assert_same_rows(runs.rows(query, case), expected)


@parametrize_queries("workbook_summary_report", "workbook_ageing_report")
def test_workbook_report_equals_sql_report_on_valid_workbooks(
    runs, query, case, tmp_path
):
    report, required_columns, numeric_columns = {
        "workbook_summary_report": (
            "account_summary_report",
            set(LEDGER_HEADERS) - {"ageing"},
            AMOUNT_COLUMNS,
        ),
        "workbook_ageing_report": (
            "ageing_report",
            set(AGEING_COLUMNS),
            ("ageing", "dc_amount"),
        ),
    }[query]
    valid_items = []
    for _, sheets in iter_workbook_sheets(runs.folder(case)):
        items = [cells for _, rows in sheets.values() for cells in rows.values()]
        is_complete = len(sheets) == len(SIDES) and all(
            required_columns <= columns for columns, _ in sheets.values()
        )
        if is_complete and not any(
            is_invalid_number(cells[name][0])
            for cells in items
            for name in numeric_columns
        ):
            valid_items += map(typed_cells, items)
    ledger = [
        item | {"ageing": None if item["ageing"] is None else float(item["ageing"])}
        for item in valid_items
    ]
    ledger_dir = write_tables(tmp_path, {"consolidated_ledger": ledger})
    assert valid_items
    assert_same_rows(
        runs.rows(query, case), run_duckdb(ledger_dir, load_sql(QUERIES[report]))
    )


@parametrize_queries("reconcile_to_named_tables")
def test_named_tables_equal_any_rule_reconciliation_of_loaded_records(
    runs, query, case, tmp_path
):
    tables = {"account_mapping": read_table_rows(runs.folder(case), "account_mapping")}
    for feed in FEEDS:
        feed_files = (
            file
            for file in read_table_rows(runs.folder(case), "feed_files")
            if file["feed"] == feed.name
        )
        valid_files = (
            records
            for records, error in (parse_csv(file["file_text"]) for file in feed_files)
            if not error
        )
        loaded_rows = (
            row
            for header, *rows in valid_files
            if len(header) == len(feed.headers)
            for row in rows
        )
        tables[feed.table] = [dict(zip(feed.headers, row)) for row in loaded_rows]
    output_columns = (
        "account_key",
        "value_date",
        "own_ref",
        "other_ref",
        "amount_text",
        "narrative",
        "feed_file_name",
    )
    expected = []
    for status in run_duckdb(
        write_tables(tmp_path, tables), load_sql(QUERIES["reconcile_any_rule"])
    ):
        side_index = status.pop("side") != GL
        feed, references = FEEDS[side_index], (
            REFERENCE_PAIRINGS[1][side_index],
            REFERENCE_PAIRINGS[2][side_index],
        )
        record = tables[feed.table][status.pop("row_id") - 1]
        source_columns = (
            feed.account_key,
            feed.value_date,
            *references,
            feed.amount,
            feed.narrative,
            "feed_file_name",
        )
        expected.append(
            status
            | dict(
                zip(output_columns, map(record.get, source_columns)),
                table_name=f"{feed.name}_with_status",
            )
        )
    assert_same_rows(runs.rows(query, case), expected)
