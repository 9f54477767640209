"""Small test cases with hand-calculated results. All accounts and payments are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.frames import create_small_dataframe
from tallymark.functions.money import direction, direction_or_null
from tallymark.functions.parsing import to_number
from tallymark.model import GL, SIDES, SWIFT, UNMATCHED
from tallymark.operators.ageing import AgeBucket, age_profile
from tallymark.operators.cascade import (
    DEFAULT_RULES,
    MatchRule,
    build_core_items,
    reconcile,
    reconcile_by_rules,
)
from tallymark.operators.enrich import join_all_mappings, join_first_mapping
from tallymark.operators.items import ITEM_KEY
from tallymark.operators.key_matching import get_matched_items, get_unmatched_items
from tallymark.operators.ledger import Period
from tallymark.operators.listings import BANNER_TOTALS, currency_listing, detail_listing
from tallymark.operators.summary import build_account_summary
from tallymark.plans.workbooks import AMOUNT_COLUMNS
from tallymark.sources.tables import SchemaError, read_feeds
from tallymark.storage import materialize
from tests.support import make_table_df, write_tables

# Fields: entity, internal reference, external reference, amount, expected label, expected any-rule statuses.
POSTING_CASES = [
    ("S1", "T1", "X1", "100.00", "Rule 1", ["Matched", "Matched"]),
    ("S1", "T2", "X2", "-20.00", "Rule 2", ["Matched"]),
    ("S1", "T3", "X3", "30.00", "Rule 3", ["Matched"]),
    ("S1", "T4", "X4", "-40.00", "Rule 1", ["Unmatched"]),
    ("S1", "T5", "X5", "50.00", "Rule 1", ["Unmatched"]),
    ("S1", "T6", "X6", "60.00", "Rule 1", ["Matched", "Matched"]),
    ("S1", "T7", "X7", "70.00", "Rule 1", ["Unmatched"]),
    ("S1", None, None, "0.00", "Unmatched", ["Unmatched"]),
    ("S9", "T9", "X9", "90.00", "Unmatched", ["Unmatched"]),
    ("S3", "T10", "X10", "10.00", "Rule 1", []),
]
LINE_CASES = [
    ("001", "T1", None, "100.00", "Rule 1", ["Matched"]),
    ("001", "Z1", "X1", "100.00", "Unmatched", ["Matched"]),
    ("001", "Z2", "X2", "-20.00", "Rule 2", ["Matched"]),
    ("001", "X3", None, "30.00", "Rule 3", ["Matched"]),
    ("001", "T4", None, "40.00", "Rule 1", ["Unmatched"]),
    ("002", "T5", None, "50.00", "Rule 1", ["Unmatched"]),
    ("001", "T6", None, "60.00", "Rule 1", ["Matched"]),
    ("001", "T6", None, "60.00", "Rule 1", ["Matched"]),
    ("001", "T7", None, "70.0", "Rule 1", ["Unmatched"]),
    ("001", None, None, "0.00", "Unmatched", ["Unmatched"]),
    ("999", "T9", None, "90.00", "Unmatched", []),
    ("003", "T10", None, "10.00", "Rule 1", []),
]
MAPPING = [
    {
        "entity_id": f"S{number}",
        "account_number": f"00{number}",
        "account_currency": currency,
    }
    for number, currency in enumerate(["USD", "USD", "EUR"], start=1)
]
EXPECTED = {
    (side, row_id): case[4:]
    for side, cases in zip(SIDES, (POSTING_CASES, LINE_CASES))
    for row_id, case in enumerate(cases, start=1)
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> list[DataFrame]:
    gl_rows = [
        dict(zip(("entity_id", "trans_num", "external_tx_num", "cash_amt"), case))
        for case in POSTING_CASES
    ]
    swift_rows = [
        dict(
            zip(
                ("nostro_account", "transaction_ref", "institution_ref", "amount"), case
            )
        )
        for case in LINE_CASES
    ]
    tables = {
        "gl_feed": [row | {"entity_currency": "USD"} for row in gl_rows],
        "swift_feed": swift_rows,
    }
    return read_feeds(
        spark,
        write_tables(
            tmp_path_factory.mktemp("worked"), tables | {"account_mapping": MAPPING}
        ),
    )


def test_cascade_ignores_sign_account_and_amount_format(inputs):
    labels = {
        (row.side, row.row_id): row.matching_rule
        for row in reconcile(*inputs).collect()
    }
    assert labels == {item_key: label for item_key, (label, _) in EXPECTED.items()}


def test_cascade_equals_applying_rules_sequentially(inputs):
    unmatched_df, labels = build_core_items(*inputs), {}
    for rule in DEFAULT_RULES:
        labels |= {
            (row.side, row.row_id): row.matching_rule
            for row in get_matched_items(unmatched_df, rule).collect()
        }
        unmatched_df = materialize(get_unmatched_items(unmatched_df, rule))
    assert labels == {
        item_key: label
        for item_key, (label, _) in EXPECTED.items()
        if label != UNMATCHED
    }


def test_rule_with_missing_column_is_logged_and_skipped(inputs, caplog):
    rules = [
        MatchRule("Ticket", ["ticket"], ["customer_ref"]),
        MatchRule("Crossed", ["description"], ["trans_num"]),
    ]
    label_counts = (
        reconcile_by_rules(*inputs, rules).groupBy("matching_rule").count().collect()
    )
    assert label_counts == [(UNMATCHED, len(EXPECTED))]
    assert (
        "gl.ticket" in caplog.text and "gl.description, swift.trans_num" in caplog.text
    )


@pytest.mark.parametrize(
    "rule",
    [("Uneven", ["a", "b"], ["a"]), ("Empty", [], []), (UNMATCHED, ["a"], ["a"])],
)
def test_invalid_rules_are_rejected(rule):
    with pytest.raises(ValueError):
        MatchRule(*rule)


def test_rules_can_compare_strings_with_amounts_and_dates(spark, sample_dir):
    feeds = read_feeds(spark, sample_dir)

    def get_labels(*posting_columns: str) -> set[tuple]:
        rules = [
            MatchRule(line_column, [posting_column], [line_column])
            for posting_column, line_column in zip(
                posting_columns, ("amount", "value_date")
            )
        ]
        return set(
            reconcile_by_rules(*feeds, rules)
            .select(*ITEM_KEY, "matching_rule")
            .collect()
        )

    assert get_labels("cash_amt", "settle_date") == get_labels("amount", "value_date")


def test_rule_with_incompatible_types_is_rejected(inputs):
    with pytest.raises(
        ValueError, match=r"cannot compare loaded_at \(timestamp_ntz\) with amount"
    ):
        reconcile_by_rules(*inputs, [MatchRule("Odd", ["loaded_at"], ["amount"])])


def test_empty_references_match_but_null_references_do_not(spark):
    references = ("", None)
    gl_df = make_table_df(
        spark,
        "gl_feed",
        [{"entity_id": "S1", "cash_amt": "5", "trans_num": ref} for ref in references],
    )
    swift_rows = [
        {"nostro_account": "001", "amount": "5", "transaction_ref": ref}
        for ref in references
    ]
    reconciled_df = reconcile(
        gl_df,
        make_table_df(spark, "swift_feed", swift_rows),
        make_table_df(spark, "account_mapping", MAPPING),
    )
    assert set(reconciled_df.select("row_id", "matching_rule").collect()) == {
        (1, "Rule 1"),
        (2, UNMATCHED),
    }


def test_direction_of_zero_and_null_amounts(spark):
    amounts_df = create_small_dataframe(
        spark, [(-1,), (0,), (None,), (1,)], "amount int"
    )
    directions = amounts_df.select(
        direction("amount"), direction_or_null("amount")
    ).collect()
    assert directions == [("Dr", "Dr"), ("Cr", None), ("Cr", None), ("Cr", "Cr")]


def test_amounts_are_exact_decimals_rounded_to_four_places(spark):
    raw_amounts_df = create_small_dataframe(
        spark, [("0.1",), ("0.2",), ("0.00005",), ("-0.00004",)], "text string"
    )
    assert raw_amounts_df.agg(F.sum(to_number("text"))).first()[0] == Decimal("0.3001")


def test_duplicate_mapping_key_fans_out_in_join_all_but_not_join_first(spark):
    df = create_small_dataframe(
        spark, [("007", "Own"), ("7", "Short")], "entity_id string, account_name string"
    )
    mapping_rows = [
        {"entity_id": "007", "account_name": name} for name in ("First", "Next")
    ]
    mapping_df = make_table_df(spark, "account_mapping", mapping_rows)
    all_matches_df = join_all_mappings(df, mapping_df, "entity_id", "entity_id").select(
        "account_name", "account_name_right"
    )
    assert sorted(all_matches_df.collect()) == [
        ("Own", "First"),
        ("Own", "Next"),
        ("Short", None),
    ]
    first_match_df = join_first_mapping(
        df, mapping_df, "entity_id", "entity_id"
    ).select("entity_id", "account_name")
    assert sorted(first_match_df.collect()) == [("007", "First"), ("7", None)]


def test_currency_listing(spark):
    postings = [
        ("A", "Main", "USD", "-10"),
        ("A", "Later", "USD", "0"),
        ("B", "Old", "EUR", "1"),
        ("B", "New", "USD", "2"),
        ("D", None, "USD", "3"),
        (None, "Nobody", "USD", "4"),
    ]
    lines = [
        ("A", "x", "USD", "25"),
        ("C", "First", "USD", "-6"),
        ("C", "Next", "USD", "x"),
        ("D", "D", "USD", "7"),
    ]
    gl_rows = [
        dict(
            zip(("account_number", "account_name", "entity_currency", "cash_amt"), row)
        )
        for row in postings
    ]
    swift_rows = [
        dict(zip(("nostro_account", "account_name", "account_currency", "amount"), row))
        for row in lines
    ]
    listing_df = currency_listing(
        make_table_df(spark, "gl_extract", gl_rows),
        make_table_df(spark, "swift_extract", swift_rows),
        "USD",
    )
    rows = listing_df.orderBy("account", "line_no").collect()
    assert [
        (
            r.account,
            r.line_no,
            r.side,
            r.dr_cr,
            r.debit_amount,
            r.credit_amount,
            r.account_name,
        )
        for r in rows
    ] == [
        ("A", 1, GL, "Dr", 10, 0, "Main"),
        ("A", 2, GL, "Cr", 0, 0, "Main"),
        ("A", 3, SWIFT, "Cr", 0, 25, "Main"),
        ("B", 1, GL, "Cr", 0, 2, "New"),
        ("C", 1, SWIFT, "Dr", 6, 0, "First"),
        ("C", 2, SWIFT, "Cr", 0, None, "First"),
        ("D", 1, GL, "Cr", 0, 3, None),
        ("D", 2, SWIFT, "Cr", 0, 7, None),
    ]
    assert rows[0].banner == (
        "Account_Number: A  Account_Name: Main  Total_Credit_Count: 2  Total_Credit_Amount: 25.0000"
        "  Total_Debit_Count: 1  Total_Debit_Amount: 10.0000"
    )
    assert rows[1].banner is None and "Account_Name: None" in rows[6].banner


def test_detail_listing(spark):
    columns = ("gl_number", "gl_name", "currency", "drcr_ind", "dc_amount")
    postings = [
        ("A", "Ours", "USD", "Dr", "-5", "A"),
        ("A", "x", "EUR", "Dr", "8", None),
        ("Z", "x", "USD", "DR", "9", "Y"),
    ]
    lines = [
        ("B", "Theirs", "USD", "Cr", "2", "B"),
        (None, "Ignored", "USD", "Cr", "3", "A"),
    ]
    gl_df = make_table_df(
        spark,
        "gl_open_items",
        [dict(zip((*columns, "entity_id"), row)) for row in postings],
    )
    swift_df = make_table_df(
        spark,
        "swift_open_items",
        [dict(zip((*columns, "account_number"), row)) for row in lines],
    )
    output_columns = [
        "account",
        "account_name",
        "debit_amount",
        "credit_amount",
        *BANNER_TOTALS,
    ]
    assert detail_listing(gl_df, swift_df).orderBy("account", "line_no").select(
        *output_columns
    ).collect() == [
        ("A", "Ours", -5, 0, 0, 0, 2, 3),
        ("A", "Ours", 8, 0, 0, 0, 2, 3),
        ("B", "Theirs", 0, 2, 1, 2, 0, 0),
        ("Z", "N/A", 0, 0, 0, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def ledger(spark) -> DataFrame:
    items = [
        ("A", GL, "USD", "MATCHED", "N", 0, 100, 100, 0),
        ("A", GL, "USD", "UNMATCHED", "N", 5, 10, 0, 10),
        ("A", GL, "USD", "UNMATCHED", "Y", 6, 20, 20, 0),
        ("A", GL, "USD", "UNMATCHED", "N", -1, 7, 7, 0),
        ("A", GL, "USD", "UNMATCHED", "N", 5.5, 3, 0, 3),
        ("A", SWIFT, "USD", "Reversal", "Y", 1, 40, 40, 0),
        ("A", SWIFT, "EUR", "UNMATCHED", "N", 60, 60, 0, 60),
        ("B", GL, None, "UNMATCHED", "N", 28, 5, -5, 0),
        (None, GL, "USD", "MATCHED", "N", 0, 9, 9, 0),
        ("A", GL, "USD", "Matched", "N", 0, 1000, 0, 1000),
        ("A", "ELSEWHERE", "USD", "Reversal", "N", 0, 2000, 0, 2000),
    ]
    columns = (
        "gl_number",
        "side",
        "currency",
        "matching_status",
        "carry_forward",
        "ageing",
        *AMOUNT_COLUMNS,
    )
    return make_table_df(
        spark, "consolidated_ledger", [dict(zip(columns, item)) for item in items]
    )


def _extract_nonzero_measures(
    report_df: DataFrame, key_count: int, suffix: str
) -> dict[tuple, dict[str, tuple]]:
    """Return (amount, count) per measure for each report row, omitting measures where both are zero."""
    measures = [
        name.removesuffix("_count")
        for name in report_df.columns
        if name.endswith("_count")
    ]
    totals_by_key = {
        row[:key_count]: {m: (row[m + suffix], row[f"{m}_count"]) for m in measures}
        for row in report_df.collect()
    }
    return {
        key: {name: pair for name, pair in totals.items() if any(pair)}
        for key, totals in totals_by_key.items()
    }


def test_summary(ledger):
    assert _extract_nonzero_measures(build_account_summary(ledger), 2, "_amount") == {
        ("A", GL): {
            "matched": (100, 1),
            "unmatched": (20, 3),
            "debit_matched": (100, 1),
            "debit_unmatched": (7, 1),
            "credit_unmatched": (13, 2),
            "reversal": (40, 1),
            "debit_reversal": (40, 1),
            "carry_forward_unmatched": (20, 1),
        },
        ("A", SWIFT): {"unmatched": (60, 1), "credit_unmatched": (60, 1)},
        ("B", GL): {"unmatched": (5, 1), "debit_unmatched": (-5, 0)},
        **dict.fromkeys([("B", SWIFT), (None, GL), (None, SWIFT)], {}),
    }


def test_ageing(ledger):
    assert _extract_nonzero_measures(age_profile(ledger), 3, "_value") == {
        ("A", "USD", GL): {"days_0_5": (10, 1), "days_6_27": (20, 1), "total": (30, 2)},
        ("A", "EUR", SWIFT): {"days_60_plus": (60, 1), "total": (60, 1)},
        **dict.fromkeys(
            [
                ("A", "USD", SWIFT),
                ("A", "EUR", GL),
                ("B", None, GL),
                ("B", None, SWIFT),
            ],
            {},
        ),
    }
    custom_bucket_measures = _extract_nonzero_measures(
        age_profile(ledger, [AgeBucket(-9, 0), AgeBucket(1)]), 3, "_value"
    )
    assert custom_bucket_measures["A", "USD", GL] == {
        "days_minus_9_0": (7, 1),
        "days_1_plus": (33, 3),
        "total": (40, 4),
    }


def test_reports_raise_schema_error_naming_missing_columns(ledger):
    with pytest.raises(SchemaError, match="total_debit"):
        build_account_summary(ledger.drop("total_debit"))
    with pytest.raises(SchemaError, match="ageing"):
        age_profile(ledger.drop("ageing"))


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(dt.date(2024, 5, 1), dt.date(2024, 4, 30))
