"""Test that period-close steps avoid redundant scans and materialization. All data is synthetic."""

from tallymark.frames import content_digest, create_small_dataframe
from tallymark.operators import ledger
from tallymark.operators.listings import detail_listing
from tallymark.operators.pairing import reversal_pairs
from tallymark.plans.reports import write_sections
from tallymark.queries.defaults import PERIOD
from tallymark.scale import groups
from tallymark.storage import materialize
from tests.support import make_table_df, count_input_file_rows
from tests.workbooks import list_report_parts, read_sheet_values


def test_listing_is_split_into_parts_without_rematerializing(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    materializing_sessions = []

    def materialize_spy(df):
        materializing_sessions.append(df.sparkSession)
        return materialize(df)

    monkeypatch.setattr(groups, "materialize", materialize_spy)
    items = [
        {"gl_number": f"A{n % 3}", "dc_amount": str(n + 1), "drcr_ind": "Dr"}
        for n in range(25)
    ]
    listing = detail_listing(
        make_table_df(session, "gl_open_items", items),
        make_table_df(session, "swift_open_items", []),
    )
    write_sections(listing, f"{tmp_path}/open", rows_per_volume=10)
    accounts_per_part = [
        [
            row[2]
            for rows in read_sheet_values(part).values()
            for row in rows
            if len(row) > 1 and row[0] != "Side"
        ]
        for part in list_report_parts(tmp_path / "open")
    ]
    assert accounts_per_part == [
        ["A0"] * 9 + ["A1"],
        ["A1"] * 7 + ["A2"] * 3,
        ["A2"] * 5,
    ]
    assert session not in materializing_sessions


def test_content_digest_distinguishes_null_positions(spark):
    rows = [("x", None), (None, "x"), ("x", ""), ("", "x")]
    assert len(
        {
            content_digest(
                create_small_dataframe(spark, [row], "one string, other string")
            )
            for row in rows
        }
    ) == len(rows)


def test_reversal_detection_does_not_scan_matched_items(spark, monkeypatch):
    session = spark.newSession()
    scanned_row_counts = []

    def reversal_pairs_spy(items):
        if items.sparkSession is session:
            scanned_row_counts.append(count_input_file_rows(items))
        return reversal_pairs(items)

    monkeypatch.setattr(ledger, "reversal_pairs", reversal_pairs_spy)
    postings = [
        {"gl_id": gl_id, "entity_id": "E", "cash_amt": amount, "trans_num": ref}
        for gl_id, amount, ref in [
            (1, "1", "T1"),
            (2, "3", "T3"),
            (3, "-3", "T3"),
            (4, None, None),
            (4, None, None),
        ]
    ]
    ledger_df = ledger.build_consolidated_ledger(
        make_table_df(session, "gl_feed", postings),
        make_table_df(
            session,
            "swift_feed",
            [{"nostro_account": "A", "amount": "1", "transaction_ref": "T1"}],
        ),
        make_table_df(
            session,
            "account_mapping",
            [{"entity_id": "E", "account_number": "A", "account_currency": "USD"}],
        ),
        PERIOD,
    )
    assert dict(ledger_df.groupBy("matching_status").count().collect()) == {
        "MATCHED": 2,
        "Reversal": 2,
        "UNMATCHED": 2,
    }
    assert scanned_row_counts == [4]
