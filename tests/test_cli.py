"""End-to-end tests for the CLI. All file contents are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymark.cli import main
from tallymark.model import (
    DELIVERY_HEADERS,
    EXPORT_HEADERS,
    FEEDS,
    GL,
    GL_HEADERS,
    LEDGER_HEADERS,
    MATCHED,
    SIDES,
    SWIFT_HEADERS,
    UNMATCHED,
)
from tallymark.queries.catalog import QUERIES
from tallymark.sources.csv_files import read_csv
from tallymark.sources.database import get_session_database
from tallymark.sources.tables import SCHEMAS
from tests.brute_force import parse_csv
from tests.support import create_session
from tests.workbooks import make_workbook, read_report_sheets


def _write(path: Path, headers: Mapping[str, str], rows: Sequence[dict]) -> str:
    records = [
        headers.values(),
        *([row.get(name, "") for name in headers] for row in rows),
    ]
    path.write_bytes(
        (
            "\N{BYTE ORDER MARK}"
            + "".join(",".join(record) + "\r\n" for record in records)
        ).encode()
    )
    return str(path)


@pytest.fixture
def feeds(spark, tmp_path) -> list[str]:
    posting = {
        "entity_id": "007",
        "entity_currency": "USD",
        "cash_amt": "-5.0",
        "trade_remarks": '"a ""b"",\nc"',
    }
    gl = [posting | {"trans_num": "T1"}, posting | {"trans_num": "T2"}]
    swift = [
        {
            "nostro_account": "001",
            "amount": "-5.0",
            "transaction_ref": "T1",
            "customer_ref": "T2",
        }
    ]
    mapping = [{"entity_id": "007", "account_number": "001", "account_currency": "USD"}]
    files = zip(DELIVERY_HEADERS.items(), (gl, swift, mapping))
    return [
        f"--{feed}={_write(tmp_path / f'{feed}.csv', headers, rows)}"
        for (feed, headers), rows in files
    ]


def _read_labels(output_dir: Path) -> dict[str, tuple]:
    labels = {}
    for part in output_dir.glob("part-*"):
        (header, *records), _ = parse_csv(part.read_bytes().decode())
        rows = [dict(zip(header, record)) for record in records]
        labels |= {
            row["gl_id"]: (
                row["Trade Remarks 1"],
                row["Account_Number"],
                row["Matching_Rule"],
            )
            for row in rows
        }
    return labels


def test_cascade(feeds, tmp_path):
    main(["cascade", *feeds, f"--output={tmp_path}/out"])
    remarks = 'a "b",\nc'
    assert _read_labels(tmp_path / "out_gl.csv") == {
        "1": (remarks, "001", "Rule 1"),
        "2": (remarks, "001", UNMATCHED),
    }


def test_cascade_with_custom_rules(feeds, tmp_path):
    rules = [
        {
            "name": "Client's",
            "gl_columns": ["trans_num"],
            "swift_columns": ["customer_ref"],
        }
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    main(
        [
            "cascade",
            *feeds,
            f"--rules={tmp_path}/rules.json",
            f"--output={tmp_path}/out",
        ]
    )
    assert _read_labels(tmp_path / "out_gl.csv")["2"][-1] == "Client's"


def test_feed_currency_overrides_mapping_currency(feeds, tmp_path):
    line = {
        "nostro_account": "001",
        "amount": "5",
        "transaction_ref": "T1",
        "own": "EUR",
        "note": "kept",
    }
    _write(
        tmp_path / "swift.csv",
        SWIFT_HEADERS | {"own": "Account Currency", "note": "Note No."},
        [line],
    )
    main(["cascade", *feeds, f"--output={tmp_path}/out"])
    assert _read_labels(tmp_path / "out_gl.csv")["1"][-1] == UNMATCHED
    output_text = "".join(
        part.read_text() for part in tmp_path.glob("out_swift.csv/part-*")
    )
    assert (
        "Account Currency_right" in output_text
        and "Note No." in output_text
        and "kept" in output_text
    )


def test_extra_columns_are_preserved_and_usable_in_rules(feeds, tmp_path):
    extra_headers = {
        name: name
        for name in (
            "Currency",
            "Account",
            "Side",
            "Narrative",
            "Amount",
            "Matching_Rule",
            "_key",
        )
    }
    posting = (
        {"entity_id": "007", "cash_amt": "5"}
        | {name: f"my {name}" for name in extra_headers}
        | {"Side": "T2"}
    )
    _write(tmp_path / "gl.csv", GL_HEADERS | extra_headers, [posting])
    rules = [
        {
            "name": "Own",
            "gl_columns": ["Side", "currency"],
            "swift_columns": ["customer_ref", "currency"],
        }
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    main(
        [
            "cascade",
            *feeds,
            f"--rules={tmp_path}/rules.json",
            f"--output={tmp_path}/out",
        ]
    )
    parts = (
        parse_csv(part.read_text())[0] for part in tmp_path.glob("out_gl.csv/part-*")
    )
    output_row = dict(zip(*max(parts, key=len)))
    assert {name: output_row[name] for name in extra_headers} == {
        name: posting[name] for name in extra_headers
    }
    assert (output_row["Account Currency"], output_row["Matching_Rule_right"]) == (
        "USD",
        "Own",
    )


def test_strict_cascade_fails_on_invalid_amount_without_writing_output(feeds, tmp_path):
    _write(tmp_path / "gl.csv", GL_HEADERS, [{"cash_amt": "5"}, {"cash_amt": "five"}])
    with pytest.raises(Exception, match='Not a number: "five"'):
        main(["cascade", *feeds, "--strict", f"--output={tmp_path}/out"])
    assert not list(tmp_path.glob("out*"))


def test_named_tables(spark, feeds, tmp_path):
    for currency in ("EUR", "USD"):
        main(
            [
                "named-tables",
                *feeds,
                f"--currency={currency}",
                "--namespace=books",
                f"--output={tmp_path}/out",
            ]
        )
    rows = spark.sql(
        "SELECT `Trans Num`, `Cash Amt`, Match_Status FROM books.gl_with_status"
    ).collect()
    assert sorted(rows) == [("T1", "-5.0", MATCHED), ("T2", "-5.0", UNMATCHED)]
    assert spark.table("books.nostro_swift_raw").columns == list(SWIFT_HEADERS.values())
    assert len(spark.catalog.listTables("books")) == 5


def test_any_rule(feeds, tmp_path):
    main(["any-rule", *feeds, f"--output={tmp_path}/out"])
    rows = pq.read_table(tmp_path / "out" / "gl_with_status").to_pylist()
    assert {row["trans_num"]: row["match_status"] for row in rows} == {
        "T1": MATCHED,
        "T2": UNMATCHED,
    }


def test_publish(spark, feeds, tmp_path):
    (tmp_path / "connection.json").write_text(
        json.dumps({"url": get_session_database(spark.newSession()).url})
    )
    main(
        [
            "publish",
            *feeds,
            f"--connection={tmp_path}/connection.json",
            f"--output={tmp_path}",
        ]
    )
    counts = {
        row["table_name"]: row["row_count"]
        for row in pq.read_table(tmp_path / "published").to_pylist()
    }
    assert (
        counts["nostro_mapping_raw"],
        counts["gl_with_status"],
        counts["swift_with_status"],
    ) == (1, 2, 1)


def test_load(feeds, tmp_path):
    main(["load", *feeds, f"--output={tmp_path}/out"])
    rows = pq.read_table(tmp_path / "out" / "load_report").to_pylist()
    assert {row["file_name"]: row["rows_loaded"] for row in rows} == {
        "gl.csv": 2,
        "swift.csv": 1,
        "mapping.csv": 1,
    }


@pytest.mark.parametrize(
    ("command", "kind"),
    [("currency-listing", "extract"), ("detail-listing", "open_items")],
)
def test_listings(spark, tmp_path, command, kind):
    item = dict.fromkeys(
        ("account_number", "nostro_account", "gl_number", "entity_id"), "001"
    )
    item |= dict.fromkeys(("entity_currency", "account_currency", "currency"), "USD")
    item |= {"cash_amt": "-5", "amount": "-5", "dc_amount": "5", "drcr_ind": "Dr"}
    feed_args = []
    for feed in FEEDS:
        headers = {
            name: EXPORT_HEADERS[name]
            for name in list(SCHEMAS[f"{feed.name}_{kind}"])[1:]
        }
        feed_args.append(
            f"--{feed.name}={_write(tmp_path / f'{feed.name}.csv', headers, [item])}"
        )
    main([command, *feed_args, f"--output={tmp_path}/open"])
    ((banner_cells, _, *items),) = read_report_sheets(tmp_path / "open").values()
    assert [row[0] for row in items] == list(SIDES)
    assert banner_cells == [
        "Account_Number: 001  Account_Name: None  Total_Credit_Count: 0  Total_Credit_Amount: 0.0000"
        "  Total_Debit_Count: 2  Total_Debit_Amount: 10.0000"
    ]


def test_workbook_reports(spark, tmp_path):
    item = {
        "gl_number": "001",
        "side": GL,
        "currency": "USD",
        "matching_status": "UNMATCHED",
        "carry_forward": "N",
    }
    item |= {"dc_amount": Decimal("7.5"), "ageing": Decimal(12)}
    sheet = [list(LEDGER_HEADERS.values()), [item.get(name) for name in LEDGER_HEADERS]]
    (tmp_path / "in.xlsx").write_bytes(make_workbook(dict.fromkeys(SIDES, sheet)))
    main(["summary", f"--workbooks={tmp_path}/in.xlsx", f"--output={tmp_path}/summary"])
    assert read_report_sheets(tmp_path / "summary")["Summary"][1][:6] == [
        "001",
        GL,
        0,
        0,
        15,
        2,
    ]
    main(
        [
            "ageing",
            f"--workbooks={tmp_path}/in.xlsx",
            "--buckets",
            "0-9",
            "10+",
            f"--output={tmp_path}/ageing",
        ]
    )
    assert read_report_sheets(tmp_path / "ageing")["Ageing"][1] == [
        "001",
        "USD",
        GL,
        0,
        0,
        2,
        15,
        2,
        15,
    ]


def test_queries_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "ageing_report", f"--data={awkward_dir}", f"--output={tmp_path}"])
    assert (
        pq.read_table(tmp_path / "result").num_rows
        == len(read_report_sheets(tmp_path / "ageing")["Ageing"]) - 1
    )


def test_read_csv_handles_splits_inside_multiline_quoted_fields(spark, tmp_path):
    fields = [
        "plain",
        "",
        '""',
        '5" disk',
        '"a,b"',
        '"one\ntwo"',
        '"\r\n\n"",\n"',
        '"' + "long\n" * 300 + '"',
        "é",
    ]
    rng, expected = random.Random(0), []
    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        records = (
            ",".join(rng.choices(fields, [9] * 7 + [1, 9], k=2)) for _ in range(150)
        )
        text = 'A,"B"' + "".join(
            line_ending * rng.choice([1, 1, 2]) + record for record in records
        )
        (tmp_path / name).write_bytes(text.encode())
        expected += parse_csv(text)[0][1:]
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    df = read_csv(session, str(tmp_path), {"a": "A", "b": "B"}, "id")
    assert sorted(df.collect()) == [
        (row_id, *record) for row_id, record in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        ('A,B\n1,"cut', "inside a quoted field"),
        ("B,A\n1,2", "same header"),
        ("A,B\n1,2,3", "MALFORMED"),
    ],
)
def test_read_csv_rejects_malformed_files(spark, tmp_path, second, complaint):
    for name, text in (("a.csv", "A,B\n1,2\n3,4\n"), ("b.csv", second)):
        (tmp_path / name).write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), {"a": "A", "b": "B"}, "id")
