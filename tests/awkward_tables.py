"""Small synthetic test tables with frequent key collisions, where any field can be null or invalid.

The data is skewed: one account and one amount cover well over a third of the rows. IDs are not in time order.
"""

import datetime as dt
import random
from collections.abc import Callable
from decimal import Decimal

from tallymark.model import DELIVERY_HEADERS, LEDGER_HEADERS, SIDES
from tallymark.sources.tables import SCHEMAS
from tests.workbooks import make_workbook

_ENTITY_IDS = ["E1"] * 12 + [
    "E2",
    "E2",
    "E3",
    "E3",
    "E4",
    "E5",
    "E6",
    " E1",
    "0E2",
    "00",
    "",
    None,
]
_ACCOUNTS = ["001"] * 12 + [
    "002",
    "002",
    "003",
    "003",
    "004",
    "005",
    "1",
    " 002 ",
    "999",
    "",
    None,
]
_CURRENCIES = ["USD"] * 8 + ["EUR", "EUR", "usd", None]
_AMOUNTS = (
    ["25.00"] * 10
    + ["-25.00"] * 3
    + ["25.0", " 2.5E+1 ", "75", "-75.0001", "50", "100.00005", "0", "-0.00"]
)
_INVALID_AMOUNTS = [None, "", "1,250.00", "NaN", "9" * 30, "\t5"]
_ACCOUNT_NAMES = [
    "Alpha Bank",
    'Beta "Clearing" & <Co>',
    "Gamma, Crédit",
    " padded ",
    "",
    None,
]
_EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "größe 商事",
    "",
    None,
]
_VOCABULARY = [f"w{number}" for number in range(22)]


def _random_timestamp(rng: random.Random) -> dt.datetime:
    """Return a timestamp, usually near a month-end DST transition. Values are often exactly three days apart."""
    start = dt.datetime(2024, 3, 27, 2, 30) - dt.timedelta(
        rng.choice([0, 0, 0, 30, 60])
    )
    return start + dt.timedelta(
        hours=12 * rng.randrange(24), seconds=rng.choice([0, 0, 0, 1])
    )


def _random_date_text(rng: random.Random) -> str | None:
    day = dt.date(2024, 3, 22) + dt.timedelta(rng.randrange(16))
    invalid_dates = [None, "", "31/04/2024", "2024-3-1", "00/00/0000", " 2024-03-01"]
    return rng.choice(
        [day.isoformat()] * 8 + [day.strftime("%d/%m/%Y"), rng.choice(invalid_dates)]
    )


def _random_amount_text(rng: random.Random) -> str | None:
    return rng.choice(_AMOUNTS if rng.random() < 0.92 else _INVALID_AMOUNTS)


def _random_reference(rng: random.Random, feed_prefix: str) -> str | None:
    number = rng.randrange(40)
    typical_refs = [f"R{number}"] * 3 + [f"{feed_prefix}{number}{rng.randrange(3)}"] * 7
    edge_case_refs = [
        f"r-{number}",
        f"ß{number}",
        f"{feed_prefix}{'7' * 45}{number}",
        rng.choice(["NONREF", "", "nonref", "/"]),
    ]
    return rng.choice([*typical_refs, *edge_case_refs, None, None])


def _random_narrative(rng: random.Random) -> str | None:
    max_words = rng.choice([1, 4, 5, 6, 10, 11, 14, 15, 16, 20, 22])
    words = [
        word.upper() if rng.random() < 0.3 else word
        for word in _VOCABULARY[:max_words]
        if rng.random() < 0.85
    ]
    embedded_refs = [
        f"(t{rng.randrange(40)}{rng.randrange(3)})"
        for _ in range(rng.choice([0, 0, 0, 1, 40]))
    ]
    return rng.choice(
        [" ".join(words + embedded_refs)] * 5
        + [rng.choice(_EDGE_CASE_TEXTS), "SS1 NONREF"]
    )


def _random_posting(rng: random.Random) -> dict:
    primary_ref = _random_reference(rng, "T")
    return {
        "entity_id": rng.choice(_ENTITY_IDS),
        "entity_currency": rng.choice(_CURRENCIES),
        "settle_date": _random_date_text(rng),
        "external_tx_num": rng.choice(
            [primary_ref, *[_random_reference(rng, "T")] * 5]
        ),
        "trade_verify": rng.choice(["MANUAL", "IMPORT", None]),
        "trade_remarks": _random_narrative(rng),
        "cash_amt": _random_amount_text(rng),
        "trans_num": primary_ref,
        "feed_file_name": rng.choice(["a.csv", "b.csv", None]),
        "loaded_at": _random_timestamp(rng),
    }


def _random_statement_line(rng: random.Random) -> dict:
    primary_ref = _random_reference(rng, "t-")
    balance_columns = (
        "opening_balance",
        "page_start_balance",
        "page_end_balance",
        "closing_balance",
    )
    return {
        "value_date": _random_date_text(rng),
        "entry_date": _random_date_text(rng),
        "amount": _random_amount_text(rng),
        "transaction_id": rng.choice(["NTRF", "NCHG", None]),
        "transaction_ref": primary_ref,
        "institution_ref": rng.choice(
            [primary_ref, *[_random_reference(rng, "t-")] * 5]
        ),
        "description": _random_narrative(rng),
        **{
            name: rng.choice([None, None, "0", "25", "50", "n/a"])
            for name in balance_columns
        },
        "nostro_account": rng.choice(_ACCOUNTS),
        "bank_transaction_ref": rng.choice([f"P{rng.randrange(30)}"] * 9 + [None]),
        "information": rng.choice(
            [f"{rng.randrange(25):03}/{rng.randrange(4)}"] * 9
            + [None, "1/", "1234567890/1"]
        ),
        "feed_file_name": rng.choice(["a.csv", "b.csv", None]),
        "loaded_at": _random_timestamp(rng),
    }


def _random_ledger_item(rng: random.Random) -> dict:
    amounts = [
        Decimal(text) for text in ("10", "10", "20.5", "-5", "0", "1234.5678")
    ] + [None]
    return {
        "sheet_name": rng.choice(SIDES),
        "gl_name": rng.choice(_ACCOUNT_NAMES),
        "gl_number": rng.choice([*_ACCOUNTS, "a/b", "A/B"]),
        "side": rng.choice([*SIDES * 5, "GL", None]),
        "executed_at": rng.choice(
            [None, *(dt.datetime(2024, month, 1, 2, 30) for month in (2, 3, 4))]
        ),
        "currency": rng.choice(_CURRENCIES),
        "statement_date": rng.choice(
            [None, *[dt.date(2024, 1, 30)] * 4, dt.date(2024, 1, 31)]
        ),
        **{
            name: rng.choice(amounts)
            for name in ("dc_amount", "total_debit", "total_credit")
        },
        "drcr_ind": rng.choice(["Dr", "Cr", "DR", None]),
        "carry_forward": rng.choice(["N", "N", "Y", "y", None]),
        "matching_status": rng.choice(
            ["MATCHED"] * 3 + ["UNMATCHED"] * 4 + ["Reversal", "Matched", None]
        ),
        "ageing": rng.choice(
            [
                0,
                5,
                5.5,
                6,
                27,
                27.5,
                28,
                59,
                59.5,
                60,
                400,
                -1,
                None,
                float("nan"),
                float("inf"),
            ]
        ),
    }


def _random_export_item(rng: random.Random) -> dict:
    key_columns = ("account_number", "nostro_account", "gl_number", "entity_id")
    return {
        **{
            name: rng.choice([*_ACCOUNTS, "E2", f"only {name}"]) for name in key_columns
        },
        **dict.fromkeys(("account_name", "gl_name"), rng.choice(_ACCOUNT_NAMES)),
        **dict.fromkeys(
            ("entity_currency", "account_currency", "currency"), rng.choice(_CURRENCIES)
        ),
        **dict.fromkeys(("settle_date", "value_date"), _random_date_text(rng)),
        **dict.fromkeys(("cash_amt", "amount", "dc_amount"), _random_amount_text(rng)),
        "drcr_ind": rng.choice(["Dr", "Cr", "Cr", "DR", None]),
    }


def _build_account_mapping() -> list[dict]:
    mappings = [
        ("E1", "001", "USD"),
        ("E2", "002", "USD"),
        ("E3", "003", "EUR"),
        ("E2", "002", "USD"),
        ("E3", "004", "USD"),
        ("E4", "001", "EUR"),
        ("E5", "005", None),
        ("E6", None, "USD"),
        (None, "005", "usd"),
    ]
    return [
        {
            "entity_id": entity,
            "account_number": account,
            "account_currency": currency,
            "country": entity,
        }
        | {
            "account_name": _ACCOUNT_NAMES[index % len(_ACCOUNT_NAMES)],
            "recon_name": " NOSTRO",
        }
        for index, (entity, account, currency) in enumerate(mappings)
    ]


def _random_mapping_change(rng: random.Random) -> dict:
    return {
        "changed_at": _random_timestamp(rng).replace(second=0),
        "change_type": rng.choice(["U"] * 5 + ["D", "u", None]),
        "entity_id": rng.choice([*_ENTITY_IDS[8:], "E9"]),
        "account_name": rng.choice(_ACCOUNT_NAMES),
        "account_currency": rng.choice(_CURRENCIES),
        "account_number": rng.choice(_ACCOUNTS[8:]),
    }


def _random_feed_file(rng: random.Random) -> dict:
    """Generate a CSV feed file. Content uses few seeds, so some files are redeliveries with different formatting."""
    content_rng = random.Random(rng.randrange(24))
    feed = content_rng.choice(["gl", "gl", "gl", "swift", "swift", "swift", "mapping"])
    make_row = {
        "gl": _random_posting,
        "swift": _random_statement_line,
        "mapping": lambda _: content_rng.choice(_build_account_mapping()),
    }[feed]
    headers = list(DELIVERY_HEADERS[feed].items())
    duplicate_header = [("trade_verify", headers[2][1])]
    headers = content_rng.choice(
        [headers] * 5 + [headers[::-1], headers[1:], headers + duplicate_header]
    )
    records = [[header for _, header in headers]]
    for row in (make_row(content_rng) for _ in range(content_rng.choice([0, 2, 5, 9]))):
        records.append([row.get(name) for name, _ in headers])

    def format_field(value: str | None) -> str:
        skip_quoting = value and not set(value) & set('",\r\n') and rng.random() < 0.9
        return (
            ""
            if value is None
            else value if skip_quoting else '"' + value.replace('"', '""') + '"'
        )

    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + line_ending.join(
        ",".join(map(format_field, record)) for record in records
    )
    malformed_texts = [
        None,
        "",
        "\r\n",
        f'{text}{line_ending}x,"cut',
        f"{text}{line_ending}too,few",
    ]
    return {
        "feed": rng.choice([feed] * 15 + ["GL"]),
        "file_name": rng.choice(
            ["same.csv"] * 3 + ["other.csv", f"{rng.randrange(99)}.csv"]
        ),
        "received_at": _random_timestamp(rng),
        "file_text": rng.choice(
            [text, text + line_ending] * 2 + [rng.choice(malformed_texts)]
        ),
    }


def _random_workbook(rng: random.Random) -> dict:
    def generate_sheet() -> list[list]:
        headers = list(LEDGER_HEADERS.items())
        headers = rng.choice(
            [headers] * 9
            + [headers[::-1], headers[:-1], headers[1:], [*headers, ("side", "AGEING")]]
        )
        rows = [[header for _, header in headers]]
        for _ in range(rng.choice([0, 3, 8])):
            item = _random_ledger_item(rng) | {
                "executed_at": rng.choice(
                    [
                        Decimal("45363.042662037034"),
                        Decimal("45382.9999999"),
                        "late",
                        None,
                    ]
                ),
                "statement_date": rng.choice([Decimal("45362.75"), "45362", None]),
                "ageing": rng.choice(
                    [Decimal(3), Decimal("5.5"), Decimal(60), " 28 ", None] * 8
                    + ["old"]
                ),
            }
            item["dc_amount"] = rng.choice(
                [item["dc_amount"], Decimal("5726.0100000000002"), "1.00005"] * 15
                + ["N/A"]
            )
            item["gl_number"] = rng.choice([item["gl_number"]] * 5 + [Decimal(1)])
            rows.append(rng.choice([[item[name] for name, _ in headers]] * 9 + [[]]))
        return rows

    sheet_names = rng.choice(
        [SIDES] * 7 + [("Notes", *SIDES[::-1]), SIDES[:1], ("Notes",)]
    )
    content = make_workbook(
        {name: generate_sheet() for name in sheet_names}, inline=rng.random() < 0.5
    )
    return {
        "file_name": "book.xlsx",
        "file_bytes": rng.choice([content] * 9 + [content[:200]]),
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_table(name: str, make_row: Callable, size: int) -> list[dict]:
        rows = [make_row(rng) for _ in range(size)]
        rows += [
            row | {"loaded_at": _random_timestamp(rng)}
            for row in rng.choices(rows[: size // 20 + 1], k=size // 8)
        ]
        id_column = next(iter(SCHEMAS[name]))
        return [
            row | {id_column: row_id}
            for row, row_id in zip(rows, rng.sample(range(1, len(rows) + 1), len(rows)))
        ]

    def generate_review(_) -> dict:
        pair = {
            "gl_id": rng.randrange(1, 330),
            "swift_id": rng.choice([1, 2, *rng.sample(range(1, 330), 2)]),
        }
        return pair | {
            "accepted": rng.choice([True, True, True, False, None]),
            "reviewed_at": _random_timestamp(rng),
        }

    table_specs = {
        "gl_feed": (_random_posting, 280),
        "swift_feed": (_random_statement_line, 280),
        "mapping_changes": (_random_mapping_change, 30),
        "match_reviews": (generate_review, 250),
        "consolidated_ledger": (_random_ledger_item, 400),
        **dict.fromkeys(
            ("gl_extract", "swift_extract", "gl_open_items", "swift_open_items"),
            (_random_export_item, 60),
        ),
        "feed_files": (_random_feed_file, 70),
        "workbook_files": (_random_workbook, 30),
    }
    tables = {name: generate_table(name, *spec) for name, spec in table_specs.items()}
    for name in ("mapping_changes", "match_reviews"):
        tables[name] += tables[name][:5]
    tables["match_reviews"] += [
        row
        | {
            "review_id": 1000 + index,
            "accepted": not row["accepted"],
            "reviewed_at": _random_timestamp(rng),
        }
        for index, row in enumerate(tables["match_reviews"][:40])
    ]
    return tables | {"account_mapping": _build_account_mapping()}
