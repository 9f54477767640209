"""Brute-force Python reference implementations for results that SQL cannot express."""

import datetime as dt
import decimal
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cache

from tallymark.model import (
    DELIVERY_HEADERS,
    FEEDS,
    LEDGER_HEADERS,
    REFERENCE_PAIRINGS,
    GL_FEED,
    SIDES,
    FeedSpec,
)
from tallymark.plans.workbooks import AMOUNT_COLUMNS
from tests.support import read_table_rows
from tests.workbooks import parse_workbook

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def parse_decimal(text: str | None) -> Decimal | None:
    if text is None or not _NUMBER_PATTERN.fullmatch(text):
        return None
    try:
        return Decimal(text).quantize(
            Decimal("0.0001"), decimal.ROUND_HALF_UP, decimal.Context(prec=28)
        )
    except decimal.InvalidOperation:
        return None


def is_invalid_number(text: str | None) -> bool:
    return text is not None and parse_decimal(text) is None


def parse_date(text: str | None) -> dt.date | None:
    if text and re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        text = "-".join(reversed(text.split("/")))
    try:
        return (
            dt.date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


@dataclass(eq=False)
class Item:
    side: str
    id: int
    account: str | None
    currency: str | None
    amount: Decimal | None
    day: dt.date | None
    references: tuple
    narrative: str | None
    row: dict

    def key(self, pairing: int) -> tuple | None:
        match_key = (
            self.references[pairing - 1],
            None if self.amount is None else abs(self.amount),
            self.currency,
        )
        return None if None in match_key else match_key


def make_item(row: dict, feed: FeedSpec, mapping_row: dict) -> Item:
    account = (
        mapping_row.get("account_number") if feed is GL_FEED else row["nostro_account"]
    )
    references = tuple(
        row[columns[FEEDS.index(feed)]] for columns in REFERENCE_PAIRINGS.values()
    )
    values = (
        parse_decimal(row[feed.amount]),
        parse_date(row[feed.value_date]),
        references,
        row[feed.narrative],
    )
    return Item(
        feed.side,
        row.get(feed.id),
        account,
        mapping_row.get("account_currency"),
        *values,
        row,
    )


def mapping_rows(data_dir: str, feed: FeedSpec) -> dict[str, list[dict]]:
    rows_by_key = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "account_mapping"), key=lambda row: row["mapping_id"]
    ):
        if row[feed.mapping_key] is not None:
            rows_by_key[row[feed.mapping_key]].append(row)
    return rows_by_key


@cache
def all_items(data_dir: str) -> list[Item]:
    items = []
    for feed in FEEDS:
        mappings = mapping_rows(data_dir, feed)
        rows = read_table_rows(data_dir, feed.table)
        items += [
            make_item(row, feed, mappings.get(row[feed.account_key], [{}])[0])
            for row in rows
        ]
    return items


def match_by_rules(items: Sequence[Item]) -> dict[Item, str]:
    """Apply the matching rules in order and return the rule label for each matched item."""
    labels = {}
    for pairing in REFERENCE_PAIRINGS:
        unmatched = [item for item in items if item not in labels and item.key(pairing)]
        gl_keys, swift_keys = (
            {item.key(pairing) for item in unmatched if item.side == side}
            for side in SIDES
        )
        shared_keys = gl_keys & swift_keys
        labels |= {
            item: f"Rule {pairing}"
            for item in unmatched
            if item.key(pairing) in shared_keys
        }
    return labels


@cache
def open_sides(data_dir: str) -> list[list[Item]]:
    """Return the unmatched postings and unmatched statement lines as two lists."""
    matched = match_by_rules(all_items(data_dir))
    return [
        [
            item
            for item in all_items(data_dir)
            if item.side == side and item not in matched
        ]
        for side in SIDES
    ]


def iter_open_pairs(data_dir: str) -> Iterator[tuple[Item, Item]]:
    """Iterate over all pairs of an unmatched posting and an unmatched line on the same account."""
    postings, lines = open_sides(data_dir)
    lines_by_account = defaultdict(list)
    for line in lines:
        lines_by_account[line.account].append(line)
    return (
        (p, line)
        for p in postings
        if p.account is not None
        for line in lines_by_account[p.account]
    )


def find_candidate_pairs(data_dir: str) -> list[tuple[int, int, int]]:
    """Return sorted (days apart, posting ID, line ID) for unmatched pairs of equal amount within three days."""
    same_amount_pairs = (
        (p, line)
        for p, line in iter_open_pairs(data_dir)
        if p.amount and p.amount == line.amount
    )
    candidates = (
        (abs((p.day - line.day).days), p.id, line.id)
        for p, line in same_amount_pairs
        if p.day and line.day
    )
    return sorted(pair for pair in candidates if pair[0] <= 3)


def match_greedily(
    ranked_pairs: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    matched_postings = set()
    matched_lines = set()
    matches = []
    for gap, posting_id, line_id in ranked_pairs:
        if posting_id not in matched_postings and line_id not in matched_lines:
            matched_postings.add(posting_id)
            matched_lines.add(line_id)
            matches.append((gap, posting_id, line_id))
    return matches


def max_matching_size(pairs: Iterable[tuple[int, int, int]]) -> int:
    """Compute the size of a maximum bipartite matching using augmenting paths."""
    adjacency, posting_by_line = defaultdict(list), {}
    for _, posting_id, line_id in pairs:
        adjacency[posting_id].append(line_id)

    def try_augment(posting_id: int, visited: set) -> bool:
        for line_id in adjacency[posting_id]:
            if line_id not in visited:
                visited.add(line_id)
                if line_id not in posting_by_line or try_augment(
                    posting_by_line[line_id], visited
                ):
                    posting_by_line[line_id] = posting_id
                    return True
        return False

    return sum(try_augment(posting_id, set()) for posting_id in list(adjacency))


def parse_csv(text: str | None) -> tuple[list[list], str | None]:
    """Parse CSV text character by character. Return the records (header first) and an error code, if any."""
    text = (text or "").removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = []
    field_chars = []
    in_quotes = False
    pos = 0

    def end_field() -> None:
        fields.append("".join(field_chars) if field_chars else None)
        field_chars.clear()

    def end_record() -> None:
        if fields or field_chars:
            end_field()
            records.append(fields.copy())
            fields.clear()

    while pos < len(text):
        char, char_pair = text[pos], text[pos : pos + 2]
        pos += 1
        if in_quotes and char_pair == '""':
            field_chars.append('"')
            pos += 1
        elif char == '"' and (in_quotes or not field_chars):
            field_chars.append("")
            in_quotes = not in_quotes
        elif in_quotes or (char not in ",\n" and char_pair != "\r\n"):
            field_chars.append(char)
        elif char == ",":
            end_field()
        elif char == "\n":
            end_record()
    end_record()
    if not records:
        return records, "empty"
    return records, (
        "open_quote"
        if in_quotes
        else "field_count" if len(set(map(len, records))) > 1 else None
    )


@cache
def parsed_files(data_dir: str) -> list[dict]:
    """Parse each feed file, adding ``header``, ``records``, ``fault``, records keyed by column and missing headers."""
    files = []
    for file in read_table_rows(data_dir, "feed_files"):
        parsed, error = parse_csv(file["file_text"])
        header, *records = parsed or [[]]
        expected_headers = DELIVERY_HEADERS.get(file["feed"], {})
        named_records = [
            {"file_id": file["file_id"], "record_no": record_no}
            | {
                name: record[header.index(title)] if title in header else None
                for name, title in expected_headers.items()
            }
            for record_no, record in enumerate([] if error else records, start=1)
        ]
        missing_headers = set(expected_headers.values()) - set(header)
        files.append(
            file
            | {
                "header": header,
                "records": records,
                "fault": error,
                "named": named_records,
                "lacking": missing_headers,
            }
        )
    return files


def iter_workbook_sheets(
    data_dir: str,
) -> Iterator[tuple[int, dict[str, tuple[set, dict]]]]:
    """Yield each readable workbook's ID and item sheets, as (columns present, cells by row number and column)."""
    for workbook_file in read_table_rows(data_dir, "workbook_files"):
        try:
            workbook = parse_workbook(workbook_file["file_bytes"])
        except zipfile.BadZipFile:
            continue
        sheets = {}
        for name in set(SIDES) & set(workbook):
            letter_by_header = {
                text: letter
                for letter, (text, _) in sorted(
                    workbook[name].pop(1, {}).items(), reverse=True
                )
            }
            letter_by_column = {
                column: letter_by_header[header]
                for column, header in LEDGER_HEADERS.items()
                if header in letter_by_header
            }
            rows = {
                row_no: {
                    column: cells.get(letter_by_column.get(column), (None, False))
                    for column in LEDGER_HEADERS
                }
                for row_no, cells in workbook[name].items()
            }
            sheets[name] = (set(letter_by_column), rows)
        yield workbook_file["workbook_id"], sheets


def typed_cells(cells: dict[str, tuple[str | None, bool]]) -> dict:
    item = {column: text for column, (text, _) in cells.items()}
    serial_dates = {
        name: Decimal(item[name])
        for name in ("executed_at", "statement_date")
        if cells[name][1]
    }
    item |= {name: parse_decimal(item[name]) for name in (*AMOUNT_COLUMNS, "ageing")}
    item |= {"executed_at": None, "statement_date": None}
    if "executed_at" in serial_dates:
        item["executed_at"] = _EXCEL_EPOCH + dt.timedelta(
            seconds=round(serial_dates["executed_at"] * 86400)
        )
    if "statement_date" in serial_dates:
        item["statement_date"] = (
            _EXCEL_EPOCH + dt.timedelta(int(serial_dates["statement_date"]))
        ).date()
    return item


def get_files_by_arrival(data_dir: str) -> list[dict]:
    return sorted(
        parsed_files(data_dir), key=lambda file: (file["received_at"], file["file_id"])
    )


def get_latest_deliveries(data_dir: str) -> list[dict]:
    deliveries_by_file = defaultdict(list)
    for file in get_files_by_arrival(data_dir):
        if (
            file["feed"] in DELIVERY_HEADERS
            and not file["fault"]
            and not file["lacking"]
        ):
            deliveries_by_file[file["feed"], file["file_name"]].append(file)
    expected = []
    for (feed, file_name), (*superseded, file) in deliveries_by_file.items():
        amounts = [
            parse_decimal(record.get("cash_amt", record.get("amount"))) or 0
            for record in file["named"]
        ]
        with decimal.localcontext(prec=38):
            totals = {
                "record_count": len(amounts),
                "amount_total": None if feed == "mapping" else sum(amounts),
            }
        delivery = {"feed": feed, "file_name": file_name, "file_id": file["file_id"]}
        expected.append(delivery | totals | {"delivery_count": len(superseded) + 1})
    return expected
