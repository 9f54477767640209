"""Tests for parsing feed text into numbers, dates, references, tokens and CSV records."""

from collections.abc import Callable, Sequence
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, SparkSession

from tallymark.frames import create_small_dataframe
from tallymark.functions.parsing import (
    is_bad_number,
    to_day,
    to_number,
    to_number_or_fail,
)
from tallymark.functions.text import normalized_reference, words
from tallymark.sources.deliveries import parse_deliveries
from tests.brute_force import parse_csv, parse_date, parse_decimal
from tests.support import make_table_df

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def _apply_parser(
    spark: SparkSession, parser: Callable[[str], Column], texts: Sequence[str | None]
) -> list:
    parsed_df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select(parser("text"))
    return [value for (value,) in parsed_df.collect()]


def test_parses_valid_numbers_and_flags_invalid_ones(spark):
    valid = [
        " 12.50 ",
        "+.5",
        "5.",
        "-1.15091E+04",
        "1.00005",
        "-1.00005",
        "9" * 24,
        "0e99",
        "1e-999999999",
        "1e00002",
    ]
    invalid = [
        "",
        "1,250.00",
        "NaN",
        "Infinity",
        "12.50-",
        "(3)",
        "\t5",
        "5\n",
        "١٢",
        "1e",
        ".",
        "1d",
        "9" * 25,
        "1e99999",
    ]
    assert _apply_parser(spark, to_number, valid) == [
        parse_decimal(text) for text in valid
    ]
    assert _apply_parser(spark, is_bad_number, [*valid, None]) == [False] * (
        len(valid) + 1
    )
    assert _apply_parser(spark, is_bad_number, invalid) == [True] * len(invalid)


def test_strict_parsing_error_includes_invalid_value(spark):
    assert _apply_parser(spark, to_number_or_fail, ["1.5", None]) == [
        Decimal("1.5"),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="88,10"):
        _apply_parser(spark, to_number_or_fail, ["1", "88,10"])


@few_examples
@given(st.lists(st.text(" +-.eE0015", max_size=7), min_size=150, max_size=150))
def test_number_parsing_matches_reference_parser(spark, texts):
    assert _apply_parser(spark, to_number, texts) == [
        parse_decimal(text) for text in texts
    ]


def test_date_parsing_matches_reference_parser(spark):
    texts = [
        "2024-02-29",
        "29/02/2024",
        "2023-02-29",
        "31/04/2024",
        "00/00/0000",
        "0000-01-01",
        "2024-2-9",
        "240315",
    ]
    texts += ["2024-02-29 ", "2024-02-29\n", "2024-02-29T00:00", "1500-01-01", "", None]
    assert _apply_parser(spark, to_day, texts) == [parse_date(text) for text in texts]


def test_only_ascii_letters_are_uppercased(spark):
    assert _apply_parser(spark, words, ["Größe ab-12/AB", "商事", None]) == [
        ["GR", "E", "AB", "12"],
        [],
        [],
    ]
    assert _apply_parser(
        spark, normalized_reference, [" tn-0ß1/", "non ref", "//", None]
    ) == ["TN01", None, None, None]


def _parse_csv_texts(
    spark: SparkSession, texts: Sequence[str]
) -> list[tuple[list, str | None]]:
    deliveries = parse_deliveries(
        make_table_df(
            spark, "feed_files", [{"feed": "gl", "file_text": text} for text in texts]
        )
    )
    files = {
        file.file_id: ([file.header] if file.header else [], file.fault)
        for file in deliveries.files.collect()
    }
    for record in deliveries.records.orderBy("record_no").collect():
        files[record.file_id][0].append(record.fields)
    return [files[file_id] for file_id in sorted(files)]


@few_examples
@given(st.lists(st.text('a,,""\r\n\n \\', max_size=14), min_size=100, max_size=100))
def test_csv_parsing_matches_reference_parser(spark, texts):
    assert _parse_csv_texts(spark, texts) == [parse_csv(text) for text in texts]


def test_parses_very_long_csv_fields_and_files(spark):
    escaped_text = 'he said ""so"", then\n' * 50_000
    texts = [
        f'a,b\n"{escaped_text}",{"x" * 500_000}\n',
        "a,b\n" + "1,2\r\n" * 25_000,
        "," * 50_000 + '"open',
    ]
    assert _parse_csv_texts(spark, texts) == [parse_csv(text) for text in texts]
