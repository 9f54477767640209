"""Normalize and tokenize payment references and free text. Arguments are column names or other SQL expressions."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, struct, to_json

from tallymark.model import PLACEHOLDER_REFERENCE


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_array(values: Iterable[str]) -> str:
    """Build a SQL array of escaped string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "array({})".format(", ".join(f"'{value}'" for value in escaped))


def real_reference(reference: str) -> Column:
    """Replace empty and placeholder references with null."""
    return expr(
        f"CASE WHEN {reference} NOT IN ('', '{PLACEHOLDER_REFERENCE}') THEN {reference} END"
    )


def _ascii_upper(text: str) -> str:
    """Uppercase ASCII letters only. Spark's ``upper`` would also map letters such as the German sharp s to ASCII."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def _alphanumeric_tokens(text: str) -> str:
    return f"regexp_extract_all({_ascii_upper(text)}, '[A-Z0-9]+', 0)"


def normalized_reference(reference: str) -> Column:
    """Reduce a reference to uppercase ASCII letters and digits, or null if the result is empty or the placeholder."""
    # array_except on a single-element array evaluates the expression once; a conditional would do so per comparison.
    return expr(
        f"get(array_except(array(array_join({_alphanumeric_tokens(reference)}, '')), array('', '{PLACEHOLDER_REFERENCE}')), 0)"
    )


def normalise_reference(reference: str) -> Column:
    """Uppercase a reference for comparison with tokens from ``words``. Empty and placeholder values become null."""
    return expr(
        f"CASE WHEN {reference} NOT IN ('', '{PLACEHOLDER_REFERENCE}') THEN {_ascii_upper(reference)} END"
    )


def words(text: str) -> Column:
    """Split text into distinct uppercase ASCII alphanumeric tokens. Null text gives an empty array."""
    return expr(f"coalesce(array_distinct({_alphanumeric_tokens(text)}), array())")


def word_shapes(text: str) -> Column:
    """Like ``words``, but replace each digit sequence with 0, so references in the same format map to one token."""
    return words(f"regexp_replace({text}, '[0-9]+', '0')")


def fingerprint(*columns: str) -> Column:
    """Return a hex SHA-256 of the column values for comparing wide rows. Null and empty strings hash differently."""
    return sha2(to_json(struct(*columns)), 256)
