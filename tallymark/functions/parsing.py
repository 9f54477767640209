"""Parse numbers, dates and statement page numbers from feed text. Malformed (*bad*) values parse to null.

Each function takes a column name or any other SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, isnull, raise_error, when

from tallymark.model import MONEY_TYPE

_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
# Limit exponents to four digits, because the cast would compute the full power of ten.
_NUMBER_PATTERN = rf"\A *+[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})? *+\z"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"\A *+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?|{_DIGITS}[eE]-)\d++ *+\z"
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_STATEMENT_PAGE_PATTERN = r"\A(\d{1,9})/(\d{1,9})\z"


def to_number(text: str) -> Column:
    """Parse a signed number in decimal or scientific notation, ignoring leading and trailing spaces.

    The result is rounded half away from zero to four decimal places.
    """
    return expr(
        f"""coalesce(
        CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS {MONEY_TYPE}) END,
        CASE WHEN {text} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' AND try_cast({text} AS double) = 0 THEN 0 END)"""
    )


def is_bad_number(text: str) -> Column:
    """Return true if the text is non-null but cannot be parsed as a number."""
    return isnotnull(expr(text)) & isnull(to_number(text))


def to_number_or_fail(text: str) -> Column:
    """Like ``to_number``, but fail the job on a malformed value and include it in the error message."""
    parse_error = raise_error(expr(f"concat('Not a number: \"', {text}, '\"')"))
    return when(is_bad_number(text), parse_error).otherwise(to_number(text))


def to_day(text: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format."""
    return expr(f"""try_cast(CASE
        WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{_DAY_FIRST_DATE_PATTERN}'
            THEN concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2))
        END AS date)""")


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END")


def parse_page_numbers(text: str) -> dict[str, Column]:
    """Parse ``statement_no`` and ``page_no`` from a value such as ``00020/001``. Both are null if it is malformed."""
    return {
        name: expr(
            f"try_cast(regexp_extract({text}, r'{_STATEMENT_PAGE_PATTERN}', {group}) AS int)"
        )
        for group, name in enumerate(("statement_no", "page_no"), start=1)
    }
