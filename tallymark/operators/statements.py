"""Statement integrity checks. Every line repeats its page's balances; the page's first line is authoritative."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallymark.functions.money import count_where, total
from tallymark.functions.parsing import parse_page_numbers, to_number
from tallymark.model import TOTAL_TYPE
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import materialize_if_large

PAGE_KEY = ("nostro_account", "statement_no", "page_no")

_FIRST_LINE_SQL = """min_by(struct(
    coalesce(opening_balance, page_start_balance) AS start_text,
    coalesce(closing_balance, page_end_balance) AS end_text,
    closing_balance IS NOT NULL AS is_closing), swift_id) AS first_line"""


def _with_balances(pages: DataFrame) -> DataFrame:
    return pages.withColumns(
        {
            f"{prefix}_balance": to_number(f"first_line.{prefix}_text")
            for prefix in ("start", "end")
        }
    )


def numbered_lines(swift: DataFrame) -> DataFrame:
    """Parse ``statement_no`` and ``page_no``, dropping lines without an account or page number."""
    return swift.withColumns(parse_page_numbers("information")).filter(
        "nostro_account IS NOT NULL AND page_no IS NOT NULL"
    )


def check_page_balances(swift: DataFrame) -> DataFrame:
    """Check that each delivered page's start balance plus its line amounts equals its end balance."""
    delivery_key = ["nostro_account", "bank_transaction_ref", "feed_file_name"]
    pages = (
        swift.filter("nostro_account IS NOT NULL AND bank_transaction_ref IS NOT NULL")
        .withColumn("amount", to_number("amount"))
        .groupBy(*delivery_key)
        .agg(
            count_where().alias("line_count"),
            count("amount").alias("amount_count"),
            total("amount").alias("movement"),
            expr(_FIRST_LINE_SQL),
        )
    )
    outcome_sql = """CASE
        WHEN difference IS NULL OR amount_count < line_count THEN 'unknown'
        WHEN difference = 0 THEN 'balanced'
        ELSE 'unbalanced' END AS outcome"""
    with_difference = _with_balances(pages).selectExpr(
        "*", "end_balance - start_balance - movement AS difference"
    )
    return with_difference.selectExpr(
        *delivery_key,
        "line_count",
        "start_balance",
        "end_balance",
        "movement",
        "difference",
        outcome_sql,
    )


def check_page_continuity(swift: DataFrame) -> DataFrame:
    """Check each page for numbering and balance gaps against the account's previous page."""
    pages = _with_balances(
        numbered_lines(swift).groupBy(*PAGE_KEY).agg(expr(_FIRST_LINE_SQL))
    )

    def with_previous_page(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        page_sql = "struct(statement_no, page_no, first_line.is_closing, end_balance)"
        return strategy.preceding(
            df, PAGE_KEY[:1], PAGE_KEY[1:], previous=("max", page_sql)
        )

    in_sequence_sql = """if(previous.is_closing,
        statement_no = previous.statement_no + 1 AND page_no = 1,
        statement_no = previous.statement_no AND page_no = previous.page_no + 1) AS in_sequence"""
    gap_sql = (
        f"CAST(start_balance - previous.end_balance AS {TOTAL_TYPE}) AS balance_gap"
    )
    return apply_per_group(
        materialize_if_large(pages), PAGE_KEY[:1], with_previous_page
    ).selectExpr(*PAGE_KEY, in_sequence_sql, gap_sql)
