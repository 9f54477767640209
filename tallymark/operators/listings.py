"""Build open item listings with one section per account, each headed by a banner of account totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallymark.frames import union_by_name
from tallymark.functions.money import split_debit_credit, direction
from tallymark.functions.parsing import to_number
from tallymark.model import CREDIT, DEBIT, GL, SWIFT
from tallymark.scale.groups import first_per_key, with_places
from tallymark.scale.skew import lookup_join, materialize_if_large

DEFAULT_ACCOUNT_NAME = "N/A"

# Maps each total column to its banner label. The totals follow the account number and name.
BANNER_TOTALS = {
    "total_credit_count": "Total_Credit_Count",
    "total_credit_amount": "Total_Credit_Amount",
    "total_debit_count": "Total_Debit_Count",
    "total_debit_amount": "Total_Debit_Amount",
}
ITEM_COLUMNS = (
    "side",
    "item_id",
    "account",
    "value_date",
    "currency",
    "dr_cr",
    "amount",
)
LISTING_COLUMNS = (
    *ITEM_COLUMNS[:3],
    "line_no",
    *ITEM_COLUMNS[3:],
    "debit_amount",
    "credit_amount",
    "account_name",
    *BANNER_TOTALS,
    "banner",
)

# Sorting by side puts GL items before SWIFT items, as the listings require.
_LISTING_ORDER = ("side", "item_id")


def _normalize_side(rows: DataFrame, side: str, **columns: str) -> DataFrame:
    return rows.selectExpr(
        f"'{side}' AS side",
        "item_id",
        *(f"string({source}) AS {alias}" for alias, source in columns.items()),
    )


def union_extracts(gl: DataFrame, swift: DataFrame) -> DataFrame:
    """Union both signed-amount extracts under a common schema, leaving the values as strings."""
    common_columns = {"account_name": "account_name"}
    gl_columns = {
        "account": "account_number",
        "currency": "entity_currency",
        "value_date": "settle_date",
    }
    swift_columns = {
        "account": "nostro_account",
        "currency": "account_currency",
        "value_date": "value_date",
    }
    return union_by_name(
        [
            _normalize_side(
                gl, GL, **gl_columns, **common_columns, amount_text="cash_amt"
            ),
            _normalize_side(
                swift, SWIFT, **swift_columns, **common_columns, amount_text="amount"
            ),
        ]
    )


def with_derived_direction(extracts: DataFrame) -> DataFrame:
    """Add the absolute ``amount`` and derive ``dr_cr`` from the original sign."""
    signed = extracts.withColumn("amount", to_number("amount_text"))
    return signed.withColumns({"dr_cr": direction("amount"), "amount": F.abs("amount")})


def union_open_items(gl: DataFrame, swift: DataFrame) -> DataFrame:
    """Union both open item exports, which already have a debit/credit indicator, under a common schema.

    ``name_key`` is the join key used to look up account names.
    """
    common_columns = {
        "account": "gl_number",
        "account_name": "gl_name",
        "currency": "currency",
        "dr_cr": "drcr_ind",
    }
    normalized_exports = [
        _normalize_side(
            gl,
            GL,
            **common_columns,
            amount="dc_amount",
            value_date="settle_date",
            name_key="entity_id",
        ),
        _normalize_side(
            swift,
            SWIFT,
            **common_columns,
            amount="dc_amount",
            value_date="value_date",
            name_key="account_number",
        ),
    ]
    return union_by_name(normalized_exports).withColumn("amount", to_number("amount"))


def with_debit_and_credit(items: DataFrame) -> DataFrame:
    """Add ``debit_amount`` and ``credit_amount``."""
    debit, credit = split_debit_credit("amount", "dr_cr")
    return items.withColumns({"debit_amount": debit, "credit_amount": credit})


def get_distinct_accounts(items: DataFrame) -> DataFrame:
    """Return the distinct non-null accounts, one per listing section."""
    return items.select("account").filter("account IS NOT NULL").distinct()


def compute_account_totals(items: DataFrame) -> DataFrame:
    """Compute the count and sum of credits and debits per account, across both sides."""
    measures = []
    for name, code in (("credit", CREDIT), ("debit", DEBIT)):
        measures.append(expr(f"count_if(dr_cr = '{code}') AS total_{name}_count"))
        measures.append(
            expr(
                f"coalesce(sum(if(dr_cr = '{code}', amount, NULL)), 0) AS total_{name}_amount"
            )
        )
    return items.filter("account IS NOT NULL").groupBy("account").agg(*measures)


def with_account_names(
    accounts: DataFrame, items: DataFrame, name_key: str = "account"
) -> DataFrame:
    """Add ``account_name`` from the first item whose ``name_key`` matches the account, preferring GL items.

    That item's name is used even if it is null. Only accounts with no matching item default to ``N/A``.
    """
    candidates = items.selectExpr(
        f"{name_key} AS account", *_LISTING_ORDER, "account_name", "true AS is_named"
    )
    name_lookup = first_per_key(
        candidates, ["account"], _LISTING_ORDER, ["account_name", "is_named"]
    )
    account_name = expr(f"if(is_named, account_name, '{DEFAULT_ACCOUNT_NAME}')")
    return (
        accounts.join(name_lookup, "account", "left")
        .withColumn("account_name", account_name)
        .drop("is_named")
    )


def banner() -> Column:
    """Format an account's number, name and totals as a single line."""
    labels = {
        "account": "Account_Number",
        "coalesce(account_name, 'None')": "Account_Name",
        **BANNER_TOTALS,
    }
    fields_sql = ", ".join(
        f"concat('{label}: ', string({value}))" for value, label in labels.items()
    )
    return expr(f"concat_ws('  ', {fields_sql})")


def build_account_banners(items: DataFrame, name_key: str = "account") -> DataFrame:
    """Return one row per account with its name, totals and banner."""
    return with_account_names(
        compute_account_totals(items), items, name_key
    ).withColumn("banner", banner())


def build_account_sections(items: DataFrame, name_key: str = "account") -> DataFrame:
    """Number the items within each account and add the account name and totals. Only line 1 has the banner."""
    headers = materialize_if_large(
        with_account_names(compute_account_totals(items), items, name_key)
    )
    joined = lookup_join(
        items.filter("account IS NOT NULL").select(*ITEM_COLUMNS), headers, ["account"]
    )
    sections = with_debit_and_credit(
        with_places(joined, ["account"], _LISTING_ORDER, "line_no")
    )
    return sections.withColumn("banner", when(expr("line_no = 1"), banner())).select(
        *LISTING_COLUMNS
    )


def currency_listing(gl: DataFrame, swift: DataFrame, currency: str) -> DataFrame:
    """List the extracts' items in one currency by account, deriving the direction from the amount's sign."""
    return build_account_sections(
        with_derived_direction(
            union_extracts(gl, swift).filter(col("currency") == currency)
        )
    )


def detail_listing(gl: DataFrame, swift: DataFrame) -> DataFrame:
    """List the exported open items in all currencies by account, using the source direction and amount."""
    return build_account_sections(union_open_items(gl, swift), "name_key")
