"""Enrich feed rows with account details from the mapping. Neither of the mapping's join keys is unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymark.functions.money import direction_or_null
from tallymark.functions.parsing import to_number
from tallymark.model import ACCOUNT_DETAIL_COLUMNS, MONEY_TYPE, FeedSpec
from tallymark.scale.groups import first_per_key
from tallymark.scale.skew import lookup_join

UPDATED_COLUMNS = {
    **dict.fromkeys(ACCOUNT_DETAIL_COLUMNS, "string"),
    "dr_cr": "string",
    "dc_amount": MONEY_TYPE,
}


def join_all_mappings(
    rows: DataFrame,
    mapping: DataFrame,
    key: str,
    mapping_key: str,
    detail_columns: Sequence[str] = ACCOUNT_DETAIL_COLUMNS,
) -> DataFrame:
    """Left join each input row to every matching mapping row. Unmapped rows get null details.

    Input columns are never overwritten: a mapping column with the same name is added as ``<name>_right``.
    """
    input_columns = set(rows.columns)
    added_columns = [
        name for name in ("mapping_id", *detail_columns) if name != mapping_key
    ]
    lookup = mapping.selectExpr(
        f"{mapping_key} AS _key",
        *(f"{c} AS {c}_right" if c in input_columns else c for c in added_columns),
    )
    return lookup_join(rows.withColumn("_key", col(key)), lookup, ["_key"]).drop("_key")


def join_first_mapping(
    rows: DataFrame,
    mapping: DataFrame,
    key: str,
    mapping_key: str,
    detail_columns: Sequence[str] = ACCOUNT_DETAIL_COLUMNS,
) -> DataFrame:
    """Set the detail columns from the first matching mapping row, or to null if unmapped. Preserves the row count."""
    keyed_mapping = mapping.selectExpr(
        f"{mapping_key} AS _key",
        "mapping_id",
        f"struct({', '.join(detail_columns)}) AS _details",
    )
    lookup = first_per_key(keyed_mapping, ["_key"], ["mapping_id"], ["_details"])
    joined = lookup_join(rows.withColumn("_key", col(key)), lookup, ["_key"])
    return joined.withColumns(
        {name: col(f"_details.{name}") for name in detail_columns}
    ).drop("_key", "_details")


def with_missing_columns(rows: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Add each missing column as a typed null, leaving existing columns unchanged."""
    existing = set(rows.columns)
    return rows.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {c}"
            for c, dtype in column_types.items()
            if c not in existing
        ),
    )


def update_feed(rows: DataFrame, mapping: DataFrame, feed: FeedSpec) -> DataFrame:
    """Set a feed's account details, direction and absolute amount. The update is idempotent."""
    aligned = with_missing_columns(rows, UPDATED_COLUMNS)
    return (
        join_first_mapping(aligned, mapping, feed.account_key, feed.mapping_key)
        .withColumn("_amount", to_number(feed.amount))
        .withColumns(
            {"dr_cr": direction_or_null("_amount"), "dc_amount": F.abs("_amount")}
        )
        .drop("_amount")
    )


def flag_stale_account_details(extract: DataFrame, mapping: DataFrame) -> DataFrame:
    """Join an extract to the mapping and flag rows whose account name or currency differs from the mapped value."""
    details_match = "account_name <=> account_name_right AND account_currency <=> account_currency_right"
    return join_all_mappings(
        extract, mapping, "nostro_account", "account_number"
    ).selectExpr(
        "item_id",
        "mapping_id",
        "nostro_account",
        "account_name",
        "account_currency",
        "account_name_right",
        "account_currency_right",
        "swift_code",
        "country",
        f"mapping_id IS NOT NULL AND NOT ({details_match}) AS stale",
    )
