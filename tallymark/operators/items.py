"""Normalize GL postings and SWIFT statement lines into the single table of typed items used by the matchers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymark.frames import union_by_name
from tallymark.functions.parsing import to_day, to_number
from tallymark.functions.text import quoted
from tallymark.model import (
    ACCOUNT_DETAIL_COLUMNS,
    FEEDS,
    IS_GL,
    IS_SWIFT,
    SWIFT_FEED,
    REFERENCE_PAIRINGS,
    GL_FEED,
    FeedSpec,
)
from tallymark.scale.groups import first_per_key
from tallymark.scale.skew import lookup_join, materialize_if_large

ITEM_KEY = ("side", "row_id")
PAIR_KEY = ("gl_id", "swift_id")
REFERENCES = tuple(f"ref_{pairing}" for pairing in REFERENCE_PAIRINGS)

# bit_or(SIDE_BITMASK) equals BOTH_SIDES_MASK when a group contains items from both sides.
SIDE_BITMASK = f"if({IS_GL}, 1, 2)"
BOTH_SIDES_MASK = 3

_LINEAGE_COLUMNS = ("loaded_at", "file_id", "record_no")


def shield_extras(rows: DataFrame, feed: FeedSpec) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns outside the known feed schema to ``<feed>:<name>`` to avoid collisions with derived columns.

    Returns the renamed DataFrame and a dict from original to new column names.
    """
    known_columns = {feed.id, *feed.headers, *ACCOUNT_DETAIL_COLUMNS, *_LINEAGE_COLUMNS}
    renames = {
        name: f"{feed.name}:{name}"
        for name in rows.columns
        if name not in known_columns
    }
    return (
        rows.toDF(*(renames.get(name, name) for name in rows.columns))
        if renames
        else rows
    ), renames


def normalize_feed(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Tag a feed with its side and map the fields shared by both feeds to common names. Values are not parsed."""
    return rows.selectExpr(
        f"'{feed.side}' AS side",
        f"{feed.id} AS row_id",
        f"CAST({feed.account_key} AS string) AS account_key",
        f"{feed.amount} AS amount_text",
        f"{feed.value_date} AS date_text",
        f"{feed.narrative} AS narrative",
        *(
            quoted(name)
            for name in rows.columns
            if name not in (feed.id, "amount", "value_date")
        ),
    )


def restore_feed_columns(
    rows: DataFrame, feed: FeedSpec, columns: Iterable[str]
) -> DataFrame:
    """Reverse ``normalize_feed``: select ``columns`` from one feed's rows, restoring source names and raw values."""
    normalized_names = {
        feed.id: "row_id",
        feed.amount: "amount_text",
        feed.value_date: "date_text",
    }
    select_exprs = [
        f"{quoted(normalized_names.get(name, name))} AS {quoted(name)}"
        for name in columns
    ]
    return rows.filter(f"side = '{feed.side}'").selectExpr(*select_exprs)


def union_feeds(gl: DataFrame, swift: DataFrame) -> DataFrame:
    """Normalize and union both feeds. Supports batch and streaming DataFrames."""
    return union_by_name(
        [normalize_feed(gl, GL_FEED), normalize_feed(swift, SWIFT_FEED)]
    )


def with_parsed_values(rows: DataFrame) -> DataFrame:
    """Add the signed ``amount``, the absolute ``dc_amount`` and the ``value_date`` to normalized feed rows."""
    parsed = rows.withColumns(
        {"amount": to_number("amount_text"), "value_date": to_day("date_text")}
    )
    return parsed.withColumn("dc_amount", F.abs("amount"))


def explode_mapping_by_side(mapping: DataFrame) -> DataFrame:
    """Explode each mapping row into one row per ``side``, with that side's join key as ``account_key``."""
    stack_args = ", ".join(f"'{feed.side}', {feed.mapping_key}" for feed in FEEDS)
    return mapping.selectExpr(
        "*", f"stack({len(FEEDS)}, {stack_args}) AS (side, account_key)"
    )


def with_account_details(
    rows: DataFrame, mapping: DataFrame, order: str = "mapping_id"
) -> DataFrame:
    """Add ``account``, ``currency``, ``account_name`` and ``is_mapped`` from the first matching mapping row."""
    details_expr = "struct(account_number, account_currency, account_name) AS _mapped"
    keyed_mapping = explode_mapping_by_side(mapping).selectExpr(
        "side", "account_key", order, details_expr
    )
    lookup = first_per_key(keyed_mapping, ["side", "account_key"], [order], ["_mapped"])
    account_columns = {
        "account": expr(f"if({IS_GL}, _mapped.account_number, account_key)"),
        "currency": expr("_mapped.account_currency"),
        "account_name": expr("_mapped.account_name"),
        "is_mapped": expr("_mapped IS NOT NULL"),
    }
    return (
        lookup_join(rows, lookup, ["side", "account_key"])
        .withColumns(account_columns)
        .drop("_mapped")
    )


def to_items(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Convert each normalized feed row to exactly one typed item."""
    return with_parsed_values(with_account_details(rows, mapping))


def build_feed_items(gl: DataFrame, swift: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build typed items from both feeds. Feed columns are retained, as Spark prunes those a job does not use."""
    return to_items(union_feeds(gl, swift), mapping)


def pairing_reference_sql(pairing: int) -> str:
    """Return the SQL expression for an item's reference under the given pairing, valid for either side."""
    return "coalesce({}, {})".format(*REFERENCE_PAIRINGS[pairing])


def with_references(
    items: DataFrame, parse_reference: Callable[[str], Column] = expr
) -> DataFrame:
    """Add ``ref_1`` to ``ref_3``. A posting and a line match under pairing n when their ``ref_n`` values are equal."""
    return items.withColumns(
        {
            f"ref_{pairing}": parse_reference(pairing_reference_sql(pairing))
            for pairing in REFERENCE_PAIRINGS
        }
    )


def explode_pairings(items: DataFrame) -> DataFrame:
    """Unpivot ``ref_1`` to ``ref_3`` into ``pairing`` and ``ref`` columns, dropping null references."""
    stack_args = ", ".join(
        f"{pairing}, ref_{pairing}" for pairing in REFERENCE_PAIRINGS
    )
    rows = items.selectExpr(
        "*", f"stack({len(REFERENCE_PAIRINGS)}, {stack_args}) AS (pairing, ref)"
    )
    return rows.filter("ref IS NOT NULL").drop(*REFERENCES)


def per_side_measures(
    name: str, aggregate: str, value_expr: str = "row_id"
) -> dict[str, str]:
    """Return SQL for the measures ``gl_<name>`` and ``swift_<name>``, each aggregating one side's items."""
    return {
        f"{feed.name}_{name}": f"{aggregate}(if(side = '{feed.side}', {value_expr}, NULL))"
        for feed in FEEDS
    }


def opposite_side_measure(name: str) -> str:
    """Return SQL that selects the ``per_side_measures`` value for the item's opposite side."""
    return f"if({IS_GL}, swift_{name}, gl_{name})"


def join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join each pair to its items as the structs ``posting`` and ``line``. Pairs missing either item are dropped."""
    for side_filter, key, struct_name in (
        (IS_GL, "gl_id", "posting"),
        (IS_SWIFT, "swift_id", "line"),
    ):
        side_items = items.filter(side_filter).selectExpr(
            f"row_id AS {key}", f"struct(*) AS {struct_name}"
        )
        pairs = lookup_join(materialize_if_large(pairs), side_items, [key], "inner")
    return pairs
