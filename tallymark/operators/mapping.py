"""Maintain the account mapping: detect missing and duplicate keys, and apply its change history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr

from tallymark.frames import union_by_name
from tallymark.functions.money import count_where, total
from tallymark.functions.text import real_reference
from tallymark.model import ACCOUNT_DETAIL_COLUMNS, IS_GL, IS_SWIFT, SWIFT_FEED, GL_FEED
from tallymark.operators.enrich import join_first_mapping, with_missing_columns
from tallymark.operators.items import (
    REFERENCES,
    explode_pairings,
    explode_mapping_by_side,
    union_feeds,
    with_references,
    with_parsed_values,
)
from tallymark.scale.groups import (
    GroupStrategy,
    first_per_key,
    last_per_key,
    apply_per_group,
)
from tallymark.scale.skew import (
    fits_broadcast,
    lookup_join,
    materialize_if_large,
    salted_join,
)
from tallymark.storage import materialize

IS_VALID_CHANGE = "(entity_id IS NOT NULL AND change_type IN ('U', 'D')) IS TRUE"
VERSION_ORDER = ("changed_at", "change_id")
VERSION_COLUMNS = ("entity_id", *VERSION_ORDER, "change_type", *ACCOUNT_DETAIL_COLUMNS)

# Up to this many versions per entity, scanning them for each posting is cheaper than shuffling the postings.
BROADCAST_VERSION_LIMIT = 100

_MAPPING_KEY = ("side", "account_key")


def find_mapping_conflicts(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return duplicate mapping keys and the number of extra rows each would produce through join fan-out."""
    variants_expr = (
        f"count(DISTINCT struct({', '.join(ACCOUNT_DETAIL_COLUMNS)})) AS variants"
    )
    duplicate_keys = (
        explode_mapping_by_side(mapping)
        .groupBy(*_MAPPING_KEY)
        .agg(
            count_where().alias("mapping_rows"),
            F.min("mapping_id").alias("first_mapping_id"),
            expr(variants_expr),
        )
        .filter("account_key IS NOT NULL AND mapping_rows > 1")
    )
    feed_counts = (
        union_feeds(gl, swift)
        .groupBy(*_MAPPING_KEY)
        .agg(count_where().alias("feed_rows"))
    )
    return duplicate_keys.join(feed_counts, list(_MAPPING_KEY), "left").selectExpr(
        f"if({IS_GL}, '{GL_FEED.mapping_key}', '{SWIFT_FEED.mapping_key}') AS key_name",
        "account_key AS key_value",
        "mapping_rows",
        "first_mapping_id",
        "variants",
        "coalesce(feed_rows, 0) AS feed_rows",
        "coalesce(feed_rows, 0) * (mapping_rows - 1) AS extra_rows",
    )


def _normalized_account_key() -> Column:
    return expr("nullif(trim(LEADING '0' FROM trim(account_key)), '')")


def find_unmapped_accounts(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return feed account keys missing from the mapping, suggesting a mapped key if one differs only in padding."""
    mapped_keys = explode_mapping_by_side(mapping).select(*_MAPPING_KEY, "mapping_id")
    feed_rows = (
        union_feeds(gl, swift)
        .filter("account_key IS NOT NULL")
        .select(*_MAPPING_KEY, "row_id", "amount_text", "loaded_at")
    )
    unmapped_rows = lookup_join(
        feed_rows, mapped_keys.select(*_MAPPING_KEY), _MAPPING_KEY, "left_anti"
    ).selectExpr("*", "string(NULL) AS date_text")
    unmapped_stats = (
        with_parsed_values(unmapped_rows)
        .groupBy(*_MAPPING_KEY)
        .agg(
            count_where().alias("row_count"),
            total("dc_amount").alias("dc_amount"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
    )
    join_key = ["side", "bare_key"]
    candidates = mapped_keys.withColumn(
        "bare_key", _normalized_account_key()
    ).withColumnRenamed("account_key", "suggested_key")
    suggestions = first_per_key(candidates, join_key, ["mapping_id"], ["suggested_key"])
    joined = lookup_join(
        materialize_if_large(unmapped_stats).withColumn(
            "bare_key", _normalized_account_key()
        ),
        suggestions,
        join_key,
    )
    return joined.drop("bare_key")


def build_initial_versions(mapping: DataFrame) -> DataFrame:
    """Return each entity's first mapping row as its initial version. Null change columns sort it before any change."""
    first_rows = first_per_key(
        mapping.filter("entity_id IS NOT NULL"),
        ["entity_id"],
        ["mapping_id"],
        ACCOUNT_DETAIL_COLUMNS,
    )
    change_column_types = {
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
        "change_type": "string",
    }
    return with_missing_columns(first_rows, change_column_types).select(
        *VERSION_COLUMNS
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert valid changes to versions. Deletes are kept as tombstones so that an older update cannot undo them."""
    return changes.filter(IS_VALID_CHANGE).select(*VERSION_COLUMNS)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each entity."""
    return last_per_key(versions, ["entity_id"], VERSION_ORDER)


def get_active_rows(latest_versions: DataFrame) -> DataFrame:
    """Convert the latest versions to mapping rows, one per entity, excluding deleted entities."""
    return latest_versions.filter("change_type IS DISTINCT FROM 'D'").selectExpr(
        "entity_id", *ACCOUNT_DETAIL_COLUMNS, "change_id AS last_change_id"
    )


def build_current_mapping(mapping: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the mapping and return one row per active entity."""
    return get_active_rows(
        get_latest_versions(
            build_initial_versions(mapping).unionByName(changes_to_versions(changes))
        )
    )


def _has_short_histories(changes: DataFrame, version_limit: int) -> bool:
    return (
        changes_to_versions(changes)
        .groupBy("entity_id")
        .count()
        .filter(col("count") >= version_limit)
        .isEmpty()
    )


def join_mapping_as_of(
    gl: DataFrame,
    mapping: DataFrame,
    changes: DataFrame,
    version_limit: int = BROADCAST_VERSION_LIMIT,
) -> DataFrame:
    """Join each posting to the account details in effect when it was loaded (an as-of join).

    A small history is broadcast as validity intervals to avoid shuffling the postings. Otherwise, postings and
    versions are unioned into one timeline per entity, and the latest version is forward-filled onto each posting.
    """
    version_expr = f"struct({', '.join(VERSION_COLUMNS[1:])}) AS version"
    versions = build_initial_versions(mapping).unionByName(changes_to_versions(changes))
    versions = versions.selectExpr("entity_id", *VERSION_ORDER, version_expr)
    postings = gl.select("gl_id", "entity_id", "loaded_at")

    if fits_broadcast(versions) and _has_short_histories(changes, version_limit):
        valid_to_expr = f"lead(changed_at) OVER (PARTITION BY entity_id ORDER BY {', '.join(VERSION_ORDER)}) AS until"
        intervals = versions.selectExpr(
            "entity_id AS entity", "changed_at", valid_to_expr, "version"
        )
        join_condition = "entity_id = entity AND (changed_at > loaded_at OR until <= loaded_at) IS NOT TRUE"
        versioned_postings = postings.join(
            broadcast(intervals), expr(join_condition), "left"
        )
    else:

        def forward_fill_versions(
            rows: DataFrame, strategy: GroupStrategy
        ) -> DataFrame:
            # Version rows have a null gl_id and nulls sort first, so they precede postings with the same timestamp.
            order = [coalesce("loaded_at", "changed_at"), "gl_id", "change_id"]
            return strategy.preceding(
                rows, ["entity_id"], order, latest=("max", "version")
            )

        timeline = apply_per_group(
            union_by_name([postings, versions.distinct()]),
            ["entity_id"],
            forward_fill_versions,
        )
        versioned_postings = timeline.filter("gl_id IS NOT NULL").selectExpr(
            "gl_id", "latest AS version"
        )

    origin_expr = """CASE
        WHEN version IS NULL THEN 'unmapped'
        WHEN version.change_type = 'U' THEN 'changed'
        WHEN version.change_type = 'D' THEN 'deleted'
        ELSE 'initial' END AS origin"""
    detail_exprs = [
        f"if(version.change_type = 'D', NULL, version.{name}) AS {name}"
        for name in ACCOUNT_DETAIL_COLUMNS[:3]
    ]
    return versioned_postings.selectExpr(
        "gl_id", origin_expr, "version.change_id", *detail_exprs
    )


def discover_mapping_links(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Infer each entity's account as the one matching the most of its postings, and compare it with the mapping.

    A posting supports every account that has a statement line with the same amount and valid reference. Identical
    postings are pre-aggregated and lines are deduplicated, so the join fans out per account rather than per line.
    """
    rows = with_references(with_parsed_values(union_feeds(gl, swift)), real_reference)
    rows = rows.filter("account_key IS NOT NULL AND amount <> 0")
    payment_key = ["entity_id", "amount", "trans_num", "external_tx_num"]
    join_key = ["ref", "pairing", "amount"]
    posting_counts = (
        rows.filter(IS_GL)
        .groupBy(*payment_key, *REFERENCES)
        .agg(count_where().alias("postings"))
    )
    candidate_accounts = (
        explode_pairings(rows.filter(IS_SWIFT))
        .select(*join_key, "nostro_account")
        .distinct()
    )
    matches = salted_join(
        explode_pairings(materialize_if_large(posting_counts)),
        candidate_accounts,
        join_key,
    )
    matches = materialize(
        matches.select(*payment_key, "postings", "nostro_account").distinct()
    )

    payments_by_entity = (
        matches.select(*payment_key, "postings").distinct().groupBy("entity_id")
    )
    top_accounts = (
        matches.groupBy("entity_id", "nostro_account")
        .agg(F.sum("postings").alias("postings"))
        .groupBy("entity_id")
        .agg(
            expr(
                "min(struct(-postings, nostro_account, postings AS support_count)) AS best"
            )
        )
        .join(
            payments_by_entity.agg(F.sum("postings").alias("evidence_count")),
            "entity_id",
        )
    )
    return join_first_mapping(
        top_accounts, mapping, "entity_id", "entity_id", ["account_number"]
    ).selectExpr(
        "entity_id",
        "best.nostro_account",
        "best.support_count",
        "evidence_count",
        "account_number AS mapped_account",
        """CASE
            WHEN account_number IS NULL THEN 'missing'
            WHEN account_number = best.nostro_account THEN 'confirmed'
            ELSE 'differs' END AS finding""",
    )
