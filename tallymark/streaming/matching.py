"""Streaming reconciliation of GL postings and SWIFT statement lines.

A line *confirms* a posting when they share a non-placeholder reference under any reference pairing, have the same
absolute amount and currency, and were loaded within a configured number of hours of each other.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from tallymark.frames import union_by_name
from tallymark.functions.text import real_reference
from tallymark.model import GL, IS_GL, IS_SWIFT, MONEY_TYPE, SIDES, SWIFT
from tallymark.operators.cascade import BLOCKING_KEY
from tallymark.operators.items import (
    ITEM_KEY,
    REFERENCES,
    explode_pairings,
    union_feeds,
    with_account_details,
    with_references,
    with_parsed_values,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import two_sided_salted_join
from tallymark.sources.merge_table import MergeTable
from tallymark.sources.tables import text_columns
from tallymark.storage import run_concurrently, materialize
from tallymark.streaming.job import StreamJob

CONFIRMATION_HOURS = 72

_EVENT_COLUMN_TYPES = {
    "side": "string",
    "row_id": "bigint",
    "dc_amount": MONEY_TYPE,
    **text_columns("currency", *REFERENCES),
    "loaded_at": "timestamp_ntz",
}
_MATCH_KEY = (*BLOCKING_KEY, "pairing", "ref")


def _union_feed_events(gl: DataFrame, swift: DataFrame) -> DataFrame:
    events = with_references(union_feeds(gl, swift), real_reference)
    return with_parsed_values(events).select(
        *ITEM_KEY, "account_key", "amount", "dc_amount", *REFERENCES, "loaded_at"
    )


def _get_load_time_ranges(df: DataFrame) -> dict[str, tuple[str, str]]:
    """Return the minimum and maximum ``loaded_at`` for each side as SQL literals."""
    time_ranges = df.groupBy("side").agg(
        expr("string(min(loaded_at))"), expr("string(max(loaded_at))")
    )
    return {
        side: (f"TIMESTAMP_NTZ '{start}'", f"TIMESTAMP_NTZ '{end}'")
        for side, start, end in time_ranges.collect()
    }


def _time_range_predicate(time_range: tuple[str, str] | None, hours: int) -> str:
    """Build a SQL predicate for items loaded within ``hours`` of a time range, allowing Parquet data skipping."""
    if time_range is None:
        return "false"
    return f"loaded_at BETWEEN {time_range[0]} - INTERVAL {hours} HOURS AND {time_range[1]} + INTERVAL {hours} HOURS"


def _time_bucket_sql(hours: int, offset: int = 0) -> str:
    """Build SQL for the time bucket of ``loaded_at`` plus ``offset`` hours. A match window spans two buckets."""
    return f"floor((unix_date(date(loaded_at)) * 24 + hour(loaded_at) + {offset}) / {2 * hours})"


def find_confirmed_pairs(
    postings: DataFrame, lines: DataFrame, hours: int = CONFIRMATION_HOURS
) -> DataFrame:
    """Join each posting to every line that confirms it. A time bucket in the join key limits the candidate pairs."""
    buckets_sql = f"explode(array({_time_bucket_sql(hours, -hours)}, {_time_bucket_sql(hours, hours)})) AS slot"
    bucketed_postings = explode_pairings(postings).selectExpr(
        *_MATCH_KEY, "row_id AS gl_id", "loaded_at", buckets_sql
    )
    bucketed_lines = explode_pairings(lines).selectExpr(
        *_MATCH_KEY,
        "row_id AS swift_id",
        "loaded_at AS line_at",
        f"{_time_bucket_sql(hours)} AS slot",
    )
    return (
        two_sided_salted_join(
            bucketed_postings, bucketed_lines, ["ref", "pairing", "slot", *BLOCKING_KEY]
        )
        .filter(_time_range_predicate(("line_at", "line_at"), hours))
        .groupBy(
            "gl_id",
            "swift_id",
            *BLOCKING_KEY,
            greatest("loaded_at", "line_at").alias("confirmed_at"),
        )
        .agg(F.min("pairing").alias("pairing"))
    )


def match_pairs(
    gl: DataFrame,
    swift: DataFrame,
    mapping: DataFrame,
    job_dir: str,
    hours: int = CONFIRMATION_HOURS,
) -> StreamJob:
    """Append each confirmed pair once, in the micro-batch where its second item arrives."""
    spark = gl.sparkSession
    items_table = MergeTable(spark, f"{job_dir}/items", _EVENT_COLUMN_TYPES)
    pair_types = {
        "gl_id": "bigint",
        "swift_id": "bigint",
        "pairing": "int",
        "dc_amount": MONEY_TYPE,
        "currency": "string",
    }
    pairs_table = MergeTable(
        spark, f"{job_dir}/pairs", pair_types | {"confirmed_at": "timestamp_ntz"}
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_ranges = _get_load_time_ranges(batch_df)
        new_items = (
            with_account_details(batch_df, mapping)
            .select(*_EVENT_COLUMN_TYPES)
            .dropna(subset=list(BLOCKING_KEY))
        )
        stored_items = items_table.read(before=batch_id)
        stored_lines = stored_items.filter(IS_SWIFT).filter(
            _time_range_predicate(batch_ranges.get(GL), hours)
        )
        stored_postings = stored_items.filter(IS_GL).filter(
            _time_range_predicate(batch_ranges.get(SWIFT), hours)
        )
        new_pairs = union_by_name(
            [
                find_confirmed_pairs(
                    new_items.filter(IS_GL),
                    new_items.filter(IS_SWIFT).unionByName(stored_lines),
                    hours,
                ),
                find_confirmed_pairs(
                    stored_postings, new_items.filter(IS_SWIFT), hours
                ),
            ]
        )
        run_concurrently(
            spark,
            partial(pairs_table.merge, batch_id, new_pairs),
            partial(items_table.merge, batch_id, new_items),
        )

    return StreamJob(
        job_dir, _union_feed_events(gl, swift), process_batch, pairs_table.read
    )


def with_confirmation_flag(
    postings: DataFrame, lines: DataFrame, hours: int = CONFIRMATION_HOURS
) -> DataFrame:
    """Add an ``is_confirmed`` column to the postings.

    Only the latest line in one time bucket and the earliest in the next need checking, which avoids a pairwise join.
    """
    tolerance = f"INTERVAL {hours} HOURS"
    boundary_aggs = {
        "last_line": f"max(if({IS_SWIFT} AND slots_back = 0, loaded_at, NULL))",
        "next_line": "min(if(slots_back = 1, loaded_at, NULL))",
    }
    is_in_window = f"(last_line >= loaded_at - {tolerance} OR next_line <= loaded_at + {tolerance})"

    def flag_confirmed(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        df = df.withColumn(
            "slots_back", expr(f"explode(if({IS_GL}, array(0), array(0, 1)))")
        )
        df = df.withColumn(
            "slot",
            expr(
                f"if({IS_GL}, {_time_bucket_sql(hours, -hours)}, {_time_bucket_sql(hours)} - slots_back)"
            ),
        )
        for reference in REFERENCES:
            group_key = [*BLOCKING_KEY, reference, "slot"]
            match_condition = " AND ".join(
                [is_in_window, *(f"{name} IS NOT NULL" for name in group_key)]
            )
            df = strategy.totals(df, group_key, **boundary_aggs)
            df = df.withColumn(
                "is_confirmed", expr(f"is_confirmed OR ({match_condition}) IS TRUE")
            ).drop(*boundary_aggs)
        return df.filter(IS_GL).drop("slot", "slots_back")

    return apply_per_group(
        union_by_name([postings, lines]).withColumn("is_confirmed", lit(False)),
        BLOCKING_KEY,
        flag_confirmed,
    )


def overdue_postings(
    gl: DataFrame,
    swift: DataFrame,
    mapping: DataFrame,
    job_dir: str,
    hours: int = CONFIRMATION_HOURS,
) -> StreamJob:
    """Emit one alert for each posting still unconfirmed when both feeds' watermarks pass its due time.

    A line loaded after the due time leaves the alert active. A line loaded on time but delivered out of order makes
    the alert a false positive. Alerts are append-only, so the retraction is recorded in the ``withdrawals`` table.
    """
    spark = gl.sparkSession
    alert_types = {
        "account": "string",
        "currency": "string",
        "amount": MONEY_TYPE,
        "due_at": "timestamp_ntz",
    }
    lines_table = MergeTable(spark, f"{job_dir}/lines", _EVENT_COLUMN_TYPES)
    unconfirmed_table = MergeTable(
        spark, f"{job_dir}/unconfirmed", _EVENT_COLUMN_TYPES | alert_types, ["row_id"]
    )
    progress_table = MergeTable(
        spark,
        f"{job_dir}/progress",
        {"side": "string", "loaded_at": "timestamp_ntz"},
        ["side"],
    )
    alerts_table = MergeTable(
        spark, f"{job_dir}/alerts", {"gl_id": "bigint"} | alert_types
    )
    withdrawals_table = MergeTable(spark, f"{job_dir}/withdrawals", {"gl_id": "bigint"})

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_ranges = _get_load_time_ranges(batch_df)
        prev_ranges = _get_load_time_ranges(progress_table.read(before=batch_id))
        null_range = ("CAST(NULL AS timestamp_ntz)",) * 2
        prev_watermarks = {side: prev_ranges.get(side, null_range)[1] for side in SIDES}
        watermarks = {
            side: f"greatest({prev_watermarks[side]}, {batch_ranges.get(side, null_range)[1]})"
            for side in SIDES
        }
        was_due, is_due = (
            f"((due_at < {cutoffs[GL]} AND due_at < {cutoffs[SWIFT]}) IS TRUE)"
            for cutoffs in (prev_watermarks, watermarks)
        )

        new_items = with_account_details(batch_df, mapping).selectExpr(
            "*", f"loaded_at + INTERVAL {hours} HOURS AS due_at"
        )
        new_postings = new_items.filter(IS_GL).selectExpr(
            *unconfirmed_table.columns, "true AS is_new"
        )
        new_lines = (
            new_items.filter(IS_SWIFT)
            .select(*lines_table.columns)
            .dropna(subset=list(BLOCKING_KEY))
        )
        needs_recheck = (
            f"NOT {was_due} OR {_time_range_predicate(batch_ranges.get(SWIFT), hours)}"
        )
        stored_postings = unconfirmed_table.read(
            lambda df: df.filter(needs_recheck), before=batch_id
        )
        stored_lines = lines_table.read(before=batch_id).filter(
            _time_range_predicate(batch_ranges.get(GL), hours)
        )
        postings = new_postings.unionByName(
            stored_postings.selectExpr("*", "false AS is_new")
        )
        flagged_df = materialize(
            with_confirmation_flag(postings, new_lines.unionByName(stored_lines), hours)
        )

        has_alert = f"(NOT is_new AND {was_due})"
        needs_alert = f"(NOT is_confirmed AND {is_due})"
        alert_changes = flagged_df.filter(
            f"{has_alert} <> {needs_alert}"
        ).withColumnRenamed("row_id", "gl_id")
        watermarks_sql = ", ".join(f"'{side}', {watermarks[side]}" for side in SIDES)
        run_concurrently(
            spark,
            partial(
                alerts_table.merge, batch_id, alert_changes.filter("NOT is_confirmed")
            ),
            partial(
                withdrawals_table.merge, batch_id, alert_changes.filter("is_confirmed")
            ),
            partial(
                unconfirmed_table.merge,
                batch_id,
                flagged_df.filter("is_new <> is_confirmed"),
                deleted="is_confirmed",
            ),
            partial(lines_table.merge, batch_id, new_lines),
            partial(
                progress_table.merge,
                batch_id,
                spark.sql(f"SELECT stack(2, {watermarks_sql}) AS (side, loaded_at)"),
            ),
        )

    def read_active_alerts() -> DataFrame:
        return alerts_table.read().join(withdrawals_table.read(), "gl_id", "left_anti")

    return StreamJob(
        job_dir, _union_feed_events(gl, swift), process_batch, read_active_alerts
    )


def open_item_register(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, job_dir: str
) -> StreamJob:
    """Maintain the net count of postings minus lines per account, reference and amount, deleting keys at zero."""
    key_types = {"account": "string", "own_ref": "string", "amount": MONEY_TYPE}
    register_table = MergeTable(
        gl.sparkSession,
        f"{job_dir}/register",
        key_types | {"surplus": "bigint"},
        [*key_types],
        bucket_by=[*key_types],
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deltas = with_account_details(batch_df, mapping).selectExpr(
            "account",
            "ref_1 AS own_ref",
            "amount",
            f"if({IS_GL}, 1L, -1L) AS surplus",
            "false AS is_stored",
        )
        deltas = deltas.dropna(subset=list(key_types))
        stored_entries = register_table.touched_by(
            deltas, list(key_types), before=batch_id
        ).selectExpr("*", "true AS is_stored")
        entries = deltas.unionByName(stored_entries).groupBy(*key_types)
        entries = entries.agg(
            F.sum("surplus").alias("surplus"), F.max("is_stored").alias("is_stored")
        )
        register_table.merge(
            batch_id, entries.filter("is_stored OR surplus <> 0"), deleted="surplus = 0"
        )

    def read_open_items() -> DataFrame:
        open_side_sql = f"if(surplus > 0, '{GL}', '{SWIFT}') AS open_side"
        return register_table.read().selectExpr(
            *key_types, open_side_sql, "abs(surplus) AS open_count"
        )

    return StreamJob(
        job_dir,
        _union_feed_events(gl, swift).select(
            *ITEM_KEY, "account_key", "amount", "ref_1"
        ),
        process_batch,
        read_open_items,
    )
