"""Persisted tables that are maintained incrementally by merging changes.

A merge writes only changed rows. An incremental batch reads only the affected buckets; comparing a table with a
full new input scans both.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, to_date, when

from tallymark.frames import content_digest, union_by_name
from tallymark.model import IS_OPEN, MONEY_TYPE
from tallymark.operators.cascade import (
    BLOCKING_KEY,
    CORE_COLUMNS,
    REFERENCE_COLUMNS,
    cascade,
    build_core_items,
    reconcile,
)
from tallymark.operators.decisions import manual_resolutions
from tallymark.operators.items import ITEM_KEY, with_account_details
from tallymark.operators.mapping import (
    IS_VALID_CHANGE,
    VERSION_COLUMNS,
    changes_to_versions,
    build_initial_versions,
    get_latest_versions,
    get_active_rows,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import (
    fits_broadcast,
    null_safe_lookup_join,
    materialize_if_large,
)
from tallymark.sources.merge_table import MergeTable
from tallymark.sources.tables import SCHEMAS, text_columns
from tallymark.storage import materialize, replace_table, working_tables

_UNDATED_BATCH = "undated"
_ITEM_SCHEMA = {
    "side": "string",
    "row_id": "bigint",
    "dc_amount": MONEY_TYPE,
    **text_columns("currency", *REFERENCE_COLUMNS, "matching_rule"),
}


def iter_monthly_batches(
    df: DataFrame, timestamp_col: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(month start, rows)`` for each calendar month, oldest first. Undated rows form the first batch.

    The input is materialized once, partitioned by month, so that each batch reads only its own files and the months
    can be listed from the partition paths.
    """
    month = expr(
        f"coalesce(string(trunc(date({timestamp_col}), 'month')), '{_UNDATED_BATCH}')"
    )
    partitioned = materialize(df.withColumn("_month", month), partition_by="_month")
    months = {
        path.split("/")[-2].removeprefix("_month=") for path in partitioned.inputFiles()
    }
    for month in sorted(months, key=lambda month: (month != _UNDATED_BATCH, month)):
        yield month, partitioned.filter(col("_month") == month).drop("_month")


class MappingStore:
    """Stores the latest account mapping row per entity, along with any rejected changes."""

    def __init__(self, spark: SparkSession, folder: str):
        change_schema = SCHEMAS["mapping_changes"]
        self.versions = MergeTable(
            spark,
            f"{folder}/mapping",
            {n: change_schema[n] for n in VERSION_COLUMNS},
            ["entity_id"],
        )
        self.rejected = MergeTable(
            spark, f"{folder}/rejected_changes", change_schema, ["change_id"]
        )

    def seed(self, mapping: DataFrame, changes: DataFrame | None = None) -> None:
        """Initialize or reseed from each entity's first row in ``mapping``. Merged changes still take precedence.

        If given, ``changes`` must be the full change log: merged changes that are missing from it or differ are reverted.
        """
        applied_changes = self.versions.read().filter("change_id IS NOT NULL")
        if changes is not None and self.versions.batches():
            applied_changes = applied_changes.intersect(changes_to_versions(changes))
            self.rejected.align(
                self.rejected.read().intersect(changes.select(*self.rejected.columns))
            )
        self.versions.align(
            get_latest_versions(
                build_initial_versions(mapping).unionByName(applied_changes)
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply upserts and deletes idempotently. The latest change wins regardless of arrival order."""
        invalid = changes.filter(f"NOT ({IS_VALID_CHANGE})").select(
            *self.rejected.columns
        )
        self.rejected.update(
            invalid.subtract(self.rejected.touched_by(invalid, ["change_id"]))
        )
        versions = changes_to_versions(changes)
        existing = self.versions.touched_by(versions, ["entity_id"])
        self.versions.update(
            get_latest_versions(existing.unionByName(versions))
            .select(*existing.columns)
            .subtract(existing)
        )

    def current(self) -> DataFrame:
        """Return one row per entity, excluding deleted entities."""
        return get_active_rows(self.versions.read())


class RerunLedger:
    """A ledger in which the latest run for each account and statement date supersedes earlier runs.

    Superseded items are soft-deleted, so a redelivered item is neither reactivated nor double-counted. An item
    redelivered with different values is updated; its account and statement date must not change.
    """

    _DAY = ("gl_number", "statement_date")
    _STATE = {"is_current": "boolean", "replaced_count": "bigint"}

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["consolidated_ledger"] | self._STATE
        self.table = MergeTable(
            spark, f"{folder}/ledger", schema, ["item_id"], bucket_by=["statement_date"]
        )

    def merge(self, batch_id: str, items: DataFrame) -> None:
        """Merge full or partial runs in any order. Only the account/date pairs in the batch are affected."""
        if batch_id in self.table.batches():
            return
        with working_tables():
            combined = union_by_name(
                [materialize_if_large(self.table.touched_by(items, self._DAY)), items]
            )
            resolved = apply_per_group(combined, self._DAY, self._settle)
            changed = resolved.filter(
                "state IS DISTINCT FROM struct(is_current, replaced_count)"
            )
            self.table.merge(
                batch_id, changed.drop(*self._STATE).selectExpr("*", "state.*")
            )

    def current(self) -> DataFrame:
        """Return the items of the latest run per account and date, with the number of items they superseded."""
        return self.table.read().filter("is_current").drop("is_current")

    def _settle(self, df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        is_latest = "executed_at <=> latest_run"
        row_hash = (
            f"xxhash64(to_json(struct({', '.join(SCHEMAS['consolidated_ledger'])})))"
        )
        source_filters = {
            "stored": "is_current IS NOT NULL",
            "delivered": "is_current IS NULL",
        }
        hash_aggs = {
            name: f"max(if({predicate}, {row_hash}, NULL))"
            for name, predicate in source_filters.items()
        }
        df = strategy.totals(df, [*self._DAY, "item_id"], **hash_aggs)
        df = df.filter(
            f"({source_filters['stored']}) = (delivered IS NULL OR delivered <=> stored)"
        )
        df = strategy.totals(df, self._DAY, latest_run="max(executed_at)")
        df = strategy.totals(df, self._DAY, older_items=f"count_if(NOT {is_latest})")
        state = f"struct({is_latest} AS is_current, if({is_latest}, older_items, NULL) AS replaced_count) AS state"
        return df.selectExpr("*", state)


class IncrementalStatus:
    """Maintains each item's label under the default rules, equivalent to a full recompute over all loaded rows."""

    _HISTORY = {"first_rule": "string", "change_count": "int", "changed_in": "date"}

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            _ITEM_SCHEMA
            | {"account": "string", "amount": MONEY_TYPE, "value_date": "date"}
            | self._HISTORY
        )
        self.table = MergeTable(
            spark, f"{folder}/status", schema, ITEM_KEY, bucket_by=BLOCKING_KEY
        )

    def merge(
        self, batch_id: str, day: str, items: DataFrame, hot: list[int] | None = None
    ) -> None:
        """Insert a batch of new items as of ``day`` and relabel existing items with the same amount and currency.

        ``items`` is scanned several times, so it should be materialized. ``hot`` is passed through to ``touched_by``.
        """
        if batch_id in self.table.batches():
            return
        with working_tables():
            new_items = items.selectExpr(*CORE_COLUMNS)
            affected = self.table.touched_by(
                new_items.dropna(subset=list(BLOCKING_KEY)), BLOCKING_KEY, hot=hot
            )
            existing = (
                materialize_if_large(affected) if self.table.batches() else affected
            )
            combined = union_by_name(
                [existing.withColumnRenamed("matching_rule", "old_rule"), new_items]
            )
            history_cols = {
                "first_rule": expr("coalesce(first_rule, matching_rule)"),
                "change_count": expr("coalesce(change_count + 1, 0)"),
                "changed_in": when(isnotnull("old_rule"), to_date(lit(day))),
            }
            self.table.merge(
                batch_id,
                cascade(combined)
                .filter("NOT matching_rule <=> old_rule")
                .withColumns(history_cols),
            )

    def catch_up(
        self, gl: DataFrame, swift: DataFrame, mapping: DataFrame
    ) -> DataFrame:
        """Backfill feed rows missing from the table, one batch per load month, and return the table."""
        committed = self.table.batches()
        items = build_core_items(gl, swift, mapping, "loaded_at")
        with working_tables():
            pending = items.join(self.table.read(), list(ITEM_KEY), "left_anti")
            batches = list(iter_monthly_batches(pending, "loaded_at"))
            # The last batch joins against a superset of the rows that earlier batches do, so detect hot keys only once.
            earlier_batches = [batch_df for _, batch_df in batches[:-1]]
            hot_keys = (
                self.table.hot_keys_with(earlier_batches, BLOCKING_KEY)
                if earlier_batches and not fits_broadcast(earlier_batches[0])
                else None
            )
            for month, batch_df in batches:
                self.merge(
                    f"{month}.{len(committed)}" if month in committed else month,
                    month,
                    batch_df,
                    hot_keys,
                )
        return self.table.read()


class RematchableStatus:
    """Stores each item's account, currency and label so that they can be updated after a mapping correction."""

    _OUTCOME = {"account": "account", "currency": "currency", "matching_rule": "rule"}

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = (
            _ITEM_SCHEMA
            | text_columns("account_key", "account")
            | {"amount": MONEY_TYPE, "value_date": "date"}
        )
        self.table = MergeTable(spark, f"{folder}/status", schema, ITEM_KEY)

    def seed(self, gl: DataFrame, swift: DataFrame, mapping: DataFrame) -> None:
        """Replace the table's contents with the reconciliation result under the original mapping."""
        self.table.align(reconcile(gl, swift, mapping, "account_key"))

    def catch_up(
        self,
        gl: DataFrame,
        swift: DataFrame,
        mapping: DataFrame,
        corrected_mapping: DataFrame,
    ) -> DataFrame:
        """Run ``seed`` and ``rematch``, or return the recorded changes if the last batch had identical inputs."""
        input_digest = content_digest(gl, swift, mapping, corrected_mapping)
        committed = self.table.batches()
        if committed and committed[-1].endswith(f".{input_digest}"):
            return self.rematch(committed[-1], corrected_mapping)
        self.seed(gl, swift, mapping)
        return self.rematch(f"{len(committed)}.{input_digest}", corrected_mapping)

    def rematch(self, batch_id: str, corrected_mapping: DataFrame) -> DataFrame:
        """Apply a corrected mapping (one row per entity) and return the old and new values of changed items.

        A label can change only if an item with the same amount changed account or currency, so the cascade reruns
        on those amounts only. The changes are persisted in the table ``changes/<batch_id>``.
        """
        if batch_id not in self.table.batches():
            with working_tables():
                old_names = {
                    name: f"old_{suffix}" for name, suffix in self._OUTCOME.items()
                }
                previous = self.table.read().withColumnsRenamed(old_names)
                items = with_account_details(
                    previous, corrected_mapping, order="entity_id"
                )
                is_remapped = (
                    "NOT (account <=> old_account AND currency <=> old_currency)"
                )
                amounts = materialize_if_large(
                    items.filter(is_remapped).select("dc_amount").distinct()
                )
                affected = materialize_if_large(
                    null_safe_lookup_join(items, amounts, ["dc_amount"], "inner")
                )
                changed = cascade(affected).filter(
                    f"{is_remapped} OR matching_rule <> old_rule"
                )
                self.table.merge(
                    batch_id, replace_table(changed, self.folder, f"changes/{batch_id}")
                )
        column_pairs = [
            (f"old_{suffix}", f"{name} AS new_{suffix}")
            for name, suffix in self._OUTCOME.items()
        ]
        changes = corrected_mapping.sparkSession.read.parquet(
            f"{self.folder}/changes/{batch_id}"
        )
        return changes.selectExpr(
            *ITEM_KEY, *(column for pair in column_pairs for column in pair)
        )


class ResolutionStatus:
    """Tracks each item's resolution: ``automatic``, ``manual``, ``conflict`` or ``open``."""

    _OUTCOME = {
        "resolution": "string",
        "counterpart_id": "bigint",
        "review_id": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str):
        schema = {"side": "string", "row_id": "bigint"} | self._OUTCOME
        self.table = MergeTable(spark, f"{folder}/status", schema, ITEM_KEY)

    def seed(self, labelled: DataFrame) -> None:
        """Load or refresh the automatic match results. Items that are still unmatched keep their review decisions."""
        reviewed = (
            self.table.read()
            .filter("resolution IN ('manual', 'conflict')")
            .withColumn("is_open", lit(True))
        )
        items = labelled.selectExpr(*ITEM_KEY, f"{IS_OPEN} AS is_open").join(
            reviewed, [*ITEM_KEY, "is_open"], "left"
        )
        resolution = expr("coalesce(resolution, if(is_open, 'open', 'automatic'))")
        self.table.align(items.withColumn("resolution", resolution))

    def merge(self, reviews: DataFrame) -> None:
        """Sync the table with the full review history. Withdrawing an acceptance reopens its items."""
        with working_tables():
            unmatched = self.table.read().filter("resolution <> 'automatic'")
            outcome_struct = f"struct({', '.join(self._OUTCOME)})"
            resolutions = (
                unmatched.selectExpr(*ITEM_KEY, f"{outcome_struct} AS stored")
                .join(manual_resolutions(unmatched, reviews), list(ITEM_KEY), "left")
                .fillna("open", ["resolution"])
            )
            self.table.update(
                resolutions.filter(f"stored IS DISTINCT FROM {outcome_struct}")
            )
