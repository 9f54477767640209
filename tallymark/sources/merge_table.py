"""Merge-on-read upserts and deletes on plain Parquet, for jobs that update a table incrementally.

Each batch writes only its changed rows to a new directory, followed by a commit marker that lists the active
directories of each bucket. Readers use the latest marker, so batches are atomic, and a committed batch is never
applied again. Existing files are never modified or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull

from tallymark.frames import create_small_dataframe, union_by_name
from tallymark.scale.skew import find_hot_key_hashes, key_hash_sql, lookup_join
from tallymark.sources.tables import to_ddl
from tallymark.storage import (
    children,
    materialize,
    read_text,
    working_tables,
    write_text,
)

BUCKETS_SETTING = "spark.tallymark.tableBuckets"


def _null_safe_join_keys(columns: Sequence[str]) -> list[str]:
    """Return join key expressions: a hash, so the join can sort on one integer, and a struct for null-safe equality."""
    return [
        f"{key_hash_sql(columns)} AS _hash",
        f"struct({', '.join(columns)}) AS _keys",
    ]


@dataclass(frozen=True)
class MergeTable:
    """A Parquet table with one row per key. Null is a valid key value. A table without keys is append-only.

    Rows are bucketed by the ``bucket_by`` columns, which must be immutable for a given key. The bucket count is fixed
    from the session setting when the first batch is written. To speed up reads, a bucket is compacted once
    ``fold_every`` batches have modified it: a keyed table compacts it into a single directory of current rows, while
    an unkeyed table compacts only the new changes into an additional directory.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]
    keys: Sequence[str] = ()
    fold_every: int = 50
    bucket_by: Sequence[str] = ()

    def _markers(self) -> dict[str, str]:
        return {
            unquote(name.split("-", 2)[2]): name
            for name in children(self.spark, f"{self.path}/commits")
        }

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._markers())

    def _buckets(self, before: str | None = None) -> list[dict[str, list[str]]]:
        """Return each bucket's compacted directories (``folds``) and subsequent delta directories (``changes``)."""
        markers = self._markers()
        prior_markers = list(markers.values())[
            : list(markers).index(before) if before in markers else None
        ]
        if prior_markers:
            return json.loads(
                read_text(self.spark, f"{self.path}/commits/{prior_markers[-1]}")
            )
        num_buckets = (
            int(self.spark.conf.get(BUCKETS_SETTING, "64")) if self.bucket_by else 1
        )
        return [{"folds": [], "changes": []} for _ in range(num_buckets)]

    def _typed(self, column_names: Iterable[str]) -> list[str]:
        return [
            f"CAST({name} AS {self.columns[name]}) AS {name}" for name in column_names
        ]

    def _bucket_of(self, num_buckets: int) -> str:
        return (
            f"pmod(hash({', '.join(['0', *self.bucket_by])}), {num_buckets}) AS _bucket"
        )

    def _stored(self, directories: Iterable[str]) -> DataFrame:
        schema = to_ddl({**self.columns, "_version": "int", "_deleted": "boolean"})
        paths = [f"{self.path}/{directory}" for directory in directories]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each key. A key has at most one row per directory, so the window is not skewed."""
        is_latest_sql = f"_version = max(_version) OVER (PARTITION BY {', '.join(self.keys)}) AS _is_newest"
        return df.selectExpr("*", is_latest_sql).filter("_is_newest").drop("_is_newest")

    def _current(
        self,
        buckets: Sequence[dict],
        prefilter: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        dirs_by_bucket = [bucket["folds"] + bucket["changes"] for bucket in buckets]
        df = self._stored(
            directory for bucket_dirs in dirs_by_bucket for directory in bucket_dirs
        )
        df = prefilter(df) if prefilter else df
        df = (
            self._newest(df)
            if self.keys and any(len(bucket_dirs) > 1 for bucket_dirs in dirs_by_bucket)
            else df
        )
        return df.filter("NOT _deleted").selectExpr(*self.columns)

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch named by ``before``.

        ``prefilter`` is applied before versions are deduplicated, so excluded rows are never shuffled. It must only
        reference columns that are immutable for a given key.
        """
        return self._current(self._buckets(before), prefilter)

    def hot_keys_with(
        self, incoming_dfs: Iterable[DataFrame], columns: Sequence[str]
    ) -> list[int]:
        """Return the hot key hashes for ``columns`` across the stored and incoming rows combined."""
        stored_df = self._stored(
            directory
            for bucket in self._buckets()
            for directory in bucket["folds"] + bucket["changes"]
        )
        combined_df = union_by_name(
            df.selectExpr(*self._typed(columns)) for df in (stored_df, *incoming_dfs)
        )
        keys_df = combined_df.selectExpr(*_null_safe_join_keys(columns))
        return find_hot_key_hashes(keys_df, keys_df.columns)

    def touched_by(
        self,
        changes_df: DataFrame,
        columns: Sequence[str],
        before: str | None = None,
        hot: list[int] | None = None,
    ) -> DataFrame:
        """Return rows that match a change on ``columns`` with null-safe equality, reading only the affected buckets.

        Pass the result of ``hot_keys_with`` as ``hot`` to avoid a second scan of those buckets for hot keys.
        """
        if not set(self.bucket_by) <= set(columns):
            raise ValueError(
                f"Rows can be looked up only by columns that include {', '.join(self.bucket_by)}"
            )
        buckets, change_keys_df = self._buckets(before), changes_df.selectExpr(
            *self._typed(columns)
        )
        if any(bucket["folds"] or bucket["changes"] for bucket in buckets[1:]):
            affected_buckets = (
                change_keys_df.selectExpr(self._bucket_of(len(buckets)))
                .distinct()
                .collect()
            )
            buckets = [buckets[bucket_id] for (bucket_id,) in affected_buckets]
        key_exprs = _null_safe_join_keys(columns)
        lookup_df = change_keys_df.selectExpr(*key_exprs).distinct()
        return self._current(
            buckets,
            lambda df: lookup_join(
                df.selectExpr("*", *key_exprs),
                lookup_df,
                lookup_df.columns,
                "semi",
                hot,
            ),
        )

    def merge(
        self, batch_name: str, changes_df: DataFrame, deleted: str = "false"
    ) -> None:
        """Delete rows matching the SQL predicate ``deleted`` and upsert the rest. Expects at most one change per key."""
        committed_batches = self.batches()
        buckets = self._buckets()
        if batch_name in committed_batches:
            return
        metadata_exprs = (
            f"{len(committed_batches)} AS _version",
            f"({deleted}) IS TRUE AS _deleted",
        )
        versioned_df = changes_df.selectExpr(
            *self._typed(self.columns), *metadata_exprs
        )
        batch_dir = f"{len(committed_batches):010d}-{uuid.uuid4().hex}"
        if buckets_to_compact := [
            bucket for bucket in buckets if len(bucket["changes"]) >= self.fold_every
        ]:
            replaced_kinds = ("folds", "changes") if self.keys else ("changes",)
            compaction_df = self._stored(
                name
                for bucket in buckets_to_compact
                for kind in replaced_kinds
                for name in bucket[kind]
            )
            for bucket in buckets_to_compact:
                bucket.update({kind: [] for kind in replaced_kinds})
            self._write(
                (
                    self._newest(compaction_df).filter("NOT _deleted")
                    if self.keys
                    else compaction_df
                ),
                batch_dir,
                "folds",
                buckets,
            )
        self._write(versioned_df, batch_dir, "changes", buckets)
        write_text(
            self.spark,
            f"{self.path}/commits/{batch_dir}-{quote(batch_name, safe='')}",
            json.dumps(buckets),
        )

    def _write(
        self, df: DataFrame, batch_dir: str, kind: str, buckets: list[dict]
    ) -> None:
        """Write rows partitioned by bucket and append the new directories to ``buckets`` in place."""
        bucketed_df = df.selectExpr("*", self._bucket_of(len(buckets)))
        bucketed_df = (
            bucketed_df.hint("rebalance", "_bucket")
            if len(buckets) > 1
            else bucketed_df
        )
        bucketed_df.write.parquet(
            f"{self.path}/{batch_dir}/{kind}", partitionBy="_bucket"
        )
        for name in children(self.spark, f"{self.path}/{batch_dir}/{kind}"):
            if name.startswith("_bucket="):
                buckets[int(name.removeprefix("_bucket="))][kind].append(
                    f"{batch_dir}/{kind}/{name}"
                )

    def update(self, changes_df: DataFrame, deleted: str = "false") -> None:
        """Merge changes computed against the current snapshot as a new batch. Does nothing if there are no changes."""
        with working_tables():
            if not (materialized_df := materialize(changes_df)).isEmpty():
                self.merge(f"update {len(self.batches())}", materialized_df, deleted)

    def align(self, source_df: DataFrame) -> None:
        """Synchronize the table with ``source_df`` by merging only the inserts, updates and deletes needed."""
        if not self.batches():
            self.merge("update 0", source_df)
            return
        casts_sql = ", ".join(self._typed(self.columns))
        old_df, new_df = (
            df.selectExpr(
                f"struct({', '.join(self.keys)}) AS key",
                f"struct({casts_sql}) AS {alias}",
            )
            for alias, df in (("old", self.read()), ("new", source_df))
        )
        diff_df = old_df.join(new_df, "key", "full").filter("old IS DISTINCT FROM new")
        changes_df = diff_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias("_is_gone")
        )
        self.update(changes_df.select("row.*", "_is_gone"), deleted="_is_gone")
