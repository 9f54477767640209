"""Cluster feed rows that are transitively linked by shared references, using connected components."""

from pyspark.sql import DataFrame

from tallymark.functions.text import real_reference
from tallymark.model import IS_GL, IS_SWIFT
from tallymark.operators.items import ITEM_KEY, per_side_measures, with_references
from tallymark.scale.components import (
    MAX_EDGES_PER_TASK,
    replace_with_roots,
    connected_components,
)
from tallymark.scale.groups import with_group_totals
from tallymark.scale.skew import materialize_if_large


def cluster_by_reference(
    feed_rows: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each feed row's cluster, identified by its smallest reference, with its posting and line counts.

    Graph nodes are references rather than rows, so a reference shared by a million rows is still a single node.
    """
    refs_df = with_references(feed_rows, real_reference).selectExpr(
        *ITEM_KEY, "least(ref_1, ref_2) AS one", "greatest(ref_1, ref_2) AS other"
    )
    roots_df = connected_components(
        refs_df.filter("one <> other").select("one", "other", "row_id"),
        max_edges_per_task,
    )
    referenced_df = refs_df.filter("one IS NOT NULL").selectExpr(
        *ITEM_KEY, "one", "one AS cluster"
    )
    clustered_df = with_group_totals(
        materialize_if_large(
            replace_with_roots(referenced_df, "cluster", materialize_if_large(roots_df))
        ),
        ["cluster"],
        cluster_ref="min(one)",
        **per_side_measures("count", "count"),
    )
    unreferenced_df = refs_df.filter("one IS NULL").selectExpr(
        *ITEM_KEY,
        "one AS cluster_ref",
        f"bigint({IS_GL}) AS gl_count",
        f"bigint({IS_SWIFT}) AS swift_count",
    )
    return clustered_df.select(*unreferenced_df.columns).unionByName(unreferenced_df)
