"""Distributed connected components for graphs of any size and topology."""

import itertools
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tallymark.scale.skew import lookup_join, materialize_if_large
from tallymark.storage import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_TASK = 200_000


def _union_find(links: pa.Table) -> pa.Table:
    """Run union-find on the small set of edges that remain after contraction."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in zip(links["one"].to_pylist(), links["other"].to_pylist()):
        root, child = sorted((find_root(src), find_root(dst)))
        parent[child] = root
    node_type = links["one"].type
    return pa.table(
        {
            "node": pa.array(parent.keys(), node_type),
            "leader": pa.array(map(find_root, parent), node_type),
        }
    )


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root (``leader``). Nodes missing from ``roots`` are unchanged."""
    joined = lookup_join(
        df, roots.selectExpr(f"node AS {column}", "leader AS _leader"), [column]
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(
    links: DataFrame, links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map every ``node`` in the edge list (``one``, ``other``) to its component's root, ``leader``.

    Uses randomised contraction: each iteration reseeds a hash and maps every node to the lowest-hashing node among
    itself and its neighbours. The graph shrinks by a constant factor per iteration regardless of topology, and fully
    contracted components drop out (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Once at most ``links_per_task`` edges remain, a single task finishes with union-find.
    """
    roots_by_iteration = []
    for seed in itertools.count():
        endpoints = links.selectExpr(
            f"if(xxhash64({seed}, one) < xxhash64({seed}, other), one, other) AS first",
            "explode(array(one, other)) AS node",
        )
        root_expr = expr(f"min(struct(xxhash64({seed}, first), first)).first AS leader")
        roots = materialize(endpoints.groupBy("node").agg(root_expr))
        roots_by_iteration.append(roots)
        partially_contracted = materialize_if_large(
            replace_with_roots(links, "one", roots)
        )
        contracted = replace_with_roots(partially_contracted, "other", roots).filter(
            "one <> other"
        )
        links = materialize(
            contracted.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            ).distinct()
        )
        if links.count() <= links_per_task:
            break

    node_type = dict(links.dtypes)["one"]
    roots = links.groupBy(lit(True)).applyInArrow(
        _union_find, f"node {node_type}, leader {node_type}"
    )
    for previous_roots in reversed(roots_by_iteration):
        roots = replace_with_roots(
            previous_roots, "leader", materialize_if_large(roots)
        )
    return roots
