"""Graph operators that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from larder.scratch import materialize, materialize_with_count, materialize_with_metrics


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal `target` and count the `hops` needed to reach it.

    `edges` has one row per node. A chain ends at a node with no outgoing edge or with a self-loop.
    For nodes that lead into a cycle, target and hops are null.

    Uses pointer jumping: each iteration replaces a node's target with that target's target,
    doubling the distance covered. Once an iteration resolves no new nodes, the rest lead to cycles.
    """
    non_self_edges = edges.filter(col("node") != col("target"))
    chains, node_count = materialize_with_count(
        non_self_edges.selectExpr("node", "target", "1 AS hops", "false AS ended"),
        "chains",
    )
    prev_resolved_count, resolved_count = -1, 0
    while prev_resolved_count < resolved_count < node_count:
        chains, metrics = materialize_with_metrics(
            _pointer_jump(chains), "chains", ended=count_if("ended")
        )
        prev_resolved_count = resolved_count
        resolved_count = metrics["ended"]
    return chains.select(
        "node",
        *[when(col("ended"), col(name)).alias(name) for name in ("target", "hops")],
    )


def _pointer_jump(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        col("node").alias("target"), struct("target", "hops", "ended").alias("onward")
    )
    unresolved = chains.filter("not ended").join(successors, "target", "left")
    return chains.filter("ended").unionByName(
        unresolved.select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node (`root`) in its component, given edges (`a`, `b`).

    Root nodes are omitted. Each iteration links nodes to their smallest neighbour and contracts
    the resulting trees to single nodes, at least halving the node count every two iterations.
    High-degree nodes are only aggregated or looked up, so no task collects all their neighbours.
    """
    root_mappings = []
    edges, edge_count = materialize_with_count(_canonicalise_edges(edges), "edges")
    while edge_count:
        min_neighbours = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        mapping = resolve_chains(min_neighbours).select(
            "node", col("target").alias("root")
        )
        root_mappings.append(mapping)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", mapping), "b", mapping
        )
        edges, edge_count = materialize_with_count(
            _canonicalise_edges(contracted), "edges"
        )

    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for prev_mapping in reversed(root_mappings):
        roots = materialize(
            roots.unionByName(_replace_with_roots(prev_mapping, "root", roots)), "roots"
        )
    return roots


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = [greatest("a", "b").alias("a"), least("a", "b").alias("b")]
    return edges.filter("a != b").select(*endpoints).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmapped nodes unchanged."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
