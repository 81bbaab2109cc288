"""Trust and distrust scores for hosts, propagated from seeds through the link graph.

Trust is personalised PageRank from trusted hosts along links (Gyöngyi et al., "TrustRank", 2004).
Distrust is the same from blocked hosts on the reversed graph (Krishnan and Raj, "Anti-TrustRank",
2006), so a host is penalised for its outbound links, not its inbound links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from larder.operators.skew import join_skewed
from larder.scratch import materialize, materialize_with_metrics


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from a seed.

    `edges` has one row per link from host `source` to host `target`; duplicates, nulls and
    self-loops are ignored. `seeds` has `host` and `trusted`, which is false for blocked hosts.

    Each seed starts with a mass of 1, so scores are comparable across graph sizes. Each iteration
    scales the mass a host last received by `damping` and splits it evenly among its neighbours.
    Iteration stops once the total mass still to be added is at most `tolerance`, so no score is
    underestimated by more than that, regardless of the number of seeds. High-degree hosts are
    only aggregated or joined to a single row, so their edges never have to fit in one task.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("The damping and the tolerance must lie between 0 and 1.")
    transitions = materialize(_build_transitions(edges), "steps")
    seed_nodes = seeds.dropna(subset=["host", "trusted"]).select(
        _node_struct("host", col("trusted"), "node")
    )

    def materialize_frontier(frontier: DataFrame) -> tuple[DataFrame, float]:
        materialized, metrics = materialize_with_metrics(
            frontier, "wave", mass=F.sum("mass")
        )
        return materialized, metrics["mass"] or 0.0

    frontier, frontier_mass = materialize_frontier(
        seed_nodes.distinct().withColumn("mass", lit(1.0))
    )
    frontiers = [frontier]
    while frontier_mass * damping / (1 - damping) > tolerance:
        contributions = join_skewed(transitions, frontier, "node").groupBy(
            col("onward").alias("node")
        )
        propagated_mass = damping * F.sum(col("mass") / col("degree"))
        frontier, frontier_mass = materialize_frontier(
            contributions.agg(propagated_mass.alias("mass"))
        )
        frontiers.append(frontier)

    def sum_mass(trusted: bool) -> Column:
        return F.sum(when(col("node.trusted") == trusted, col("mass")).otherwise(0.0))

    by_host = reduce(DataFrame.unionByName, frontiers).groupBy(
        col("node.host").alias("host")
    )
    return by_host.agg(sum_mass(True).alias("trust"), sum_mass(False).alias("distrust"))


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Combine forward (trust) and reversed (distrust) edges, with (host, trusted) as the `node`."""
    links = (
        edges.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    forward = struct(
        _node_struct("source", True, "node"), _node_struct("target", True, "onward")
    )
    backward = struct(
        _node_struct("target", False, "node"), _node_struct("source", False, "onward")
    )
    transitions = materialize(links, "links").select(inline(array(forward, backward)))
    return join_skewed(
        transitions, transitions.groupBy("node").agg(count("*").alias("degree")), "node"
    )


def _node_struct(host_col: str, trusted: bool | Column, alias: str) -> Column:
    return struct(col(host_col).alias("host"), lit(trusted).alias("trusted")).alias(
        alias
    )
