"""Iterative graph algorithms over edge tables with the columns ``src`` and ``dst``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from stowline.operators.joins import join_on
from stowline.scratch import checkpointed, materialize_as_parquet

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, an arbitrary representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration every node merges into the
    neighbour with the smallest hash. The graph shrinks by a constant factor regardless of its shape, so long chains
    take a logarithmic number of iterations and a high-degree node is pre-aggregated like any other key.
    """
    mappings = []
    edges = materialize_as_parquet(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = _find_min_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            joined = join_on(
                edges,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                nulls_match=True,
            )
            edges = joined.withColumn(endpoint, col("component")).drop("component")
        edges = materialize_as_parquet(_normalize_edges(edges))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = join_on(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = resolved.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute ``weight_in``, ``weight_out`` and the PageRank ``score`` per ``node`` from edges with a ``weight``.

    Scores start uniform and always sum to 1: a dangling node (no outgoing edges) distributes its score to all nodes.
    """
    edges = materialize_as_parquet(edges)
    weight = col("weight")
    zero = lit(0).cast("long")
    endpoints = edges.select("dst", weight, zero).union(
        edges.select("src", zero, weight)
    )
    nodes = materialize_as_parquet(
        endpoints.toDF("node", "weight_in", "weight_out")
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    num_nodes, num_dangling = nodes.agg(
        count("*"), count_if(col("weight_out") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    transitions = materialize_as_parquet(
        _build_transition_matrix(edges, nodes, num_nodes, damping)
    )
    is_teleport_node = col("node").isNull()
    initial_teleport_score = 1 - damping + damping * num_dangling / num_nodes
    scores = transitions.select(col("dst").alias("node")).distinct()
    scores = scores.withColumn(
        "score", when(is_teleport_node, initial_teleport_score).otherwise(1 / num_nodes)
    )
    for iteration in range(1, iterations + 1):
        contributions = join_on(
            transitions,
            scores.withColumnRenamed("node", "src"),
            ["src"],
            nulls_match=True,
        )
        scores = contributions.groupBy(col("dst").alias("node")).agg(
            F.sum(col("score") * col("share")).alias("score")
        )
        scores = scores.withColumn(
            "score", col("score") + when(is_teleport_node, 1 - damping).otherwise(0)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
    return join_on(nodes, scores, ["node"])


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score that ``src`` contributes to ``dst`` in one iteration.

    The null node is a virtual teleport node holding the score that is distributed uniformly: the undamped part plus
    the damped score of the dangling nodes. It is updated together with the dangling nodes, so an iteration takes
    one join and needs no global sum first.
    """
    out_edges = join_on(edges, nodes.withColumnRenamed("node", "src"), ["src"])
    edge_shares = out_edges.select(
        "src", "dst", (damping * col("weight") / col("weight_out")).alias("share")
    )
    direct_shares = edge_shares.union(
        nodes.select(lit(None), "node", lit(1 / num_nodes))
    )
    dangling_share = when(col("weight_out") == 0, damping * col("share")).otherwise(0)
    teleport_shares = (
        join_on(direct_shares, nodes.withColumnRenamed("node", "dst"), ["dst"])
        .groupBy("src")
        .agg(F.sum(dangling_share))
    )
    return direct_shares.unionByName(
        teleport_shares.toDF("src", "share"), allowMissingColumns=True
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("src") != col("dst"))
    return non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(str(seed)), endpoint), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
