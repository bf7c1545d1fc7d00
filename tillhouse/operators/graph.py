"""Graph algorithms as iterative joins. Each pass is materialised to limit recovery to one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

_ORDERED_PASSES = 3
_STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` linked to another by an edge (`source`, `target`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node
    into the neighbour with the smallest hash, which removes a constant fraction of the nodes
    regardless of topology, so even a long chain takes a logarithmic number of passes over
    shrinking tables. The first passes use the smallest node ID instead, which collapses a star
    centred on its smallest node in one pass. A component's label is an arbitrary member node.
    """
    contractions = []
    edges = _canonicalize_edges(edges)
    while not contractions or not edges.isEmpty():
        contraction = materialize(_contract_nodes(edges, seed=len(contractions)))
        contractions.append(contraction)
        for endpoint in ("source", "target"):
            joined = edges.join(
                contraction.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _canonicalize_edges(edges)

    labels = contractions.pop()
    for contraction in reversed(contractions):
        propagated = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = propagated.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(col("source") != col("target"))
    endpoints = least("source", "target"), greatest("source", "target")
    return materialize(
        non_loop_edges.select(*endpoints).toDF("source", "target").distinct()
    )


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_column: str) -> Column:
        priority = (
            lit(0) if seed < _ORDERED_PASSES else xxhash64(lit(seed), node_column)
        )
        return struct(priority.alias("draw"), col(node_column).alias("node"))

    min_endpoint = least(build_sort_key("source"), build_sort_key("target")).alias(
        "end"
    )
    candidates = edges.select(
        min_endpoint, explode(array("source", "target")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("end")["node"].alias("component"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_lane: int = 500_000,
) -> DataFrame:
    """Compute the `rank` of every `node` to within a relative error of `tolerance`.

    Each edge passes a `share` of its `source`'s rank to its `target`. Dangling nodes (no outgoing
    edges) distribute their rank uniformly. To avoid skew, a high-degree node's outgoing edges are
    salted (`lane`) and its rank is replicated per salt. `edges` should be materialised.
    """
    endpoints = explode(create_map(lit(1), "source", lit(0), "target")).alias(
        "leaves", "node"
    )
    num_salts = ceil(F.sum("leaves") / edges_per_lane).alias("lanes")
    nodes = materialize(edges.select(endpoints).groupBy("node").agg(num_salts))
    is_dangling = col("lanes") == 0
    num_nodes, dangling_rank = nodes.agg(count("*"), count_if(is_dangling)).first()
    ranks = nodes.withColumn("rank", lit(1.0))
    total_rank = num_nodes
    if num_nodes == 0:
        return ranks.drop("lanes")

    salt = pmod(xxhash64("target"), col("lanes")).alias("lane")
    out_edges = edges.withColumnRenamed("source", "node").join(nodes, "node")
    # Zero-weight self-loops retain nodes with no incoming edges and carry each node's salt count.
    self_loops = nodes.withColumnRenamed("lanes", "own_lanes").withColumns(
        {"lane": lit(0), "target": col("node"), "share": lit(0.0)}
    )
    salted_edges = materialize(
        union_all([out_edges.select("node", salt, "target", "share"), self_loops])
    )

    while True:
        teleport_rank = (
            (1 - damping) * total_rank + damping * dangling_rank
        ) / num_nodes
        ranks = materialize(
            _run_power_iterations(ranks, salted_edges, damping, teleport_rank)
        )
        total_rank, dangling_rank, error = ranks.agg(
            F.sum("rank"), sum_or_zero("rank", where=is_dangling), F.max("change")
        ).first()
        # Normalising divides by a total that has at most the same relative error.
        if 2 * error <= tolerance * (1 - error):
            return ranks.select("node", (col("rank") / total_rank).alias("rank"))


def _run_power_iterations(
    ranks: DataFrame, salted_edges: DataFrame, damping: float, teleport_rank: float
) -> DataFrame:
    """Iterate `rank = 1 + damping * inflow`, whose fixed point is proportional to PageRank.

    Ranks are first divided by `teleport_rank`, the rank each node currently receives from
    teleportation and dangling nodes. The fixed point is the constant 1 propagated along all
    paths, and the remaining error is the last iteration's `change` propagated along the same
    paths. The maximum change therefore bounds every node's relative error.

    Both sides of the join scale with the graph, so neither is broadcast, however small its
    Parquet size: a broadcast would collect it again on every pass.
    """
    rank = col("rank")
    next_rank = 1 + damping * F.sum(rank * col("share"))
    previous_rank = F.max(when(col("node") == col("target"), rank))
    all_salts = explode(sequence(lit(0), greatest(col("lanes") - 1, lit(0))))
    scaled_ranks = ranks.withColumn("rank", rank / teleport_rank)
    for _ in range(_STEPS_PER_PASS):
        scaled_ranks = (
            scaled_ranks.select("node", "rank", all_salts.alias("lane"))
            .hint("shuffle_hash")
            .join(salted_edges, ["node", "lane"])
            .groupBy(col("target").alias("node"))
            .agg(
                next_rank.alias("rank"),
                F.abs(next_rank - previous_rank).alias("change"),
                F.max("own_lanes").alias("lanes"),
            )
        )
    return scaled_ranks
