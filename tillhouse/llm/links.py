"""Group near-duplicates into classes without materializing the similar pairs.

Rows with identical content collapse into one *node*. Nodes are compared in *tiles*, each of which
pairs a block of bounded size with itself or one other block. A tile emits one row per linked node.

Nodes within half the distance threshold of a common centroid form a *clique*: by the triangle
inequality they are all linked, so they are counted instead of compared. This keeps the cost linear
in the number of close variants of one original. When only classes are needed, a *star* replaces the
clique and has twice the radius: all nodes linked to one hub node belong to the same class.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import ROW_IDENTITY_COLUMNS, sort_key_to_id
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.frames import union_all
from tillhouse.operators.graph import connected_components
from tillhouse.sources.scratch import materialize

TILE_COLUMNS = ["low_block", "high_block"]
TILE_LINKS_SCHEMA = "node long, links long, root long"

_CENTROIDS_SCHEMA = "crowd long, shares long, centre binary"
_ROUNDING_TOLERANCE = 1e-9


class SimilarityMetric(NamedTuple):
    """Functions that compute the centroid of a set of nodes and each node's similarity to it.

    The centroid of a single node must be that node.
    """

    centre_of: Callable[[pa.Table], bytes]
    closeness: Callable[[pa.Table, bytes], np.ndarray]


def build_distinct_nodes(rows: DataFrame, *content_columns: str) -> DataFrame:
    """Materialize one `node` per non-null `fingerprint`, with its `copies` and `first` row."""
    nodes_df = (
        rows.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*ROW_IDENTITY_COLUMNS)).alias("first"),
            *(any_value(name).alias(name) for name in content_columns),
        )
    )
    return materialize(nodes_df.withColumn("node", monotonically_increasing_id()))


def _shard_id(num_shards: Column) -> Column:
    """Hash-partition nodes into `num_shards` shards and return the shard index."""
    return pmod(xxhash64("node"), num_shards)


def find_cliques(
    members_df: DataFrame, metric: SimilarityMetric, clique_threshold: float
) -> DataFrame:
    """Materialize the `node`, `copies` and `clique` of members near their cluster's centroid.

    `clique_threshold` is the similarity at half the distance threshold. Each member carries its
    cluster (`crowd`) and that cluster's number of bounded-size shards (`shares`). The centroid is
    computed from the first shard only, since results are exact with any centroid or with none.
    """
    sharded_df = _assign_shards(members_df)
    return _filter_near_centroid(
        sharded_df,
        _compute_initial_centroids(sharded_df, metric),
        metric,
        clique_threshold + _ROUNDING_TOLERANCE,
    )


def find_stars(
    members_df: DataFrame, metric: SimilarityMetric, threshold: float
) -> DataFrame:
    """Like `find_cliques`, but return the members linked to the node nearest the cluster centroid.

    These members may not be linked to each other, so classes are exact but link counts are not.
    """

    def find_nearest_node(share: pa.Table, centroid: bytes) -> pa.Table:
        similarities = metric.closeness(share, centroid)
        nearest_node = share.slice(similarities.argmax(), 1)
        return _compute_shard_centroid(nearest_node, metric).append_column(
            "closeness", [[similarities.max()]]
        )

    sharded_df = _assign_shards(members_df)
    schema = f"{_CENTROIDS_SCHEMA}, closeness double"
    hub_candidates_df = _map_shards(
        sharded_df,
        _compute_initial_centroids(sharded_df, metric),
        find_nearest_node,
        schema,
    )
    hub = F.max(struct("closeness", "centre"))["centre"].alias("centre")
    hubs_df = materialize(hub_candidates_df.groupBy("crowd", "shares").agg(hub))
    return _filter_near_centroid(sharded_df, hubs_df, metric, threshold)


def _assign_shards(members_df: DataFrame) -> DataFrame:
    return members_df.where(col("shares") > 1).withColumn(
        "share", _shard_id(col("shares"))
    )


def _compute_shard_centroid(share: pa.Table, metric: SimilarityMetric) -> pa.Table:
    centroid = metric.centre_of(share)
    return share.select(["crowd", "shares"])[:1].append_column("centre", [[centroid]])


def _compute_initial_centroids(
    sharded_df: DataFrame, metric: SimilarityMetric
) -> DataFrame:
    first_shards_df = sharded_df.where(col("share") == 0)
    return map_groups(
        first_shards_df,
        ["crowd"],
        lambda share: _compute_shard_centroid(share, metric),
        _CENTROIDS_SCHEMA,
    )


def _filter_near_centroid(
    sharded_df: DataFrame,
    centroids_df: DataFrame,
    metric: SimilarityMetric,
    min_similarity: float,
) -> DataFrame:
    def filter_shard(share: pa.Table, centroid: bytes) -> pa.Table:
        is_near = metric.closeness(share, centroid) >= min_similarity
        return share.select(["node", "copies", "crowd"]).filter(is_near)

    near_centroid_df = _map_shards(
        sharded_df, centroids_df, filter_shard, "node long, copies long, crowd long"
    )
    return materialize(near_centroid_df.withColumnRenamed("crowd", "clique"))


def _map_shards(
    sharded_df: DataFrame,
    centroids_df: DataFrame,
    step: Callable[[pa.Table, bytes], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `step` to each non-empty shard and its cluster's centroid."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_shard(rows: pa.Table) -> pa.Table:
        shard = rows.filter(rows["centre"].is_null())
        centroid = rows["centre"].drop_null()
        return (
            step(shard, centroid[0].as_py())
            if len(shard) and len(centroid)
            else empty_table
        )

    replicated_centroids_df = centroids_df.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    return map_groups(
        union_all([sharded_df, replicated_centroids_df]),
        ["crowd", "share"],
        process_shard,
        schema,
    )


def clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return link counts and roots for the pairs within each clique, in the `tile_links` format."""
    totals_df = cliques_df.groupBy("clique").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    link_count = (col("n") - col("copies")).alias("links")
    return cliques_df.join(materialize(totals_df), "clique").select(
        "node", link_count, "root"
    )


def in_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member to every tile it belongs to, adding `block` and the `TILE_COLUMNS`.

    A group is a struct with its shard count (`shares`, one block per shard) and its `clique` id if
    it is a clique. Each member has its own `group` and an array of colliding groups (`met`).
    """
    own_group = col("group")
    other_group = col("other")
    groups_to_compare = F.filter(
        "met", lambda group: (group != own_group) | group["clique"].isNull()
    )
    block_ids = xxhash64(own_group, _shard_id(own_group["shares"])), xxhash64(
        other_group, "share"
    )
    return (
        members_df.withColumn("other", explode(groups_to_compare))
        .withColumn("share", explode(sequence(lit(0), other_group["shares"] - 1)))
        .withColumns(
            {
                "block": block_ids[0],
                TILE_COLUMNS[0]: least(*block_ids),
                TILE_COLUMNS[1]: greatest(*block_ids),
            }
        )
    )


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs to compare: cross-block pairs, or all in a single-block tile."""
    is_single_block = tile[TILE_COLUMNS[0]][0] == tile[TILE_COLUMNS[1]][0]
    keys = tile["node" if is_single_block else "block"].to_numpy()
    return keys[:, None] != keys


def tile_links(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return each linked node's count of linked rows and its component root within the tile."""
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)]
    nodes, row_counts = (
        tile[name].to_numpy()[linked_indices] for name in ("node", "copies")
    )
    return pa.table(
        {
            "node": nodes,
            "links": adjacency @ row_counts,
            "root": find_component_roots(nodes, adjacency),
        }
    )


def find_component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given a symmetric adjacency matrix."""
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for root_index in np.argsort(nodes):
        frontier = [root_index] if unvisited[root_index] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[root_index], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def with_duplicate_classes(
    rows: DataFrame, nodes_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the `ROW_IDENTITY_COLUMNS`, `n_links`, `class_id` and `kept` flag for each row.

    The smallest id in a class is its `class_id`, and that row is kept. `links` is the tile output,
    with each pair counted in exactly one tile. A row without a fingerprint forms its own class.
    """
    links = materialize(links)
    degrees_df = links.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        links.select("node", "root").toDF("source", "target")
    )
    linked_nodes_df = materialize(
        nodes_df.join(degrees_df, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .where(col("n_links") > 0)
        .join(components_df, "node", "left")
        .select(
            "fingerprint",
            "first",
            "n_links",
            coalesce("component", "node").alias("class"),
        )
    )
    canonical_df = materialize(
        linked_nodes_df.groupBy("class").agg(F.min("first").alias("leader"))
    )
    classes_df = materialize(
        linked_nodes_df.join(canonical_df, "class").select(
            "fingerprint", "n_links", "leader"
        )
    )

    row_key = struct(*ROW_IDENTITY_COLUMNS)
    canonical_key = coalesce("leader", row_key)
    return rows.join(classes_df, "fingerprint", "left").select(
        *ROW_IDENTITY_COLUMNS,
        coalesce("n_links", lit(0)).alias("n_links"),
        sort_key_to_id(canonical_key["place"]).alias("class_id"),
        (canonical_key == row_key).alias("kept"),
    )
