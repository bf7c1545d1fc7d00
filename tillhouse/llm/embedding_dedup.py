"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree splits the vectors of a label by random hyperplanes until its leaves are small. A vector
close to a hyperplane goes to both sides (Liu, Moore, Gray and Yang, 2004), so a split separates a
pair at the threshold 1.3% of the time, and a pair is missed only if every tree separates it.

Each vector ends up in dozens of leaves, so it is shuffled as a sketch of a few bytes. Full vectors
are fetched only for candidates with a similar sketch in the same leaf, which are then verified and
merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    log2,
    pmod,
    size,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import links, vectors
from tillhouse.llm.corpus import run_with_cleanup, sort_key_to_id, id_to_sort_key
from tillhouse.llm.sets import odd_numbers, pairwise_intersection_sizes
from tillhouse.llm.tasks import Batches, find_run_bounds, map_batches, map_groups
from tillhouse.operators.frames import union_all
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_result

_BRANCH_BATCH_SIZE = 2048
_SKETCH_BATCH_SIZE = 20_000
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6
_TILE_KEY = ["leaf", "space", *links.TILE_COLUMNS]


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters. With the defaults, trees 25 levels deep miss 4 pairs in 100,000.

    `spill` is the margin on each side of a hyperplane, as a fraction of the distance between two
    vectors at the threshold. A leaf that is still oversized after `passes` passes over the data, or
    that is a single dense cluster, is searched exactly, in blocks of about `block_size` vectors.

    A sketch has `sketch_words` times 64 bits. At any length, the false negative rate for pairs at
    the threshold is one in a million; longer sketches produce fewer false positives.

    Sketches and vectors are shuffled in waves, each about `wave_copies` times the vectors' size.
    This bounds disk usage regardless of tree count and depth, and does not affect the result.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.5
    passes: int = 6
    block_size: int = 768
    sketch_words: int = 4
    wave_copies: float = 1.5


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Link rows that share a label and have a cosine similarity of at least `threshold`.

    Expects the columns `vec_id`, `embedding` and `label`. Returns one row per input row: `vec_id`,
    `n_links` (number of other rows linked directly), `component_id` (smallest id in the connected
    component) and `kept` (whether the row has that id). Similarity is verified in double precision.

    A row is never linked if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link with each
    other, and are all kept if they have the smallest id. Null ids sort last. Other columns are
    ignored, and empty input gives an empty result.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    )
    fingerprint = struct(
        xxhash64("label", vector).alias("high"), xxhash64(vector, "label").alias("low")
    )
    rows = embeddings.select(
        id_to_sort_key("vec_id").alias("place"),
        lit(0).alias("digest"),
        when(is_valid, fingerprint).alias("fingerprint"),
        struct("label", size(vector).alias("dimensions")).alias("space"),
        vector.alias("vector"),
    )
    spark = embeddings.sparkSession
    verify = partial(_verify_tile, threshold=threshold)

    def find_duplicates() -> DataFrame:
        nodes = materialize_result(spark, lambda: _index_nodes(rows, forest, threshold))
        verified_links = [
            materialize(map_groups(tiles, _TILE_KEY, verify, links.TILE_LINKS_SCHEMA))
            for tiles in _iter_tile_passes(nodes, forest.wave_copies)
        ]
        clique_links = links.clique_links(nodes.filter(col("clique").isNotNull()))
        return links.with_duplicate_classes(
            rows, nodes, union_all([*verified_links, clique_links])
        )

    return run_with_cleanup(spark, find_duplicates).select(
        sort_key_to_id(col("place")).alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        "kept",
    )


def _index_nodes(rows: DataFrame, forest: ForestConfig, threshold: float) -> DataFrame:
    """Return the distinct vectors with their leaf memberships (`homes`) and `clique`, if any."""
    nodes = links.build_distinct_nodes(rows, "space", "vector")
    spark = rows.sparkSession
    max_distance = math.sqrt(2 - 2 * threshold)
    all_leaves = materialize_result(
        spark, lambda: _build_forest(nodes, forest, max_distance)
    )
    pruned = materialize_result(
        spark, lambda: _prune_leaves(nodes, all_leaves, forest, threshold)
    )
    clusters = _cluster_oversized_leaves(nodes, all_leaves, forest.block_size)
    half_angle_cosine = math.cos(math.acos(threshold) / 2)
    cliques = links.find_cliques(
        clusters,
        links.SimilarityMetric(_compute_centroid, _cosine_to_centroid),
        half_angle_cosine,
    ).drop("copies")
    memberships = _build_leaf_memberships(pruned, cliques, forest.block_size)
    return nodes.join(memberships, "node", "left").join(cliques, "node", "left")


def _build_forest(
    nodes: DataFrame, forest: ForestConfig, max_distance: float
) -> DataFrame:
    """Build the trees and return one row per `node` and `leaf`, with the leaf's `size`.

    Each pass measures the leaves and splits the oversized ones by as many levels as their size
    requires. A leaf whose vectors lie within linking distance would only spill, so it is not split.
    """
    roots = array(*(xxhash64("space", lit(tree)) for tree in range(forest.trees)))
    members = nodes.select(
        "node", explode(roots).alias("leaf"), lit(None).cast("float").alias("probe")
    )
    is_dense = coalesce(stddev_pop("probe") <= max_distance, lit(False))
    levels = when(~is_dense, ceil(log2(count("*") / forest.leaf_size))).otherwise(0)

    finalized = []
    for passes_left in range(forest.passes, -1, -1):
        leaves = materialize(
            members.groupBy("leaf").agg(
                count("*").alias("size"), levels.alias("levels")
            )
        )
        should_split = (col("levels") > 0) & lit(passes_left > 0)
        finalized.append(
            members.join(leaves.filter(~should_split & (col("size") > 1)), "leaf")
        )
        if leaves.filter(should_split).isEmpty():
            break
        pending_nodes = (
            members.join(leaves.filter(should_split), "leaf")
            .groupBy("node")
            .agg(collect_list(struct("leaf", "levels")).alias("branches"))
            .join(nodes, "node")
            .select("node", "vector", "branches.leaf", "branches.levels")
        )
        descend = partial(_descend_trees, margin=forest.spill * max_distance)
        members = materialize(
            map_batches(pending_nodes, descend, "node long, leaf long, probe float")
        )
    return union_all(finalized).select("node", "leaf", "size")


def _descend_trees(batches: Batches, margin: float) -> Batches:
    """Route each vector down from its leaf, one level more than requested since splits are uneven.

    A branch's id determines its hyperplane, so the trees are never stored. `probe` is the
    projection onto the final leaf's direction, used to measure the leaf's spread.
    """
    for batch, unit_vectors in vectors.group_by_dimension(batches):
        nodes = batch["node"].to_numpy()
        normals = vectors.directions(unit_vectors.shape[1])
        for rows, branches, levels in _iter_start_leaves(batch):
            while len(rows):
                projections = np.einsum(
                    "ij,ij->i", unit_vectors[rows], normals[branches % len(normals)]
                )
                done = levels < 0
                if done.any():
                    columns = [
                        nodes[rows[done]],
                        branches[done].view(np.int64),
                        projections[done],
                    ]
                    yield pa.record_batch(columns, ["node", "leaf", "probe"])

                below = np.flatnonzero(~done & (projections <= margin))
                above = np.flatnonzero(~done & (projections >= -margin))
                active = np.concatenate([below, above])
                rows, levels = rows[active], levels[active] - 1
                branches = np.concatenate(
                    [
                        _hash_child_ids(branches[below], 0),
                        _hash_child_ids(branches[above], 1),
                    ]
                )


def _iter_start_leaves(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a batch's row indices, starting leaf ids and levels to descend, in chunks."""
    rows = pc.list_parent_indices(batch["leaf"]).to_numpy()
    leaves, levels = (batch[name].flatten().to_numpy() for name in ("leaf", "levels"))
    for start in range(0, len(rows), _BRANCH_BATCH_SIZE):
        chunk = slice(start, start + _BRANCH_BATCH_SIZE)
        yield rows[chunk], leaves[chunk].view(np.uint64), levels[chunk]


def _hash_child_ids(parent_ids: np.ndarray, side: int) -> np.ndarray:
    mixed = (parent_ids + 1) * odd_numbers(2)[side]
    return mixed ^ (mixed >> 32)


def _prune_leaves(
    nodes: DataFrame, leaves: DataFrame, forest: ForestConfig, threshold: float
) -> DataFrame:
    """Return the (`node`, `leaf`) rows to verify. Leaves larger than a block are not pruned.

    The rest are reduced to connected components of similar sketches (`circle`). Components are
    deduplicated across leaves, then hashed into buckets of about half a block, used as new leaves.
    """
    fits_in_block = col("size") <= forest.block_size
    find_components = partial(
        _find_sketch_components,
        tolerance=vectors.max_hamming_distance(
            forest.sketch_words, threshold, _SKETCH_FALSE_NEGATIVE_RATE
        ),
    )
    wave_components = [
        materialize(
            map_groups(wave, ["bundle"], find_components, "node long, circle long")
        )
        for wave in _iter_sketch_passes(nodes, leaves.filter(fits_in_block), forest)
    ]
    components = materialize(union_all(wave_components).distinct())
    num_buckets = 2 * components.count() // forest.block_size + 1
    bucketed = components.select(
        "node", pmod("circle", lit(num_buckets)).alias("leaf")
    ).distinct()
    return bucketed.union(leaves.filter(~fits_in_block).select("node", "leaf"))


def _iter_sketch_passes(
    nodes: DataFrame, leaves: DataFrame, forest: ForestConfig
) -> Iterator[DataFrame]:
    """Yield each wave's `node`, `leaf` and `sketch` rows, bucketed by leaf into a `bundle`."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch, unit_vectors in vectors.group_by_dimension(batches):
            words = vectors.compute_sketches(unit_vectors, forest.sketch_words)
            yield batch.select(["node"]).append_column("sketch", words)

    schema = "node long, sketch array<long>"
    sketches = materialize(
        map_batches(nodes.select("node", "vector"), sketch_batches, schema)
    )
    num_members = leaves.count()
    sketch_bytes = 8 * (forest.sketch_words + 2) * num_members
    vector_bytes = 4 * (nodes.agg(F.sum("space.dimensions")).first()[0] or 1)
    waves = min(int(sketch_bytes / vector_bytes / forest.wave_copies) + 1, forest.trees)
    num_buckets = max(
        num_members // _SKETCH_BATCH_SIZE,
        waves * get_shuffle_partitions(nodes.sparkSession),
    )
    bucketed = leaves.select(
        "node", "leaf", pmod("leaf", lit(num_buckets)).alias("bundle")
    )
    for wave in range(waves):
        yield bucketed.filter(col("bundle") % waves == wave).join(sketches, "node")


def _find_sketch_components(bundle: pa.Table, tolerance: int) -> pa.Table:
    """Return each `node` with a sketch match in its leaf, and its component's hash (`circle`)."""
    bundle = bundle.sort_by("leaf")
    words = pc.list_flatten(bundle["sketch"]).to_numpy().view(np.uint64)
    words = words.reshape(len(bundle), -1).T.copy()
    roots = np.full(len(bundle), -1)
    for start, end in find_run_bounds(bundle["leaf"].to_numpy()):
        is_close = vectors.hamming_distances(words[:, start:end]) <= tolerance
        np.fill_diagonal(is_close, False)
        matched = np.flatnonzero(is_close.any(axis=1))
        roots[start + matched] = links.find_component_roots(
            start + matched, is_close[matched][:, matched]
        )

    nodes = bundle["node"].to_numpy()[roots >= 0]
    roots = roots[roots >= 0]
    component_hashes = np.zeros(len(bundle), np.uint64)
    np.add.at(component_hashes, roots, _hash_child_ids(nodes.view(np.uint64), 0))
    return pa.table(
        {
            "node": nodes,
            "circle": _hash_child_ids(component_hashes[roots], 1).view(np.int64),
        }
    )


def _cluster_oversized_leaves(
    nodes: DataFrame, leaves: DataFrame, block_size: int
) -> DataFrame:
    """Assign nodes in leaves larger than a block to the cluster (`crowd`) of their largest leaf."""
    largest = F.max(struct("size", "leaf")).alias("largest")
    oversized = leaves.filter(col("size") > block_size).groupBy("node").agg(largest)
    return oversized.join(nodes, "node").select(
        xxhash64("largest.leaf", "space").alias("crowd"),
        ceil(col("largest.size") / block_size).alias("shares"),
        "node",
        "copies",
        "vector",
    )


def _compute_centroid(share: pa.Table) -> bytes:
    return vectors.unit_vectors(share["vector"]).mean(axis=0).tobytes()


def _cosine_to_centroid(share: pa.Table, centroid_bytes: bytes) -> np.ndarray:
    centroid = np.frombuffer(centroid_bytes)
    return (
        vectors.unit_vectors(share["vector"])
        @ centroid
        / (np.linalg.norm(centroid) or 1)
    )


def _build_leaf_memberships(
    leaves: DataFrame, cliques: DataFrame, block_size: int
) -> DataFrame:
    """Collect each `node`'s memberships (`homes`): every `leaf` it is in, with its groups (`met`).

    Within a leaf, each clique forms a group, and the nodes without a clique form one more.
    """
    groups = (
        leaves.join(cliques, "node", "left")
        .groupBy("leaf", "clique")
        .agg(ceil(count("*") / block_size).alias("shares"))
        .groupBy("leaf")
        .agg(collect_list(struct("clique", "shares")).alias("met"))
    )
    memberships = collect_list(struct("leaf", "met")).alias("homes")
    return materialize(
        leaves.join(materialize(groups), "leaf").groupBy("node").agg(memberships)
    )


def _iter_tile_passes(nodes: DataFrame, wave_copies: float) -> Iterator[DataFrame]:
    """Yield the tiles of all leaves in waves, whose count scales with the mean leaves per node."""
    mean_leaves = nodes.agg(avg(coalesce(array_size("homes"), lit(0)))).first()[0]
    waves = math.ceil((mean_leaves or 0) / wave_copies)
    return (_assign_tiles(nodes, wave, waves) for wave in range(waves))


def _assign_tiles(nodes: DataFrame, wave: int, waves: int) -> DataFrame:
    """Assign each vector to its tiles for one wave, listing its smaller leaf ids in `earlier`."""
    wave_leaves = F.filter(
        "homes", lambda entry: pmod(entry["leaf"], lit(waves)) == wave
    )
    own_group = F.filter(
        "met", lambda group: group["clique"].eqNullSafe(col("clique"))
    )[0]
    earlier_leaves = F.filter("homes.leaf", lambda leaf: leaf < col("leaf"))
    members = nodes.select("*", inline(wave_leaves)).withColumns(
        {"group": own_group, "earlier": earlier_leaves}
    )
    return links.in_tiles(members).select(
        *_TILE_KEY, "block", "node", "copies", "vector", "earlier"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a tile's verified links. A pair counts only in its shared leaf with the lowest id."""
    unit_vectors = vectors.unit_vectors(tile["vector"])
    adjacency = np.triu(
        unit_vectors @ unit_vectors.T >= threshold
    ) & links.tile_pair_mask(tile)
    adjacency |= adjacency.T
    matched = np.flatnonzero(adjacency.any(axis=1))
    if len(matched):
        earlier_leaves = list(tile["earlier"].take(matched).to_numpy())
        adjacency[np.ix_(matched, matched)] &= (
            pairwise_intersection_sizes(earlier_leaves) == 0
        )
    return links.tile_links(tile, adjacency)
