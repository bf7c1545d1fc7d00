"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Fingerprint each text's n-gram set and hash each band. Identical sets collapse into one node.
2. Shuffle on the band hashes to find the buckets that contain more than one node.
3. Group nodes by their largest bucket, so near-duplicates are co-located and each text is shuffled
   roughly once rather than once per band. Split each group into blocks of bounded size.
4. Pair each node with the blocks of every group it shares a bucket with, and verify the pairs on
   their full n-gram sets. Buckets are not capped; each pair belongs to exactly one tile or clique.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    struct,
    to_json,
)
from xxhash import xxh3_128_digest

from tillhouse.llm import links
from tillhouse.llm.corpus import (
    ROW_IDENTITY_COLUMNS,
    run_with_cleanup,
    hint_shuffle_hash,
    sort_key_to_id,
    unwrap_documents,
    wrap_documents,
)
from tillhouse.llm.sets import (
    odd_numbers,
    pairwise_intersection_sizes,
    window_hashes,
    word_hashes,
)
from tillhouse.llm.tasks import (
    Batches,
    as_bytes,
    map_batches,
    map_groups,
    slice_batches,
)
from tillhouse.sources.scratch import materialize

_SLICE_BYTES = 4 << 20
_NGRAM_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair exactly at `threshold` is found with probability at least `recall`, using at most
    `max_hashes` MinHash values per text. A block holds about `block_documents` texts or
    `block_ngrams` n-grams, whichever limit is reached first.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_documents: int = 1024
    block_ngrams: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that reach `recall` with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (
                    1 - math.pow(1 - self.threshold**rows_per_band, num_bands)
                    >= self.recall
                ):
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def find_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the `class_id`, `n_links` and `kept` flag for each document (`doc_id`, `text`).

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates.
    A duplicate class is a connected component of these links. Its smallest id is the `class_id`,
    and that row is kept.

    Words are not normalised. A text shorter than one n-gram is treated as a single n-gram; a text
    that is null or has no words matches nothing. Null ids sort last, and ties on id are broken by
    a hash of the text. Duplicate rows match each other and get the same result. Other columns are
    ignored, and empty input produces an empty result.
    """
    classes_df = _find_duplicate_classes(
        wrap_documents(docs_df), similarity, count_links=True
    )
    return classes_df.select(
        sort_key_to_id(col("place")).alias("doc_id"), "class_id", "n_links", "kept"
    )


def without_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to the kept row of each `find_near_duplicates` class, preserving all columns.

    Link counts are not needed here, so variants of a heavily duplicated text are compared with
    that text rather than with each other.
    """
    wrapped_df = wrap_documents(docs_df)
    canonical_df = _find_duplicate_classes(
        wrapped_df, similarity, count_links=False
    ).filter("kept")
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_IDENTITY_COLUMNS).orderBy(to_json("row"))
    )
    deduplicated_df = wrapped_df.withColumn("repeat", row_number).filter(
        col("repeat") == 1
    )
    return unwrap_documents(
        deduplicated_df.join(canonical_df, ROW_IDENTITY_COLUMNS, "left_semi"), docs_df
    )


def _find_duplicate_classes(
    wrapped_df: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    texts_df = wrapped_df.select(*ROW_IDENTITY_COLUMNS, "text")
    signature_fn = partial(
        _compute_signatures, width=similarity.ngram_words, banding=similarity.banding()
    )
    schema = (
        "place long, digest long, fingerprint binary, ngrams long, buckets array<long>"
    )

    def compute_classes() -> DataFrame:
        signatures_df = materialize(map_batches(texts_df, signature_fn, schema))
        nodes_df = links.build_distinct_nodes(signatures_df, "ngrams", "buckets")
        collisions_df = _find_bucket_collisions(nodes_df)
        candidates_df = materialize(
            texts_df.join(
                hint_shuffle_hash(
                    _get_cluster_members(nodes_df, collisions_df, similarity)
                ),
                ROW_IDENTITY_COLUMNS,
            )
            .dropDuplicates(["node"])
            .drop(*ROW_IDENTITY_COLUMNS)
        )
        cliques_df = _find_prelinked_groups(candidates_df, similarity, count_links)
        colliding_groups_df = _find_colliding_groups(
            collisions_df, candidates_df, cliques_df
        )
        tiles_df = links.in_tiles(
            candidates_df.join(hint_shuffle_hash(colliding_groups_df), "node")
        )
        verified_df = map_groups(
            tiles_df.select(*links.TILE_COLUMNS, "block", "node", "copies", "text"),
            links.TILE_COLUMNS,
            partial(_verify_tile, similarity=similarity),
            links.TILE_LINKS_SCHEMA,
        )
        return links.with_duplicate_classes(
            signatures_df, nodes_df, verified_df.union(links.clique_links(cliques_df))
        )

    classes_df = run_with_cleanup(wrapped_df.sparkSession, compute_classes)
    return classes_df if count_links else classes_df.drop("n_links")


def _ngram_set(text: bytes, width: int) -> np.ndarray:
    words = word_hashes(text)
    ngrams = np.sort(window_hashes(words, min(width, len(words))))
    return np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])


def _band_hashes(ngrams: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket per band. Multipliers differ by band, so bands never share a bucket."""
    permutations = odd_numbers(num_bands * rows_per_band, seed=1)[:, None]
    batch_minhashes = [
        (permutations * ngrams[start : start + _NGRAM_BATCH_SIZE]).min(axis=1)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE)
    ]
    signature = np.minimum.reduce(batch_minhashes) * odd_numbers(
        num_bands * rows_per_band, seed=2
    )
    return signature.reshape(num_bands, rows_per_band).sum(axis=1).view(np.int64)


def _compute_signatures(
    batches: Batches, width: int, banding: tuple[int, int]
) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        ngram_sets = _ngram_sets(batch, width)
        fingerprints = [
            xxh3_128_digest(ngrams) if len(ngrams) else None for ngrams in ngram_sets
        ]
        buckets = [
            _band_hashes(ngrams, *banding) if len(ngrams) else None
            for ngrams in ngram_sets
        ]
        yield (
            batch.select(ROW_IDENTITY_COLUMNS)
            .append_column("fingerprint", pa.array(fingerprints, pa.binary()))
            .append_column(
                "ngrams", pa.array([len(ngrams) for ngrams in ngram_sets], pa.int64())
            )
            .append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))
        )


def _find_bucket_collisions(nodes_df: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with the bucket's `size` and `leader`."""
    members_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        count("*").alias("size"), F.max("node").alias("leader")
    )
    return materialize(
        members_df.join(materialize(buckets_df.filter(col("size") > 1)), "bucket")
    )


def _assign_clusters(
    collisions_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each `node` to a cluster (`crowd`), identified by the leader of its largest bucket.

    Variants of a text are spread across that text's buckets, which all partly overlap. An oversized
    bucket is therefore merged into the largest bucket that overlaps it sufficiently: by at least
    half the overlap expected for variants at the threshold.
    """
    largest_bucket = F.max(struct("size", "leader", "bucket")).alias("largest")
    largest_buckets_df = materialize(collisions_df.groupBy("node").agg(largest_bucket))
    min_overlap = similarity.threshold ** similarity.banding()[1] / 2
    merge_targets_df = materialize(
        collisions_df.filter(col("size") > similarity.block_documents)
        .join(largest_buckets_df, "node")
        .groupBy("bucket", "size", "largest")
        .count()
        .filter(col("count") >= min_overlap * col("size"))
        .groupBy("bucket")
        .agg(F.max("largest")["leader"].alias("followed"))
    )
    assignments_df = largest_buckets_df.select("node", "largest.*").join(
        merge_targets_df, "bucket", "left"
    )
    return assignments_df.select("node", coalesce("followed", "leader").alias("crowd"))


def _get_cluster_members(
    nodes_df: DataFrame, collisions_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each colliding node with its cluster (`crowd`) and `load` (fraction of a block)."""
    load = greatest(
        lit(1 / similarity.block_documents), col("ngrams") / similarity.block_ngrams
    )
    members_df = (
        _assign_clusters(collisions_df, similarity)
        .join(nodes_df, "node")
        .select("node", "crowd", "copies", "first.*", load.alias("load"))
    )
    return _with_shard_count(materialize(members_df), "crowd")


def _with_shard_count(members_df: DataFrame, key: str) -> DataFrame:
    """Add the number of shards (`shares`) needed to hold the total load for each key."""
    shard_counts_df = members_df.groupBy(key).agg(ceil(F.sum("load")).alias("shares"))
    return members_df.join(materialize(shard_counts_df), key)


def _find_prelinked_groups(
    candidates_df: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Find groups whose members can skip pairwise comparison with each other.

    Jaccard distance is a metric, so a similarity midway between the threshold and 1 corresponds
    to half the distance threshold.
    """
    width = similarity.ngram_words
    metric = links.SimilarityMetric(
        partial(_find_majority_ngrams, width=width),
        partial(_jaccard_to_centroid, width=width),
    )
    if count_links:
        return links.find_cliques(candidates_df, metric, (1 + similarity.threshold) / 2)
    return links.find_stars(candidates_df, metric, similarity.threshold)


def _find_colliding_groups(
    collisions_df: DataFrame, candidates_df: DataFrame, cliques_df: DataFrame
) -> DataFrame:
    """Return each `node` with its `group` and the groups it shares a bucket with (`met`).

    A group is either a cluster's clique or the remainder of that cluster.
    """
    partitioned_df = candidates_df.join(cliques_df, "node", "left").select(
        "node", "load", struct("crowd", "clique").alias("part")
    )
    group = col("part").withField("shares", col("shares")).alias("group")
    groups_df = materialize(
        _with_shard_count(partitioned_df, "part").select("node", group)
    )
    bucket_groups_df = materialize(
        collisions_df.join(groups_df, "node").select("bucket", "group").distinct()
    )
    colliding_groups_df = (
        collisions_df.join(bucket_groups_df, "bucket")
        .groupBy("node")
        .agg(collect_set("group").alias("met"))
    )
    return colliding_groups_df.join(groups_df, "node")


def _ngram_sets(batch: pa.Table | pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [_ngram_set(text, width) for text in as_bytes(batch["text"])]


def _find_majority_ngrams(share: pa.Table, width: int) -> bytes:
    """Return the n-grams that occur in more than half of the shard's texts."""
    ngrams, doc_counts = np.unique(
        np.concatenate(_ngram_sets(share, width)), return_counts=True
    )
    return ngrams[2 * doc_counts > len(share)].tobytes()


def _jaccard_to_centroid(
    share: pa.Table, centroid_bytes: bytes, width: int
) -> np.ndarray:
    centroid = np.frombuffer(centroid_bytes, np.uint64)
    ngram_sets = _ngram_sets(share, width)
    intersection_sizes = np.array(
        [
            len(np.intersect1d(ngrams, centroid, assume_unique=True))
            for ngrams in ngram_sets
        ]
    )
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    return intersection_sizes / (sizes + len(centroid) - intersection_sizes)


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    intersection_sizes = pairwise_intersection_sizes(
        _ngram_sets(tile, similarity.ngram_words)
    )
    sizes = intersection_sizes.diagonal()
    is_similar = (
        intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
        >= similarity.threshold
    )
    return links.tile_links(tile, is_similar & links.tile_pair_mask(tile))
