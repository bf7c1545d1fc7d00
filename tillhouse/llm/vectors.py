"""NumPy utilities for L2 normalisation, random projections and compact SimHash sketches.

Each sketch bit records which side of a random hyperplane a vector lies on. Two vectors differ in
a given bit with probability equal to their angle divided by pi (Charikar, 2002).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.tasks import Batches

NUM_DIRECTIONS = 2048
WORD_BITS = 64


@lru_cache(maxsize=4)
def directions(dimensions: int) -> np.ndarray:
    """Generate random hyperplane normals that are deterministic across machines."""
    return (
        np.random.RandomState(0)
        .standard_normal((NUM_DIRECTIONS, dimensions))
        .astype(np.float32)
    )


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def group_by_dimension(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by `vector` dimension, yielding the rows and their float32 unit vectors."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in pc.unique(dimensions):
            group = batch.filter(pc.equal(dimensions, dimension))
            yield group, unit_vectors(group["vector"]).astype(np.float32)


def compute_sketches(vectors: np.ndarray, num_words: int) -> pa.ListArray:
    """Compute each vector's sketch, packed into `num_words` 64-bit words."""
    sign_bits = vectors @ directions(vectors.shape[1])[: num_words * WORD_BITS].T > 0
    offsets = np.arange(len(vectors) + 1) * num_words
    return pa.ListArray.from_arrays(offsets, np.packbits(sign_bits).view(np.int64))


def hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return pairwise Hamming distances for a bounded number of sketches, stored one per column."""
    return np.bitwise_count(sketches[:, :, None] ^ sketches[:, None, :]).sum(
        axis=0, dtype=np.uint16
    )


def max_hamming_distance(num_words: int, cosine: float, miss: float) -> int:
    """Return the distance cutoff with a false negative rate below `miss` for pairs at `cosine`."""
    flip_prob = math.acos(cosine) / math.pi
    pmf = np.ones(1)
    for _ in range(num_words * WORD_BITS):
        pmf = np.convolve(pmf, [1 - flip_prob, flip_prob])
    return int(np.searchsorted(np.cumsum(pmf), 1 - miss))
