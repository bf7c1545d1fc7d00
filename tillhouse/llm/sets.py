"""Utilities for 64-bit hashing of word n-grams and computing set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.tasks import find_run_bounds

_COLUMN_BATCH_SIZE = 2048


@cache
def odd_numbers(count: int, seed: int = 0) -> np.ndarray:
    """Generate odd pseudo-random multipliers that are deterministic across machines."""
    multipliers = [xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word. `bytes.split` uses exactly the same whitespace as `corpus.WORD`."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes, in order."""
    if not 0 < width <= len(hashes):
        return hashes[:0]
    return np.convolve(hashes, odd_numbers(width), "valid")


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of exact pairwise intersection sizes for a bounded number of sets.

    Multiplies the incidence matrix by its transpose in column batches. Elements that appear in
    only one set are left out of the incidence matrix.
    """
    sizes = [len(elements) for elements in sets]
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    element_codes = factorize(np.concatenate(sets))
    is_shared = np.bincount(element_codes)[element_codes] > 1
    set_idx = set_idx[is_shared]
    batch_ids, column_idx = np.divmod(
        factorize(element_codes[is_shared]), _COLUMN_BATCH_SIZE
    )

    counts = np.zeros((len(sets), len(sets)), np.int32)
    batch_order = np.argsort(batch_ids)
    for start, end in find_run_bounds(batch_ids[batch_order]):
        entry_idx = batch_order[start:end]
        incidence = np.zeros((len(sets), column_idx[entry_idx].max() + 1), np.float32)
        incidence[set_idx[entry_idx], column_idx[entry_idx]] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(counts, sizes)
    return counts
