"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    row_number,
    shiftright,
    when,
)

from tillhouse.functions.keys import sort_hash

# Bloom filter size in 64-bit words, independent of the table size.
_BLOOM_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 5
_IS_UNIQUE = "_is_single"


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the project's standard tie-break ordering: ascending, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    position: str,
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based row number in the `position` column.

    Spark applies the limit map-side before the shuffle, so even a hot key shuffles at most
    `count` rows per task. Null is treated as a regular key value.
    """
    window = Window.partitionBy("_key_hash", *keys).orderBy(*order_by)
    return (
        rows.withColumn("_key_hash", sort_hash(*keys))
        .withColumn(position, row_number().over(window))
        .filter(col(position) <= count)
        .drop("_key_hash")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order_by`. Deterministic, unlike `dropDuplicates`."""
    return top_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def _mark_absent_keys(
    rows: DataFrame, keys: Sequence[str], key_hashes: DataFrame, words: int
) -> DataFrame:
    """Flag rows whose `_key_hash` is definitely not in `key_hashes`, using a Bloom filter."""
    word_index = shiftright("_key_hash", 6 * _BLOOM_BITS_PER_KEY).bitwiseAND(words - 1)
    bit_offsets = (
        f"int(shiftright(_key_hash, {6 * n}) & 63)" for n in range(_BLOOM_BITS_PER_KEY)
    )
    bitmask = expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
    bloom_filter = key_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    hashed = rows.withColumn("_key_hash", sort_hash(*keys))
    joined = hashed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_absent = coalesce("_bits", lit(0)).bitwiseAND(bitmask) != bitmask
    return joined.select(*rows.columns, is_absent.alias(_IS_UNIQUE))


def mark_unique_keys(
    rows: DataFrame, keys: Sequence[str], words: int = _BLOOM_WORDS
) -> DataFrame:
    """Flag rows whose key is definitely unique, without shuffling the rows themselves.

    Only key hashes are shuffled. Duplicate hashes are added to a Bloom filter of at most `words`
    rows. A false positive leaves a unique key unflagged, which costs a shuffle but does not
    affect results. `rows` is read twice and should be materialised.
    """
    hash_counts = rows.groupBy(sort_hash(*keys).alias("_key_hash")).count()
    return _mark_absent_keys(rows, keys, hash_counts.filter(col("count") > 1), words)


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str], words: int = _BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (definitely unique, possibly duplicated) using `mark_unique_keys`."""
    return _split_by_unique_flag(mark_unique_keys(rows, keys, words))


def split_possible_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], words: int = _BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into (definitely not in `other`, possible matches), shuffling neither.

    Key types must match on both sides. See `mark_unique_keys` for the Bloom filter approach.
    """
    return _split_by_unique_flag(
        _mark_absent_keys(
            rows, keys, other.select(sort_hash(*keys).alias("_key_hash")), words
        )
    )


def _split_by_unique_flag(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_unique = col(_IS_UNIQUE)
    return flagged.filter(is_unique).drop(_IS_UNIQUE), flagged.filter(~is_unique).drop(
        _IS_UNIQUE
    )


def count_distinct_marked(key: str) -> Column:
    """Count distinct keys exactly after `mark_unique_keys`, without shuffling flagged keys."""
    value, is_unique = col(key), col(_IS_UNIQUE)
    return F.count(when(is_unique, value)) + count_distinct(when(~is_unique, value))
