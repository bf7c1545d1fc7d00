"""Deterministic hash keys that any job can derive independently from business values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, xxhash64


def surrogate_key(business_key: str) -> Column:
    """Return the MD5 hex digest of a business key, or null if the key is null."""
    return md5(business_key)


def version_key(business_key: str, valid_from: str) -> Column:
    """Return a record version's key: the MD5 of its ID, '_' and `valid_from` (empty if null)."""
    valid_from_str = coalesce(col(valid_from).cast("string"), lit(""))
    return md5(concat_ws("_", business_key, valid_from_str))


def key_or_unknown(key: Column) -> Column:
    """Return the dimension key, or the unknown member key for facts with no matching dimension."""
    return coalesce(key, md5(lit("UNKNOWN")))


def sort_hash(*keys: str | Column) -> Column:
    """Return a hash to sort by ahead of `keys` when the sort only needs to group equal keys.

    IDs share long prefixes such as 'ORD-'. With the hash as the leading sort key, most rows are
    ordered by comparing one machine word instead of strings.
    """
    return xxhash64(*keys)
