"""Deduplicate redelivered rows, regardless of how late they arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.dates import distinct_dates
from tillhouse.sources.versioned import VersionedTable


def append_new_rows(table: VersionedTable, df: DataFrame) -> set[date]:
    """Append distinct rows not already in `table` and return their dates. No column may be null.

    The date is part of the deduplication key, so duplicates always share a partition. Each batch
    reads only the partitions it touches, which avoids an unbounded state store.
    """
    new_df = df.distinct()
    if table.exists:
        existing_df = table.read(distinct_dates(df, table.date_column))
        new_df = new_df.join(existing_df, df.columns, "left_anti")
    return table.append(new_df)
