"""Compact the small files that daily and late-arriving appends leave in date partitions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from tillhouse.operators.calendar import with_date_lookups
from tillhouse.sources.versioned import PartitionWriter, VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
ROWS_PER_LOAD_FILE = 2_000_000


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> set[date | None]:
    """Rewrite partitions that have more files than their size requires, and return their dates.

    The new files are committed atomically once all are written, so an interrupted job never
    loses or duplicates rows.
    """
    file_sizes = table.file_sizes()
    target_file_counts = {
        day: math.ceil(sum(sizes) / target_bytes) for day, sizes in file_sizes.items()
    }
    to_compact = {
        day: count
        for day, count in target_file_counts.items()
        if count < len(file_sizes[day])
    }
    if to_compact:
        writer = _make_partition_writer(table.date_column, to_compact)
        table.replace_dates(to_compact, table.read(to_compact), writer)
    return set(to_compact)


def append_by_load(table: VersionedTable, df: DataFrame) -> None:
    """Append multiple loads in one pass, with the same file layout as appending each separately.

    `df` is read twice and should be materialized.
    """
    row_counts = df.groupBy("load_date").count().collect()
    file_counts = {
        day: math.ceil(count / ROWS_PER_LOAD_FILE) for day, count in row_counts
    }
    table.append(df, _make_partition_writer("load_date", file_counts))


def _make_partition_writer(
    date_column: str, task_counts: Mapping[date | None, int]
) -> PartitionWriter:
    """Return a writer that uses `task_counts[day]` dedicated tasks per date in `date_column`."""
    task_offsets = dict(zip(task_counts, accumulate(task_counts.values(), initial=0)))

    def write(df: DataFrame, path: str, partition_columns: list[str]) -> None:
        with_task_ranges = with_date_lookups(
            df, date_column, _tasks=task_counts, _first_task=task_offsets
        )
        partition_id = col("_first_task") + pmod(F.hash(*df.columns), col("_tasks"))
        repartitioned = with_task_ranges.repartitionById(
            max(sum(task_counts.values()), 1), partition_id.cast("int")
        )
        repartitioned.select(*df.columns).write.partitionBy(*partition_columns).parquet(
            path
        )

    return write
