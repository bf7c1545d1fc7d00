"""Read and write plain Parquet tables, optionally partitioned by date."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.operators.frames import empty_frame
from tillhouse.session import default_settings, map_concurrently

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A small load still opens a file in every partition, which takes longer than writing the data.
# Without this setting, AQE would coalesce the write into one task that opens them sequentially.
_PARALLEL_SMALL_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

_COMPACT_WRITE_CONF = {
    # Unlike the default codec, zstd also compresses hex-encoded IDs and keys.
    "spark.sql.parquet.compression.codec": "zstd",
    # Each write task sorts its input, which takes over ten times its on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Once files average this many rows, reducing the file count is not worth a shuffle.
_MIN_ROWS_PER_FILE = 50_000


def partition_date(folder: str) -> date | None:
    """Parse the date from the last segment of a path such as `orders/order_date=2026-03-01`."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


def collect_partition_folders(rows: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the distinct partition directories for `rows`, partitioned by the date `columns`.

    The result is bounded by the number of dates, so it is safe to collect to the driver.
    """
    return {
        "/".join(
            f"{name}={value or NULL_PARTITION}" for name, value in zip(columns, row)
        )
        for row in rows.select(*columns, lit(True)).distinct().collect()
    }


def would_write_small_files(rows: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether partitioning by `columns` without a shuffle would write many small files.

    The baseline is input sorted by `columns`: about one file per task plus one per partition.
    """
    rows_by_file = rows.groupBy(
        spark_partition_id().alias("task"), struct(*columns).alias("place")
    )
    with default_settings(rows.sparkSession, _COMPACT_WRITE_CONF):
        baseline = count_distinct("task") + count_distinct("place")
        too_many = count("*") > 2 * baseline
        too_small = avg("count") < _MIN_ROWS_PER_FILE
        return rows_by_file.count().agg(too_many & too_small).first()[0]


@contextmanager
def partitioned_writer(
    rows: DataFrame, columns: Sequence[str], gather: bool = True
) -> Iterator[DataFrameWriter]:
    """Yield a writer that writes one file per small partition and splits large ones across tasks.

    Rebalancing requires a shuffle. Set `gather=False` if it would not reduce the file count.
    """
    with default_settings(
        rows.sparkSession, _PARALLEL_SMALL_WRITE_CONF | _COMPACT_WRITE_CONF
    ):
        yield (rows.hint("rebalance", *columns) if gather else rows).write.partitionBy(
            *columns
        )


@contextmanager
def folder_reader(spark: SparkSession, base_path: str) -> Iterator[DataFrameReader]:
    """Yield a reader for partitions under `base_path`.

    File listing uses one task per core instead of one per directory.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with default_settings(spark, listing_conf):
        yield spark.read.option("basePath", base_path)


def append_partitioned(
    rows: DataFrame, path: str, columns: Sequence[str], gather: bool = True
) -> None:
    """Append `rows` to a table, partitioning by `columns` if any are given."""
    with partitioned_writer(rows, columns, gather=gather and bool(columns)) as writer:
        writer.mode("append").parquet(path)


def replace_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite the partitions present in `rows`, leaving other partitions unchanged.

    `rows` is scanned twice, so it should be materialized.
    """
    with partitioned_writer(
        rows, columns, gather=would_write_small_files(rows, columns)
    ) as writer:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )


def overwrite_table(rows: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned table with `rows`."""
    with default_settings(rows.sparkSession, _COMPACT_WRITE_CONF):
        rows.write.parquet(path, "overwrite")


def truncate_partitions(
    spark: SparkSession,
    path: str,
    partition_dirs: Collection[str],
    schema: StructType,
    columns: Sequence[str],
) -> None:
    """Truncate the given partitions, at any depth, of a table partitioned by `columns`."""

    def truncate_partition(folder: str) -> None:
        depth = folder.count("=")
        writer = (
            empty_frame(spark, schema)
            .drop(*columns[:depth])
            .write.partitionBy(*columns[depth:])
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{path}/{folder}", "overwrite"
        )

    map_concurrently(spark, truncate_partition, partition_dirs)


def read_partitions(
    spark: SparkSession,
    base_path: str,
    partition_dirs: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Read the given partition directories without listing the rest of the table."""
    if not partition_dirs:
        return empty_frame(spark, schema)
    with folder_reader(spark, base_path) as reader:
        df = reader.schema(schema).parquet(
            *(f"{base_path}/{folder}" for folder in partition_dirs)
        )
    return df.select(*schema.names)
