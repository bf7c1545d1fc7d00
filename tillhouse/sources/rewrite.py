"""In-place rewrites of plain Parquet tables that recover from interruption without data loss."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import Folder
from tillhouse.sources.parquet import (
    truncate_partitions,
    collect_partition_folders,
    read_partitions,
    replace_partitions,
    overwrite_table,
)

Transform = Callable[[DataFrame], DataFrame]

_PLAN_FILE = "_plan.json"


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    *,
    affected: Transform,
    revised: Transform,
    staging_path: str,
) -> None:
    """Apply the `revised` transform to each partition containing rows selected by `affected`.

    The table is both source and target, so the new rows are first written to a staging table,
    along with the list of partitions to replace. A later call with the same `staging_path` first
    completes any interrupted rewrite. `partition_cols` lists the date partition columns, if any.
    """
    staging = Folder(spark, staging_path)
    if staging.exists(_PLAN_FILE):
        _commit_rewrite(spark, staging, path, partition_cols)
    if not Folder(spark, path).names("*=*/" * len(partition_cols) + "*.parquet"):
        return

    date_casts = {name: col(name).cast("date") for name in partition_cols}
    df = spark.read.parquet(path).withColumns(date_casts)
    affected_dirs = sorted(collect_partition_folders(affected(df), partition_cols))
    if affected_dirs:
        replacement_df = revised(read_partitions(spark, path, affected_dirs, df.schema))
        overwrite_table(replacement_df.select(df.columns), staging_path)
        staging.create_text(
            _PLAN_FILE, json.dumps([df.schema.jsonValue(), affected_dirs])
        )
        _commit_rewrite(spark, staging, path, partition_cols)
    if staging.exists():
        df.limit(0).write.parquet(staging_path, "overwrite")


def _commit_rewrite(
    spark: SparkSession, staging: Folder, path: str, partition_cols: Sequence[str]
) -> None:
    schema, affected_dirs = json.loads(staging.read_text(_PLAN_FILE))
    staged_df = spark.read.schema(StructType.fromJson(schema)).parquet(staging.path)
    if partition_cols:
        replace_partitions(staged_df, path, partition_cols)
        stale_dirs = set(affected_dirs) - collect_partition_folders(
            staged_df, partition_cols
        )
        truncate_partitions(spark, path, stale_dirs, staged_df.schema, partition_cols)
    else:
        overwrite_table(staged_df, path)
    staging.rename(_PLAN_FILE, "_finished.json")
