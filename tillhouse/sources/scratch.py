"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local, map_concurrently
from tillhouse.sources.filesystem import TemporaryFolder

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application ends."""
    scope = _current_scope.get()
    if scope is not None:
        return f"{scope.path}/{prefix}-{uuid.uuid4().hex}"
    return TemporaryFolder(spark, get_checkpoint_dir(spark), f"tillhouse-{prefix}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so it does not accumulate in long-running jobs."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "tillhouse-scope")
    token = _current_scope.set(temp_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once.

    Besides truncating the lineage, Parquet enables downstream column pruning and gives the planner
    accurate size statistics for choosing between broadcast and shuffle joins. Spark also applies
    skew join optimization only if neither side comes directly from an aggregation.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)
