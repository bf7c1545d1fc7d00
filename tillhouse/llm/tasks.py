"""Helpers for running this package's NumPy and Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

import gc
import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.sources.filesystem import TemporaryFolder
from tillhouse.sources.scratch import get_checkpoint_dir

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

_worker_cache: dict[int, Any] = {}


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors so it only needs to be installed on the driver."""
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        return  # Already running from an archive that spark-submit distributes.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "tillhouse-code")
    archive_name = f"tillhouse-{uuid.uuid4().hex}.zip"
    temp_dir.create_file(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{temp_dir.path}/{archive_name}")


def cache_per_worker(broadcast: Broadcast, factory: Callable[[Any], Built]) -> Built:
    """Return `factory(broadcast.value)`, computed once per Python worker.

    The result is reused across tasks and evicted when the worker runs a job without the broadcast.
    """
    if id(broadcast) not in _worker_cache:
        _worker_cache[id(broadcast)] = factory(broadcast.value)
        weakref.finalize(broadcast, _evict_cached, id(broadcast))
    return _worker_cache[id(broadcast)]


def _evict_cached(key: int) -> None:
    del _worker_cache[key]
    gc.collect()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as one Arrow table. The keys must keep group sizes bounded."""
    ship_library(df.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches into slices with at most `max_bytes` in `column`, excluding the last value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, end in find_run_bounds(slice_ids):
            yield batch.slice(start, end - start)


def find_run_bounds(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)]) if len(values) else ()


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
