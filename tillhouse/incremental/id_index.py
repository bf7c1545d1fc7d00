"""Bucketed index for looking up a load's ids without shuffling the table's full history."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable

BUCKET_BYTES = 128 * 1024 * 1024


class IdIndex:
    """A secondary index, bucketed by id, holding `columns` for every row ever written to a table.

    The index is stored in the table's folder and updated incrementally before each lookup. Table
    writes therefore don't need to maintain it, and an interrupted job needs no recovery. The
    initial bucket count equals the number of shuffle partitions, and each lookup adds one file
    per bucket until `compact` rewrites the index.
    """

    def __init__(self, table: VersionedTable, key: str, columns: Sequence[str]) -> None:
        self.table = table
        self.key = key
        self.columns = [key, *columns]
        self._folder = Folder(table.spark, f"{table.path}/ids")

    def find(self, incoming: DataFrame) -> DataFrame:
        """Return the materialized entries for the ids in `incoming`, shuffling only `incoming`."""
        with self.opened() as entries:
            return materialize(self.matching(entries, incoming))

    def matching(self, entries: DataFrame, incoming: DataFrame) -> DataFrame:
        """Semi-join `entries` to `incoming`, using a shuffle hash join to avoid a sort."""
        return entries.join(
            incoming.select(self.key).hint("shuffle_hash"), self.key, "left_semi"
        )

    @contextmanager
    def opened(self) -> Iterator[DataFrame]:
        """Bring the index up to date and yield all of its entries."""
        spark, layout = self.table.spark, self._layout()
        if not layout.exists("buckets"):
            layout.create_text("buckets", str(get_shuffle_partitions(spark)))
        with self._registered(layout) as table_name:
            self._catch_up(table_name, layout)
            yield spark.table(table_name)

    def compact(self, bucket_bytes: int = BUCKET_BYTES) -> None:
        """Rewrite the index as one file per bucket, adding buckets as needed for `bucket_bytes`.

        The new layout becomes active only once it is fully written. Does nothing if the index is
        already compact or has never been used.
        """
        spark = self.table.spark
        old_layout = self._layout()
        if not _last_indexed_version(old_layout):
            return
        file_sizes = [entry.size for entry in old_layout.files("entries")]
        num_buckets = max(
            _read_bucket_count(old_layout), math.ceil(sum(file_sizes) / bucket_bytes)
        )
        if len(file_sizes) <= num_buckets == _read_bucket_count(old_layout):
            return
        layout_dir = f"layouts/{uuid.uuid4().hex}"
        new_layout = Folder(spark, f"{self._folder.path}/{layout_dir}")
        new_layout.create_text("buckets", str(num_buckets))
        with self._registered(old_layout) as source, self._registered(
            new_layout
        ) as target:
            # Read as plain Parquet: a bucketed scan would skip the shuffle that merges the files.
            entries = spark.read.schema(spark.table(source).schema).parquet(
                f"{old_layout.path}/entries"
            )
            entries.repartition(num_buckets, self.key).write.insertInto(target)
        new_layout.create_text(f"indexed/{_last_indexed_version(old_layout)}", "")
        self._folder.create_text(
            f"in_force/{len(self._folder.names('in_force/*')):010d}", layout_dir
        )

    def superseded_folders(self) -> list[str]:
        """Return the entry folders that `compact` has replaced or left incomplete."""
        entry_dirs = self._folder.names("entries") + self._folder.names(
            "layouts/*/entries"
        )
        paths = {f"{self._folder.path}/{name}" for name in entry_dirs}
        return sorted(paths - {f"{self._layout().path}/entries"})

    def _layout(self) -> Folder:
        """Return the active layout folder, which holds `entries`, `buckets` and `indexed`."""
        pointers = self._folder.names("in_force/*")
        layout_dir = self._folder.read_text(pointers[-1]) if pointers else ""
        return Folder(self.table.spark, f"{self._folder.path}/{layout_dir}")

    @contextmanager
    def _registered(self, layout: Folder) -> Iterator[str]:
        """Yield a temporary table name for a layout, as bucketing requires a catalog table."""
        spark = self.table.spark
        table_name = f"tillhouse_ids_{uuid.uuid4().hex}"
        entries_folder = Folder(spark, f"{layout.path}/entries")
        entries_folder.create()
        schema = self.table.read(()).select(self.columns).schema
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({self.key}) INTO {_read_bucket_count(layout)} BUCKETS LOCATION {{path}}",
            path=entries_folder.uri(),
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _catch_up(self, table_name: str, layout: Folder) -> None:
        indexed_version = _last_indexed_version(layout)
        if indexed_version >= self.table.version:
            return
        added = self.table.read_added(since=indexed_version).select(self.columns)
        added = added.repartition(_read_bucket_count(layout), self.key)
        if indexed_version:
            existing = self.matching(self.table.spark.table(table_name), added)
            conditions = [
                added[column].eqNullSafe(existing[column])
                for column in self.columns[1:]
            ]
            added = added.join(
                existing, [added[self.key] == existing[self.key], *conditions], "anti"
            )
        added.write.insertInto(table_name)
        layout.create_text(f"indexed/{self.table.version}", "")


def _read_bucket_count(layout: Folder) -> int:
    return int(layout.read_text("buckets"))


def _last_indexed_version(layout: Folder) -> int:
    """Return the latest table version indexed in `layout`, or 0 if there is none."""
    markers = layout.names("indexed/*")
    return max((int(marker.removeprefix("indexed/")) for marker in markers), default=0)
