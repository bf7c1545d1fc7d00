"""Versioned Parquet tables with atomic updates, used for merge targets and marts.

An update writes new data directories alongside the existing ones, then commits a manifest listing
the active directories. Until the manifest exists, readers and retries see the previous version.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Container, Iterable
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import Folder
from tillhouse.sources.parquet import (
    append_partitioned,
    partition_date,
    read_partitions,
)

Dates = Container[date | None]
PartitionWriter = Callable[[DataFrame, str, list[str]], None]


class VersionedTable:
    """A single-writer table with atomic updates, optionally partitioned by date.

    The table opens at the latest version (0 for a new table), and each update increments it.
    A stream passes its batch ID as `version` and updates once per batch. This makes retries
    idempotent: a replayed batch reads the same snapshot, and its update is not applied twice.

    An update can also record lineage metadata: the `loads` it applied, which accumulate across
    versions, and the `source_version` of the upstream table it was computed from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self._folder = Folder(spark, path)
        self._may_repeat = version is not None
        self._open(self._newest_version() if version is None else version)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def dates(self) -> set[date | None]:
        """The partition dates that contain rows."""
        return {partition_date(folder) for folder in self._folders}

    @property
    def updates(self) -> set[str]:
        """The update directories under `data` that this version references."""
        return {folder.partition("/")[0] for folder in self._folders}

    @property
    def schema(self) -> StructType:
        return self._schema

    def dates_from(self, start_date: date) -> set[date]:
        return {day for day in self.dates if day is not None and day >= start_date}

    def dates_changed_since(self, version: int) -> set[date | None]:
        """Return the partition dates written or deleted after `version`."""
        previous = VersionedTable(self.spark, self.path, self.date_column, version)
        return set(map(partition_date, set(previous._folders) ^ set(self._folders)))

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read this version, optionally pruned to `dates`. Later updates do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        selected = [
            name
            for name in self._folders
            if dates is None or partition_date(name) in dates
        ]
        return read_partitions(self.spark, f"{self.path}/data", selected, self._schema)

    def read_added(self, since: int | None = None) -> DataFrame:
        """Read the rows written after version `since`, which defaults to the previous version."""
        since = self.version - 1 if since is None else since
        added_dirs = [
            name for name in self._folders if _parse_folder_version(name) > since
        ]
        return read_partitions(
            self.spark, f"{self.path}/data", added_dirs, self._schema
        )

    def overwrite(
        self,
        df: DataFrame,
        write: PartitionWriter = append_partitioned,
        *,
        loads: Iterable[date] = (),
        source_version: int = 0,
    ) -> None:
        self._publish(df, [], write, loads, source_version)

    def append(
        self, df: DataFrame, write: PartitionWriter = append_partitioned
    ) -> set[date | None]:
        """Append `df` to a partitioned table and return the partition dates written."""
        return self.replace_dates((), df, write)

    def replace_dates(
        self,
        dates: Dates,
        df: DataFrame,
        write: PartitionWriter = append_partitioned,
        *,
        loads: Iterable[date] = (),
    ) -> set[date | None]:
        """Drop the partitions for `dates`, append `df` and return the affected dates.

        `df` may also contain rows for other dates.
        """
        retained_dirs = [
            name for name in self._folders if partition_date(name) not in dates
        ]
        df = df.to(self._schema) if self.exists else df
        self._publish(df, retained_dirs, write, loads, self.source_version)
        return self.dates_changed_since(self.version - 1)

    def file_sizes(self) -> dict[date | None, list[int]]:
        """Return the size in bytes of each active data file, grouped by partition date."""
        active_dirs = set(self._folders)
        sizes: dict[date | None, list[int]] = {day: [] for day in self.dates}
        for update_dir in self.updates:
            for entry in self._folder.files(f"data/{update_dir}"):
                partition_dir = entry.path.removeprefix("data/").rpartition("/")[0]
                if partition_dir in active_dirs:
                    sizes[partition_date(partition_dir)].append(entry.size)
        return sizes

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by this or any later version, for retention cleanup."""
        all_dirs = self._folder.names("data/*/*=*") or self._folder.names("data/*")
        unreferenced = set(all_dirs) - {f"data/{folder}" for folder in self._folders}
        return sorted(
            f"{self.path}/{name}"
            for name in unreferenced
            if _parse_folder_version(name) <= self.version
        )

    def _newest_version(self) -> int:
        manifests = self._folder.names("versions/*.json")
        return int(PurePosixPath(manifests[-1]).stem) if manifests else 0

    def _open(self, version: int) -> None:
        self.version = version
        self.loads: set[date] = set()
        self.source_version = 0
        self._folders: list[str] = []
        if self.exists:
            manifest = json.loads(self._folder.read_text(_manifest_path(version)))
            self.loads = set(map(date.fromisoformat, manifest["loads"]))
            self.source_version = manifest["source_version"]
            self._folders = manifest["folders"]
            self._schema = StructType.fromJson(manifest["schema"])

    def _publish(
        self,
        df: DataFrame,
        retained_dirs: list[str],
        write: PartitionWriter,
        loads: Iterable[date],
        source_version: int,
    ) -> None:
        version = self.version + 1
        if not (self._may_repeat and self._folder.exists(_manifest_path(version))):
            added_dirs = self._write(
                df, f"update=v{version}-{uuid.uuid4().hex[:8]}", write
            )
            manifest = {
                "schema": df.schema.toNullable().jsonValue(),
                "folders": retained_dirs + added_dirs,
                "loads": sorted(map(str, self.loads.union(loads))),
                "source_version": source_version,
            }
            self._folder.create_text(_manifest_path(version), json.dumps(manifest))
        self._open(version)

    def _write(
        self, df: DataFrame, update_dir: str, write: PartitionWriter
    ) -> list[str]:
        target_path = f"{self.path}/data/{update_dir}"
        write(df, target_path, [self.date_column] if self.date_column else [])
        if self.date_column is None:
            return [update_dir]
        return [
            name.removeprefix("data/")
            for name in self._folder.names(f"data/{update_dir}/*=*")
        ]


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _parse_folder_version(folder: str) -> int:
    """Parse the version that wrote a data directory from its path."""
    return int(re.search(r"update=v(\d+)-", folder)[1])
