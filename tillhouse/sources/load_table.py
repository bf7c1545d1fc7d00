"""Parquet tables partitioned by daily load, with support for idempotent reloads."""

from __future__ import annotations

from collections.abc import Collection, Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null
from pyspark.sql.types import StructType

from tillhouse.sources.catalog import build_parquet_query
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.parquet import (
    NULL_PARTITION,
    truncate_partitions,
    partition_date,
    partitioned_writer,
    read_partitions,
)


class LoadPartitionedTable:
    """A table partitioned as `<date_column>=.../load_date=...`, or by `load_date` alone.

    Readers prune partitions by event date. Late-arriving rows from several loads can share that
    date, so the `load_date` level allows one load to be replaced without affecting the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitions = [date_column, "load_date"] if date_column else ["load_date"]
        self._folder = Folder(spark, path)

    def read(self, dates: Container[date | None] | None = None) -> DataFrame:
        """Read the table, optionally pruned to `dates` on the first partition column."""
        all_dirs = self._folder.names(f"{self.partitions[0]}=*")
        selected = [
            name for name in all_dirs if dates is None or partition_date(name) in dates
        ]
        return read_partitions(self.spark, self.path, selected, self.schema)

    def read_loads(self, load_dates: Collection[date]) -> DataFrame:
        """Read the rows for the given load dates."""
        return read_partitions(
            self.spark, self.path, self._paths_of(load_dates), self.schema
        )

    def query(self) -> str:
        """Return SQL that selects all rows, including those from future loads.

        Writes an empty placeholder file if the table has no loads yet.
        """
        if not self.loads():
            self.empty(
                ["/".join(f"{column}={NULL_PARTITION}" for column in self.partitions)]
            )
        return build_parquet_query(self.spark, self.path, self.schema)

    def dates(self) -> set[date | None]:
        """Return the distinct values of the first partition column."""
        return set(map(partition_date, self._folder.names(f"{self.partitions[0]}=*")))

    def loads(self) -> set[date]:
        """Return the load dates present in the table."""
        pattern = "/".join(f"{column}=*" for column in self.partitions)
        return {partition_date(name) for name in self._folder.names(pattern)} - {None}

    def empty(self, partition_dirs: Collection[str]) -> None:
        """Truncate the given partitions."""
        truncate_partitions(
            self.spark, self.path, partition_dirs, self.schema, self.partitions
        )

    def replace_loads(
        self, df: DataFrame, load_dates: Collection[date], gather: bool = True
    ) -> None:
        """Overwrite the loads for `load_dates` with `df`, leaving other loads unchanged.

        Idempotent, even after an interrupted call. Set `gather=False` to skip the rebalance if
        each load's rows are already concentrated in a few tasks.
        """
        df = df.select(*self.schema.names)
        existing_files = set(self._paths_of(load_dates, "/*.parquet"))
        # Append first-time loads to avoid an extra move of every partition. Overwrite if a killed
        # job left files in `_temporary`, because an append would commit those too.
        mode = (
            "overwrite"
            if existing_files or self._folder.exists("_temporary")
            else "append"
        )
        if gather and len(load_dates) == 1 and len(self.partitions) > 1:
            # Nearly all rows of a single load share a partition, so rebalance only the late rows.
            is_on_time = equal_null(*self.partitions)
            late_df = df.filter(~is_on_time).hint("rebalance", *self.partitions)
            df = df.filter(is_on_time).union(late_df)
        with partitioned_writer(
            df, self.partitions, gather and len(load_dates) > 1
        ) as writer:
            writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(
                self.path
            )
        if not existing_files:
            return

        # Dynamic overwrite only replaces partitions present in the new data. Overwrite partitions
        # that a corrected load no longer populates with an empty file.
        stale_files = existing_files.intersection(
            self._paths_of(load_dates, "/*.parquet")
        )
        self.empty({name.rpartition("/")[0] for name in stale_files})

    def _paths_of(self, load_dates: Collection[date], suffix: str = "") -> list[str]:
        if not load_dates:
            return []
        prefix = "".join(f"{column}=*/" for column in self.partitions[:-1])
        date_list = ",".join(map(str, load_dates))
        return self._folder.names(f"{prefix}load_date={{{date_list}}}{suffix}")
