"""Storage locations for the layers of a shop's lakehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS, SILVER_SCHEMAS, Dataset
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.catalog import create_or_alter_view, build_parquet_query
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.load_table import LoadPartitionedTable
from tillhouse.sources.parquet import append_partitioned
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.versioned import PartitionWriter, VersionedTable


@dataclass(frozen=True)
class Lake:
    """Raw files (bronze), cleaned tables (silver) and marts, each under its own root.

    If `database` is set, published models are also registered there as views for other sessions.
    """

    spark: SparkSession
    bronze_root: str
    silver_root: str
    marts_root: str
    database: str | None = None

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Return a lake that uses the raw, silver and marts directories under `root`."""
        return cls(spark, f"{root}/raw", f"{root}/silver", f"{root}/marts")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory."""
        return cls.under(spark, scratch_path(spark, "lake"))

    def is_loaded(self) -> bool:
        """Return whether any data has been loaded into the silver layer."""
        return Folder(self.spark, self.silver_root).exists()

    @property
    def bronze(self) -> Bronze:
        return Bronze(self.spark, self.bronze_root)

    def silver(self, dataset: Dataset) -> LoadPartitionedTable:
        """Return the silver table containing all loads of a daily dataset."""
        table_name = "customers_history" if dataset is CUSTOMERS else dataset.name
        path = f"{self.silver_root}/{table_name}"
        return LoadPartitionedTable(
            self.spark, path, SILVER_SCHEMAS[dataset], dataset.date_column
        )

    @property
    def customer_snapshot_path(self) -> str:
        return f"{self.silver_root}/customers"

    def customer_snapshot(self) -> DataFrame:
        """Read the cleaned customer snapshot from the latest load."""
        reader = self.spark.read.schema(SILVER_SCHEMAS[CUSTOMERS])
        return reader.parquet(self.customer_snapshot_path)

    def mart_path(self, name: str) -> str:
        return f"{self.marts_root}/{name}"

    @property
    def screened_root(self) -> str:
        """Root path for rows accepted or quarantined by data quality screening."""
        return self.mart_path("screened")

    def mart(self, name: str, date_column: str | None = None) -> VersionedTable:
        """Open the latest version of a mart."""
        return VersionedTable(self.spark, self.mart_path(name), date_column)

    def publish_table(
        self,
        name: str,
        df: DataFrame,
        date_column: str | None = None,
        write: PartitionWriter = append_partitioned,
    ) -> DataFrame:
        """Write a full new version of a mart, then atomically switch readers to it."""
        mart = self.mart(name, date_column)
        mart.overwrite(df, write)
        if self.database:
            self.register_mart(name)
        return publish_view(name, mart.read())

    def register_mart(self, name: str) -> None:
        """Point the mart's view in `database` to its latest version."""
        mart = self.mart(name)
        data_path = next(
            (f"{mart.path}/data/{update_dir}" for update_dir in mart.updates), None
        )
        query = build_parquet_query(self.spark, data_path, mart.schema)
        create_or_alter_view(self.spark, self.database, name, query)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as a temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
