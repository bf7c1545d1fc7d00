"""A landing directory where an upstream Spark job writes raw rows for a streaming query."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import Dataset
from tillhouse.sources.filesystem import Folder


class Inbox:
    """A landing zone for raw Parquet data, with one directory per dataset and delivery."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def deliver(self, dataset: Dataset, raw_df: DataFrame) -> None:
        """Append loads with a single rename, so a micro-batch never sees a partial delivery."""
        commit = self.prepare(dataset, raw_df)
        commit()

    def prepare(self, dataset: Dataset, raw_df: DataFrame) -> Callable[[], None]:
        """Stage a delivery in a directory hidden from streams and return its commit callback."""
        folder = self._folder(dataset)
        name = f"delivery-{uuid.uuid4().hex}"
        raw_df.to(dataset.raw_schema).write.parquet(f"{folder.path}/_{name}")
        return lambda: folder.rename(f"_{name}", name)

    def read(self, dataset: Dataset, load_dates: Collection[date]) -> DataFrame:
        """Read all rows for `load_dates`. Parquet statistics let Spark skip other deliveries."""
        reader = self.spark.read.schema(dataset.raw_schema)
        df = reader.parquet(self._folder(dataset).path, recursiveFileLookup=True)
        return df.filter(df["load_date"].isin(list(load_dates)))

    def stream(self, dataset: Dataset) -> DataFrame:
        reader = self.spark.readStream.schema(dataset.raw_schema)
        return reader.parquet(self._folder(dataset).path, recursiveFileLookup=True)

    def _folder(self, dataset: Dataset) -> Folder:
        folder = Folder(self.spark, f"{self.root}/{dataset.name}")
        folder.create()
        return folder
