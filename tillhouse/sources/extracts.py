"""Read extracts: the shop's source data exported as Parquet tables in one directory.

`raw_<dataset>.parquet` contains parsed but uncleaned rows. The `*_file_lines.parquet` tables
contain additional source files as unparsed text, one row per line.
Every package's predefined queries take such a directory as input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, PRODUCTS, Dataset

LINE_TABLES = {
    ORDERS: "order_file_lines",
    CLICKSTREAM: "clickstream_file_lines",
    CUSTOMERS: "customer_file_lines",
    PRODUCTS: "product_file_lines",
}

ERASURE_REQUESTS = StructType([StructField("customer_id", StringType())])


class Extract:
    """Reader for an extract directory that mirrors the read methods of `Bronze`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, dataset: Dataset) -> DataFrame:
        return self._table(f"raw_{dataset.name}", dataset.raw_schema)

    def read_lines(self, dataset: Dataset) -> DataFrame:
        return self._table(LINE_TABLES[dataset], dataset.lines_schema)

    def read_erasure_requests(self) -> DataFrame:
        return self._table("erasure_requests", ERASURE_REQUESTS)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
