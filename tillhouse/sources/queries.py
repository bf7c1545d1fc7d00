"""Queries that land the extract in `extract_dir` as bronze files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.datasets import (
    ALL_DATASETS,
    CLICKSTREAM,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from tillhouse.operators.frames import union_all
from tillhouse.session import map_concurrently
from tillhouse.sources.bronze import Bronze, partition_path_column
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lake import Lake


def land_bronze_files(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Land all four raw datasets in the date-partitioned layout and summarize each directory."""
    extract = Extract(spark, extract_dir)
    bronze = Lake.temporary(spark).bronze

    def land_and_summarize(dataset: Dataset) -> DataFrame:
        return _summarize_folders(_round_trip(extract, bronze, dataset), dataset)

    return union_all(map_concurrently(spark, land_and_summarize, ALL_DATASETS))


def landed_order_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the raw orders as date-partitioned CSV with headers and read them back."""
    return _round_trip(
        Extract(spark, extract_dir), Lake.temporary(spark).bronze, ORDERS
    )


def landed_page_view_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the raw page views as date-partitioned JSON Lines and read them back."""
    return _round_trip(
        Extract(spark, extract_dir), Lake.temporary(spark).bronze, CLICKSTREAM
    )


def scan_orders_csv(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the daily order files, applying the schema by position; malformed values become null."""
    return _prepare_bronze_files(spark, extract_dir, ORDERS).read(ORDERS)


def scan_products_csv(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the unpartitioned product catalog file, applying the schema by position."""
    return _prepare_bronze_files(spark, extract_dir, PRODUCTS).read(PRODUCTS)


def scan_customers_csv(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the daily customer files as strings, taking column names from the header."""
    return _prepare_bronze_files(spark, extract_dir, CUSTOMERS).read(CUSTOMERS)


def scan_clickstream_json(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the daily page-view files by field name; malformed lines become all-null rows."""
    return _prepare_bronze_files(spark, extract_dir, CLICKSTREAM).read(CLICKSTREAM)


def scan_day_partition(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Land all daily order files, then read only the latest partition by its path."""
    bronze = _prepare_bronze_files(spark, extract_dir, ORDERS)
    return bronze.read(ORDERS, bronze.delivered_days(ORDERS)[-1:])


def _prepare_bronze_files(
    spark: SparkSession, extract_dir: str, dataset: Dataset
) -> Bronze:
    bronze = Lake.temporary(spark).bronze
    bronze.land_lines(dataset, Extract(spark, extract_dir).read_lines(dataset))
    return bronze


def _round_trip(extract: Extract, bronze: Bronze, dataset: Dataset) -> DataFrame:
    bronze.land(dataset, extract.read(dataset))
    return bronze.read(dataset)


def _summarize_folders(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows, non-empty cells and characters per directory to reconcile with the source."""
    lengths = [coalesce(F.length(name), lit(0)) for name in dataset.text_columns]
    numeric_cols = [
        name for name in dataset.columns if name not in dataset.text_columns
    ]
    non_empty = [length > 0 for length in lengths] + [
        col(name).isNotNull() for name in numeric_cols
    ]
    group_cols = [
        partition_path_column(dataset).alias("folder"),
        lit(dataset.name).alias("dataset"),
    ]
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        F.sum(sum(flag.cast("int") for flag in non_empty)).alias("filled_cells"),
        F.sum(sum(lengths)).alias("text_length"),
    )
