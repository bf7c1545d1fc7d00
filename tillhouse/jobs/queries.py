"""Run the batch jobs on the extract in `folder`, using a temporary lake for storage.

Every result is read back from the job's stored output, not from the plan that produced it.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, DAILY_DATASETS, ORDERS, Dataset
from tillhouse.dates import DateRange, latest_load_date
from tillhouse.functions.pages import CONVERSION, is_page_type
from tillhouse.functions.times import date_of
from tillhouse.jobs import compaction, daily, marts
from tillhouse.operators.calendar import with_date_lookups
from tillhouse.operators.frames import prepend_labels, to_client_types, union_all
from tillhouse.plans import metrics, staging, star
from tillhouse.plans.shop import open_shop
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lake import Lake, publish_view
from tillhouse.sources.object_store import ObjectStore
from tillhouse.sources.parquet import append_partitioned
from tillhouse.sources.scratch import materialize, scratch_path
from tillhouse.sources.versioned import VersionedTable

_WEEK = timedelta(days=7)


def appended_order_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Append earlier loads, then the latest, to plain Parquet and summarize each order date."""
    shop = open_shop(spark, folder)
    path = f"{scratch_path(spark, 'append')}/orders"
    silver_orders = shop.silver(ORDERS)
    is_latest_load = col("load_date") == latest_load_date(shop.raw(ORDERS))
    for batch in (
        silver_orders.filter(~is_latest_load),
        silver_orders.filter(is_latest_load),
    ):
        append_partitioned(batch, path, ["order_date"])
    stored_orders = spark.read.schema(silver_orders.schema).parquet(path)
    return stored_orders.groupBy("order_date").agg(
        _row_count(), count_distinct("load_date").alias("loads"), _amount(ORDERS)
    )


def compact_silver_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write page views as if appended daily, compact them, and summarize each partition."""
    table = VersionedTable(spark, scratch_path(spark, "page-views"), "event_date")
    compaction.append_by_load(
        table, materialize(open_shop(spark, folder).silver(CLICKSTREAM))
    )
    files_before = _file_counts(table)
    compaction.compact(table)
    partition_stats = (
        table.read()
        .groupBy("event_date")
        .agg(
            _row_count(),
            count_distinct("event_id").alias("distinct_events"),
            count_distinct("load_date").alias("loads"),
        )
    )
    return with_date_lookups(
        partition_stats,
        "event_date",
        files_before=files_before,
        files_after=_file_counts(table),
    )


def latest_orders_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest state of each order as the view latest_orders, and query it by name."""
    return to_client_types(
        publish_view("latest_orders", open_shop(spark, folder).latest_orders())
    )


def current_products_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one row per product as the table dim_products_current, and query it by name."""
    shop = open_shop(spark, folder)
    products = star.dim_products_current(shop.latest_orders(), shop.catalog())
    return to_client_types(
        Lake.temporary(spark).publish_table("dim_products_current", products)
    )


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three views and four tables, and return one summary row per model."""

    def summarize(model_name: str, df: DataFrame) -> DataFrame:
        totals = marts.summarize_model(model_name, df)
        return prepend_labels(
            totals,
            model=model_name,
            kind="table" if model_name in marts.MARTS else "view",
        )

    silver_tables = marts.clean_extract(
        open_shop(spark, folder, sift=True), reused=[ORDERS, CUSTOMERS]
    )
    models = marts.build_marts(Lake.temporary(spark), silver_tables)
    return to_client_types(
        union_all(summarize(model_name, df) for model_name, df in models.items())
    )


def _delivered_days(lake: Lake) -> list[date]:
    return sorted(set().union(*map(lake.bronze.delivered_days, DAILY_DATASETS)))


def _run_pipeline(lake: Lake, load_dates: list[date]) -> marts.Models:
    return (
        daily.run_day(lake, load_dates[0], load_dates[-1]).models
        if load_dates
        else marts.build_marts(lake)
    )


def _silver_rows(df: DataFrame) -> DataFrame:
    return df.drop("ingested_at")


def _group_by_load_and_date(df: DataFrame, dataset: Dataset) -> GroupedData:
    row_date = date_of(dataset.time_column).alias("row_date")
    return prepend_labels(df, dataset=dataset.name).groupBy(
        "dataset", "load_date", row_date
    )


def _row_count() -> Column:
    return count("*").alias("row_count")


def _amount(dataset: Dataset) -> Column:
    total = F.sum("total_amount") if dataset is ORDERS else lit(None).cast("double")
    return total.alias("amount")


def _file_counts(table: VersionedTable) -> dict[date | None, int]:
    return {day: len(sizes) for day, sizes in table.file_sizes().items()}
