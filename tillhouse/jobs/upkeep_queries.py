"""Queries that run publishing, erasure and retention on an extract, using a temporary lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.datasets import (
    CLICKSTREAM,
    CUSTOMERS,
    DAILY_DATASETS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from tillhouse.dates import distinct_dates, latest_load_date
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.times import date_of
from tillhouse.jobs import erasure, load, marts, retention
from tillhouse.operators.dedup import count_distinct_marked, mark_unique_keys
from tillhouse.operators.frames import prepend_labels, to_client_types, union_all
from tillhouse.plans.shop import Shop
from tillhouse.quality import quarantine
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.catalog import temporary_database
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.load_table import LoadPartitionedTable
from tillhouse.sources.parquet import append_partitioned
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_MODEL_TIME_COLUMNS = {
    "stg_orders": "order_date",
    "stg_customers": "updated_at",
    "stg_clickstream": "event_date",
    "dim_customers": "valid_from",
    "fact_orders": "order_date",
    "fct_daily_metrics": "order_date",
}


def share_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the persistent staging views from a new session, before and after a new load."""
    extract = Extract(spark, folder)
    latest_date = _latest_extract_load_date(extract, *DAILY_DATASETS)
    with temporary_database(spark) as database:
        lake = replace(Lake.temporary(spark), database=database)
        _store(lake, extract, DAILY_DATASETS, col("load_date") < latest_date)
        marts.register_staging(lake)
        published_df = _summarize_in_new_session(
            lake, "published", *marts.STAGING_VIEWS
        )
        _store(lake, extract, DAILY_DATASETS, col("load_date") == latest_date)
        return published_df.union(
            _summarize_in_new_session(lake, "loaded", *marts.STAGING_VIEWS)
        )


def swap_in_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each mart from a new session after a simulated rebuild failure and after retry."""
    extract = Extract(spark, folder)
    failure_summaries = []
    cleaned_dfs = marts.clean_extract(
        Shop(extract, sift=True), reused=[ORDERS, CUSTOMERS]
    )
    is_prior_load = col("load_date") < _latest_extract_load_date(
        extract, ORDERS, CUSTOMERS
    )

    def write_then_fail(*args) -> None:
        append_partitioned(*args)
        raise InterruptedError("the drill stops this write before it takes effect")

    def fail_then_retry_publish(
        name: str, df: DataFrame, *date_column: str
    ) -> DataFrame:
        try:
            lake.publish_table(name, df, *date_column, write=write_then_fail)
        except InterruptedError as error:
            log.warning("rebuilding %s failed: %s", name, error)
            failure_summaries.append(_summarize_in_new_session(lake, "failed", name))
        return lake.publish_table(name, df, *date_column)

    with temporary_database(spark) as database:
        lake = replace(Lake.temporary(spark), database=database)
        marts.build_marts(
            lake,
            {dataset: df.filter(is_prior_load) for dataset, df in cleaned_dfs.items()},
        )
        marts.build_marts(lake, cleaned_dfs, fail_then_retry_publish)
        return union_all(
            [
                *failure_summaries,
                _summarize_in_new_session(lake, "rebuilt", *marts.MARTS),
            ]
        )


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write seven tables, apply the erasure requests, and summarize remaining rows per customer."""
    extract = Extract(spark, folder)
    lake = Lake.temporary(spark)
    validation_root = lake.screened_root

    def load_and_build() -> None:
        load.load_extract(lake, extract)
        marts.build_marts(lake)

    def quarantine_bad_lines(dataset: Dataset) -> LoadPartitionedTable:
        invalid_df = quarantine.validate_and_write_lines(
            extract.read_lines(dataset), dataset, validation_root
        ).quarantined
        return LoadPartitionedTable(
            spark,
            quarantine.validation_output_paths(validation_root, dataset)[1],
            invalid_df.schema,
        )

    _, rejected_orders, bad_line_tables = run_concurrently(
        spark,
        load_and_build,
        lambda: quarantine.quarantine_orders(extract.read(ORDERS), validation_root),
        lambda: map_concurrently(spark, quarantine_bad_lines, DAILY_DATASETS),
    )
    erasure.erase_customers(lake, extract.read_erasure_requests())

    rejected_orders = LoadPartitionedTable(
        spark, quarantine.rejected_orders_path(validation_root), rejected_orders.schema
    )
    null_customer_id = lit(None).cast("string").alias("customer_id")
    tables = {
        **{
            f"silver_{dataset.name}": df
            for dataset, df in marts.read_silver_tables(lake).items()
        },
        **{name: lake.mart(name).read() for name in ("dim_customers", "fact_orders")},
        "quarantine_rejected_orders": rejected_orders.read().select("customer_id"),
        "quarantine_bad_lines": union_all(
            table.read().select(null_customer_id) for table in bad_line_tables
        ),
    }

    def summarize_by_customer(name: str, df: DataFrame) -> DataFrame:
        key_count = (
            count_distinct("customer_sk") if "customer_sk" in df.columns else lit(None)
        )
        if name == "dim_customers":
            df = mark_unique_keys(df, ["customer_sk"])
            key_count = count_distinct_marked("customer_sk")
        amount = F.sum("total_amount") if "total_amount" in df.columns else lit(None)
        totals_df = df.groupBy("customer_id").agg(
            count("*").alias("row_count"),
            key_count.cast("long").alias("customer_keys"),
            amount.cast("double").alias("amount"),
        )
        return prepend_labels(totals_df, table_name=name)

    return union_all(summarize_by_customer(name, df) for name, df in tables.items())


def expire_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Run the retention job before and after the latest load; count retained and expired views."""
    extract = Extract(spark, folder)
    lake = Lake.temporary(spark)
    latest_date = _latest_extract_load_date(extract, CLICKSTREAM)
    load_date = col("load_date")
    for run_date, load_filter in (
        (latest_date - timedelta(1), load_date < latest_date),
        (latest_date, load_date == latest_date),
    ):
        _store(lake, extract, [CLICKSTREAM], load_filter)
        retention.expire_page_views(lake, run_date)

    retained_df = lake.silver(CLICKSTREAM).read().withColumn("kept_views", lit(1))
    return (
        union_all([retained_df, retention.expired_counts(lake).read()])
        .groupBy(*retention.TRAFFIC_GROUP)
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("kept_views", "expired_views"))
        )
    )


def _latest_extract_load_date(extract: Extract, *datasets: Dataset) -> date:
    return latest_load_date(
        union_all(extract.read(dataset).select("load_date") for dataset in datasets)
    )


def _store(
    lake: Lake, extract: Extract, datasets: Sequence[Dataset], load_filter: Column
) -> None:
    def store_dataset(dataset: Dataset) -> None:
        raw_df = extract.read(dataset).filter(load_filter)
        now = datetime.now(timezone.utc)
        products_df = extract.read(PRODUCTS)
        load.store_loads(
            lake, dataset, raw_df, distinct_dates(raw_df), products_df, now, sift=True
        )

    map_concurrently(lake.spark, store_dataset, datasets)


def _summarize_in_new_session(lake: Lake, stage: str, *models: str) -> DataFrame:
    """Read each model by its catalog name in a new session and return its metrics by date."""
    reader_session = lake.spark.newSession()

    def summarize_by_date(model: str) -> DataFrame:
        row_date = date_of(_MODEL_TIME_COLUMNS.get(model, lit(None))).alias("row_date")
        summary_df = marts.summarize_model(
            model, reader_session.table(f"{lake.database}.{model}"), row_date
        )
        return prepend_labels(summary_df, stage=stage, model=model)

    return materialize(to_client_types(union_all(map(summarize_by_date, models))))
