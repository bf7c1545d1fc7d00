"""Publish the staging views and rebuild the marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.datasets import CUSTOMERS, DAILY_DATASETS, Dataset
from tillhouse.dates import date_span
from tillhouse.functions.money import MONEY
from tillhouse.operators.dedup import count_distinct_marked, mark_unique_keys
from tillhouse.plans import metrics, star
from tillhouse.plans.shop import Shop
from tillhouse.plans.staging import STAGING_MODELS, build_staging_query
from tillhouse.quality.suite import MODEL_KEYS
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.catalog import create_or_alter_view
from tillhouse.sources.lake import Lake, publish_view
from tillhouse.sources.load_table import LoadPartitionedTable
from tillhouse.sources.scratch import materialize_all

STAGING_VIEWS = {f"stg_{dataset.name}": dataset for dataset in DAILY_DATASETS}
MARTS = ("dim_customers", "dim_products", "fact_orders", "fct_daily_metrics")

_AMOUNT_COLUMNS = {
    "stg_orders": "total_amount",
    "fact_orders": "total_amount",
    "fct_daily_metrics": "daily_gmv",
}

Models = dict[str, DataFrame]
CleanedTables = Mapping[Dataset, DataFrame]


def read_silver_tables(lake: Lake) -> CleanedTables:
    """Read the lake's silver tables in full, keyed by dataset."""
    tables = map_concurrently(
        lake.spark, LoadPartitionedTable.read, map(lake.silver, DAILY_DATASETS)
    )
    return dict(zip(DAILY_DATASETS, tables))


def clean_extract(
    shop: Shop, reused: Sequence[Dataset] = DAILY_DATASETS
) -> CleanedTables:
    """Build an extract's silver tables without a lake, materializing `reused` ones in scratch."""
    silver_tables = {dataset: shop.silver(dataset) for dataset in DAILY_DATASETS}
    return silver_tables | dict(
        zip(reused, materialize_all(*map(silver_tables.get, reused)))
    )


def publish_staging(silver_tables: CleanedTables) -> Models:
    """Publish stg_orders, stg_clickstream and stg_customers as views over the silver tables."""
    return {
        name: publish_view(name, STAGING_MODELS[dataset](silver_tables[dataset]))
        for name, dataset in STAGING_VIEWS.items()
    }


def build_marts(
    lake: Lake,
    silver_tables: CleanedTables | None = None,
    publish: Callable[..., DataFrame] | None = None,
) -> Models:
    """Publish the staging views, rebuild the four marts, and return all seven models by name.

    Reads the lake's silver layer unless `silver_tables` supplies another source, such as a
    warehouse's landing tables. Each mart reads its upstream marts from storage and keeps its
    previous data until its own build succeeds. The facts are partitioned by order date. `publish`
    overrides `Lake.publish_table`, for example to add retries.
    """
    if lake.database:
        register_staging(lake)
    silver_tables, publish = (
        silver_tables or read_silver_tables(lake),
        publish or lake.publish_table,
    )
    views = publish_staging(silver_tables)
    orders = views["stg_orders"]
    customers, products, date_range = run_concurrently(
        lake.spark,
        lambda: publish("dim_customers", star.dim_customers(views["stg_customers"])),
        lambda: publish("dim_products", star.dim_products(orders)),
        lambda: date_span(silver_tables[CUSTOMERS]),
    )
    facts = publish(
        "fact_orders", star.fact_orders(orders, customers, date_range), "order_date"
    )
    daily_metrics = publish("fct_daily_metrics", metrics.fct_daily_metrics(facts))
    return views | dict(zip(MARTS, (customers, products, facts, daily_metrics)))


def open_models(lake: Lake) -> Models:
    """Make the models of an already built lake queryable by name in this session."""
    tables = {name: publish_view(name, lake.mart(name).read()) for name in MARTS}
    return publish_staging(read_silver_tables(lake)) | tables


def register_staging(lake: Lake) -> None:
    """Create persistent staging views in the lake's database. They reflect each new load."""
    for name, dataset in STAGING_VIEWS.items():
        query = build_staging_query(dataset, lake.silver(dataset).query())
        create_or_alter_view(lake.spark, lake.database, name, query)


def register_models(lake: Lake) -> None:
    """Register all seven models of an already built lake in its database."""
    register_staging(lake)
    for name in MARTS:
        lake.register_mart(name)


def summarize_model(
    model_name: str, df: DataFrame, *group_columns: Column
) -> DataFrame:
    """Return a model's row count, distinct key count and total amount (if any) for each group."""
    key = "product_sk" if model_name == "dim_products" else MODEL_KEYS[model_name]
    distinct_keys = count_distinct(key)
    if model_name == "dim_customers":
        # These keys are long and rarely duplicated, so their hashes are much cheaper to shuffle.
        df = mark_unique_keys(df, [key])
        distinct_keys = count_distinct_marked(key)
    return df.groupBy(*group_columns).agg(
        count("*").alias("row_count"),
        distinct_keys.alias("distinct_keys"),
        F.sum(_AMOUNT_COLUMNS.get(model_name, lit(None).cast(MONEY))).alias("amount"),
    )
