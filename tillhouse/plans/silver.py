"""Silver layer: deduplicate, validate and enrich each daily load.

Loads are cleaned independently, so many can be processed in one pass and a record delivered on
two days appears twice. `tillhouse.plans.current` deduplicates across loads.

With `sift`, only potential duplicates are shuffled. The result is the same, but the raw data is
scanned three times, which suits Parquet better than text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, Dataset
from tillhouse.functions.pages import page_type
from tillhouse.functions.times import date_of, parse_time
from tillhouse.operators.dedup import (
    ascending,
    first_per_key,
    split_possible_duplicates,
)
from tillhouse.operators.frames import move_columns_first

HIGH_VALUE_THRESHOLD = 100.0


def with_parsed_time(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the dataset's time column as a timestamp, keeping rows that fail to parse."""
    return raw_df.withColumn(dataset.time_column, parse_time(dataset.time_column))


def _dedup_priority_columns(dataset: Dataset) -> list[str]:
    return [dataset.time_column, *(["total_amount"] if dataset is ORDERS else [])]


def dedup_order(dataset: Dataset) -> list[Column]:
    """Return the dedup sort order: latest time, largest amount (orders), then other columns."""
    priority_cols = _dedup_priority_columns(dataset)
    tiebreakers = [
        name for name in dataset.columns if name not in (dataset.key, *priority_cols)
    ]
    return [*map(desc_nulls_last, priority_cols), *ascending(tiebreakers)]


def deduplicate_within_load(
    raw_df: DataFrame, dataset: Dataset, sift: bool = False
) -> DataFrame:
    """Parse timestamps and keep the top-ranked row per key and load. Null keys form one group."""
    keys = [dataset.key, "load_date"]
    if not sift:
        return first_per_key(
            with_parsed_time(raw_df, dataset), keys, dedup_order(dataset)
        )
    unique_df, candidates_df = split_possible_duplicates(raw_df, keys)
    # Rebalance by load date, or every task would write some of a load's few deduplicated rows.
    deduped_df = deduplicate_within_load(candidates_df, dataset).hint(
        "rebalance", "load_date"
    )
    return with_parsed_time(unique_df, dataset).unionByName(deduped_df)


def is_valid_order() -> Column:
    """Return a null-safe predicate that is true for orders with an ID and a positive amount."""
    return col("order_id").isNotNull() & (col("total_amount") > 0).eqNullSafe(True)


def valid_orders(raw_df: DataFrame, sift: bool = False) -> DataFrame:
    """Deduplicate orders within each load, drop invalid ones and add `order_date`.

    Validation deliberately runs after deduplication: a newer, invalid record such as a reversal
    removes the order instead of letting a stale version through.
    """
    valid_df = deduplicate_within_load(raw_df, ORDERS, sift).filter(is_valid_order())
    return valid_df.withColumn("order_date", date_of("order_timestamp"))


def with_product(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join catalog attributes. Unknown products get nulls; duplicate catalog rows fan out.

    There is no broadcast hint. Spark broadcasts the catalog while its stored size is below
    `spark.sql.autoBroadcastJoinThreshold`; above that it shuffles and splits skewed partitions.
    """
    products = catalog.withColumnsRenamed(
        {"name": "product_name", "category": "product_category"}
    )
    return move_columns_first(
        orders.join(products, "product_id", "left"), *orders.columns
    )


def with_high_value_flag(
    orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Flag orders whose unrounded amount is at or above the threshold."""
    is_high_value = (col("total_amount") >= threshold).eqNullSafe(True)
    return orders.withColumn("is_high_value_order", is_high_value)


def with_page_attributes(page_views: DataFrame) -> DataFrame:
    """Add `event_date` and `page_type` to page views with parsed timestamps."""
    return page_views.withColumns(
        {"event_date": date_of("event_timestamp"), "page_type": page_type("url")}
    )


def all_page_views(raw_df: DataFrame) -> DataFrame:
    """Convert raw page views to the silver schema without deduplicating them."""
    return with_page_attributes(with_parsed_time(raw_df, CLICKSTREAM))


def silver_orders(
    raw_df: DataFrame, catalog: DataFrame, sift: bool = False
) -> DataFrame:
    return with_high_value_flag(with_product(valid_orders(raw_df, sift), catalog))


def silver_clickstream(raw_df: DataFrame, sift: bool = False) -> DataFrame:
    return with_page_attributes(deduplicate_within_load(raw_df, CLICKSTREAM, sift))


def silver_customers(raw_df: DataFrame, sift: bool = False) -> DataFrame:
    return deduplicate_within_load(raw_df, CUSTOMERS, sift)


def clean(
    dataset: Dataset, raw_df: DataFrame, catalog: DataFrame, sift: bool = False
) -> DataFrame:
    """Apply the silver transformations for the given daily dataset."""
    if dataset is ORDERS:
        return silver_orders(raw_df, catalog, sift)
    return (
        silver_clickstream(raw_df, sift)
        if dataset is CLICKSTREAM
        else silver_customers(raw_df, sift)
    )


def nullify_unused_columns(
    raw_df: DataFrame, dataset: Dataset, through: str
) -> DataFrame:
    """Set the columns after `through` to null, for callers that do not need them.

    Every column is a deduplication tiebreaker, so Spark cannot prune any by itself. After time
    and amount, which are always kept, ties are broken in schema order, so a later column never
    affects the retained row's earlier values. Nullified columns are neither read nor shuffled.
    """
    # Orders always need product_id because it determines the fan-out of the catalog join.
    required_cols = (through, "product_id") if dataset is ORDERS else (through,)
    trailing = dataset.schema[max(map(dataset.columns.index, required_cols)) + 1 :]
    unused = [
        field
        for field in trailing
        if field.name not in _dedup_priority_columns(dataset)
    ]
    return raw_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in unused}
    )
