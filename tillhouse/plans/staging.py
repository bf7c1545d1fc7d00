"""Staging layer: conform silver data to the warehouse's column names, types and widths.

Each model is a filter and a projection, so it costs nothing to keep as a view. Columns are
defined as SQL expressions shared by the DataFrames and the persistent views. Extra columns
listed in `keep`, usually `load_date`, are passed through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, Dataset
from tillhouse.functions.money import money_sql
from tillhouse.functions.text import (
    CATEGORY_WIDTH,
    ID_WIDTH,
    LABEL_WIDTH,
    NAME_WIDTH,
    URL_WIDTH,
    email_sql,
    truncate_sql,
    status_sql,
)
from tillhouse.operators.frames import filter_not_null

# Accepted order statuses.
ORDER_STATUSES = ("COMPLETED", "PENDING", "CANCELLED", "REFUNDED")
COMPLETED, PENDING, CANCELLED, REFUNDED = ORDER_STATUSES

_ORDER_EXPRS = {
    "quantity": "quantity",
    "unit_price": money_sql("unit_price"),
    "total_amount": money_sql("total_amount"),
    "status": status_sql("status"),
}
_PROFILE_EXPRS = {
    "first_name": "trim(first_name)",
    "last_name": "trim(last_name)",
    "email": email_sql("email"),
    "customer_tier": "trim(tier)",
    "city": "trim(city)",
}
CUSTOMER_ATTRIBUTES = tuple(_PROFILE_EXPRS)


def _id_exprs(*names: str) -> dict[str, str]:
    return {name: truncate_sql(name, ID_WIDTH) for name in names}


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


_STAGING_COLUMNS = {
    ORDERS: {
        **_id_exprs(*ORDERS.required),
        "product_name": truncate_sql("product_name", NAME_WIDTH),
        "product_category": truncate_sql("product_category", CATEGORY_WIDTH),
        **_ORDER_EXPRS,
        **_identity_mapping("is_high_value_order", "order_timestamp", "order_date"),
    },
    CUSTOMERS: {
        **_id_exprs("customer_id"),
        **_PROFILE_EXPRS,
        **_identity_mapping("updated_at"),
    },
    CLICKSTREAM: {
        **_id_exprs("event_id", "session_id", "customer_id"),
        "page_url": truncate_sql("url", URL_WIDTH),
        "device_type": truncate_sql("device", LABEL_WIDTH),
        "referral_source": truncate_sql("referral_source", LABEL_WIDTH),
        "page_type": truncate_sql("page_type", LABEL_WIDTH),
        **_identity_mapping("event_timestamp", "event_date"),
    },
}


def _aliased_expressions(column_exprs: Mapping[str, str]) -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in column_exprs.items()]


def _build_staging_model(
    dataset: Dataset, silver: DataFrame, keep: Sequence[str]
) -> DataFrame:
    return filter_not_null(silver, dataset.key).select(
        *_aliased_expressions(_STAGING_COLUMNS[dataset]), *keep
    )


def build_staging_query(dataset: Dataset, silver_query: str) -> str:
    """Build the SQL for a dataset's staging model, using `silver_query` as a subquery."""
    columns = ", ".join(
        f"{expr} AS {name}" for name, expr in _STAGING_COLUMNS[dataset].items()
    )
    return f"SELECT {columns} FROM ({silver_query}) WHERE {dataset.key} IS NOT NULL"


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def normalized_order_columns() -> list[Column]:
    """Return an order's quantity, amounts rounded to cents and normalized status."""
    return _aliased_expressions(_ORDER_EXPRS)


def trimmed_customer_attributes() -> list[Column]:
    """Return expressions for the trimmed `CUSTOMER_ATTRIBUTES` of a silver row."""
    return _aliased_expressions(_PROFILE_EXPRS)


def stg_orders(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _build_staging_model(ORDERS, silver, keep)


def stg_customers(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _build_staging_model(CUSTOMERS, silver, keep)


def stg_clickstream(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _build_staging_model(CLICKSTREAM, silver, keep)


STAGING_MODELS = {
    ORDERS: stg_orders,
    CLICKSTREAM: stg_clickstream,
    CUSTOMERS: stg_customers,
}
