"""Data quality checks that the staging models and marts must pass after every build."""

from __future__ import annotations

from tillhouse.plans.staging import ORDER_STATUSES
from tillhouse.quality.checks import (
    Check,
    accepted_values,
    not_null,
    positive_amount,
    unique,
)

# The key column of each model. It must be non-null, and unique in every model except
# stg_customers, which has one row per customer per snapshot.
MODEL_KEYS = {
    "stg_orders": "order_id",
    "stg_customers": "customer_id",
    "stg_clickstream": "event_id",
    "dim_customers": "customer_sk",
    "dim_products": "product_id",
    "fact_orders": "order_id",
    "fct_daily_metrics": "order_date",
}

# Columns that must be non-null in addition to the key.
REQUIRED_COLUMNS = {
    "stg_orders": ("customer_id", "total_amount"),
    "stg_customers": ("email",),
    "stg_clickstream": ("session_id",),
    "dim_customers": ("customer_id", "is_current"),
    "dim_products": ("product_category",),
    "fact_orders": ("customer_id", "total_amount"),
    "fct_daily_metrics": ("daily_gmv", "rolling_7d_gmv"),
}

ACCEPTED_STATUS_CHECK = accepted_values("stg_orders", "status", ORDER_STATUSES)
POSITIVE_AMOUNT_CHECK = positive_amount("fact_orders", "total_amount")
UNIQUE_KEY_CHECKS = tuple(
    unique(model, key) for model, key in MODEL_KEYS.items() if model != "stg_customers"
)
NOT_NULL_CHECKS = tuple(
    not_null(model, column)
    for model, key in MODEL_KEYS.items()
    for column in (key, *REQUIRED_COLUMNS[model])
)

MODEL_CHECKS: tuple[Check, ...] = (
    *UNIQUE_KEY_CHECKS,
    *NOT_NULL_CHECKS,
    ACCEPTED_STATUS_CHECK,
    POSITIVE_AMOUNT_CHECK,
)
