"""Customer analytics: retention, loyalty, lifetime value and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    months_between,
    when,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.text import ID_WIDTH, fit
from tillhouse.functions.times import date_of, month_of
from tillhouse.operators import history
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.operators.graph import connected_components
from tillhouse.operators.ordered import (
    previous_non_null,
    running_row_number,
    running_total,
    with_running_aggregates,
)
from tillhouse.operators.ranks import with_quantile_scores
from tillhouse.plans.staging import COMPLETED, has_status
from tillhouse.sources.scratch import materialize


def _active_periods(stg_orders: DataFrame, period: Column) -> DataFrame:
    """Return each `period` in which a customer ordered, with their `first_period`.

    Deduplicating first limits each customer's window partition to one row per period.
    """
    valid_orders = filter_not_null(stg_orders, "customer_id", "order_date")
    customer_periods = valid_orders.select("customer_id", period.alias("period"))
    first_period = F.min("period").over(Window.partitionBy("customer_id"))
    return customer_periods.distinct().withColumn("first_period", first_period)


def cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    months_since = months_between("period", "first_period").cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _active_periods(stg_orders, month_of("order_date"))
        .groupBy(
            col("first_period").alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def repeat_buyers(stg_orders: DataFrame) -> DataFrame:
    """Count new and repeat buyers per date. A repeat buyer has ordered on an earlier date."""
    is_new = col("period") == col("first_period")
    return (
        _active_periods(stg_orders, col("order_date"))
        .groupBy(col("period").alias("order_date"))
        .agg(
            count_if(is_new).alias("new_buyers"),
            count_if(~is_new).alias("repeat_buyers"),
            (count_if(~is_new) / count("*")).alias("repeat_share"),
        )
    )


def tier_migration(dim_customers: DataFrame) -> DataFrame:
    """Count tier transitions per month, with the mean days spent in the previous tier."""
    tier_periods = history.collapse_unchanged(
        filter_not_null(dim_customers, "customer_tier"),
        "customer_id",
        ["customer_tier"],
    )
    window = history.timeline_window("customer_id")
    start_date = date_of("valid_from")
    transitions = tier_periods.select(
        "customer_id",
        month_of(start_date).alias("move_month"),
        lag("customer_tier").over(window).alias("from_tier"),
        col("customer_tier").alias("to_tier"),
        datediff(start_date, lag(start_date).over(window)).alias("stay"),
    )
    return (
        filter_not_null(transitions, "from_tier")
        .groupBy("move_month", "from_tier", "to_tier")
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            avg("stay").alias("mean_days_in_tier"),
        )
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Return each buyer's recency in days, order count and spend from a materialized aggregate."""
    buyers = materialize(
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("frequency"),
            sum_or_zero("total_amount").alias("monetary"),
        )
    )
    as_of_date = lit(buyers.agg(F.max("last_order")).first()[0]).cast("date")
    recency = datediff(as_of_date, "last_order").alias("recency_days")
    return buyers.select("customer_id", recency, "frequency", "monetary")


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer by quintile (1 to 5) on recency, frequency and monetary value."""
    score_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return with_quantile_scores(rfm_measures(orders), score_exprs, levels=5)


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    key_cols = ["order_id", "customer_id", "order_timestamp"]
    valid_orders = materialize(
        filter_not_null(orders, *key_cols).select(*key_cols, "total_amount")
    )
    order_date = date_of("order_timestamp")
    running_aggs = {
        "order_number": running_row_number(),
        "previous_day": previous_non_null(order_date),
        "lifetime_gmv": running_total(coalesce("total_amount", lit(0))),
    }
    return with_running_aggregates(
        valid_orders, ["customer_id"], ["order_timestamp", "order_id"], running_aggs
    ).select(
        *key_cols,
        "order_number",
        datediff(order_date, "previous_day").alias("days_since_previous"),
        "lifetime_gmv",
    )


def customer_overview(
    profiles: DataFrame, orders: DataFrame, views: DataFrame
) -> DataFrame:
    """Full outer join customer profiles with lifetime order and page view metrics."""
    customer_key = fit("customer_id", ID_WIDTH)
    profile_attributes = profiles.select(
        "customer_id", lit(True).alias("has_profile"), "email", "customer_tier", "city"
    )
    order_metrics = (
        filter_not_null(orders, "customer_id")
        .groupBy(customer_key)
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("gmv"),
            sum_or_zero("total_amount", where=has_status(COMPLETED)).alias(
                "completed_revenue"
            ),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
    )
    view_metrics = (
        filter_not_null(views, "customer_id")
        .groupBy(customer_key)
        .agg(
            count("*").alias("page_views"),
            count_distinct("session_id").alias("sessions"),
            F.max("event_timestamp").alias("last_seen_at"),
        )
    )
    all_customers = profile_attributes.join(order_metrics, "customer_id", "full").join(
        view_metrics, "customer_id", "full"
    )
    return all_customers.fillna(0).fillna(False)


def identity_clusters(
    stg_customers: DataFrame, stg_clickstream: DataFrame
) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or browser sessions.

    Accounts that share an identity key are each linked to the minimum customer ID for that key.
    This gives the same connected components as linking all pairs, with one edge per account
    and key.
    """
    identity_keys = materialize(
        union_all(
            df.select("customer_id", _identity_key(column)).filter(
                col("customer_id").isNotNull()
            )
            for df, column in (
                (stg_customers, "email"),
                (stg_clickstream, "session_id"),
            )
        ).distinct()
    )
    shared_keys = (
        filter_not_null(identity_keys, "trait")
        .groupBy("trait")
        .agg(F.min("customer_id").alias("target"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = identity_keys.join(materialize(shared_keys), "trait").withColumnRenamed(
        "customer_id", "source"
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("smallest"), count("*").alias("size")
    )
    clustered = members.join(materialize(clusters), "component")
    all_customers = (
        identity_keys.select("customer_id")
        .distinct()
        .join(clustered, "customer_id", "left")
    )
    return all_customers.select(
        "customer_id",
        coalesce("smallest", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _identity_key(column: str) -> Column:
    """Build an identity key prefixed with the column name; null or empty values yield null."""
    return when(col(column) != "", concat(lit(f"{column}:"), column)).alias("trait")
