"""Report entry points. Each reads from the lake or extract given by `source`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    attribution,
    customers,
    revenue,
    sales,
    sessions,
    sketches,
    traffic,
)
from tillhouse.datasets import CLICKSTREAM, ORDERS
from tillhouse.operators.frames import to_client_types
from tillhouse.plans.shop import Source, open_shop
from tillhouse.sources.scratch import materialize


def category_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product categories by daily gross merchandise value (GMV)."""
    stg_orders = open_shop(spark, source).stg_orders(through="product_id")
    return to_client_types(sales.category_ranking(stg_orders))


def category_calendar_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling and week-over-week GMV per category, with missing dates filled in."""
    stg_orders = open_shop(spark, source).stg_orders(through="product_id")
    return to_client_types(sales.category_calendar_trends(stg_orders))


def top_products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten products by GMV for each category and month."""
    stg_orders = open_shop(spark, source).stg_orders(through="quantity")
    return to_client_types(sales.top_products(stg_orders))


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each product's selling price."""
    orders = open_shop(spark, source).latest_orders(through="unit_price")
    return to_client_types(sales.price_history(orders))


def order_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize order status transitions across loads and the time spent in each status."""
    return to_client_types(
        sales.status_changes(open_shop(spark, source).order_offers())
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of orders, buyers and revenue by month, category and tier at order time."""
    shop = open_shop(spark, source)
    dim_customers = shop.dim_customers(through="tier")
    return to_client_types(
        sales.revenue_cube(shop.stg_orders(), dim_customers, shop.customer_calendar)
    )


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Split monthly GMV change per category into volume, price, new and lost product effects."""
    return to_client_types(
        revenue.bridge(open_shop(spark, source).stg_orders(through="quantity"))
    )


def gmv_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order date's GMV as reported after every load that changed it."""
    stg_orders = open_shop(spark, source).stg_orders(
        through="order_id", keep=["load_date"]
    )
    return to_client_types(revenue.restatements(stg_orders))


def cohort_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative completed revenue per buyer for each first-order-month cohort."""
    return to_client_types(
        revenue.cohort_value(open_shop(spark, source).latest_orders())
    )


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find sets of products that are frequently bought together."""
    orders = open_shop(spark, source).latest_orders(through="product_id")
    return sales.frequent_product_sets(orders)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    stg_orders = open_shop(spark, source).stg_orders(through="customer_id")
    return customers.cohort_retention(stg_orders)


def repeat_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Count new and repeat buyers per day."""
    stg_orders = open_shop(spark, source).stg_orders(through="customer_id")
    return customers.repeat_buyers(stg_orders)


def tier_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer tier transitions per month."""
    return customers.tier_migration(
        open_shop(spark, source).dim_customers(through="tier")
    )


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    orders = open_shop(spark, source).latest_orders(through="customer_id")
    return to_client_types(customers.rfm_scores(orders))


def customer_order_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    orders = open_shop(spark, source).latest_orders(through="customer_id")
    return to_client_types(customers.order_sequence(orders))


def customer_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with profile, lifetime orders and browsing activity."""
    shop = open_shop(spark, source)
    views = shop.page_views(through="customer_id")
    return to_client_types(
        customers.customer_overview(shop.profiles(), shop.latest_orders(), views)
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer accounts into households by shared emails and sessions."""
    shop = open_shop(spark, source)
    views = shop.stg_clickstream(through="customer_id")
    return customers.identity_clusters(shop.stg_customers(through="email"), views)


def traffic_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily page views, sessions and visitors by device and referral source."""
    return traffic.traffic_daily(open_shop(spark, source).stg_clickstream())


def page_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize page-to-page transitions within sessions."""
    return traffic.page_transitions(open_shop(spark, source).page_views(through="url"))


def page_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank pages by their importance in the page transition graph."""
    return traffic.page_importance(page_transitions(spark, source))


def search_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize search terms and whether they lead to a product view or an exit."""
    return traffic.search_terms(open_shop(spark, source).page_views(through="url"))


def session_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per session with its customer, landing and exit pages and conversion flag."""
    return sessions.session_summary(open_shop(spark, source).page_views())


def sessionize_by_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize signed-in page views using a 30-minute inactivity timeout."""
    return sessions.sessionize_by_gap(
        open_shop(spark, source).page_views(through="customer_id")
    )


def conversion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions at each funnel step (product, cart, checkout) by day and referral source."""
    return sessions.conversion_funnel(open_shop(spark, source).page_views())


def abandoned_carts(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions in which a known customer used the cart but placed no order within a day."""
    shop = open_shop(spark, source)
    orders = shop.latest_orders(through="customer_id")
    return sessions.abandoned_carts(shop.page_views(through="url"), orders)


def last_touch_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each order to the referral source of its customer's last prior page view."""
    shop = open_shop(spark, source)
    orders = shop.latest_orders(through="customer_id")
    return to_client_types(attribution.last_touch(orders, shop.page_views()))


def product_view_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's view-to-order conversion rate."""
    shop = open_shop(spark, source)
    views = shop.page_views(through="url")
    orders = shop.latest_orders(through="product_id")
    return attribution.product_view_conversion(views, orders)


def markov_channel_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute conversions to referral sources using Markov chain removal effects."""
    return attribution.markov_attribution(session_summary(spark, source))


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, weekly and monthly counts of customers who browse or order."""
    shop = open_shop(spark, source)
    return sketches.active_customers(shop.raw(CLICKSTREAM), shop.raw(ORDERS))


def approx_rolling_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate 7- and 30-day distinct customers per source using only stored daily sketches."""
    daily_sketches = sketches.build_reach_sketches(
        open_shop(spark, source).raw(CLICKSTREAM)
    )
    return sketches.rolling_reach(materialize(daily_sketches))


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and category."""
    stg_orders = open_shop(spark, source).stg_orders(through="product_id")
    return to_client_types(sketches.order_value_quantiles(stg_orders))


def approx_frequent_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most requested URLs with estimated counts."""
    return sketches.frequent_pages(open_shop(spark, source).raw(CLICKSTREAM))
