"""Session analytics: session summaries, gap-based sessionization and the conversion funnel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tillhouse.functions.keys import sort_hash
from tillhouse.functions.pages import CART, CONVERSION, PRODUCT_VIEW, is_page_type
from tillhouse.functions.times import date_of, interval
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ordered import (
    last_non_null,
    previous_non_null,
    running_row_number,
    running_total,
    with_running_aggregates,
)
from tillhouse.sources.scratch import materialize, materialize_all

VISIT_GAP = timedelta(minutes=30)
CART_ABANDONMENT_WINDOW = timedelta(hours=24)

# Views can share a timestamp, so event_id is the tiebreaker.
VIEW_ORDER = ("event_timestamp", "event_id")


def session_views(views: DataFrame) -> DataFrame:
    """Filter to page views with a non-null session ID and timestamp."""
    return filter_not_null(views, "session_id", "event_timestamp")


def first_view(*columns: str, where: Column | None = None) -> Column:
    """Aggregate a group to a struct of its first view's timestamp, ID and `columns`."""
    view = struct(*VIEW_ORDER, *columns)
    return F.min(view if where is None else when(where, view))


def last_view(*columns: str, where: Column | None = None) -> Column:
    """Aggregate a group to a struct of its last view's timestamp, ID and `columns`."""
    view = struct(*VIEW_ORDER, *columns)
    return F.max(view if where is None else when(where, view))


def session_summary(views: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize each session's customer, landing and exit pages, conversion and `extra_aggs`.

    A session is assigned to its first identified customer, including views before sign-in. Only
    aggregates are used, so map-side aggregation shrinks large crawler sessions before the shuffle.
    """
    landing_view = first_view("url", "device", "referral_source")
    first_signed_in_view = first_view(
        "customer_id", where=col("customer_id").isNotNull()
    )
    return (
        session_views(views)
        .groupBy(sort_hash("session_id").alias("_hash"), "session_id")
        .agg(
            first_signed_in_view["customer_id"].alias("customer_id"),
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("page_views"),
            landing_view["url"].alias("landing_url"),
            last_view("url")["url"].alias("exit_url"),
            landing_view["device"].alias("device"),
            landing_view["referral_source"].alias("referral_source"),
            bool_or(is_page_type(CONVERSION)).alias("converted"),
            *extra_aggs,
        )
        .drop("_hash")
    )


def sessionize_by_gap(views: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize signed-in views, starting a new visit when a customer's inactivity exceeds `gap`."""
    key_cols = ["event_id", "customer_id", "event_timestamp"]
    event_time = col("event_timestamp")
    is_new_visit = coalesce(
        event_time - col("previous_time") > interval(gap), lit(True)
    )
    visits = with_running_aggregates(
        materialize(filter_not_null(views, *key_cols).select(*key_cols)),
        ["customer_id"],
        VIEW_ORDER,
        {
            "previous_time": previous_non_null(event_time),
            "number": running_row_number(),
        },
        {
            "visit_number": running_total(is_new_visit.cast("int")),
            "opening": last_non_null(when(is_new_visit, struct(event_time, "number"))),
        },
    )
    return visits.select(
        *key_cols,
        "visit_number",
        col("opening.event_timestamp").alias("visit_start"),
        (col("number") - col("opening.number") + 1).alias("position"),
    )


def conversion_funnel(views: DataFrame) -> DataFrame:
    """Count sessions that reach product, cart and checkout in that order, by date and source."""
    events = session_views(views).select(
        "session_id", *VIEW_ORDER, "page_type", "referral_source"
    )
    running_aggs = {
        "saw_product": last_non_null(when(is_page_type(PRODUCT_VIEW), True))
    }
    flagged_events = with_running_aggregates(
        materialize(events), ["session_id"], VIEW_ORDER, running_aggs
    )

    landing_view = first_view("referral_source")
    first_cart_view = first_view(where=is_page_type(CART) & col("saw_product"))
    sessions = flagged_events.groupBy("session_id").agg(
        date_of(landing_view["event_timestamp"]).alias("session_date"),
        landing_view["referral_source"].alias("referral_source"),
        bool_or("saw_product").alias("reached_product"),
        first_cart_view.isNotNull().alias("reached_cart"),
        (last_view(where=is_page_type(CONVERSION)) > first_cart_view).alias(
            "reached_checkout"
        ),
    )
    funnel_steps = ("reached_product", "reached_cart", "reached_checkout")
    return (
        sessions.groupBy("session_date", "referral_source")
        .agg(
            count("*").alias("sessions"),
            *(count_if(step).alias(step) for step in funnel_steps),
        )
        .withColumn("conversion_rate", col("reached_checkout") / col("sessions"))
    )


def abandoned_carts(
    views: DataFrame, orders: DataFrame, timeout: timedelta = CART_ABANDONMENT_WINDOW
) -> DataFrame:
    """Find sessions in which a known customer abandoned the cart.

    A cart is abandoned if the customer placed no order between the first cart view and `timeout`
    after the last cart view.
    """
    cart_time = when(is_page_type(CART), col("event_timestamp"))
    sessions = session_summary(
        views,
        F.min(cart_time).alias("first_cart_at"),
        F.max(cart_time).alias("last_cart_at"),
        count(cart_time).alias("cart_views"),
    )
    carts = filter_not_null(sessions, "customer_id", "first_cart_at").select(
        "session_id",
        "customer_id",
        "first_cart_at",
        "last_cart_at",
        "cart_views",
        col("converted").alias("reached_checkout"),
    )
    with_next_order = asof_join(
        *materialize_all(
            carts, orders.select("customer_id", "order_id", "order_timestamp")
        ),
        ["customer_id"],
        left_time="first_cart_at",
        right_time="order_timestamp",
        left_id="session_id",
        right_id="order_id",
        forward=True,
    )
    ordered_within_timeout = col("order_timestamp") <= col("last_cart_at") + interval(
        timeout
    )
    return with_next_order.filter(~ordered_within_timeout.eqNullSafe(True)).select(
        *carts.columns
    )
