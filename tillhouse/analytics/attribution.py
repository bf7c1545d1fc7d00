"""Marketing attribution: which referral sources and product pages lead to orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.pages import viewed_product
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.markov import with_removal_effects
from tillhouse.operators.ordered import (
    previous_non_null,
    running_total,
    with_running_aggregates,
)
from tillhouse.sources.scratch import materialize, materialize_all

LOOKBACK = timedelta(days=7)
CONVERSION_WINDOW = timedelta(hours=24)


def last_touch(
    orders: DataFrame, views: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each order to its customer's last view with a referral source within `lookback`."""
    order_events = orders.select(
        "order_id", "customer_id", "order_timestamp", "total_amount"
    )
    touchpoints = filter_not_null(views, "customer_id", "referral_source").select(
        "customer_id",
        col("event_id").alias("touch_event_id"),
        col("event_timestamp").alias("touch_at"),
        "referral_source",
    )
    return asof_join(
        *materialize_all(order_events, touchpoints),
        ["customer_id"],
        left_time="order_timestamp",
        right_time="touch_at",
        left_id="order_id",
        right_id="touch_event_id",
        within=lookback,
    )


def product_view_conversion(
    views: DataFrame, orders: DataFrame, within: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Compute each product's view-to-order conversion rate for identified visitors."""
    join_keys = ["customer_id", "product_id"]
    product_views = filter_not_null(
        views.withColumn("product_id", viewed_product("url")), "product_id"
    )
    with_next_order = asof_join(
        *materialize_all(
            product_views.select(*join_keys, "event_id", "event_timestamp"),
            orders.select(*join_keys, "order_id", "order_timestamp"),
        ),
        join_keys,
        left_time="event_timestamp",
        right_time="order_timestamp",
        left_id="event_id",
        right_id="order_id",
        forward=True,
        within=within,
    )
    is_known = col("customer_id").isNotNull() & col("event_timestamp").isNotNull()
    counts = with_next_order.groupBy("product_id").agg(
        count("*").alias("views"),
        count_if(is_known).alias("known_views"),
        count("order_timestamp").alias("converted_views"),
    )
    return counts.withColumn(
        "conversion_rate", try_divide("converted_views", "known_views")
    )


def markov_attribution(sessions: DataFrame) -> DataFrame:
    """Attribute conversions to referral sources in proportion to their removal effects.

    A source's removal effect is the share of conversions that would be lost without it. Each
    customer's sessions are split into journeys that end at a conversion or at the end of the data.
    Transitions between sources across all journeys form a Markov chain. Self-transitions affect
    neither a path's outcome nor the states it visits, so consecutive sessions from the same
    source count as one visit.
    """
    touchpoints = materialize(_journey_touchpoints(sessions))
    is_new_state = ~col("came_from").eqNullSafe(col("referral_source"))
    transitions, states = materialize_all(
        filter_not_null(touchpoints.filter(is_new_state), "came_from")
        .groupBy(
            col("came_from").alias("state"), col("referral_source").alias("next_state")
        )
        .agg(count("*").alias("moves")),
        touchpoints.groupBy(col("referral_source").alias("state")).agg(
            count_if(is_new_state).alias("visits"),
            count_if("converted").alias("successes"),
            count_distinct("customer_id", "journey").alias("journeys"),
        ),
    )
    effects = with_removal_effects(states, transitions)
    conversions, total_lost = effects.agg(F.sum("successes"), F.sum("lost")).first()
    removal_scale = 1 / conversions if conversions else 0.0
    attribution_scale = conversions / total_lost if conversions else 0.0
    return effects.select(
        col("state").alias("referral_source"),
        "journeys",
        (col("lost") * removal_scale).alias("removal_effect"),
        (col("lost") * attribution_scale).alias("attributed_conversions"),
    )


def _journey_touchpoints(sessions: DataFrame) -> DataFrame:
    """Return each referred session with its `journey` index and previous source (`came_from`)."""
    order_by = ["started_at", "session_id"]
    referred_sessions = filter_not_null(
        sessions, "customer_id", "referral_source"
    ).select("customer_id", *order_by, "referral_source", "converted")
    conversion_flag = col("converted").cast("int")
    running_aggs = {
        "before": previous_non_null(struct("referral_source", "converted")),
        "conversions": running_total(conversion_flag),
    }
    return with_running_aggregates(
        materialize(referred_sessions), ["customer_id"], order_by, running_aggs
    ).select(
        "customer_id",
        (col("conversions") - conversion_flag).alias("journey"),
        when(~col("before.converted"), col("before.referral_source")).alias(
            "came_from"
        ),
        "referral_source",
        "converted",
    )
