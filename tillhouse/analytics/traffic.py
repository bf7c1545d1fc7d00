"""Traffic volume and page navigation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillhouse.analytics.sessions import VIEW_ORDER, session_views
from tillhouse.functions.pages import (
    CART,
    CONVERSION,
    PRODUCT_VIEW,
    is_page_type,
    page_path,
    search_term,
)
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.graph import pagerank
from tillhouse.operators.ordered import previous_non_null, with_running_aggregates
from tillhouse.sources.scratch import materialize


def traffic_daily(stg_clickstream: DataFrame) -> DataFrame:
    """Count views, sessions and customers per date, device and referral source."""
    return stg_clickstream.groupBy("event_date", "device_type", "referral_source").agg(
        count("*").alias("page_views"),
        count_if(col("customer_id").isNull()).alias("anonymous_views"),
        count_if(is_page_type(PRODUCT_VIEW)).alias("product_views"),
        count_if(is_page_type(CART)).alias("cart_views"),
        count_if(is_page_type(CONVERSION)).alias("conversion_views"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("customer_id").alias("customers"),
    )


def page_transitions(views: DataFrame) -> DataFrame:
    """Count page transitions within sessions, with each one's share of its source page's total.

    Outgoing totals are joined rather than computed in a window to handle skew: a join can split
    the home page's many successors across tasks.
    """
    to_page = page_path("url").alias("to_page")
    pages = materialize(
        filter_not_null(session_views(views), "url").select(
            "session_id", *VIEW_ORDER, to_page
        )
    )
    aggregates = {"from_page": previous_non_null(col("to_page"))}
    transitions = filter_not_null(
        with_running_aggregates(pages, ["session_id"], VIEW_ORDER, aggregates),
        "from_page",
    )
    counts = materialize(
        transitions.groupBy("from_page", "to_page").agg(count("*").alias("transitions"))
    )
    outgoing_totals = materialize(
        counts.groupBy("from_page").agg(F.sum("transitions").alias("exits"))
    )
    share = col("transitions") / col("exits")
    return (
        counts.join(outgoing_totals, "from_page")
        .withColumn("share", share)
        .drop("exits")
    )


def page_importance(transitions: DataFrame) -> DataFrame:
    """Compute each page's PageRank in the `page_transitions` graph, to within 0.1%."""
    edges = transitions.select("from_page", "to_page", "share").toDF(
        "source", "target", "share"
    )
    return pagerank(materialize(edges)).toDF("page", "importance")


def search_terms(views: DataFrame) -> DataFrame:
    """Count searches per term, and how many lead directly to a product view or end the session."""
    events = session_views(views).select(
        "session_id", *VIEW_ORDER, "page_type", search_term("url").alias("term")
    )
    aggregates = {"next_type": previous_non_null(col("page_type"))}
    events_with_next_type = with_running_aggregates(
        materialize(events), ["session_id"], VIEW_ORDER, aggregates, descending=True
    )
    clicks = count_if(col("next_type") == PRODUCT_VIEW)
    return (
        filter_not_null(events_with_next_type, "term")
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            clicks.alias("product_clicks"),
            count_if(col("next_type").isNull()).alias("exits"),
            (clicks / count("*")).alias("click_rate"),
        )
    )
