"""Run the models on the lake or extract in `source`, holding out its last weeks from training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.traffic import traffic_daily
from tillhouse.datasets import CLICKSTREAM, ORDERS
from tillhouse.dates import DateRange, latest_load_date
from tillhouse.ml import buyers, forecast, recommendations, sessions
from tillhouse.plans.shop import Source, open_shop
from tillhouse.plans.staging import stg_clickstream
from tillhouse.sources.scratch import materialize

HELD_OUT_DAYS = 28
FORECAST_DAYS = 14


def session_conversion_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict whether a session will reach checkout, based on its first two page views."""
    shop = open_shop(spark, source)
    return sessions.predict_session_conversion(
        shop.page_views(), _get_holdout_cutoff(shop.raw(CLICKSTREAM))
    )


def unusual_session_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every session for crawler-like behaviour."""
    return sessions.score_session_anomalies(
        open_shop(spark, source).page_views(through="url")
    )


def traffic_without_crawlers(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily traffic from deduplicated page views, excluding crawler-like sessions."""
    views = materialize(open_shop(spark, source).page_views())
    human_views = sessions.drop_anomalous_sessions(
        views, sessions.score_session_anomalies(views)
    )
    return traffic_daily(stg_clickstream(human_views))


def repeat_purchase_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict which buyers will order again within four weeks."""
    shop = open_shop(spark, source)
    latest_orders = shop.latest_orders(through="customer_id")
    return buyers.predict_repeat_purchase(
        latest_orders, _get_holdout_cutoff(shop.raw(ORDERS))
    )


def order_refund_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict which orders will be cancelled or refunded."""
    shop = open_shop(spark, source)
    return buyers.predict_refund_risk(
        shop.latest_orders(), shop.catalog(), _get_holdout_cutoff(shop.raw(ORDERS))
    )


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    latest_orders = open_shop(spark, source).latest_orders(through="customer_id")
    return buyers.segment_buyers(latest_orders)


def product_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend ten products to each buyer, excluding those they have already bought."""
    shop = open_shop(spark, source)
    latest_orders = shop.latest_orders(through="product_id")
    return recommendations.recommend(
        latest_orders, _get_holdout_cutoff(shop.raw(ORDERS))
    )


def category_gmv_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the last two weeks, returning forecast and actual GMV per category."""
    shop = open_shop(spark, source)
    horizon = DateRange.ending(latest_load_date(shop.raw(ORDERS)), FORECAST_DAYS)
    stg_orders = shop.stg_orders(through="product_id")
    return forecast.forecast_by_category(stg_orders, horizon)


def _get_holdout_cutoff(raw_df: DataFrame) -> date:
    return DateRange.ending(latest_load_date(raw_df), HELD_OUT_DAYS).first
