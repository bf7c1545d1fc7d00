"""Session models: conversion prediction and crawler detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from tillhouse.analytics.sessions import VIEW_ORDER, session_views
from tillhouse.functions.pages import CONVERSION, is_page_type, page_path
from tillhouse.functions.times import date_of, seconds_between
from tillhouse.ml.classifier import with_probability
from tillhouse.operators.dedup import ascending, top_per_key
from tillhouse.sources.scratch import materialize

ANOMALY_THRESHOLD = 4.0

# A session's view rate gets half weight at this many intervals between views; two quick clicks
# alone are weak evidence of a crawler.
_GAPS_FOR_HALF_WEIGHT = 10
# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
_MIN_SPREAD = 0.25


def predict_session_conversion(views: DataFrame, cutoff: date) -> DataFrame:
    """Predict checkout probability from the first two views of each session on or after `cutoff`.

    Sessions that have only one view or reach checkout within the first two are excluded.
    """
    features = materialize(_build_early_session_features(views))
    predictions = with_probability(
        features.filter(date_of("ended_at") < cutoff),
        features.filter(date_of("started_at") >= cutoff),
        "converted",
        categorical=[
            "steps",
            "first_section",
            "second_section",
            "device",
            "source",
            "signed_in",
        ],
    )
    return predictions.select("session_id", "converted", "probability")


def _build_early_session_features(views: DataFrame) -> DataFrame:
    """Return each session's label, start and end times, and features of its first two views.

    Only sessions that have a second view and have not converted by then are included.
    """
    view_features = struct(
        "page_type",
        substring_index(page_path("url"), "/", 2).alias("section"),
        "device",
        "referral_source",
        col("customer_id").isNotNull().alias("signed_in"),
    )
    session_events = session_views(views)
    outcomes = session_events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        bool_or(is_page_type(CONVERSION)).alias("converted"),
    )
    first_two_views = top_per_key(
        session_events, ["session_id"], ascending(VIEW_ORDER), 2, "place"
    )
    sessions = outcomes.join(
        first_two_views.groupBy("session_id").agg(
            F.max(when(col("place") == 1, view_features)).alias("first"),
            F.max(when(col("place") == 2, view_features)).alias("second"),
        ),
        "session_id",
    )
    first, second = col("first"), col("second")
    not_yet_converted = (first["page_type"] != CONVERSION) & (
        second["page_type"] != CONVERSION
    )
    return sessions.filter(not_yet_converted).select(
        *sessions.drop("first", "second").columns,
        concat_ws(">", first["page_type"], second["page_type"]).alias("steps"),
        first["section"].alias("first_section"),
        second["section"].alias("second_section"),
        coalesce(first["device"], second["device"]).alias("device"),
        coalesce(first["referral_source"], second["referral_source"]).alias("source"),
        (first["signed_in"] | second["signed_in"]).alias("signed_in"),
    )


def score_session_anomalies(
    views: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each session's anomaly score from its view count, distinct pages and view rate.

    The baseline is the median and interdecile range of each log-scaled metric across the input
    sessions, which is robust to a minority of crawlers. The score is a weighted Euclidean norm of
    the robust z-scores, counting only deviations in the crawler-like direction.
    """
    duration = seconds_between(F.min("event_timestamp"), F.max("event_timestamp"))
    sessions = materialize(
        session_views(views)
        .groupBy("session_id")
        .agg(
            count("*").alias("page_views"),
            count_distinct(page_path("url")).alias("distinct_pages"),
            try_divide(duration, count("*") - 1).alias("seconds_per_view"),
        )
    )
    metrics = [log("page_views"), log1p("distinct_pages"), -log1p("seconds_per_view")]
    deciles = sessions.agg(
        *(percentile_approx(metric, [0.1, 0.5, 0.9]) for metric in metrics)
    )
    views_z, pages_z, rate_z = map(_positive_robust_z_score, metrics, deciles.first())

    gap_count = col("page_views") - 1
    weighted_rate_z = rate_z * gap_count / (gap_count + _GAPS_FOR_HALF_WEIGHT)
    # View count and distinct pages are strongly correlated, so average them into one dimension.
    score = sqrt((views_z**2 + pages_z**2) / 2 + weighted_rate_z**2)
    return sessions.withColumn("score", score).withColumn(
        "is_unusual", col("score") >= threshold
    )


def drop_anomalous_sessions(views: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove page views that belong to sessions flagged as anomalous."""
    return views.join(scores.filter("is_unusual"), "session_id", "left_anti").select(
        *views.columns
    )


def _positive_robust_z_score(value: Column, deciles: list[float] | None) -> Column:
    """Return the robust z-score of `value`, or 0 if it is null or below the median."""
    p10, median, p90 = deciles or (0.0, 0.0, 0.0)
    spread = max((p90 - p10) / _INTERDECILE_RANGE_SIGMAS, _MIN_SPREAD)
    return greatest((value - median) / spread, lit(0.0))
