"""Customer and order models: repeat purchase, refund risk and segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.analytics.customers import rfm_measures
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.ml.classifier import with_probability
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.current import deduplicate_products
from tillhouse.plans.staging import CANCELLED, COMPLETED, REFUNDED, has_status
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize, materialize_all

REPEAT_HORIZON = timedelta(days=28)

_ACTIVITY_WINDOW_DAYS = (14, 28, 56)
_FOLDS = 5
# Smoothing: the order count at which a customer's or product's loss rate weighs as much as the prior.
_PRIOR_ORDERS = 10
_KMEANS_STARTS = 3


def predict_repeat_purchase(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the four weeks from `cutoff`.

    The training set uses a cutoff four weeks earlier, so all of its labels are known
    by `cutoff`.
    """
    daily_orders = materialize(
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id", "order_date")
        .count()
    )
    train_df = _build_buyer_features(daily_orders, cutoff - REPEAT_HORIZON)
    scoring_df = _build_buyer_features(daily_orders, cutoff)
    output_cols = ["customer_id", "prior_orders", "ordered_again"]
    predictions = with_probability(
        train_df, scoring_df, "ordered_again", scoring_df.drop(*output_cols).columns
    )
    return predictions.select(*output_cols, "probability")


def _build_buyer_features(daily_orders: DataFrame, cutoff: date) -> DataFrame:
    """Build buyer features as of `cutoff`, labelled by whether they reordered within the horizon."""
    days_ago = datediff(lit(cutoff), "order_date")
    is_prior = days_ago > 0
    tenure = F.max(days_ago)
    buyers = daily_orders.groupBy("customer_id").agg(
        sum_or_zero("count", where=is_prior).alias("prior_orders"),
        bool_or(days_ago.between(1 - REPEAT_HORIZON.days, 0)).alias("ordered_again"),
        log(F.min(when(is_prior, days_ago))).alias("recency"),
        log(try_divide(count_if(is_prior), tenure + REPEAT_HORIZON.days)).alias("rate"),
        *(
            log1p(count_if(days_ago.between(1, window_days))).alias(
                f"active_in_{window_days}"
            )
            for window_days in _ACTIVITY_WINDOW_DAYS
        ),
    )
    return buyers.filter(col("prior_orders") > 0)


def predict_refund_risk(
    orders: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the cancellation or refund probability of each settled order on or after `cutoff`."""
    settled = filter_not_null(orders, "order_date").filter(
        has_status(COMPLETED, CANCELLED, REFUNDED)
    )
    is_training = col("order_date") < cutoff
    features = materialize(
        settled.join(
            materialize(deduplicate_products(catalog)), "product_id", "left"
        ).select(
            "order_id",
            "customer_id",
            "product_id",
            "category",
            _log_scale("total_amount"),
            _log_scale("quantity"),
            (~has_status(COMPLETED)).alias("lost"),
            when(is_training, pmod(xxhash64("order_id"), _FOLDS))
            .otherwise(-1)
            .alias("fold"),
        )
    )
    entity_keys = ("customer_id", "product_id")
    loss_stats = materialize_all(
        *(_out_of_fold_loss_stats(features, key) for key in entity_keys)
    )
    loss_count, train_count = (
        features.filter(col("fold") >= 0).agg(count_if("lost"), count("*")).first()
    )
    base_rate = (loss_count + 1) / (train_count + 2)

    for key, stats in zip(entity_keys, loss_stats):
        rate = (col("losses") + base_rate * _PRIOR_ORDERS) / (
            col("outcomes") + _PRIOR_ORDERS
        )
        log_odds_ratio = coalesce(
            log(rate / (1 - rate) * ((1 - base_rate) / base_rate)), lit(0.0)
        )
        with_stats = features.join(stats, [key, "fold"], "left")
        features = with_stats.withColumn(f"{key}_risk", log_odds_ratio).drop(
            "losses", "outcomes"
        )
    predictions = with_probability(
        features.filter(col("fold") >= 0),
        features.filter(col("fold") < 0),
        "lost",
        numeric=["total_amount", "quantity", *(f"{key}_risk" for key in entity_keys)],
        categorical=["category"],
    )
    return predictions.select("order_id", "lost", "probability")


def _log_scale(column: str) -> Column:
    return log1p(greatest(column, lit(0))).alias(column)


def _out_of_fold_loss_stats(orders: DataFrame, key: str) -> DataFrame:
    """For each key and fold, count the key's `outcomes` and `losses` in the other training folds.

    To prevent target leakage, the counts exclude an order's own outcome and the scoring fold (-1).
    """
    is_training = col("fold") >= 0
    fold_stats = (
        filter_not_null(orders, key)
        .groupBy(key, "fold")
        .agg(
            count_if(is_training).alias("outcomes"),
            count_if(is_training & col("lost")).alias("losses"),
        )
    )
    key_window = Window.partitionBy(key)
    return fold_stats.withColumns(
        {
            name: F.sum(name).over(key_window) - col(name)
            for name in ("outcomes", "losses")
        }
    )


def segment_buyers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers by k-means on their standardised log recency, frequency and spend."""
    buyers = rfm_measures(orders)
    log_features = {
        "recency_z": log1p("recency_days"),
        "frequency_z": log1p("frequency"),
        "monetary_z": log1p("monetary"),
    }
    # Round so that floating-point noise in a constant feature is not scaled to unit variance.
    feature_stats = buyers.agg(
        *(
            array(avg(value), F.round(stddev_pop(value), 14))
            for value in log_features.values()
        )
    ).first()
    standardised = buyers.select(
        "customer_id",
        *(
            ((value - mean) / stddev if stddev else lit(0.0)).alias(name)
            for (name, value), (mean, stddev) in zip(
                log_features.items(), feature_stats
            )
        ),
    )
    if not any(stddev for _, stddev in feature_stats):
        return standardised.withColumn("segment", lit(0))

    features = VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(standardised)
    models = map_concurrently(
        orders.sparkSession,
        lambda seed: KMeans(
            k=num_segments, seed=seed, predictionCol="segment", tol=1e-2
        ).fit(features),
        range(_KMEANS_STARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
