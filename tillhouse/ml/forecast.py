"""Forecast daily gross merchandise value (GMV) per category."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    when,
)

from tillhouse.analytics.sales import daily_category_gmv
from tillhouse.dates import DateRange, date_span
from tillhouse.operators.calendar import fill_calendar
from tillhouse.sources.scratch import materialize

_SHARE_HALF_LIFE_DAYS = 28


def forecast_by_category(stg_orders: DataFrame, horizon: DateRange) -> DataFrame:
    """Return forecast and actual GMV for each category and day in the horizon.

    Per-category series are too noisy to fit a trend, so the forecast is top-down: total GMV is
    modelled as a linear trend times weekly seasonality, then allocated by recent category share.
    """
    daily_gmv = materialize(
        daily_category_gmv(stg_orders).withColumn("gmv", col("gmv").cast("double"))
    )
    days_ahead = datediff("order_date", lit(horizon.first))
    is_past = days_ahead < 0
    decayed_gmv = F.sum(
        when(is_past, col("gmv") * 2 ** (days_ahead / _SHARE_HALF_LIFE_DAYS))
    )
    actuals = collect_list(
        when(horizon.covers("order_date"), struct("order_date", "gmv"))
    )
    categories = (
        daily_gmv.groupBy("product_category")
        .agg(decayed_gmv.alias("weight"), map_from_entries(actuals).alias("actuals"))
        .filter(col("weight").isNotNull())
    )

    share = col("weight") / (daily_gmv.agg(decayed_gmv).first()[0] or 1.0)
    forecast_dates = explode(sequence(lit(horizon.first), lit(horizon.last)))
    return categories.withColumn("order_date", forecast_dates).select(
        "product_category",
        "order_date",
        coalesce(col("actuals")[col("order_date")], lit(0.0)).alias("actual_gmv"),
        (share * _forecast_shop_total(daily_gmv.filter(is_past), horizon)).alias(
            "forecast_gmv"
        ),
    )


def _forecast_shop_total(history: DataFrame, horizon: DateRange) -> Column:
    """Fit to `history` and return an expression for the total forecast GMV on `order_date`."""
    history_range = date_span(history, "order_date")
    if history_range is None:
        return lit(0.0)
    totals = history.groupBy("order_date").agg(F.sum("gmv").alias("gmv"))
    train_range = DateRange(history_range.first, horizon.first - timedelta(1))
    daily_gmv = fill_calendar(totals, [], "order_date", train_range)

    day_offset = datediff("order_date", lit(horizon.first))
    intercept, slope = daily_gmv.agg(
        coalesce(regr_intercept("gmv", day_offset), avg("gmv")),
        regr_slope("gmv", day_offset),
    ).first()
    trend = greatest(intercept + (slope or 0.0) * day_offset, lit(0.0))

    # Use the median so that a one-off promotion or outage is not mistaken for weekly seasonality.
    weekday = F.weekday("order_date")
    ratios = (
        daily_gmv.filter(trend > 0).groupBy(weekday).agg(median(col("gmv") / trend))
    )
    seasonal_factors = dict(ratios.collect())
    return trend * lit([seasonal_factors.get(day, 1.0) for day in range(7)])[weekday]
