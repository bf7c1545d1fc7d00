"""Exact quantile scores without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, when

from tillhouse.operators.ordered import running_total, with_running_aggregates
from tillhouse.sources.scratch import materialize


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score per named non-null metric: 1 + floor(levels * lower-valued rows / total rows).

    Ties get the same score. Only the score thresholds are collected, at most `levels` per metric,
    and rows are scored against them, because joining ranks back would be skewed on the most
    common value. `df` is read more than once.
    """
    values = df.select(*(metric.alias(name) for name, metric in metrics.items()))
    counts = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        materialize(counts),
        ["merit"],
        ["value"],
        {"up_to": running_total(col("count"))},
    )
    count_below = col("up_to") - col("count")
    score = 1 + call_function("div", count_below * levels, lit(max(df.count(), 1)))
    thresholds = cumulative_counts.groupBy("merit", score).agg(F.min("value")).collect()

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            when(metrics[name] >= threshold, level)
            for metric, level, threshold in thresholds
            if metric == name
        ]
        return greatest(lit(1), lit(None), *candidate_scores).cast("int")

    return df.withColumns({name: build_score_column(name) for name in metrics})
