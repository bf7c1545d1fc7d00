"""Source data monitoring: row count reconciliation, lateness, profiling, volume and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillhouse.datasets import CLICKSTREAM, CUSTOMERS, ORDERS, Dataset
from tillhouse.dates import date_span
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.times import date_of
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.frames import filter_not_null, prepend_labels, union_all
from tillhouse.plans import silver
from tillhouse.sources.scratch import materialize

BASELINE_DAYS = 7
ALERT_FACTOR = 2

# Categorical columns whose value distribution should be stable across loads.
LABEL_COLUMNS = {
    ORDERS: ("status",),
    CLICKSTREAM: ("device", "referral_source"),
    CUSTOMERS: ("tier", "city"),
}


def reconcile_row_counts(
    dataset: Dataset, raw_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Reconcile raw and staged row counts for each load, and report late-arriving rows.

    staged_rows = raw_rows - duplicate_rows - rejected_rows + added_rows.
    """
    staged_count = col("staged")
    days_late = col("days_late")
    load_stats = (
        _deduplicate_with_staged_count(dataset, raw_df, catalog)
        .withColumn("days_late", datediff("load_date", date_of(dataset.time_column)))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("survivors"),
            count_if(staged_count == 0).alias("rejected_rows"),
            (F.sum(staged_count) - count_if(staged_count > 0)).alias("added_rows"),
            F.sum(staged_count).alias("staged_rows"),
            sum_or_zero("staged", where=days_late.isNull()).alias("undated_rows"),
            sum_or_zero("staged", where=days_late > 0).alias("late_rows"),
            greatest(F.max(when(staged_count > 0, days_late)), lit(0)).alias(
                "max_days_late"
            ),
        )
    )
    raw_counts = raw_df.groupBy("load_date").agg(F.count("*").alias("raw_rows"))
    return raw_counts.join(load_stats, "load_date").select(
        "load_date",
        "raw_rows",
        (col("raw_rows") - col("survivors")).alias("duplicate_rows"),
        *load_stats.drop("load_date", "survivors").columns,
    )


def _deduplicate_with_staged_count(
    dataset: Dataset, raw_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Deduplicate each load and add `staged`, the number of staging rows each record produces."""
    deduped_df = silver.deduplicate_within_load(
        silver.nullify_unused_columns(raw_df, dataset, dataset.key), dataset
    )
    if dataset is not ORDERS:
        return deduped_df.withColumn(
            "staged", col(dataset.key).isNotNull().cast("long")
        )
    catalog_counts = materialize(
        catalog.groupBy("product_id").agg(F.count("*").alias("listings"))
    )
    staged_count = when(
        silver.is_valid_order(), coalesce("listings", lit(1))
    ).otherwise(0)
    return deduped_df.join(catalog_counts, "product_id", "left").withColumn(
        "staged", staged_count
    )


def compute_row_lateness(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each raw row's dataset, load date and `days_late` (0 if early, null if undated)."""

    def compute_lateness(dataset: Dataset, raw_df: DataFrame) -> DataFrame:
        parsed_df = silver.with_parsed_time(raw_df, dataset)
        delay = datediff("load_date", date_of(dataset.time_column))
        days_late = when(delay < 0, 0).otherwise(delay).alias("days_late")
        return prepend_labels(
            parsed_df.select("load_date", days_late), dataset=dataset.name
        )

    return union_all(
        compute_lateness(dataset, raw_df) for dataset, raw_df in raw_dfs.items()
    )


def compute_arrival_delays(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Compute the cumulative distribution of `days_late` per dataset, excluding undated rows.

    This shows how long to wait before treating a date's metrics as final.
    """
    counts = (
        filter_not_null(compute_row_lateness(raw_dfs), "days_late")
        .groupBy("dataset", "days_late")
        .count()
    )
    window = Window.partitionBy("dataset")
    cumulative_share = F.sum("count").over(window.orderBy("days_late")) / F.sum(
        "count"
    ).over(window)
    return counts.withColumn("arrived_share", cumulative_share).withColumnRenamed(
        "count", "row_count"
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: nulls, padding, exact distinct count, maximum length and mode.

    Value counts for all columns are computed in one scan and one shuffle.
    """
    grouped = df.unpivot([], list(columns), "column_name", "value").groupBy(
        "column_name", "value"
    )
    # Ensure every column has an output row even if the input is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    value, count = col("value"), col("count")
    is_padded = value.startswith(" ") | value.endswith(" ")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("minus_count"), value))
    )
    return (
        union_all([grouped.count(), placeholder_df])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero("count", where=value.isNull()).alias("null_rows"),
            sum_or_zero("count", where=is_padded).alias("padded_rows"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["minus_count"], lit(0)).alias("top_rows"),
        )
    )


def detect_volume_anomalies(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each dataset's daily row count with its median over the previous week.

    Every date from the first to the last load of any dataset is evaluated, so missing loads are
    reported too.
    """
    dataset_names = list(raw_dfs)
    combined_df = union_all(
        prepend_labels(df.select("load_date"), dataset=name)
        for name, df in raw_dfs.items()
    )
    pivoted_df = materialize(
        combined_df.groupBy("load_date").agg(
            *(count_if(col("dataset") == name).alias(name) for name in dataset_names)
        )
    )
    counts = pivoted_df.unpivot("load_date", dataset_names, "dataset", "row_count")
    daily_df = fill_calendar(counts, ["dataset"], "load_date", date_span(pivoted_df))

    window = (
        Window.partitionBy("dataset")
        .orderBy("load_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    prior_counts = sort_array(collect_list("row_count").over(window))
    count = col("row_count")
    baseline = col("baseline")
    alert = (
        when(count == 0, "missing")
        .when(count * ALERT_FACTOR < baseline, "low")
        .when(count > baseline * ALERT_FACTOR, "high")
        .otherwise("ok")
    )
    median = when(
        size(prior_counts) == BASELINE_DAYS, get(prior_counts, BASELINE_DAYS // 2)
    )
    return daily_df.withColumn("baseline", median).withColumn("alert", alert)


def compute_value_drift(
    raw_dfs: Mapping[Dataset, DataFrame],
    columns: Mapping[Dataset, Sequence[str]] = LABEL_COLUMNS,
) -> DataFrame:
    """Measure each column's distribution drift per load against the previous week's baseline.

    This catches a source that renames or stops populating a value while row counts stay normal.
    `drift` is the share of rows that must change to match the baseline (total variation distance),
    or null with no baseline. `new_values` counts values absent from it. Null counts as a value.
    """
    group_cols = ["dataset", "column_name", "load_date"]

    def unpivot_dataset(dataset: Dataset) -> DataFrame:
        values_df = raw_dfs[dataset].unpivot(
            "load_date", columns[dataset], "column_name", "value"
        )
        return prepend_labels(values_df, dataset=dataset.name)

    lag_days = col("age")
    current_count = col("own")
    baseline_count = col("usual")
    counts = materialize(
        union_all(map(unpivot_dataset, raw_dfs))
        .groupBy(*group_cols, "value")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .withColumn("load_date", date_add("load_date", lag_days))
        .groupBy(*group_cols, "value")
        .agg(
            sum_or_zero("count", where=lag_days == 0).alias("own"),
            sum_or_zero("count", where=lag_days > 0).alias("usual"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum(current_count).alias("row_count"),
        F.sum(baseline_count).alias("baseline_rows"),
    )
    share_diff = current_count / col("row_count") - try_divide(
        baseline_count, "baseline_rows"
    )
    return (
        counts.join(materialize(totals.filter("row_count > 0")), group_cols)
        .groupBy(*totals.columns)
        .agg(
            count_if(baseline_count == 0).alias("new_values"),
            (F.sum(F.abs(share_diff)) / 2).alias("drift"),
        )
    )
