"""Change data capture (CDC) by comparing table snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_add,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.dates import distinct_dates
from tillhouse.operators.calendar import with_date_lookups
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans import silver
from tillhouse.plans.staging import CUSTOMER_ATTRIBUTES, trimmed_customer_attributes

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETIRED = "retired"


def with_change_type(
    after_df: DataFrame, before_df: DataFrame, key: str, differs: str = UPDATED
) -> DataFrame:
    """Add the `change` type and a `before` struct holding the previous row for each unique key."""
    row = struct(*after_df.columns)
    previous_row = col("before")
    change_type = (
        when(previous_row.isNull(), INSERTED)
        .when(previous_row == row, UNCHANGED)
        .otherwise(differs)
    )
    join_condition = previous_row[key].eqNullSafe(col(key))
    joined_df = after_df.join(
        before_df.select(row.alias("before")), join_condition, "left"
    )
    return joined_df.withColumn("change", change_type)


def customer_change_feed(raw_df: DataFrame) -> DataFrame:
    """Convert full daily snapshots into inserts, updates and deletes against the previous load.

    Instead of joining consecutive loads, each row is compared with the customer's adjacent rows
    using lag and lead. Absence from the previous load yields an insert, and absence from the next
    adds a delete. This takes one shuffle, and each customer's window holds one row per load.
    """
    load_dates = sorted(distinct_dates(raw_df))
    days_to_next = {
        day: (next_day - day).days for day, next_day in zip(load_dates, load_dates[1:])
    }
    cleaned_df = filter_not_null(silver.silver_customers(raw_df), "customer_id")
    snapshots = with_date_lookups(
        cleaned_df, "load_date", days_to_next=days_to_next
    ).select(
        "customer_id",
        "load_date",
        date_add("load_date", col("days_to_next").cast("int")).alias("next_load"),
        struct(*trimmed_customer_attributes()).alias("profile"),
    )

    window = Window.partitionBy("customer_id").orderBy("load_date")
    windowed_df = snapshots.withColumns(
        {
            "was_listed": lag("next_load").over(window).eqNullSafe(col("load_date")),
            "stays_listed": lead("load_date").over(window).eqNullSafe(col("next_load")),
            "before": lag("profile").over(window),
        }
    )
    profile = col("profile")
    before = col("before")
    changed_columns = (
        when(~profile[name].eqNullSafe(before[name]), name)
        for name in CUSTOMER_ATTRIBUTES
    )
    upsert_record = when(
        ~col("was_listed"), _change_record("load_date", "insert")
    ).when(
        profile != before,
        _change_record("load_date", "update", concat_ws(",", *changed_columns)),
    )
    delete_record = when(~col("stays_listed"), _change_record("next_load", "delete"))
    change_feed = windowed_df.withColumn(
        "entry", explode(array(upsert_record, delete_record))
    )
    return filter_not_null(change_feed, "entry").select(
        "entry.load_date",
        "customer_id",
        "entry.change",
        "entry.changed_columns",
        "profile.*",
    )


def _change_record(
    date_column: str, change_type: str, changed_columns: Column | None = None
) -> Column:
    return struct(
        col(date_column).alias("load_date"),
        lit(change_type).alias("change"),
        lit(changed_columns).cast("string").alias("changed_columns"),
    )
