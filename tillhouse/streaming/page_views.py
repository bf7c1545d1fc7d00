"""Streaming jobs that process page views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, struct

from tillhouse.analytics.sessions import VISIT_GAP
from tillhouse.datasets import CLICKSTREAM
from tillhouse.functions.times import date_of, interval
from tillhouse.incremental.id_index import IdIndex
from tillhouse.incremental.merges import merge_page_views, page_view_index
from tillhouse.incremental.revisions import replace_rows
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.silver import all_page_views
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.base import StreamingJob
from tillhouse.streaming.dedup import append_new_rows


class UniquePageViewsStream(StreamingJob):
    """Deduplicate page views and append them to a table partitioned by event date.

    Duplicates are detected using the table's ID index, so no streaming state accumulates or expires.
    """

    inputs = (CLICKSTREAM,)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        merge_page_views(self.table("page_views", "event_date", batch_id), batch)

    def indexes(self) -> list[IdIndex]:
        return [page_view_index(self.table("page_views", "event_date"))]

    def read(self) -> DataFrame:
        return self.table("page_views", "event_date").read().drop("load_date")


class SlidingPageCountsStream(StreamingJob):
    """Count distinct views per page type in one-hour windows that slide every 15 minutes.

    Counts are updated incrementally from the views that each batch appends to the log. The counts
    table grows by only a few hundred rows a day, regardless of traffic.
    """

    inputs = (CLICKSTREAM,)

    def transform(self, *streams: DataFrame) -> DataFrame:
        return _select_valid_views(streams[0], "page_type")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        view_log = self.table("views", "event_date", batch_id)
        append_new_rows(view_log, batch)
        window = F.window("event_timestamp", "1 hour", "15 minutes")
        counts = view_log.read_added().select(
            window, "page_type", lit(1).alias("page_views")
        )

        counts_table = self.table("counts", batch_id=batch_id)
        if counts_table.exists:
            counts = counts.unionByName(counts_table.read())
        total_views = F.sum("page_views").alias("page_views")
        counts_table.overwrite(counts.groupBy("window", "page_type").agg(total_views))

    def read(self) -> DataFrame:
        start, end = (
            col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
        )
        return self.table("counts").read().select(start, "page_type", end, "page_views")


class VisitsStream(StreamingJob):
    """Sessionize each customer's page views into visits with a 30-minute inactivity gap.

    Spark's session windows emit a visit only once a watermark closes it, and cannot update it.
    Here visits are partitioned by end date. Only visits affected by a new view from the same
    customer are merged again, and only their partitions are rewritten.
    """

    inputs = (CLICKSTREAM,)

    def transform(self, *streams: DataFrame) -> DataFrame:
        return _select_valid_views(streams[0], "customer_id")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        view_log = self.table("views", "event_date", batch_id)
        event_dates = append_new_rows(view_log, batch)
        intervals = _build_activity_intervals(view_log.read_added())
        visits = self.table("visits", "ended_on", batch_id)
        if not visits.exists:
            visits.append(_merge_intervals(intervals))
            return
        affected_visits = materialize(
            _find_affected_visits(visits, intervals, event_dates)
        )
        merged_visits = _merge_intervals(
            intervals.unionByName(affected_visits.drop("ended_on"))
        )
        replace_rows(
            visits, affected_visits, merged_visits, ["customer_id", "started_at"]
        )

    def read(self) -> DataFrame:
        return self.table("visits", "ended_on").read().drop("ended_on")


def _select_valid_views(raw_views: DataFrame, attribute_column: str) -> DataFrame:
    """Select event ID, timestamp and `attribute_column` where all are non-null, plus event date."""
    columns = ("event_id", "event_timestamp", attribute_column)
    return filter_not_null(all_page_views(raw_views), *columns).select(
        *columns, "event_date"
    )


def _build_activity_intervals(views: DataFrame) -> DataFrame:
    """Pre-aggregate each customer's views into one interval per 30-minute tumbling window.

    Views in the same window always belong to the same visit. This leaves at most 48 rows per
    customer per day for `_merge_intervals` to sort, regardless of traffic.
    """
    tumbling_window = F.window("event_timestamp", f"{VISIT_GAP.seconds} seconds")
    intervals = views.groupBy("customer_id", tumbling_window).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        count("*").alias("page_views"),
    )
    return intervals.drop("window")


def _find_affected_visits(
    visits: VersionedTable, intervals: DataFrame, dates: set[date]
) -> DataFrame:
    """Return stored visits within `VISIT_GAP` of an interval on `dates` for the same customer."""
    # A view just after midnight can extend a visit that ended the day before.
    min_date = min(dates, default=date.max)
    candidates = visits.read(
        {day for day in visits.dates if (min_date - day).days <= 1}
    )
    start = col("started_at") - interval(VISIT_GAP)
    end = col("ended_at") + interval(VISIT_GAP)
    visit_days = candidates.withColumn(
        "day", explode(sequence(date_of(start), date_of(end)))
    )
    new_interval = col("new")
    join_conditions = [
        col("customer_id") == new_interval["customer_id"],
        col("day") == date_of(new_interval["started_at"]),
        new_interval["ended_at"] >= start,
        new_interval["started_at"] <= end,
    ]
    return (
        visit_days.filter(col("day").isin(dates))
        .join(intervals.select(struct("*").alias("new")), join_conditions, "left_semi")
        .drop("day")
        .distinct()
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each customer's activity intervals that overlap or are at most `VISIT_GAP` apart."""
    window = Window.partitionBy("customer_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", col("started_at") - prev_max_end > interval(VISIT_GAP)
        )
        .withColumn("visit", count_if("opens").over(window))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("page_views").alias("page_views"),
        )
        .drop("visit")
        .withColumn("ended_on", date_of("ended_at"))
    )
