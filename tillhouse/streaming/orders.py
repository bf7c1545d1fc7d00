"""Streaming jobs that process order loads."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.datasets import CLICKSTREAM, ORDERS, PRODUCTS
from tillhouse.dates import distinct_dates
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.pages import CONVERSION, page_type
from tillhouse.functions.times import date_of, is_in_dates, parse_time
from tillhouse.incremental.id_index import IdIndex
from tillhouse.incremental.merges import merge_orders, order_index
from tillhouse.jobs.load import store_loads
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.plans.silver import is_valid_order
from tillhouse.plans.staging import COMPLETED, has_status
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.extracts import Extract
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.lake import Lake
from tillhouse.streaming.base import StreamingJob

CHECKOUT_MATCH_WINDOW = timedelta(minutes=10)


class SilverOrdersStream(StreamingJob):
    """Clean and enrich order loads into a lake's silver table.

    Like the daily job, each batch fully reprocesses its load dates from all data received so far.
    A date can therefore span several files, and retries are idempotent. The catalog is read from
    `catalog_source` for each batch, so it can be refreshed while the stream runs.
    """

    inputs = (ORDERS,)

    def __init__(
        self,
        source: Bronze | Inbox,
        root: str,
        lake: Lake,
        catalog_source: Bronze | Extract,
    ) -> None:
        super().__init__(source, root)
        self.lake = lake
        self.catalog_source = catalog_source

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        load_dates = distinct_dates(batch)
        catalog = self.catalog_source.read(PRODUCTS)
        raw_orders = self.source.read(ORDERS, load_dates)
        store_loads(
            self.lake,
            ORDERS,
            raw_orders,
            load_dates,
            catalog,
            datetime.now(timezone.utc),
        )

    def read(self) -> DataFrame:
        return self.lake.silver(ORDERS).read()


class DailyGmvStream(StreamingJob):
    """Maintain daily totals using only the latest version of each order.

    Each batch is upserted into an orders table. Only the affected dates are reaggregated,
    which also removes superseded versions from the totals.
    """

    inputs = (ORDERS,)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        orders_table = self.table("orders", "order_date", batch_id)
        affected_dates = merge_orders(orders_table, batch)
        totals = (
            orders_table.read(affected_dates)
            .groupBy("order_date")
            .agg(
                count("*").alias("total_orders"),
                count_distinct("customer_id").alias("active_customers"),
                sum_or_zero("total_amount").alias("daily_gmv"),
                sum_or_zero("total_amount", where=has_status(COMPLETED)).alias(
                    "completed_revenue"
                ),
            )
        )
        gmv_table = self.table("daily_gmv", batch_id=batch_id)
        if gmv_table.exists:
            totals = totals.unionByName(
                gmv_table.read().filter(~is_in_dates("order_date", affected_dates))
            )
        gmv_table.overwrite(totals)

    def indexes(self) -> list[IdIndex]:
        return [order_index(self.table("orders", "order_date"))]

    def read(self) -> DataFrame:
        return self.table("daily_gmv").read()


class CheckoutMatchStream(StreamingJob):
    """Match each checkout view with its customer's first order in the next ten minutes.

    A stream-stream join would pair every checkout of a high-volume customer with all nearby orders,
    and emit unmatched checkouts only after the watermark passes. Instead, both sides are stored by
    date, and matches are recomputed for the dates that a batch can affect.
    """

    inputs = (CLICKSTREAM, ORDERS)

    def transform(self, *streams: DataFrame) -> DataFrame:
        views, orders = streams
        checkouts = filter_not_null(views, "event_id").filter(
            page_type("url") == CONVERSION
        )
        viewed_at = parse_time("event_timestamp")
        ordered_at = parse_time("order_timestamp")
        activity = union_all(
            [
                checkouts.select("event_id", "customer_id", viewed_at.alias("at")),
                orders.filter(is_valid_order()).select(
                    "customer_id", ordered_at.alias("at")
                ),
            ]
        )
        return filter_not_null(activity, "customer_id", "at").withColumn(
            "day", date_of("at")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        activity = self.table("activity", "day", batch_id)
        # An order just after midnight can match a checkout from the previous day.
        affected_dates = _with_adjacent_days(
            activity.append(batch.distinct()), -1, activity.dates
        )
        order_dates = _with_adjacent_days(affected_dates, +1, activity.dates)

        checkouts = filter_not_null(activity.read(affected_dates), "event_id")
        orders = activity.read(order_dates).filter(col("event_id").isNull())
        matches = asof_join(
            checkouts.withColumnRenamed("at", "checkout_at"),
            orders.select("customer_id", col("at").alias("first_order_at")),
            ["customer_id"],
            left_time="checkout_at",
            right_time="first_order_at",
            left_id="event_id",
            forward=True,
            within=CHECKOUT_MATCH_WINDOW,
        )
        self.table("matches", "day", batch_id).replace_dates(
            affected_dates, matches.distinct()
        )

    def read(self) -> DataFrame:
        matches = self.table("matches", "day").read().drop("day")
        return matches.withColumn("matched", col("first_order_at").isNotNull())


def _with_adjacent_days(
    dates: set[date], offset: int, stored_dates: set[date]
) -> set[date]:
    """Return `dates` plus any stored dates that are `offset` days from one of them."""
    shifted_ordinals = {day.toordinal() + offset for day in dates}
    return dates | {day for day in stored_dates if day.toordinal() in shifted_ordinals}
