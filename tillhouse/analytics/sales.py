"""Sales analytics: categories, products, price history, frequent itemsets and the revenue cube."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    dense_rank,
    desc,
    explode,
    flatten,
    lag,
    lit,
    product,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.dates import DateRange, date_span
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import ratio
from tillhouse.functions.times import month_of
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.dedup import first_per_key, top_per_key
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.operators.history import collapse_unchanged, timeline_window
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.plans.staging import COMPLETED, REFUNDED, has_status
from tillhouse.plans.star import with_customer_as_of
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

CUBE_DIMENSIONS = ("order_month", "product_category", "customer_tier")


def _gmv() -> Column:
    return sum_or_zero("total_amount").alias("gmv")


def category_ranking(stg_orders: DataFrame) -> DataFrame:
    """Rank categories by GMV for each date; ties share a rank."""
    rank_window = Window.partitionBy("order_date").orderBy(desc("gmv"))
    return (
        stg_orders.groupBy("order_date", "product_category")
        .agg(count_distinct("order_id").alias("total_orders"), _gmv())
        .withColumn("gmv_rank", dense_rank().over(rank_window))
    )


def daily_category_gmv(stg_orders: DataFrame) -> DataFrame:
    """Aggregate GMV by category and date, omitting dates with no orders."""
    return (
        filter_not_null(stg_orders, "order_date")
        .groupBy("product_category", "order_date")
        .agg(_gmv())
    )


def category_calendar_trends(stg_orders: DataFrame) -> DataFrame:
    """Compute rolling, cumulative and week-over-week GMV per category; missing days count as 0."""
    daily_gmv = materialize(daily_category_gmv(stg_orders))
    gap_filled = fill_calendar(
        daily_gmv,
        ["product_category"],
        "order_date",
        date_span(daily_gmv, "order_date"),
    )
    window = Window.partitionBy("product_category").orderBy("order_date")
    gmv = col("gmv")
    previous_week_gmv = lag(gmv, 7).over(window)
    return gap_filled.withColumns(
        {
            "rolling_7d_gmv": F.sum(gmv).over(window.rowsBetween(-6, 0)),
            "rolling_28d_gmv": F.sum(gmv).over(window.rowsBetween(-27, 0)),
            "cumulative_gmv": F.sum(gmv).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "wow_growth_pct": ratio((gmv - previous_week_gmv) * 100, previous_week_gmv),
        }
    )


def top_products(stg_orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by GMV per month and category, with their share of its GMV."""
    group_key = struct(month_of("order_date").alias("order_month"), "product_category")
    sales = materialize(
        filter_not_null(stg_orders, "product_id", "order_date")
        .groupBy(group_key.alias("shelf"), "product_id")
        .agg(_gmv(), sum_or_zero("quantity").alias("units"))
    )
    top_sellers = top_per_key(
        sales, ["shelf"], [desc("gmv"), asc("product_id")], top_n, "position"
    )
    totals = sales.groupBy("shelf").agg(F.sum("gmv").alias("shelf_gmv"))
    share = ratio(col("gmv"), col("shelf_gmv")).alias("gmv_share")
    with_totals = top_sellers.join(totals, "shelf")
    return with_totals.select(
        "shelf.*", "position", "product_id", "gmv", "units", share
    )


def price_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's selling price.

    The daily price is the mode of that day's unit prices, so a one-off discount or typo does not
    start a new period. `days_sold` is the number of days with orders in the period.
    """
    valid_from = col("order_date").cast("timestamp_ntz").alias("valid_from")
    valid_orders = filter_not_null(orders, "product_id", "order_date", "unit_price")
    price_counts = valid_orders.groupBy("product_id", "unit_price", valid_from).count()
    order_by = [desc("count"), asc("unit_price")]
    modal_prices = first_per_key(price_counts, ["product_id", "valid_from"], order_by)
    periods = collapse_unchanged(
        modal_prices.drop("count"), "product_id", ["unit_price"]
    )
    return periods.withColumnRenamed("snapshots", "days_sold")


def status_changes(order_versions: DataFrame) -> DataFrame:
    """Summarize order status transitions across loads, with mean days in the previous status.

    `order_versions` has one row per order per load (see `current.order_offers`), which bounds
    the window partition size.
    """
    snapshots = order_versions.withColumn(
        "valid_from", col("last_load_date").cast("timestamp_ntz")
    )
    window = timeline_window("order_id")
    load_date = col("last_load_date")
    transitions = collapse_unchanged(snapshots, "order_id", ["status"]).select(
        lag("status").over(window).alias("from_status"),
        col("status").alias("to_status"),
        datediff(load_date, lag(load_date).over(window)).alias("days"),
        "total_amount",
    )
    return (
        filter_not_null(transitions, "days")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("changes"),
            _gmv(),
            avg("days").alias("mean_days_in_status"),
        )
    )


def revenue_cube(
    stg_orders: DataFrame, dim_customers: DataFrame, date_range: DateRange | None
) -> DataFrame:
    """Build a cube of orders, buyers and revenue by month, category and tier at order time.

    `rolled_up` is a grouping ID with one bit set per rolled-up dimension; the first dimension is
    the most significant bit. A built-in cube with two distinct counts would shuffle every order
    24 times, so each measure is pre-aggregated before being expanded into the eight grouping sets.
    """
    orders_with_tier = with_customer_as_of(
        stg_orders, "order_timestamp", dim_customers, date_range, ["customer_tier"]
    )
    cell = struct(*CUBE_DIMENSIONS).alias("cell")
    facts = materialize(
        orders_with_tier.withColumn("order_month", month_of("order_date")).select(
            cell, "order_id", "customer_id", "total_amount", "status"
        )
    )
    cell_groupings = explode(_groupings(col("cell"))).alias("grouping")

    sums = facts.groupBy("cell").agg(
        _gmv(),
        sum_or_zero("total_amount", where=has_status(COMPLETED)).alias(
            "completed_revenue"
        ),
        sum_or_zero("total_amount", where=has_status(REFUNDED)).alias(
            "refunded_amount"
        ),
    )
    buyers = (
        filter_not_null(facts, "customer_id").select("cell", "customer_id").distinct()
    )
    # An order maps to one cell unless a re-sent record or duplicate product listing adds another.
    # Count orders per set of cells, then add each count once to every grouping of those cells.
    order_cells = facts.groupBy("order_id").agg(
        sort_array(collect_set("cell")).alias("cells")
    )
    distinct_groupings = explode(
        array_distinct(flatten(transform("cells", _groupings)))
    )

    partial_aggs = union_all(
        [
            order_cells.groupBy("cells")
            .agg(count("*").alias("total_orders"))
            .select(distinct_groupings.alias("grouping"), "total_orders"),
            buyers.select(cell_groupings, "customer_id")
            .groupBy("grouping")
            .agg(count_distinct("customer_id").alias("customers")),
            sums.select(cell_groupings, *sums.drop("cell").columns),
        ]
    )
    measures = [
        sum_or_zero(name).alias(name) for name in partial_aggs.drop("grouping").columns
    ]
    return (
        partial_aggs.groupBy("grouping")
        .agg(*measures)
        .select("grouping.*", "*")
        .drop("grouping")
    )


def _groupings(cell: Column) -> Column:
    """Return an array with the cell's grouping key for each of the cube's grouping sets."""

    def build_grouping_key(grouping_id: int) -> Column:
        bits = format(grouping_id, f"0{len(CUBE_DIMENSIONS)}b")
        values = [
            when(lit(bit == "0"), cell[name]).alias(name)
            for name, bit in zip(CUBE_DIMENSIONS, bits)
        ]
        return struct(lit(grouping_id).alias("rolled_up"), *values)

    return array(*map(build_grouping_key, range(2 ** len(CUBE_DIMENSIONS))))


def frequent_product_sets(
    orders: DataFrame, inverse_min_support: int = 2000
) -> DataFrame:
    """Find sets of products that are frequently bought together, with their support and lift.

    A basket is the products ordered by one customer at one timestamp. An itemset must appear in
    at least two baskets and have support of at least `1 / inverse_min_support`. Infrequent
    products are pruned first, which bounds basket size by the number of frequent products.
    """
    basket_keys = ["customer_id", "order_timestamp"]
    line_keys = [*basket_keys, "product_id"]
    line_items = materialize(
        filter_not_null(orders, *line_keys).select(*line_keys).distinct()
    )
    total_baskets, product_counts = run_concurrently(
        orders.sparkSession,
        line_items.select(*basket_keys).distinct().count,
        lambda: materialize(line_items.groupBy("product_id").count()),
    )
    min_baskets = max(2, math.ceil(total_baskets / inverse_min_support))
    product_counts = product_counts.filter(col("count") >= min_baskets)
    baskets = (
        line_items.join(product_counts, "product_id", "left_semi")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list("product_id")).alias("items"))
    )
    multi_item_baskets = materialize(baskets.select("items").filter(size("items") > 1))
    itemsets = find_frequent_itemsets(multi_item_baskets, min_baskets)

    support = col("baskets") / total_baskets
    return (
        itemsets.withColumn("product_id", explode("items"))
        .join(product_counts, "product_id")
        .groupBy("items", "baskets")
        .agg(product(col("count") / total_baskets).alias("by_chance"))
        .select(
            array_join("items", ",").alias("products"),
            size("items").alias("set_size"),
            "baskets",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
