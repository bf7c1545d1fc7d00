"""Frequent itemset mining for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

# Salt buckets per itemset, to avoid skew when joining baskets to the itemset's extensions.
_NUM_SALTS = 64


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return frequent itemsets of two or more sorted `items` with their support count, `baskets`.

    An itemset is frequent if it occurs in at least `min_support_count` baskets. The input has one
    sorted array of distinct `items` per basket. It is read more than once and should be
    materialised.

    Itemsets grow by one item per level, regardless of basket size. Each projected row represents
    `copies` baskets that contain the frequent prefix `items` followed by the suffix `rest`. Only
    frequent extensions are kept in `rest`, so infrequent itemsets are never extended.
    """
    projected = _prune_infrequent_items(baskets, min_support_count)
    extended_itemset = array_append("items", col("item")).alias("items")
    suffix = F.slice("rest", col("offset") + 2, size("rest")).alias("rest")
    levels = []
    while True:
        projected = materialize(
            projected.select("*", posexplode("rest").alias("offset", "item"))
            .filter(col("offset") + 1 < size("rest"))
            .groupBy(extended_itemset, suffix)
            .agg(F.sum("copies").alias("copies"))
        )
        extensions = materialize(
            projected.withColumn("item", explode("rest"))
            .groupBy("items", "item")
            .agg(F.sum("copies").alias("baskets"))
            .filter(col("baskets") >= min_support_count)
        )
        levels.append(extensions.select(extended_itemset, "baskets"))
        if extensions.isEmpty():
            return union_all(levels)

        salted_extensions = (
            extensions.groupBy("items")
            .agg(collect_list("item").alias("viable"))
            .withColumn("lane", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
        )
        projected = (
            projected.withColumn("lane", pmod(F.hash("rest"), _NUM_SALTS))
            .join(salted_extensions, ["items", "lane"])
            .select("items", "copies", array_intersect("rest", "viable").alias("rest"))
        )


def _prune_infrequent_items(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Build the initial projection: an empty prefix and each distinct basket's frequent items."""
    item = explode("items").alias("item")
    frequent_items = (
        baskets.select(item)
        .groupBy("item")
        .count()
        .filter(col("count") >= min_support_count)
    )
    distinct_baskets = (
        baskets.filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("copies"))
    )
    return (
        materialize(
            distinct_baskets.withColumn("basket", monotonically_increasing_id())
        )
        .select("basket", "copies", item)
        .join(materialize(frequent_items), "item", "left_semi")
        .groupBy("basket", "copies")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .withColumn("items", F.slice("rest", 1, 0))
    )
