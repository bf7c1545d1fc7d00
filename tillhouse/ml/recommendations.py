"""Product recommendations based on collaborative filtering.

Products bought by the same customers are grouped into a few clusters (the `taste` column). A
product's score is the probability that it is the customer's next purchase: their affinity for its
cluster times its share of that cluster's purchases. The ranking within a cluster is the same for
every customer, so the exact top N can be found among each cluster's highest-ranked products. This
avoids scoring every customer-product pair, as plain matrix factorisation would require.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ordered import running_row_number, with_running_aggregates
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Smoothing: the purchase count at which a customer's history weighs as much as the global prior.
_PRIOR_PURCHASES = 5
_PURCHASES_PER_BLOCK_PAIR = 2_000

# Every customer joins to each cluster's top ranks, so those hot keys are salted to avoid skew.
_HOT_RANKS = 50
_RANKING_REPLICAS = 64


def recommend(
    orders: DataFrame,
    cutoff: date,
    top_n: int = 10,
    num_clusters: int = 16,
    buyers_per_item: int = 1_000_000,
) -> DataFrame:
    """Return the `top_n` unpurchased products for each buyer, based on orders before `cutoff`."""
    purchase_key = ["customer_id", "product_id"]
    past_orders = filter_not_null(orders, *purchase_key).filter(
        col("order_date") < cutoff
    )
    purchases = materialize(past_orders.select(*purchase_key).distinct())
    rankings = materialize(
        _rank_within_cluster(
            _cluster_products(purchases, num_clusters, buyers_per_item)
        )
    )
    cluster_totals = dict(rankings.groupBy("taste").agg(F.sum("buyers")).collect())
    totals_array = lit(
        [cluster_totals.get(cluster, 0) for cluster in range(num_clusters)]
    )

    purchase_counts = [
        count_if(col("taste") == cluster) for cluster in range(num_clusters)
    ]
    customer_cluster_counts = (
        purchases.join(rankings, "product_id")
        .groupBy("customer_id")
        .agg(array(*purchase_counts).alias("own"), count("*").alias("own_in_all"))
        # Repartition explicitly so that tasks are not sized by the much smaller pre-explode data.
        .repartition(get_shuffle_partitions(orders.sparkSession))
        .select("customer_id", "own_in_all", posexplode("own").alias("taste", "own"))
    )
    # Take enough ranks per cluster to leave `top_n` candidates after excluding past purchases.
    candidate_ranks = explode(sequence(lit(1), col("own") + top_n))
    num_replicas = when(col("place") <= _HOT_RANKS, _RANKING_REPLICAS).otherwise(1)
    salted_rankings = rankings.withColumn(
        "copy", explode(sequence(lit(0), num_replicas - 1))
    )
    candidates = (
        customer_cluster_counts.withColumn("place", candidate_ranks)
        .withColumn("copy", pmod(F.hash("customer_id"), num_replicas))
        .join(salted_rankings, ["taste", "place", "copy"])
    )

    cluster_total = totals_array[col("taste")]
    prior = cluster_total * (_PRIOR_PURCHASES / max(sum(cluster_totals.values()), 1))
    affinity = (col("own") + prior) / (col("own_in_all") + _PRIOR_PURCHASES)
    scored = candidates.select(
        *purchase_key, (affinity * col("buyers") / cluster_total).alias("score")
    )
    top_products = top_per_key(
        scored.join(purchases, purchase_key, "left_anti"),
        ["customer_id"],
        [desc("score"), asc("product_id")],
        top_n,
        "position",
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def _cluster_products(
    purchases: DataFrame, num_clusters: int, buyers_per_item: int
) -> DataFrame:
    """Cluster products by normalised ALS factors, returning `buyers` and the cluster id `taste`."""
    if purchases.isEmpty():
        return purchases.select(
            "product_id", lit(0).alias("buyers"), lit(0).alias("taste")
        )
    factors = fit_product_factors(purchases, num_clusters, buyers_per_item)
    normalised = materialize(
        Normalizer(inputCol="factors", outputCol="features").transform(factors)
    )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="buyers",
        predictionCol="taste",
        maxIter=10,
        seed=0,
        solver="row",
    )
    return (
        kmeans.fit(normalised)
        .transform(normalised)
        .select("product_id", "buyers", "taste")
    )


def fit_product_factors(
    purchases: DataFrame, rank: int, buyers_per_item: int
) -> DataFrame:
    """Fit implicit-feedback ALS and return each product's latent `factors` and `buyers` count.

    ALS holds all buyers of an item in one task, so popular products are salted into several items.
    A product's factors are the mean of its items' factors, weighted by buyer count.
    """
    buyer_counts = materialize(purchases.groupBy("product_id").count())
    salt = pmod(xxhash64("customer_id"), ceil(col("count") / buyers_per_item))
    salted = purchases.join(buyer_counts, "product_id").withColumn("lane", salt)
    item_key = ["product_id", "lane"]
    items = _assign_integer_ids(
        salted.groupBy(item_key).agg(count("*").alias("buyers")), item_key, "item"
    )
    users = _assign_integer_ids(
        purchases.select("customer_id").distinct(), ["customer_id"], "user"
    )
    ratings = salted.join(items, item_key).join(users, "customer_id")

    num_blocks = math.ceil(math.sqrt(purchases.count() / _PURCHASES_PER_BLOCK_PAIR))
    model = ALS(
        rank=rank,
        maxIter=6,
        implicitPrefs=True,
        alpha=5.0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(materialize(ratings.select("user", "item", lit(1.0).alias("rating"))))
    total_buyers = F.sum("buyers")
    weighted_means = [
        F.sum(col("features")[dim] * col("buyers")) / total_buyers
        for dim in range(rank)
    ]
    return (
        items.join(model.itemFactors.withColumnRenamed("id", "item"), "item")
        .groupBy("product_id")
        .agg(
            total_buyers.alias("buyers"),
            array_to_vector(array(*weighted_means)).alias("factors"),
        )
    )


def _assign_integer_ids(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Assign sequential ids from 1 to distinct keys, since ALS requires 32-bit integer ids."""
    single_group = materialize(df).withColumn("_all", lit(0))
    numbered = with_running_aggregates(
        single_group, ["_all"], keys, {id_col: running_row_number()}
    )
    return materialize(numbered.drop("_all"))


def _rank_within_cluster(products: DataFrame) -> DataFrame:
    """Add `place`, each product's rank within its cluster by descending buyer count."""
    with_sort_key = products.withColumn("rarity", -col("buyers"))
    ranked = with_running_aggregates(
        with_sort_key,
        ["taste"],
        ["rarity", "product_id"],
        {"place": running_row_number()},
    )
    return ranked.drop("rarity")
