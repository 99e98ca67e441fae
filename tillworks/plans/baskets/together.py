"""Market basket analysis: product pairs, frequent itemsets, PageRank and community detection.

A basket is the set of distinct products in a non-cancelled order, with no limit on its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillworks.operators.graph import communities, pagerank
from tillworks.operators.itemsets import Baskets, frequent_itemsets, frequent_pairs
from tillworks.rules.sales import non_cancelled_orders
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop


def build_baskets(orders: DataFrame, shop: Shop) -> Baskets:
    """Build a basket of products for each of the given orders."""
    lines = shop["order_items"].select("order_id", "product_id").toDF("basket", "item")
    matched_lines = lines.join(
        orders.select(col("order_id").alias("basket")), "basket", "left_semi"
    )
    return Baskets.of(matched_lines, sized_by=lines)


def _sold_baskets(spark: SparkSession, source: str) -> Baskets:
    shop = Shop(spark, source)
    return build_baskets(non_cancelled_orders(shop), shop)


def _build_copurchase_edges(
    spark: SparkSession, source: str, min_orders: int
) -> DataFrame:
    pairs = frequent_pairs(_sold_baskets(spark, source), min_orders)
    return materialize(pairs.toDF("src", "dst", "weight"), "links")


def products_bought_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = _sold_baskets(spark, source)
    order_counts = materialize(baskets.item_counts(), "product_orders")
    pairs = (
        frequent_pairs(baskets, min_orders)
        .toDF("product_a", "product_b", "pair_orders")
        .join(order_counts.toDF("product_a", "orders_a"), "product_a")
        .join(order_counts.toDF("product_b", "orders_b"), "product_b")
    )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    lift = col("pair_orders").cast("double") * baskets.count() / lift_denominator
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Find candidate bundles: frequent itemsets that occur in at least ``min_orders`` baskets."""
    return frequent_itemsets(_sold_baskets(spark, source), min_orders, max_size).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
    )


def copurchase_product_rank(
    spark: SparkSession,
    source: str,
    min_orders: int = 3,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank products by weighted PageRank on the co-purchase graph.

    Products that co-occur in at least ``min_orders`` baskets share an edge weighted by that count.
    """
    scores = pagerank(
        _build_copurchase_edges(spark, source, min_orders), iterations, damping
    )
    return scores.withColumnRenamed("node", "product_id")


def product_communities(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Detect product communities in the co-purchase graph, regardless of category.

    Each community is identified by its lowest product id.
    """
    return communities(_build_copurchase_edges(spark, source, min_orders)).select(
        col("node").alias("product_id"),
        col("degree").alias("link_weight"),
        col("group_id").alias("community_id"),
    )
