"""Product recommendations for each customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    zeroifnull,
)

from tillworks.functions.dates import timestamp_literal
from tillworks.operators.associations import RuleThresholds, association_rules
from tillworks.operators.dealing import Partitioner
from tillworks.operators.itemsets import Baskets
from tillworks.operators.joins import repeat_rows
from tillworks.operators.ordered import OrderedRows, total
from tillworks.operators.sieve import BloomFilter
from tillworks.plans.baskets.together import build_baskets
from tillworks.rules.sales import non_cancelled_orders
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

PURCHASE_KEY = ["customer_id", "product_id"]
# Pseudocount of orders without the suggested product; smooths confidence for rarely sold products.
PRIOR_ORDERS = 10
# Strengths are integer millionths, so sums are order-independent and ties break deterministically.
STRENGTH_SCALE = 1_000_000


def _mine_association_rules(baskets: Baskets, thresholds: RuleThresholds) -> DataFrame:
    """Return ``product_id`` -> ``suggested`` rules with scaled, smoothed confidence as ``strength``."""
    rules = association_rules(baskets, thresholds)
    smoothed_confidence = col("evidence").cast("double") / (
        col("src_weight") + PRIOR_ORDERS
    )
    strength = ceil(smoothed_confidence * STRENGTH_SCALE).cast("int")
    return rules.select("src", "dst", strength).toDF(
        "product_id", "suggested", "strength"
    )


def _top_candidates(candidates: DataFrame, places: int) -> DataFrame:
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    rank = row_number().over(score_window).alias("place")
    ranked = candidates.select("customer_id", rank, "product_id", "score")
    return ranked.where(col("place") <= places)


def _top_voted_products(
    purchases: DataFrame, rules: DataFrame, places: int
) -> DataFrame:
    """Return each customer's top products by rule score, excluding those already purchased.

    Each purchase carries its product's rules as arrays in a single row. They are exploded only
    after partitioning by customer, then summed and ranked in the same task. Skewed customers that
    are too large for one task are partitioned by product.
    """
    rule_arrays = rules.groupBy("product_id").agg(
        collect_list(struct("suggested", "strength")).alias("rules")
    )
    rule_arrays = rule_arrays.select("product_id", "rules.suggested", "rules.strength")
    rule_arrays = materialize(rule_arrays, "rules")
    buyer_counts = (
        purchases.groupBy("product_id").count().join(rule_arrays, "product_id", "left")
    )
    exploded_count = F.sum(col("count") * (zeroifnull(array_size("suggested")) + 1))
    partitioner = Partitioner.of(
        purchases, rows=buyer_counts.agg(exploded_count).first()[0] or 0
    )

    def score_and_rank(df: DataFrame) -> DataFrame:
        # The purchased product is appended after the suggestions and identified by its null strength.
        products = array_append(coalesce("suggested", array()), col("product_id"))
        exploded = df.select(
            "customer_id",
            "times",
            "strength",
            posexplode(products).alias("at", "product_id"),
        )
        weight = col("times") * get("strength", "at")
        scores = exploded.groupBy(*PURCHASE_KEY).agg(
            (F.sum(weight) / STRENGTH_SCALE).alias("score"),
            bool_or(weight.isNull()).alias("is_own"),
        )
        is_new = ~col("is_own") | col("product_id").isNull()
        return _top_candidates(scores.where(is_new & col("score").isNotNull()), places)

    purchase_rules = purchases.join(rule_arrays, "product_id", "left")
    if not (hot_keys := partitioner.tasks and partitioner.hot("customer_id")):
        return score_and_rank(partitioner.deal(purchase_rules, "customer_id"))
    is_hot_key = col("customer_id").isin(hot_keys)
    non_skewed = partitioner.deal(purchase_rules.where(~is_hot_key), "customer_id")
    return score_and_rank(non_skewed).unionByName(
        score_and_rank(purchase_rules.where(is_hot_key))
    )


def _bestsellers_for(
    customers: DataFrame, purchases: DataFrame, places: int
) -> DataFrame:
    """Return the top products by buyer count: ``places`` plus ``own`` (products purchased) per customer."""
    popularity = purchases.groupBy("product_id").agg((-count("*")).alias("rarity"))
    ranking = OrderedRows.of(popularity, [], ["rarity", "product_id"]).through(
        rank=total(lit(1))
    )
    customer_ranks = repeat_rows(customers, col("own") + places, "rank")
    bestsellers = customer_ranks.join(materialize(ranking.rows, "chart"), "rank")
    return bestsellers.select(*PURCHASE_KEY, (1 / col("rank") - 1).alias("score"))


def recommend_products(
    spark: SparkSession,
    source: str,
    day: date = date(2024, 12, 1),
    places: int = 10,
    min_orders: int = 2,
    min_evidence: float = 0.08,
    min_confidence: float = 0.05,
    usual_basket: int = 10,
) -> DataFrame:
    """Recommend products that each customer has not bought, based on sales before ``day``.

    Each purchase adds to the scores of products frequently bought with it. Any remaining slots
    fall back to bestsellers, whose scores are 0 or less.

    A wholesale order associates many unrelated products, so baskets with more than ``usual_basket``
    products are down-weighted proportionally. A rule requires ``min_orders`` shared baskets, whose
    total weight must reach both ``min_evidence`` and the fraction ``min_confidence`` of the weight
    of all baskets containing the purchased product.
    """
    thresholds = RuleThresholds(min_orders, min_evidence, min_confidence, usual_basket)
    shop = Shop(spark, source)
    orders = non_cancelled_orders(shop).dropna(subset="customer_id")
    orders = orders.where(col("order_ts") < timestamp_literal(day))
    sales = shop["order_items"].join(orders, "order_id")
    purchases = materialize(
        sales.groupBy(*PURCHASE_KEY).agg(count("*").alias("times")), "bought"
    )
    rules = _mine_association_rules(build_baskets(orders, shop), thresholds)
    recommendations = materialize(
        _top_voted_products(purchases, rules, places), "voted"
    )

    customers = purchases.groupBy("customer_id").agg(count("*").alias("own"))
    fallback_customers = customers.join(
        recommendations.where(col("place") == places), "customer_id", "left_anti"
    )
    fallback_customers = materialize(fallback_customers, "short")
    excluded = purchases.select(*PURCHASE_KEY).unionByName(
        recommendations.select(*PURCHASE_KEY)
    )
    excluded = BloomFilter.of(fallback_customers, ["customer_id"]).passed(excluded)
    fallbacks = _bestsellers_for(fallback_customers, purchases, places).join(
        excluded, PURCHASE_KEY, "left_anti"
    )
    return _top_candidates(recommendations.drop("place").unionByName(fallbacks), places)
