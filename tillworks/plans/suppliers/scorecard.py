"""Supplier performance scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from tillworks.functions.money import cast_to_total, coalesce_to_zero, sum_amounts
from tillworks.rules.lines import line_partitioner
from tillworks.rules.reviews import rated_reviews
from tillworks.rules.sales import totals_within_orders
from tillworks.sources.shop import Shop


def supplier_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compare suppliers by product count, orders, cancellations, revenue and verified ratings.

    An order counts once for each supplier with a product in it. Revenue excludes cancelled orders.
    """
    shop = Shop(spark, source)
    products = shop["products"].select("product_id", "supplier_id")
    is_cancelled = shop.codes.is_cancelled()
    product_counts = products.groupBy("supplier_id").agg(
        count("*").alias("product_count")
    )
    partitioner = line_partitioner(shop["order_items"])
    supplier_lines = partitioner.join(shop["order_items"], products, "product_id")
    order_metrics = (
        totals_within_orders(supplier_lines, partitioner, "supplier_id")
        .join(partitioner.deal(shop["customer_orders"], "order_id"), "order_id")
        .groupBy("supplier_id", "order_id", "status_id")
        .agg(sum_amounts(col("revenue")).alias("value"))
        .groupBy("supplier_id")
        .agg(
            count("*").alias("order_count"),
            count_if(is_cancelled).alias("cancelled_orders"),
            sum_amounts(when(~is_cancelled, col("value"))).alias("revenue"),
        )
    )
    ratings = (
        rated_reviews(shop, partitioner)
        .where("is_eligible")
        .join(products, "product_id")
        .groupBy("supplier_id")
        .agg(count("*").alias("review_count"), avg("rating").alias("mean_rating"))
    )
    scorecard = shop["suppliers"]
    for metrics in (product_counts, order_metrics, ratings):
        scorecard = scorecard.join(metrics, "supplier_id", "left")
    return scorecard.select(
        "supplier_id",
        *coalesce_to_zero("product_count", "order_count", "cancelled_orders"),
        cast_to_total("revenue").alias("revenue"),
        *coalesce_to_zero("review_count"),
        "mean_rating",
    )
