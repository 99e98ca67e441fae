"""Dashboard metrics that may trade a small, bounded error for speed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from tillworks.functions.dates import month_label, month_index, month_start
from tillworks.operators.profile import SKETCH_BITS
from tillworks.plans.sales.revenue import ALL
from tillworks.rules.sales import category_sales, sold_orders
from tillworks.sources.shop import Shop

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct buyers per category.

    One HyperLogLog sketch is built per category and month. The longer periods merge sketches, so
    customer ids are never shuffled.
    """
    shop = Shop(spark, source)
    sales = (
        category_sales(shop)
        .dropna(subset="customer_id")
        .where(shop.codes.is_known("category_id"))
    )
    category_name = shop.codes.name_of("category_id").alias("category_name")
    monthly = sales.groupBy(category_name, month_start("order_ts").alias("month")).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )
    month_window = Window.partitionBy("category_name").orderBy(month_index("month"))

    def estimate_buyers_since(month_offset: int) -> Column:
        frame = month_window.rangeBetween(month_offset, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("buyers").over(frame))

    return monthly.select(
        "category_name",
        month_label("month").alias("order_month"),
        "line_count",
        hll_sketch_estimate("buyers").alias("month_buyers"),
        estimate_buyers_since(-2).alias("three_month_buyers"),
        estimate_buyers_since(Window.unboundedPreceding).alias("buyers_to_date"),
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: str, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order value for each month and for 'All' months.

    Cancelled orders and orders without lines are excluded. Each estimate is an actual order total.
    """
    orders = sold_orders(Shop(spark, source)).withColumn(
        "month", month_start("order_ts")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = orders.rollup("month").agg(
        count("*").alias("order_count"),
        percentile_approx("order_total", fractions, RANK_ACCURACY).alias("totals"),
    )
    return quantiles.select(
        "*", posexplode("totals").alias("position", "order_total")
    ).select(
        coalesce(month_label("month"), lit(ALL)).alias("order_month"),
        lit(list(percentiles))[col("position")].alias("percentile"),
        "order_count",
        "order_total",
    )


def approx_most_ordered_products(
    spark: SparkSession, source: str, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` products by number of order lines.

    Approximate counts would suffice, but these are exact: partial aggregation cuts the shuffle to
    one row per product and task, whereas sufficiently precise sketches would all merge in one task.
    """
    lines = Shop(spark, source)["order_items"]
    counts = lines.groupBy("product_id").agg((-count("*")).alias("rarity"))
    top_products = counts.orderBy("rarity", "product_id").limit(top_n)
    ranking = top_products.agg(
        sort_array(collect_list(struct("rarity", "product_id"))).alias("chart")
    )
    return ranking.select(posexplode("chart").alias("position", "entry")).select(
        (col("position") + 1).alias("place"),
        "entry.product_id",
        (-col("entry.rarity")).alias("line_count"),
        lines.agg(count("*")).scalar().alias("total_lines"),
    )
