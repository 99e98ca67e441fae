"""Revenue by month, category and product. Sales are the lines of orders that are not cancelled."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    lit,
    struct,
    when,
)

from tillworks.functions.dates import month_label, month_start
from tillworks.functions.money import sum_amounts, sum_line_totals
from tillworks.rules.lines import line_partitioner
from tillworks.rules.sales import (
    sale_lines,
    non_cancelled_orders,
    totals_by_order_and_category,
    with_category,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

ALL = "All"
# Aggregation levels of the month and category cube, indexed by grouping id.
GRAINS = ["month_category", "month", "category", "total"]


def category_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, units and revenue by month and category, with subtotals and a grand total.

    ``order_count`` counts distinct orders, so it is not additive across categories.
    """
    shop = Shop(spark, source)
    partitioner = line_partitioner(shop["order_items"])
    category_totals = totals_by_order_and_category(
        shop["order_items"], shop, partitioner
    )
    # Join orders last so that all per-order steps reuse the same partitioning.
    sales = category_totals.join(
        partitioner.deal(non_cancelled_orders(shop), "order_id"), "order_id"
    )
    sales = sales.groupBy("order_id", "order_ts", "category_name").agg(
        F.sum("units").alias("units"), sum_amounts(col("revenue")).alias("revenue")
    )
    # An order has one row per category. Counting only its first row gives distinct orders without
    # the 4x row expansion that a distinct count in a cube would need.
    row_number = F.row_number().over(
        Window.partitionBy("order_id").orderBy("category_name")
    )
    base_aggregates = (
        sales.withColumn("part_number", row_number)
        .groupBy(month_start("order_ts").alias("month"), "category_name")
        .agg(
            count("*").alias("parts"),
            count_if(col("part_number") == 1).alias("first_parts"),
            F.sum("units").alias("units"),
            sum_amounts(col("revenue")).alias("revenue"),
        )
    )
    is_all_categories = grouping("category_name") == 1
    sales_cube = base_aggregates.cube("month", "category_name").agg(
        lit(GRAINS)[grouping_id()].alias("grain"),
        when(is_all_categories, F.sum("first_parts"))
        .otherwise(F.sum("parts"))
        .alias("order_count"),
        F.sum("units").alias("units"),
        sum_amounts(col("revenue")).alias("revenue"),
    )
    return sales_cube.select(
        "grain",
        coalesce(month_label("month"), lit(ALL)).alias("order_month"),
        coalesce("category_name", lit(ALL)).alias("category_name"),
        "order_count",
        "units",
        "revenue",
    )


def top_products_per_category(
    spark: SparkSession, source: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products per category and month, with their previous month's rank.

    Products rank by revenue, with ties broken by lowest id. The previous rank may exceed ``top_n``;
    it is computed by counting higher-ranked products, which avoids a full sort of each category.
    """
    shop = Shop(spark, source)
    product_sales = (
        sale_lines(shop)
        .groupBy(month_start("order_ts").alias("month"), "product_id")
        .agg(F.sum("quantity").alias("units"), sum_line_totals().alias("revenue"))
    )
    monthly = materialize(
        with_category(product_sales, shop, keep_unknown=False), "monthly_sales"
    )
    partition_keys = ["month", "category_name"]
    revenue_window = Window.partitionBy(*partition_keys).orderBy(
        desc("revenue"), "product_id"
    )
    ranked = monthly.withColumn("place", F.row_number().over(revenue_window))
    # At most ``top_n`` rows per calendar month and category code, so these can be broadcast.
    top_products = materialize(ranked.where(col("place") <= top_n), "leaders")

    previous_keys = top_products.select(
        add_months("month", -1).alias("month"), "product_id"
    )
    previous_sales = monthly.join(
        broadcast(previous_keys), ["month", "product_id"], "left_semi"
    )
    thresholds = previous_sales.select(
        *partition_keys, struct("revenue", "product_id").alias("mark")
    )
    revenue = col("revenue")
    threshold = col("mark")
    wins_tie = (revenue == threshold["revenue"]) & (
        col("product_id") <= threshold["product_id"]
    )
    previous_ranks = (
        monthly.join(broadcast(thresholds), partition_keys)
        .where((revenue > threshold["revenue"]) | wins_tie)
        .groupBy(add_months("month", 1).alias("month"), "mark.product_id")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return top_products.join(previous_ranks, ["month", "product_id"], "left").select(
        month_label("month").alias("order_month"),
        "category_name",
        "place",
        "product_id",
        "units",
        "revenue",
        "previous_place",
    )
