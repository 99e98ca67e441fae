"""Price history reconstructed from order line prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct, when

from tillworks.functions.dates import cast_to_date
from tillworks.rules.lines import line_partitioner
from tillworks.sources.shop import Shop


def product_price_periods(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild each product's price history as periods of consecutive selling days at one price.

    The daily price is the most frequent positive unit price across that day's order lines, with
    ties broken by lowest price. Days without sales do not end a period.
    """
    shop = Shop(spark, source)
    priced_lines = shop["order_items"].where(col("unit_price") > 0)
    partitioner = line_partitioner(shop["order_items"])
    dated_lines = partitioner.join(priced_lines, shop["customer_orders"], "order_id")
    dated_lines = dated_lines.withColumns(
        {"day": cast_to_date("order_ts"), "rarity": lit(-1)}
    )
    daily_prices = (
        partitioner.aggregate(
            dated_lines, ["product_id", "day"], ["unit_price"], rarity=F.sum("rarity")
        )
        .groupBy("product_id", "day")
        .agg(F.min(struct("rarity", "unit_price"))["unit_price"].alias("unit_price"))
    )
    # Window partitions are bounded: at most one row per product and day, whatever the sales volume.
    product_window = Window.partitionBy("product_id").orderBy("day")
    price_changed = ~col("unit_price").eqNullSafe(
        lag("unit_price").over(product_window)
    )
    periods = (
        partitioner.deal(daily_prices, "product_id")
        .withColumn("repriced_on", when(price_changed, col("day")))
        .withColumn("first_day", F.max("repriced_on").over(product_window))
        .groupBy("product_id", "first_day", "unit_price")
        .agg(F.max("day").alias("last_day"), count("*").alias("selling_days"))
    )
    return periods.join(
        partitioner.deal(shop["products"], "product_id"), "product_id", "left"
    ).select(
        "product_id",
        "first_day",
        "last_day",
        "selling_days",
        "unit_price",
        (col("unit_price") < col("price")).alias("below_list"),
    )
