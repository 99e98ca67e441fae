"""Customer age analysis, in completed years as of a given day. Includes deactivated customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.defaults import BUSINESS_DAY
from tillworks.functions.dates import age_years
from tillworks.functions.money import safe_divide, sum_amounts
from tillworks.operators.constraints import first_true
from tillworks.rules.sales import category_sales, non_cancelled_orders
from tillworks.sources.codes import UNKNOWN
from tillworks.sources.shop import Shop

# Minimum age of each band, in descending order.
AGE_BANDS = {"over_60": 61, "41_to_60": 41, "26_to_40": 26, "up_to_25": 0}


def _with_age(shop: Shop, day: date) -> DataFrame:
    return shop["customers"].withColumn("age", age_years("date_of_birth", day))


def customer_ages(
    spark: SparkSession, source: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Compute every customer's age; it is null if the birth date is missing or in the future."""
    return _with_age(Shop(spark, source), day).select(
        "customer_id", "date_of_birth", "age"
    )


def older_premium_buyers(
    spark: SparkSession,
    source: str,
    day: date = BUSINESS_DAY,
    older_than: int = 40,
    category: str = "Premium",
) -> DataFrame:
    """List customers aged over ``older_than`` with a non-cancelled purchase in ``category``."""
    shop = Shop(spark, source)
    products = shop["products"].where(shop.codes.is_named("category_id", category))
    # Filter order lines by category first, as it is the most selective predicate.
    lines = shop["order_items"].join(products, "product_id", "left_semi")
    buyers = (
        lines.join(non_cancelled_orders(shop), "order_id")
        .select("customer_id")
        .distinct()
    )
    older_customers = _with_age(shop, day).where(col("age") > older_than)
    return older_customers.join(buyers, "customer_id", "left_semi").select(
        "customer_id", "full_name", "age"
    )


def age_band_category_spend(
    spark: SparkSession, source: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Compute buyer count, revenue and share of band revenue for each age band and category."""
    shop = Shop(spark, source)
    band_conditions = {
        band: col("age") >= min_age for band, min_age in AGE_BANDS.items()
    }
    return (
        category_sales(shop)
        .groupBy(
            "customer_id",
            shop.codes.name_of("category_id", UNKNOWN).alias("category_name"),
        )
        .agg(sum_amounts(col("revenue")).alias("spent"))
        .join(_with_age(shop, day), "customer_id")
        .groupBy(
            first_true(band_conditions, otherwise="unknown").alias("age_band"),
            "category_name",
        )
        .agg(count("*").alias("buyers"), sum_amounts(col("spent")).alias("revenue"))
        .withColumn(
            "band_revenue", F.sum("revenue").over(Window.partitionBy("age_band"))
        )
        .withColumn("band_share", safe_divide("revenue", "band_revenue"))
        .drop("band_revenue")
    )
