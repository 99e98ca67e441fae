"""Price elasticity of demand, estimated from order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
)

from tillworks.rules.sales import sale_lines, with_category
from tillworks.sources.shop import Shop


def price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the percent change in line quantity for a 1% change in price, per category.

    Elasticity is the least-squares slope of log quantity on log price with product fixed effects,
    so only within-product price variation counts. Products sold at a single price are excluded, as
    are lines without a positive quantity and price. ``standard_error`` assumes equal variances and
    is null if there are no residual degrees of freedom.
    """
    shop = Shop(spark, source)
    x = log("unit_price")
    y = log("quantity")
    sales = sale_lines(shop).where((col("quantity") > 0) & (col("unit_price") > 0))
    # The regression only needs sums of squares centered on each product's means.
    product_stats = sales.groupBy("product_id").agg(
        (F.min("unit_price") < F.max("unit_price")).alias("varies"),
        count("*").alias("lines"),
        regr_sxx(y, x).alias("xx"),
        regr_sxy(y, x).alias("xy"),
        regr_syy(y, x).alias("yy"),
    )
    slope = F.sum("xy") / F.sum("xx")
    degrees_of_freedom = F.sum("lines") - count("*") - 1
    residual_ss = greatest(F.sum("yy") - slope * F.sum("xy"), lit(0))
    return (
        with_category(product_stats.where("varies"), shop)
        .groupBy("category_name")
        .agg(
            count("*").alias("product_count"),
            F.sum("lines").alias("line_count"),
            slope.alias("elasticity"),
            sqrt(try_divide(residual_ss, degrees_of_freedom * F.sum("xx"))).alias(
                "standard_error"
            ),
        )
    )
