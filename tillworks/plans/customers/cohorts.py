"""Cohort retention analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_set, count, explode

from tillworks.functions.dates import month_label, month_index, month_start
from tillworks.functions.money import safe_divide
from tillworks.rules.sales import non_cancelled_orders
from tillworks.sources.shop import Shop


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Cancelled orders are excluded. Months in which a cohort has no orders produce no row.
    """
    orders = non_cancelled_orders(Shop(spark, source)).dropna(subset="customer_id")
    # Each customer's set is bounded by the number of calendar months and is aggregated map-side.
    months = collect_set(month_start("order_ts")).alias("months")
    customer_months = orders.groupBy("customer_id").agg(months)
    cohort_activity = (
        customer_months.select(
            array_min("months").alias("cohort"), explode("months").alias("month")
        )
        .groupBy(
            "cohort",
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )
