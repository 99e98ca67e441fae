"""Order fulfilment metrics: delivery counts, lead times, backlog and cancellation rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from tillworks.defaults import BUSINESS_DAY, STATUS_FEED_FIRST_DAY
from tillworks.functions.dates import (
    cast_to_date,
    hours_between,
    month_label,
    month_start,
)
from tillworks.functions.money import coalesce_to_zero, safe_divide, sum_amounts
from tillworks.operators.joins import union_all
from tillworks.operators.quantiles import exact_percentiles
from tillworks.rules.sales import with_totals
from tillworks.rules.statuses import closing_changes
from tillworks.sources.codes import DELIVERED, UNKNOWN
from tillworks.sources.shop import Shop


def _with_closing_change(shop: Shop, how: str) -> DataFrame:
    closing_events = closing_changes(shop["status_changes"], shop.codes)
    return shop["customer_orders"].join(closing_events, "order_id", how)


def delivered_electronics_orders(
    spark: SparkSession,
    source: str,
    status: str = DELIVERED,
    category: str = "Electronics",
) -> DataFrame:
    """Count orders with the given stored status and at least one product in ``category``."""
    shop = Shop(spark, source)
    products = shop["products"].where(shop.codes.is_named("category_id", category))
    lines = shop["order_items"].join(products, "product_id", "left_semi")
    orders = shop["customer_orders"].where(shop.codes.is_named("status_id", status))
    matching_orders = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    return matching_orders.agg(count("*").alias("order_count"))


def delivery_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute delivery lead times in hours by order week and payment method.

    An order is included if its first terminal status change is to Delivered and does not predate
    the order. The median and 90th percentile are exact observed values, without interpolation.
    """
    shop = Shop(spark, source)
    delivered = _with_closing_change(shop, "inner").where(
        shop.codes.is_delivered("new_status_id") & (col("change_ts") >= col("order_ts"))
    )
    lead_times = delivered.select(
        trunc(cast_to_date("order_ts"), "week").alias("order_week"),
        shop.codes.name_of("payment_method_id", UNKNOWN).alias("method_name"),
        hours_between("order_ts", "change_ts").alias("hours"),
    )
    group_columns = ["order_week", "method_name"]
    percentiles = {"median_hours": 50, "p90_hours": 90}
    return exact_percentiles(lead_times, group_columns, "hours", percentiles).select(
        *group_columns,
        col("value_count").alias("order_count"),
        safe_divide("value_sum", "value_count").alias("mean_hours"),
        *percentiles,
    )


def _explode_days(start: Column, end: Column) -> Column:
    return explode(sequence(start, end)).alias("report_day")


def open_order_backlog(
    spark: SparkSession,
    source: str,
    first_day: date = STATUS_FEED_FIRST_DAY,
    last_day: date = BUSINESS_DAY,
    overdue_days: int = 7,
) -> DataFrame:
    """Count opened, closed, backlogged and overdue orders for each day in a date range.

    An order closes on the date of its first terminal status change, but never before its order
    date. Orders stored as closed without such a change are excluded, as the close date is unknown.
    """
    if last_day < first_day:
        raise ValueError("the period ends before it starts")
    shop = Shop(spark, source)
    has_closing_change = col("change_ts").isNotNull()
    closing_day = when(
        has_closing_change,
        greatest(cast_to_date("change_ts"), cast_to_date("order_ts")),
    )
    # Pre-aggregate by open and close date so only distinct intervals are exploded into days.
    intervals = (
        _with_closing_change(shop, "left")
        .where(has_closing_change | ~shop.codes.is_closed())
        .groupBy(cast_to_date("order_ts").alias("opens"), closing_day.alias("closes"))
        .count()
    )
    start = greatest("opens", lit(first_day))
    end = least("closes", lit(last_day))
    interval_days = intervals.where(start <= end).select("*", _explode_days(start, end))
    calendar = spark.range(1, numPartitions=1).select(
        _explode_days(lit(first_day), lit(last_day))
    )
    day = col("report_day")
    is_open = ~day.eqNullSafe(col("closes"))
    metric_rules = {
        "opened": day == col("opens"),
        "closed": ~is_open,
        "backlog": is_open,
        "overdue": is_open & (datediff(day, "opens") >= overdue_days),
    }
    return (
        union_all([interval_days, calendar])
        .groupBy(day)
        .agg(
            *[
                F.sum(when(rule, col("count"))).alias(name)
                for name, rule in metric_rules.items()
            ]
        )
        .select(day, *coalesce_to_zero(*metric_rules))
    )


def cancellation_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report the cancellation count, rate and value by order month and payment method.

    Includes unapplied cancellations from the status feed.
    """
    shop = Shop(spark, source)
    codes = shop.codes
    is_cancelled = codes.is_cancelled() | (
        ~codes.is_closed() & codes.is_cancelled("new_status_id")
    )
    grouped_orders = with_totals(
        _with_closing_change(shop, "left"), shop["order_items"]
    ).groupBy(
        month_start("order_ts").alias("month"),
        codes.name_of("payment_method_id", UNKNOWN).alias("method_name"),
    )
    return grouped_orders.agg(
        count("*").alias("order_count"),
        count_if(is_cancelled).alias("cancelled_count"),
        sum_amounts(when(is_cancelled, col("order_total"))).alias("cancelled_value"),
    ).select(
        month_label("month").alias("order_month"),
        "method_name",
        "order_count",
        "cancelled_count",
        safe_divide("cancelled_count", "order_count").alias("cancel_rate"),
        "cancelled_value",
    )
