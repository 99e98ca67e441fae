"""Inventory control reports: stock cover, daily movements and ABC classification."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.defaults import BUSINESS_DAY
from tillworks.functions.dates import cast_to_date, in_date_range
from tillworks.functions.money import cast_to_total, coalesce_to_zero, sum_line_totals
from tillworks.operators.constraints import first_true
from tillworks.operators.joins import lookup_join, union_all
from tillworks.operators.ordered import OrderedRows, total
from tillworks.rules.sales import sale_lines, non_cancelled_orders
from tillworks.rules.statuses import sortable_change
from tillworks.rules.stock import pending_cancellations, returns_by_product
from tillworks.sources.pruning import pruned_join
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop


def _compute_stock_cover(shop: Shop, last_day: date, window_days: int) -> DataFrame:
    first_day = last_day - timedelta(days=window_days - 1)
    orders = non_cancelled_orders(shop).where(
        in_date_range("order_ts", first_day, last_day)
    )
    recent_lines = pruned_join(shop["order_items"], orders, "order_id", "left_semi")
    sales = recent_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    stock = col("stock_qty")
    sold = col("units_sold")
    return (
        shop["products"]
        .join(shop["inventory"], "product_id", "left")
        .join(sales, "product_id", "left")
        .select(
            "product_id", "supplier_id", *coalesce_to_zero("stock_qty", "units_sold")
        )
        .withColumn(
            "days_of_cover", when(sold > 0, stock.cast("double") * window_days / sold)
        )
        .withColumn("reorder_qty", greatest(sold - stock, lit(0)))
    )


def stock_cover(
    spark: SparkSession,
    source: str,
    last_day: date = BUSINESS_DAY,
    window_days: int = 28,
) -> DataFrame:
    """Compute each product's days of cover and reorder quantity from its recent sales rate.

    The window ends on ``last_day``. ``reorder_qty`` is the extra stock needed to meet the same
    demand again.
    """
    return _compute_stock_cover(Shop(spark, source), last_day, window_days)


def supplier_reorders(
    spark: SparkSession,
    source: str,
    last_day: date = BUSINESS_DAY,
    window_days: int = 28,
) -> DataFrame:
    """Aggregate reorder quantities by supplier, net of pending cancellations.

    Unapplied cancellations in the status feed reduce a product's ``reorder_qty``, so units about
    to be restocked are not reordered. Products without a supplier are grouped under a null key.
    """
    shop = Shop(spark, source)
    returns = returns_by_product(shop["order_items"], pending_cancellations(shop))
    shortfall = col("units_sold") - col("stock_qty") - zeroifnull("units_restored")
    reorders = (
        _compute_stock_cover(shop, last_day, window_days)
        .join(returns, "product_id", "left")
        .where(shortfall > 0)
        .groupBy("supplier_id")
        .agg(count("*").alias("product_count"), F.sum(shortfall).alias("units"))
    )
    return reorders.join(shop["suppliers"], "supplier_id", "left").select(
        "supplier_id", "supplier_name", "contact_email", "product_count", "units"
    )


def _movement_days(shop: Shop) -> DataFrame:
    """Return each order's outbound date (``out_day``) and any restock date (``back_day``)."""
    codes = shop.codes
    terminal_changes = shop["status_changes"].where(codes.is_closed("new_status_id"))
    closures = terminal_changes.groupBy("order_id").agg(
        F.min(sortable_change())["new_status_id"].alias("closing_status_id"),
        F.min(
            when(codes.is_cancelled("new_status_id"), cast_to_date("change_ts"))
        ).alias("cancel_day"),
    )
    newly_cancelled = ~codes.is_closed() & codes.is_cancelled("closing_status_id")
    restock_date = when(newly_cancelled, col("cancel_day")).when(
        codes.is_cancelled(), coalesce("cancel_day", cast_to_date("order_ts"))
    )
    orders = shop["customer_orders"].join(closures, "order_id", "left")
    return orders.select(
        "order_id",
        cast_to_date("order_ts").alias("out_day"),
        restock_date.alias("back_day"),
    )


def daily_stock_movements(spark: SparkSession, source: str) -> DataFrame:
    """Build each product's daily ledger of units ordered and returned, with a running balance.

    Units leave stock on the order date. They are restocked on the first cancellation date, or on
    the order date if the order is stored as Cancelled and the feed has no cancellation date.
    """
    shop = Shop(spark, source)

    def build_movement(date_col: str, outbound: Column, inbound: Column) -> Column:
        return struct(
            col(date_col).alias("movement_day"),
            outbound.alias("out"),
            inbound.alias("back"),
        )

    units, zero = col("quantity"), lit(0)
    daily_movements = (
        lookup_join(shop["order_items"], _movement_days(shop), ["order_id"], "inner")
        .select(
            "product_id",
            inline(
                array(
                    build_movement("out_day", units, zero),
                    build_movement("back_day", zero, units),
                )
            ),
        )
        .dropna(subset="movement_day")
        .groupBy("product_id", "movement_day")
        .agg(F.sum("out").alias("units_out"), F.sum("back").alias("units_back"))
    )
    # Window partitions stay small: each product has at most one row per day after aggregation.
    running_window = Window.partitionBy("product_id").orderBy("movement_day")
    net_out = F.sum(col("units_out") - col("units_back"))
    return daily_movements.withColumn("net_out_to_date", net_out.over(running_window))


def product_abc_classes(
    spark: SparkSession, source: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share to prioritize stock control.

    Products are ranked by descending revenue. A product is A if higher-ranked products make up
    less than ``a_percent`` of revenue, B if less than ``b_percent``, and C otherwise. Products
    without positive revenue get the class 'none'.
    """
    shop = Shop(spark, source)
    sales = (
        sale_lines(shop).groupBy("product_id").agg(sum_line_totals().alias("revenue"))
    )
    products = shop["products"].join(sales, "product_id", "left")
    products = products.select("product_id", cast_to_total("revenue").alias("revenue"))
    products = materialize(products, "product_revenue")
    revenue = col("revenue")
    with_revenue = products.where(revenue > 0)
    total_revenue = lit(with_revenue.agg(F.sum(revenue)).first()[0]).cast(
        "decimal(28,2)"
    )
    by_revenue_desc = OrderedRows.of(
        with_revenue.withColumn("loss", -revenue), [], ["loss", "product_id"]
    )
    ranked = by_revenue_desc.through(place=total(lit(1)), to_here=total(revenue))
    prior_revenue_x100 = (col("to_here") - revenue) * 100
    class_rules = {
        "A": prior_revenue_x100 < total_revenue * a_percent,
        "B": prior_revenue_x100 < total_revenue * b_percent,
    }
    classified = ranked.rows.select(
        "product_id",
        revenue,
        "place",
        (col("to_here").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        first_true(class_rules, otherwise="C").alias("abc_class"),
    )
    return union_all(
        [classified, products.where(revenue <= 0).withColumn("abc_class", lit("none"))]
    )
