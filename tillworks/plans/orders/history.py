"""Denormalized order history with line, product and supplier details."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillworks.defaults import BUSINESS_DAY
from tillworks.functions.dates import cast_to_date, in_date_range
from tillworks.functions.money import TOTAL_TYPE, cast_to_total, line_total
from tillworks.operators.dealing import Partitioner
from tillworks.operators.joins import lookup_join, salt_join_inputs
from tillworks.rules.lines import line_partitioner
from tillworks.rules.sales import totals_by_order
from tillworks.sources.pruning import pruned_join
from tillworks.sources.shop import Shop


def _products_with_suppliers(shop: Shop, how: str) -> DataFrame:
    products = shop["products"].select(
        "product_id", "product_name", "category_id", "supplier_id"
    )
    suppliers = shop["suppliers"].select("supplier_id", "supplier_name")
    return products.join(suppliers, "supplier_id", how)


def _with_lines_and_total(
    orders: DataFrame, items: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Join orders to their lines and add ``order_total``.

    Using one join and a window on the join keys lets an order filter push down to both scans.
    Lines of skewed orders are salted across all tasks, so their totals are pre-aggregated.
    """
    hot_keys = partitioner.hot("order_id")
    line_sum = F.sum(line_total())
    if not hot_keys:
        total = line_sum.over(Window.partitionBy("order_id"))
        orders, items = (partitioner.deal(df, "order_id") for df in (orders, items))
        return orders.join(items, "order_id", "left").withColumn(
            "order_total", cast_to_total(total)
        )
    totals = totals_by_order(items.where(col("order_id").isin(hot_keys)))
    orders = lookup_join(orders, totals, ["order_id"], key_count=len(hot_keys))
    items, orders = salt_join_inputs(
        items, orders, "order_id", hot_keys, partitioner.tasks
    )
    orders, items = (partitioner.deal(df, "order_id", "salt") for df in (orders, items))
    joined = orders.join(items, ["order_id", "salt"], "left")
    total = coalesce(
        "order_total", line_sum.over(Window.partitionBy("order_id", "salt"))
    )
    is_unused_salt = col("line_no").isNull() & col("order_total").isNotNull()
    return joined.where(~is_unused_salt).withColumn("order_total", cast_to_total(total))


def history_rows(shop: Shop) -> DataFrame:
    """Return one row per order line; an order without lines gets one row with null line columns."""
    customer_names = shop["customers"].select("customer_id", "full_name")
    codes = shop.codes
    orders = shop["customer_orders"]
    partitioner = line_partitioner(shop["order_items"])
    orders = Partitioner.of(orders, ["order_id"]).join(
        orders, customer_names, "customer_id", "left"
    )
    order_lines = _with_lines_and_total(orders, shop["order_items"], partitioner)
    products = _products_with_suppliers(shop, "left")
    return partitioner.join(
        order_lines, products, "product_id", "left", many_nulls=True
    ).select(
        "order_id",
        "order_ts",
        "customer_id",
        "full_name",
        codes.name_of("status_id").alias("status_name"),
        codes.name_of("payment_method_id").alias("method_name"),
        "line_no",
        "product_name",
        codes.name_of("category_id").alias("category_name"),
        "supplier_name",
        "quantity",
        "unit_price",
        line_total().cast(TOTAL_TYPE).alias("line_total"),
        "order_total",
    )


def order_history(
    spark: SparkSession, source: str, view: str = "order_history"
) -> DataFrame:
    """Register a temp view of all orders with their lines, totals, suppliers and categories.

    A missing customer, product, supplier or code gives null names and never drops a row.
    ``order_total`` repeats on each line of its order, so it must not be summed.
    """
    history_rows(Shop(spark, source)).createOrReplaceTempView(view)
    return spark.table(view)


def _requested_lines(shop: Shop, customer_id: int | None, day: date) -> DataFrame:
    orders = shop["customer_orders"].withColumn("order_day", cast_to_date("order_ts"))
    if customer_id is not None:
        is_requested = in_date_range("order_ts", day, day) & (
            col("customer_id") == customer_id
        )
        return pruned_join(shop["order_items"], orders.where(is_requested), "order_id")
    requests = shop.requests("day_products").select(
        "customer_id", cast_to_date("requested_ts").alias("order_day")
    )
    requested_orders = lookup_join(
        orders, requests.distinct(), ["customer_id", "order_day"], "left_semi"
    )
    return shop["order_items"].join(requested_orders, "order_id")


def customer_day_products(
    spark: SparkSession,
    source: str,
    customer_id: int | None = None,
    day: date = BUSINESS_DAY,
) -> DataFrame:
    """For each logged request, return the products the customer ordered that day, with suppliers.

    Orders in any status are matched on the calendar day of the request. Lines with an unknown
    product or supplier are excluded. If ``customer_id`` is given, that customer and ``day`` are
    used instead of the logged requests.
    """
    shop = Shop(spark, source)
    lines = _requested_lines(shop, customer_id, day)
    return lines.join(_products_with_suppliers(shop, "inner"), "product_id").select(
        "order_id",
        "line_no",
        "customer_id",
        "order_day",
        "product_id",
        "product_name",
        "quantity",
        "supplier_id",
        "supplier_name",
    )
