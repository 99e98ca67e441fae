"""Sales definitions and order total calculations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from tillworks.functions.dates import cast_to_date
from tillworks.functions.money import (
    cast_to_total,
    line_total,
    coalesce_to_zero,
    sum_amounts,
    sum_line_totals,
)
from tillworks.operators.dealing import DEFAULT_PARTITIONER, Partitioner
from tillworks.operators.joins import salted_join
from tillworks.sources.codes import UNKNOWN
from tillworks.sources.shop import Shop


def totals_by_order(lines: DataFrame) -> DataFrame:
    """Aggregate lines into ``line_count``, ``unpriced_lines`` and ``order_total`` per order."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_if(col("unit_price").isNull()).alias("unpriced_lines"),
        sum_line_totals().alias("order_total"),
    )


def with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``totals_by_order`` columns, defaulting to 0 for orders without lines."""
    return orders.join(totals_by_order(lines), "order_id", "left").select(
        *orders.columns,
        *coalesce_to_zero("line_count", "unpriced_lines"),
        cast_to_total("order_total").alias("order_total"),
    )


def non_cancelled_orders(shop: Shop) -> DataFrame:
    """Return orders whose stored status is not Cancelled. Their lines count as sales."""
    return shop["customer_orders"].where(~shop.codes.is_cancelled())


def sale_lines(shop: Shop) -> DataFrame:
    """Join order lines to non-cancelled orders."""
    return shop["order_items"].join(non_cancelled_orders(shop), "order_id")


def sold_orders(shop: Shop) -> DataFrame:
    """Return non-cancelled orders that have at least one line, with their totals."""
    return non_cancelled_orders(shop).join(
        totals_by_order(shop["order_items"]), "order_id"
    )


def with_category(
    df: DataFrame,
    shop: Shop,
    keep_unknown: bool = True,
    dealer: Partitioner = DEFAULT_PARTITIONER,
) -> DataFrame:
    """Add each product's ``category_name``.

    Rows without a known category get 'Unknown', or are dropped if ``keep_unknown`` is false.
    """
    products = shop["products"].select("product_id", "category_id")
    if keep_unknown:
        joined = dealer.join(df, products, "product_id", "left")
    else:
        joined = dealer.join(
            df, products.where(shop.codes.is_known("category_id")), "product_id"
        )
    category_name = shop.codes.name_of("category_id", UNKNOWN)
    return joined.select(*df.columns, category_name.alias("category_name"))


def totals_within_orders(
    lines: DataFrame, dealer: Partitioner, *group_cols: str
) -> DataFrame:
    """Sum ``units`` and ``revenue`` by order and ``group_cols``, partitioned by order."""
    amounts = lines.withColumns(
        {"units": col("quantity"), "revenue": cast_to_total(line_total())}
    )
    aggregations = {"units": F.sum("units"), "revenue": sum_amounts(col("revenue"))}
    return dealer.aggregate(amounts, ["order_id"], group_cols, **aggregations)


def totals_by_order_and_category(
    lines: DataFrame, shop: Shop, dealer: Partitioner, *group_cols: str
) -> DataFrame:
    """Sum ``units`` and ``revenue`` by order and category, so row counts give order counts."""
    categorized = with_category(lines, shop, dealer=dealer)
    return totals_within_orders(categorized, dealer, *group_cols, "category_name")


def category_sales(shop: Shop) -> DataFrame:
    """Return ``line_count`` and ``revenue`` per non-cancelled order and ``category_id``.

    Lines are pre-aggregated, so even a very large order adds only a few rows to the orders join.
    """
    categories = shop["products"].select("product_id", "category_id")
    return (
        salted_join(shop["order_items"], categories, "product_id", "left")
        .groupBy("order_id", "category_id")
        .agg(count("*").alias("line_count"), sum_line_totals().alias("revenue"))
        .join(non_cancelled_orders(shop), "order_id")
    )


def compute_rfm_metrics(shop: Shop, day: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``revenue`` for each customer with sales.

    Recency is measured relative to ``day``.
    """
    return (
        sold_orders(shop)
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            datediff(lit(day), F.max(cast_to_date("order_ts"))).alias("recency_days"),
            count("*").alias("order_count"),
            sum_amounts(col("order_total")).alias("revenue"),
        )
    )
