"""Order and line totals: quantity times the price charged, exact to the cent."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import TOTAL_TYPE, line_total
from tillworks.rules.sales import with_totals
from tillworks.sources.shop import Shop


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order's total from its lines.

    An order with no priced lines has a total of 0. Lines of unknown orders are ignored.
    """
    shop = Shop(spark, source)
    return with_totals(shop["customer_orders"].select("order_id"), shop["order_items"])


def order_line_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute line totals for known orders; a line without a price has a null total."""
    shop = Shop(spark, source)
    lines = shop["order_items"].join(shop["customer_orders"], "order_id", "left_semi")
    return lines.select(
        "order_id", "line_no", line_total().cast(TOTAL_TYPE).alias("line_total")
    )
