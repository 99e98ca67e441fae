"""Backorders caused by oversold stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from tillworks.operators.ordered import OrderedRows, total
from tillworks.rules.statuses import current_orders
from tillworks.rules.stock import pending_cancellations, restock, returns_by_product
from tillworks.sources.codes import PENDING
from tillworks.sources.pruning import pruned_join
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop


def backordered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the Pending order lines that cannot be filled from stock, with their unit shortfall.

    Ordered units are already deducted from stock, so negative stock is the product's shortfall.
    Stock is allocated in FIFO order, which leaves the newest lines short. Statuses and stock levels
    reflect the state after the status feed is applied.
    """
    shop = Shop(spark, source)
    returns = returns_by_product(shop["order_items"], pending_cancellations(shop))
    oversold = restock(shop["inventory"], returns).where(col("stock_qty") < 0)
    pending_orders = current_orders(shop).where(
        shop.codes.is_named("status_id", PENDING)
    )
    pending_lines = (
        pruned_join(
            shop["order_items"],
            materialize(pending_orders, "pending_orders"),
            "order_id",
        )
        .where(col("quantity") > 0)
        .join(materialize(oversold, "oversold"), "product_id")
        .select(
            "order_id", "line_no", "product_id", "quantity", "order_ts", "stock_qty"
        )
    )
    queue = OrderedRows.of(
        materialize(pending_lines, "waiting_lines"),
        ["product_id"],
        ["order_ts", "order_id", "line_no"],
    ).after(units_behind=total(col("quantity")))
    shortfall = least("quantity", -col("stock_qty") - col("units_behind"))
    return queue.rows.where(shortfall > 0).select(
        "order_id", "line_no", "product_id", "quantity", shortfall.alias("units_short")
    )
