"""Restocking rules for cancelled orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tillworks.operators.joins import salted_join
from tillworks.operators.sieve import BloomFilter
from tillworks.rules.statuses import closing_changes, filter_to_open_orders
from tillworks.sources.pruning import pruned
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop


def pending_cancellations(shop: Shop) -> DataFrame:
    """Return the status feed changes that cancel orders still stored as open."""
    terminal_changes = closing_changes(shop["status_changes"], shop.codes)
    cancellations = terminal_changes.where(shop.codes.is_cancelled("new_status_id"))
    effective = filter_to_open_orders(
        cancellations, shop["customer_orders"], shop.codes
    )
    return materialize(effective, "cancellations")


def _units_by(lines: DataFrame, group_key: str) -> DataFrame:
    return lines.groupBy(group_key).agg(F.sum("quantity").alias("units_restored"))


def returns_by_product(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Sum cancelled units per product as ``units_restored``, including zero and negative values."""
    candidates = pruned(lines.drop("unit_price"), cancellations, "order_id")
    candidates = BloomFilter.of(cancellations, ["order_id"]).passed(candidates)
    return _units_by(
        salted_join(candidates, cancellations, "order_id", "left_semi"), "product_id"
    )


def returns_by_order(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Sum ``units_restored`` per cancelled order, pre-aggregating to avoid join skew."""
    order_units = _units_by(pruned(lines, cancellations, "order_id"), "order_id")
    return order_units.join(cancellations, "order_id", "left_semi")


def restock(inventory: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``units_restored`` to ``stock_before``, treating null or missing stock as 0."""
    stock_before = zeroifnull("stock_qty")
    restored = zeroifnull("units_restored")
    return inventory.join(returns, "product_id", "full").withColumns(
        {
            "stock_before": stock_before,
            "units_restored": restored,
            "stock_qty": stock_before + restored,
        }
    )
