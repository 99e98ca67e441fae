"""Apply the status feed to orders and inventory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillworks.operators.ordered import OrderedRows, total
from tillworks.rules.statuses import effective_changes, with_new_statuses
from tillworks.rules.stock import pending_cancellations, restock, returns_by_product
from tillworks.session import run_concurrently
from tillworks.sources.pruning import pruned_join
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease


def write_restocked_inventory(
    release: DraftRelease, shop: Shop, changes: DataFrame
) -> DataFrame:
    """Write inventory with the effective changes applied and return stock before and after."""
    cancellations = changes.where(shop.codes.is_cancelled("new_status_id"))
    returns = materialize(
        returns_by_product(shop["order_items"], cancellations), "returns"
    )
    stock = restock(shop["inventory"], returns)
    release.write("inventory", stock.select(*shop["inventory"].columns))
    return stock.select("product_id", "stock_before", "units_restored", "stock_qty")


def write_status_changes(
    release: DraftRelease, shop: Shop, changes: DataFrame
) -> DataFrame:
    """Write the effective changes to orders and inventory and return stock before and after."""
    apply_statuses = partial(with_new_statuses, effective=changes)
    _, stock = run_concurrently(
        shop.spark,
        partial(release.amend, "customer_orders", changes, "order_id", apply_statuses),
        partial(write_restocked_inventory, release, shop, changes),
    )
    return stock


def cancel_restock(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the status feed to orders and restock the units of newly cancelled orders.

    The job is idempotent: only a transition from open to Cancelled restocks, and orders and
    inventory are updated in one release. Neither a rerun nor replaying the feed on the output can
    restock an order twice. Returns each product's stock before and after.
    """
    shop = Shop(spark, source)
    shop.require("customer_orders", "inventory")
    orders = shop["customer_orders"]
    changes = materialize(
        effective_changes(shop["status_changes"], orders, shop.codes), "changes"
    )
    with shop.revise(target) as release:
        stock = write_status_changes(release, shop, changes)
    return stock


def restock_audit_trail(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's running stock level as pending cancellations are applied.

    The result has one row per product and cancelled order, accumulated in cancellation order. A
    product's last ``stock_after`` matches the value ``cancel_restock`` would write.
    """
    shop = Shop(spark, source)
    restocks = (
        pruned_join(shop["order_items"], pending_cancellations(shop), "order_id")
        .groupBy("product_id", "order_id", "change_id", "change_ts")
        .agg(F.sum("quantity").alias("units_restored"))
    )
    ordered_restocks = OrderedRows.of(
        materialize(restocks, "steps"), ["product_id"], ["change_ts", "change_id"]
    )
    running_totals = ordered_restocks.through(so_far=total(col("units_restored"))).rows
    stock_after = zeroifnull("stock_qty") + col("so_far")
    return running_totals.join(shop["inventory"], "product_id", "left").select(
        *restocks.columns, stock_after.alias("stock_after")
    )
