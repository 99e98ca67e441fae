"""Detect and cancel duplicate orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, explode, lit, xxhash64

from tillworks.functions.dates import seconds_between, time_bucket
from tillworks.functions.money import coalesce_to_zero
from tillworks.operators.constraints import first_true
from tillworks.operators.joins import salted_join
from tillworks.operators.ordered import OrderedRows, nearest_non_null
from tillworks.plans.stock.restock import write_status_changes
from tillworks.rules.statuses import current_orders
from tillworks.rules.stock import returns_by_order
from tillworks.sources.codes import CANCELLED, PENDING
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

DIGEST_COLUMNS = ("digest_a", "digest_b")


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit digest of each order's products and their total quantities.

    Product hashes are combined with XOR, which is commutative, so an order's lines never need to
    be collected.
    """
    quantities = lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units")
    )
    return quantities.groupBy("order_id").agg(
        *[
            bit_xor(xxhash64(lit(name), "product_id", "units")).alias(name)
            for name in DIGEST_COLUMNS
        ]
    )


def _find_nearby_orders(orders: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return orders whose customer has another order in the same or an adjacent time bucket."""
    bucket_width = timedelta(seconds=max(max_gap_seconds, 1))
    bucket = time_bucket("order_ts", bucket_width)
    join_keys = ["customer_id", "slot"]
    bucketed = orders.withColumn(
        "slot", explode(array(bucket, bucket + lit(bucket_width)))
    )
    shared_buckets = bucketed.groupBy(*join_keys).count().where(col("count") > 1)
    nearby_orders = bucketed.join(
        materialize(shared_buckets, "shared_slots"), join_keys, "left_semi"
    )
    return materialize(nearby_orders.drop("slot").distinct(), "close_orders")


def _find_duplicates(shop: Shop, max_gap_seconds: int) -> DataFrame:
    orders = (
        shop["customer_orders"].select("order_id", "customer_id", "order_ts").dropna()
    )
    candidates = _find_nearby_orders(orders, max_gap_seconds)
    lines = salted_join(
        shop["order_items"].drop("unit_price"), candidates, "order_id", "left_semi"
    )
    order_digests = candidates.join(_content_digests(lines), "order_id")
    lagged_orders = OrderedRows.of(
        materialize(order_digests, "digests"),
        ["customer_id", *DIGEST_COLUMNS],
        ["order_ts", "order_id"],
    ).before(
        previous_order_id=nearest_non_null(col("order_id")),
        previous_ts=nearest_non_null(col("order_ts")),
    )
    gap = seconds_between("previous_ts", "order_ts")
    return lagged_orders.rows.where(gap <= max_gap_seconds).select(
        "order_id",
        "customer_id",
        "previous_order_id",
        gap.cast("double").alias("gap_seconds"),
    )


def duplicate_orders(
    spark: SparkSession, source: str, max_gap_seconds: int = 600
) -> DataFrame:
    """Find orders placed within ``max_gap_seconds`` after a matching order by the same customer.

    Orders match on their products and total quantity per product; line order and prices are
    ignored. Each duplicate references the immediately preceding matching order.
    """
    return _find_duplicates(Shop(spark, source), max_gap_seconds)


def cancel_duplicate_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_gap_seconds: int = 600,
) -> DataFrame:
    """Cancel duplicate orders that are still Pending and restock their units.

    A duplicate is skipped if it is not Pending ('not_pending') or the preceding matching order is
    cancelled ('replacement'). Statuses include unapplied changes from the status feed. Orders and
    inventory are updated in one release. Returns each duplicate's outcome and restocked units.
    """
    shop = Shop(spark, source)
    shop.require("customer_orders", "inventory")
    statuses = current_orders(shop).select("order_id", "status_id")
    skip_rules = {
        "not_pending": ~shop.codes.is_named("status_id", PENDING),
        "replacement": shop.codes.is_cancelled("previous_status_id"),
    }
    outcomes = (
        _find_duplicates(shop, max_gap_seconds)
        .join(statuses, "order_id")
        .join(
            statuses.toDF("previous_order_id", "previous_status_id"),
            "previous_order_id",
        )
        .select(
            "order_id",
            "previous_order_id",
            first_true(skip_rules, "cancelled").alias("outcome"),
        )
    )
    outcomes = materialize(outcomes, "duplicates")
    new_status = lit(min(shop.codes.ids(CANCELLED), default=None)).alias(
        "new_status_id"
    )
    changes = outcomes.where(col("outcome") == "cancelled").select(
        "order_id", new_status
    )
    with shop.revise(target) as release:
        write_status_changes(release, shop, changes)

    returns = returns_by_order(shop["order_items"], changes)
    report = outcomes.join(returns, "order_id", "left")
    return report.select(*outcomes.columns, *coalesce_to_zero("units_restored"))
