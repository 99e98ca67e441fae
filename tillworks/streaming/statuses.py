"""Streaming jobs on the status feed: order statuses, restocking, cancellation rates and unshipped orders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillworks.defaults import BUSINESS_DAY_END, STATUS_FEED_START
from tillworks.functions.dates import timestamp_literal
from tillworks.functions.money import coalesce_to_zero, safe_divide
from tillworks.operators.joins import union_all
from tillworks.rules.statuses import (
    closing_changes,
    filter_to_open_orders,
    winning_changes,
)
from tillworks.rules.stock import restock
from tillworks.sources.codes import CANCELLED, DELIVERED, SHIPPED
from tillworks.sources.keyed import KeyedTable
from tillworks.sources.pruning import pruned, pruned_join
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease, Release
from tillworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamRunner,
    Pace,
    deduplicate_stream,
)

ORDER_STATUSES = KeyedTable("order_statuses", ["order_id"])
CLOSING_LEDGER = KeyedTable("closing_ledger", ["order_id"])
RETURNED_STOCK = KeyedTable("returned_stock", ["product_id"])
CANCELLATION_WINDOWS = KeyedTable("cancellation_windows", ["window_start"])
UNSHIPPED_ORDERS = KeyedTable("unshipped_orders", ["order_id"])
BASE_STOCK = "base_stock"


def _filter_open_order_changes(shop: Shop, batch_df: DataFrame) -> DataFrame:
    return filter_to_open_orders(
        batch_df, pruned(shop["customer_orders"], batch_df, "order_id"), shop.codes
    )


def stream_order_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the current status of each open order with status changes into ``order_statuses``."""
    runner = StreamRunner(spark, source, target, pace)
    shop = runner.shop

    def process_batch(release: DraftRelease, batch_df: DataFrame) -> None:
        statuses = _filter_open_order_changes(shop, batch_df).select(
            "order_id",
            col("new_status_id").alias("status_id"),
            "change_id",
            col("change_ts").alias("status_since"),
            "last_change_ts",
        )
        ORDER_STATUSES.upsert(release, statuses)

    effective_changes = winning_changes(runner.feed("status_changes"), shop.codes)
    return ORDER_STATUSES.read(runner.follow(effective_changes, process_batch))


def get_current_stock(release: Release) -> DataFrame:
    """Return stock levels as of any release published by ``stream_cancel_restock``."""
    returned_stock = RETURNED_STOCK.read(release).where(col("cancelled_orders") > 0)
    return restock(release[BASE_STOCK], returned_stock).select(
        "product_id",
        *coalesce_to_zero("cancelled_orders"),
        "units_restored",
        "stock_qty",
    )


def stream_cancel_restock(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Restock cancelled orders exactly once, despite duplicates, late data and restarts.

    ``closing_ledger`` stores each open order's earliest terminal status change. Stock is adjusted
    only when that entry becomes Cancelled, or when a late-arriving delivery with an earlier event
    time supersedes the cancellation.
    """
    runner = StreamRunner(spark, source, target, pace)
    shop = runner.shop
    is_cancelled = shop.codes.is_cancelled("new_status_id").cast("int")

    def process_batch(release: DraftRelease, batch_df: DataFrame) -> None:
        deltas = []
        if CLOSING_LEDGER.name in release:
            previous_entries = CLOSING_LEDGER.read(release, among=batch_df)
            deltas.append(previous_entries.withColumn("step", -is_cancelled))
        new_entries = CLOSING_LEDGER.upsert(
            release, _filter_open_order_changes(shop, batch_df)
        )
        deltas.append(new_entries.withColumn("step", is_cancelled))
        net_deltas = (
            union_all(deltas).groupBy("order_id").agg(F.sum("step").alias("turn"))
        )
        net_deltas = materialize(net_deltas.where(col("turn") != 0), "turns")
        stock_adjustments = (
            pruned_join(shop["order_items"], net_deltas, "order_id")
            .groupBy("product_id", "order_id", "turn")
            .agg(F.sum("quantity").alias("units"))
            .groupBy("product_id")
            .agg(
                F.sum("turn").alias("cancelled_orders"),
                F.sum(col("turn") * col("units")).alias("units_restored"),
            )
        )
        RETURNED_STOCK.accumulate(release, stock_adjustments)
        release.tables[BASE_STOCK] = shop.release.tables["inventory"]

    terminal_changes = closing_changes(runner.feed("status_changes"), shop.codes)
    return get_current_stock(runner.follow(terminal_changes, process_batch))


def stream_cancellation_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    window_hours: int = 24,
    slide_hours: int = 6,
    late_hours: int = 1,
) -> DataFrame:
    """Compute the share of cancellations in the status feed over sliding windows of ``change_ts``.

    Each change is counted once, whether or not it takes effect. A change is late if it was
    received more than ``late_hours`` after its event time.
    """
    runner = StreamRunner(spark, source, target, pace)
    shop = runner.shop
    is_late = col("received_ts") - col("change_ts") > lit(timedelta(hours=late_hours))
    changes = runner.feed("status_changes").select(
        "change_id",
        "change_ts",
        shop.codes.is_cancelled("new_status_id").alias("is_cancelled"),
        is_late.alias("is_late"),
    )

    def process_batch(release: DraftRelease, batch_df: DataFrame) -> None:
        window = F.window("change_ts", f"{window_hours} hours", f"{slide_hours} hours")
        counts = batch_df.groupBy(window).agg(
            count("*").alias("change_count"),
            count_if("is_cancelled").alias("cancelled_count"),
            count_if("is_late").alias("late_count"),
        )
        window_counts = counts.select(
            col("window.start").alias("window_start"), "*"
        ).drop("window")
        CANCELLATION_WINDOWS.accumulate(release, window_counts)

    windows = CANCELLATION_WINDOWS.read(
        runner.follow(deduplicate_stream(changes), process_batch)
    )
    return windows.withColumn(
        "cancelled_share", safe_divide("cancelled_count", "change_count")
    )


def stream_unshipped_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    feed_start: datetime = STATUS_FEED_START,
    now: datetime = BUSINESS_DAY_END,
    due_hours: int = 48,
) -> DataFrame:
    """Flag orders that were not shipped, delivered or cancelled within ``due_hours``.

    The order and status change streams are aggregated into shared per-order state, so either may
    arrive first. A late-arriving change whose event time meets the deadline clears the flag. Orders
    placed before ``feed_start`` are excluded. ``unshipped_orders`` also stores orders that are not
    yet due, so ``now`` can advance between runs.
    """
    runner = StreamRunner(spark, source, target, pace)
    shop = runner.shop
    orders = runner.feed("customer_orders").where(
        col("order_ts") >= timestamp_literal(feed_start)
    )
    is_action = shop.codes.is_named("new_status_id", SHIPPED, DELIVERED, CANCELLED)
    actions = runner.feed("status_changes").where(is_action)
    order_state = (
        union_all([orders, actions])
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min(col("order_ts") + lit(timedelta(hours=due_hours))).alias("due_ts"),
            F.min("change_ts").alias("first_action_ts"),
        )
    )
    is_on_time = coalesce(col("first_action_ts") <= col("due_ts"), lit(False))

    def process_batch(release: DraftRelease, batch_df: DataFrame) -> None:
        UNSHIPPED_ORDERS.upsert(
            release, batch_df.where(~is_on_time), withdrawn=batch_df.where(is_on_time)
        )

    release = runner.follow(order_state.dropna(subset="due_ts"), process_batch)
    return UNSHIPPED_ORDERS.read(release).where(col("due_ts") <= timestamp_literal(now))
