"""Point-in-time snapshots, status intervals and an audit derived from the order status feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct, when

from tillworks.defaults import SNAPSHOT_TIME
from tillworks.functions.dates import hours_between, timestamp_literal
from tillworks.operators.constraints import first_true
from tillworks.operators.ordered import OrderedRows, least, nearest_non_null, total
from tillworks.rules.statuses import effective_changes, sortable_change
from tillworks.sources.codes import UNKNOWN
from tillworks.sources.shop import Shop


def _sequence_changes(changes: DataFrame, *extra_columns: str) -> OrderedRows:
    """Deduplicate changes, counting occurrences in ``copies``, and sequence them per order."""
    deduplicated = changes.groupBy(
        "order_id", "change_ts", "change_id", "new_status_id", *extra_columns
    ).agg(count("*").alias("copies"))
    return OrderedRows.of(
        deduplicated, ["order_id"], ["change_ts", "change_id"], sized_by=changes
    )


def orders_as_of(
    spark: SparkSession, source: str, cutoff: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each order's status after applying the changes up to and including ``cutoff``.

    Later changes cannot alter the result, so reports can share it while the feed keeps growing.
    """
    shop = Shop(spark, source)
    orders = shop["customer_orders"]
    changes = shop["status_changes"].where(
        col("change_ts") <= timestamp_literal(cutoff)
    )
    return orders.join(
        effective_changes(changes, orders, shop.codes), "order_id", "left"
    ).select(
        "order_id",
        col("status_id").alias("stored_status_id"),
        coalesce("new_status_id", "status_id").alias("status_id"),
        "change_id",
    )


def _build_status_intervals(shop: Shop) -> DataFrame:
    """Build the rows of ``order_status_intervals`` with an extra ``next_status_id`` column."""
    status = col("new_status_id")
    is_interval_start = ~status.eqNullSafe(col("previous_status"))
    numbered = (
        _sequence_changes(shop["status_changes"])
        .before(
            closings=total(shop.codes.is_closed("new_status_id").cast("int")),
            previous_status=nearest_non_null(status),
        )
        .where(col("closings") == 0)
        .through(starts_so_far=total(is_interval_start.cast("int")))
        .after(
            next_start=nearest_non_null(
                when(is_interval_start, struct("change_ts", status))
            )
        )
    )
    interval_no = col("starts_so_far").cast("int").alias("interval_no")
    return numbered.rows.groupBy("order_id", interval_no).agg(
        F.min(status).alias("status_id"),
        F.min("change_ts").alias("valid_from"),
        F.min("next_start.change_ts").alias("valid_to"),
        count("*").alias("change_count"),
        F.min("next_start.new_status_id").alias("next_status_id"),
    )


def order_status_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Convert the status feed into validity intervals for each order's statuses (SCD Type 2).

    Consecutive changes to the same status are merged into one interval. Changes after the first
    terminal status are dropped, and the last interval has a null ``valid_to``.
    """
    return _build_status_intervals(Shop(spark, source)).drop("next_status_id")


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count each status transition and compute the mean hours spent in the preceding status.

    This shows at which stage orders are cancelled and exposes invalid transitions.
    """
    shop = Shop(spark, source)
    transitions = _build_status_intervals(shop).dropna(subset="valid_to")
    return transitions.groupBy(
        shop.codes.name_of("status_id", UNKNOWN).alias("from_status"),
        shop.codes.name_of("next_status_id", UNKNOWN).alias("to_status"),
    ).agg(
        count("*").alias("transition_count"),
        avg(hours_between("valid_from", "valid_to")).alias("mean_hours"),
    )


def audit_status_changes(spark: SparkSession, source: str) -> DataFrame:
    """Classify the outcome of each status change and flag out-of-order arrivals.

    A 'conflict' is a Delivered change to an order that an earlier change cancelled, or the reverse.
    A change is out of order if a later change in the order's sequence was received before it.
    """
    shop = Shop(spark, source)
    codes = shop.codes
    is_terminal = codes.is_closed("new_status_id")
    changes = (
        _sequence_changes(shop["status_changes"], "received_ts")
        .before(closed_by=least(when(is_terminal, sortable_change())))
        .after(later_received_ts=least(col("received_ts")))
        .rows.join(
            shop["customer_orders"].select("order_id", "status_id"), "order_id", "left"
        )
    )
    is_last = col("later_received_ts").isNull()
    is_conflicting = codes.is_cancelled("new_status_id") != codes.is_cancelled(
        "closed_by.new_status_id"
    )
    verdict_conditions = {
        "unknown_order": col("status_id").isNull(),
        "already_closed": codes.is_closed(),
        "applied": col("closed_by").isNull() & (is_terminal | is_last),
        "conflict": is_terminal & is_conflicting,
    }
    return changes.select(
        "change_id",
        "order_id",
        "copies",
        first_true(verdict_conditions, otherwise="superseded").alias("verdict"),
        (~is_last & (col("later_received_ts") < col("received_ts"))).alias(
            "out_of_order"
        ),
    )
