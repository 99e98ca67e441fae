"""Resolve each order's status from the status feed.

Delivered and Cancelled are terminal. An open order takes its earliest terminal change, ordered by
``change_ts`` and then ``change_id``, or its latest change if none is terminal. Both are min/max
aggregations, so duplicates, arrival order and the number of changes per order do not matter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, when

from tillworks.sources.codes import LookupCodes
from tillworks.sources.shop import Shop


def sortable_change(time: str = "change_ts") -> Column:
    """Pack a status change into a struct that sorts by timestamp and then ``change_id``."""
    return struct(time, "change_id", "new_status_id")


def winning_changes(
    changes: DataFrame, codes: LookupCodes, time: str = "change_ts"
) -> DataFrame:
    """Return the change that determines each order's status, and the order's ``last_change_ts``.

    Supports streaming input. Previously resolved changes can replace the rows they superseded.
    """
    change = sortable_change(time)
    first_terminal = F.min(when(codes.is_closed("new_status_id"), change))
    resolved = changes.groupBy("order_id").agg(
        coalesce(first_terminal, F.max(change)).alias("winner"),
        F.max(time).alias("last_change_ts"),
    )
    return resolved.select("order_id", "winner.*", "last_change_ts")


def closing_changes(changes: DataFrame, codes: LookupCodes) -> DataFrame:
    """Return each order's earliest terminal status change, if any. Supports streaming input."""
    terminal_changes = changes.where(codes.is_closed("new_status_id"))
    earliest = terminal_changes.groupBy("order_id").agg(
        F.min(sortable_change()).alias("closing")
    )
    return earliest.select("order_id", "closing.*")


def filter_to_open_orders(
    changes: DataFrame, orders: DataFrame, codes: LookupCodes
) -> DataFrame:
    """Keep resolved changes for open orders, dropping those for closed or unknown orders."""
    # Unlike a semi join, an inner join can broadcast the changes when that side is small.
    return changes.join(orders.where(~codes.is_closed()).select("order_id"), "order_id")


def effective_changes(
    changes: DataFrame, orders: DataFrame, codes: LookupCodes
) -> DataFrame:
    """Return the change, if any, that determines each open order's status."""
    return filter_to_open_orders(winning_changes(changes, codes), orders, codes)


def with_new_statuses(orders: DataFrame, effective: DataFrame) -> DataFrame:
    """Apply the effective status changes to orders, leaving unmatched orders unchanged."""
    joined = orders.join(
        effective.select("order_id", "new_status_id"), "order_id", "left"
    )
    status = coalesce("new_status_id", "status_id")
    return joined.withColumn("status_id", status).select(*orders.columns)


def current_orders(shop: Shop) -> DataFrame:
    """Return all orders with the status feed applied."""
    orders = shop["customer_orders"]
    return with_new_statuses(
        orders, effective_changes(shop["status_changes"], orders, shop.codes)
    )
