"""Process order deletion requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillworks.operators.constraints import split
from tillworks.operators.joins import union_all
from tillworks.rules.orders import (
    DELETE_ORDER,
    DELETED,
    order_outcomes,
    validate_deletions,
)
from tillworks.session import run_concurrently
from tillworks.sources.codes import LookupCodes
from tillworks.sources.pruning import pruned_join
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease

ORDER_TABLES = ("customer_orders", "order_items")


def remove_orders(release: DraftRelease, deleted: DataFrame) -> None:
    """Delete the given orders and their lines from a draft release."""

    def exclude_deleted(df: DataFrame) -> DataFrame:
        return df.join(deleted, "order_id", "left_anti")

    delete_tasks = [
        partial(release.amend, name, deleted, "order_id", exclude_deleted)
        for name in ORDER_TABLES
    ]
    run_concurrently(deleted.sparkSession, *delete_tasks)


def write_deletions(
    release: DraftRelease, requests: DataFrame, codes: LookupCodes
) -> DataFrame:
    """Apply valid deletions to a draft release, write rejected requests and return the outcomes."""
    validated = materialize(
        validate_deletions(requests, release["customer_orders"], codes), "deletions"
    )
    outcomes = materialize(order_outcomes(validated), "requested_orders")
    run_concurrently(
        requests.sparkSession,
        partial(release.write, "refused_deletions", split(validated).rejected),
        partial(remove_orders, release, outcomes.where(col("outcome") == DELETED)),
    )
    return outcomes


def delete_delivered_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested orders and their lines, only if their stored status is Delivered.

    Orders and lines are updated in one release, and rejected requests are written to
    ``refused_deletions``. Inventory and reviews are unchanged. Returns each requested order's
    outcome with its deleted and remaining line counts.
    """
    shop = Shop(spark, source)
    shop.require(*ORDER_TABLES)
    with shop.revise(target) as release:
        outcomes = write_deletions(release, shop.requests(DELETE_ORDER), shop.codes)

    lines = union_all(
        tables["order_items"].select("order_id", lit(True).alias(state))
        for state, tables in {"before": shop, "after": release}.items()
    )
    requested = union_all([outcomes, pruned_join(lines, outcomes, "order_id")])
    return requested.groupBy("order_id", "outcome").agg(
        (count("before") - count("after")).alias("lines_deleted"),
        count("after").alias("lines_left"),
    )
