"""Run supplier updates and order deletions as procedure calls, reporting each call's outcome.

Calls have sequential semantics, but no job loops over them: each outcome is derived from the
stored row and the earlier calls for the same supplier or order.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.operators.constraints import any_true, first_true, split
from tillworks.operators.joins import lookup_join, union_all
from tillworks.operators.ordered import OrderedRows, nearest_non_null
from tillworks.plans.orders.deletion import ORDER_TABLES, remove_orders
from tillworks.rules.orders import DELETE_ORDER, DELETED, validate_deletions
from tillworks.rules.suppliers import (
    FIELDS,
    UPDATE_SUPPLIER,
    apply_patches,
    validate_updates,
)
from tillworks.session import run_concurrently
from tillworks.sources.codes import LookupCodes
from tillworks.sources.keyed import append
from tillworks.sources.pruning import pruned
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease

CALL_OUTCOMES = "call_outcomes"
DIRECT_CALL = 0


def _build_outcome_report(
    calls: DataFrame,
    request_type: str,
    target: str,
    outcome: Column,
    rows_affected: Column,
) -> DataFrame:
    return calls.select(
        "request_id",
        lit(request_type).alias("request_type"),
        col(target).alias("target_id"),
        outcome.alias("outcome"),
        zeroifnull(rows_affected.cast("bigint")).alias("rows_affected"),
    )


def _update_suppliers(release: DraftRelease, calls: DataFrame) -> DataFrame:
    suppliers = release["suppliers"]
    validated = validate_updates(
        calls.select("request_id", "supplier_id", "patch"), suppliers
    )
    accepted, rejected = split(materialize(validated, "patches"))
    release.amend(
        "suppliers", accepted, "supplier_id", partial(apply_patches, accepted=accepted)
    )

    # The stored row has a null request_id, so it sorts first.
    patches = accepted.select("supplier_id", "request_id", "patch.*")
    history = union_all([pruned(suppliers, accepted, "supplier_id"), patches])
    old_values = {f"old_{field}": nearest_non_null(col(field)) for field in FIELDS}
    history = OrderedRows.of(history, ["supplier_id"], ["request_id"], accepted).before(
        **old_values
    )
    has_changes = any_true(
        [
            col(field).isNotNull() & ~equal_null(field, f"old_{field}")
            for field in FIELDS
        ]
    )
    outcome = coalesce(
        "reason", first_true({"updated": has_changes}, otherwise="unchanged")
    )
    processed_calls = union_all([history.rows.dropna(subset="request_id"), rejected])
    return _build_outcome_report(
        processed_calls, UPDATE_SUPPLIER, "supplier_id", outcome, has_changes
    )


def _delete_orders(
    release: DraftRelease, calls: DataFrame, codes: LookupCodes
) -> DataFrame:
    validated = validate_deletions(
        calls.select("request_id", "order_id"), release["customer_orders"], codes
    )
    validated = materialize(validated, "deletions")
    accepted = split(validated).accepted
    line_counts = (
        pruned(release["order_items"], accepted, "order_id").groupBy("order_id").count()
    )
    first_calls = accepted.groupBy("order_id").agg(
        F.min("request_id").alias("first_call")
    )
    deleted = materialize(
        first_calls.join(line_counts, "order_id", "left"), "deleted_orders"
    )
    remove_orders(release, deleted)

    is_first_call = col("request_id") == col("first_call")
    outcome = coalesce(
        "reason", first_true({DELETED: is_first_call}, otherwise="not_found")
    )
    rows_affected = when(is_first_call, 1 + zeroifnull("count"))
    return _build_outcome_report(
        lookup_join(validated, deleted, ["order_id"]),
        DELETE_ORDER,
        "order_id",
        outcome,
        rows_affected,
    )


def call_procedures(
    spark: SparkSession,
    source: str,
    requests: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Execute the logged supplier updates and order deletions in ``request_id`` order.

    The log is read from the ``requests`` folder, which defaults to ``source``. Update outcomes are
    'not_found', 'blank_name', 'updated' or 'unchanged'; deletion outcomes are 'not_found',
    'not_delivered' or 'deleted'. Suppliers, orders, lines and ``call_outcomes`` change in one
    release. Calls are idempotent: one already in that table is skipped and returns its recorded
    outcome.
    """
    shop = Shop(spark, source)
    request_log = Shop(spark, requests or source)
    shop.require("suppliers", *ORDER_TABLES)
    request_log.require("service_requests")
    calls = request_log["service_requests"]
    request_type = col("request_type")
    requested_calls = new_calls = calls.where(
        request_type.isin(UPDATE_SUPPLIER, DELETE_ORDER)
    )
    if CALL_OUTCOMES in shop:
        new_calls = requested_calls.join(
            pruned(shop[CALL_OUTCOMES], requested_calls, "request_id"),
            "request_id",
            "left_anti",
        )
    with shop.revise(target) as release:
        outcomes = run_concurrently(
            spark,
            partial(
                _update_suppliers,
                release,
                new_calls.where(request_type == UPDATE_SUPPLIER),
            ),
            partial(
                _delete_orders,
                release,
                new_calls.where(request_type == DELETE_ORDER),
                shop.codes,
            ),
        )
        if CALL_OUTCOMES not in shop:
            return release.write(CALL_OUTCOMES, union_all(outcomes))
        append(release, CALL_OUTCOMES, union_all(outcomes))
    recorded_outcomes = pruned(release[CALL_OUTCOMES], requested_calls, "request_id")
    return recorded_outcomes.join(
        requested_calls.select("request_id").distinct(), "request_id", "left_semi"
    )


def _build_direct_call(shop: Shop, **arguments: Column) -> DataFrame:
    single_row = shop.spark.range(DIRECT_CALL, DIRECT_CALL + 1, numPartitions=1)
    return single_row.toDF("request_id").withColumns(arguments)


def update_supplier(
    spark: SparkSession,
    source: str,
    supplier_id: int,
    supplier_name: str | None = None,
    contact_email: str | None = None,
    country: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Update the given fields of one supplier and return the outcome, as in ``call_procedures``."""
    shop = Shop(spark, source)
    shop.require("suppliers")
    field_values = zip(FIELDS, (supplier_name, contact_email, country), strict=True)
    patch = struct(
        *[lit(value).cast("string").alias(field) for field, value in field_values]
    )
    call = _build_direct_call(
        shop, supplier_id=lit(supplier_id).cast("bigint"), patch=patch
    )
    with shop.revise(target) as release:
        return _update_suppliers(release, call).drop("request_id")


def delete_order(
    spark: SparkSession, source: str, order_id: int, target: str | None = None
) -> DataFrame:
    """Delete one order and its lines if it was delivered, and return the outcome of the call."""
    shop = Shop(spark, source)
    shop.require(*ORDER_TABLES)
    call = _build_direct_call(shop, order_id=lit(order_id).cast("bigint"))
    with shop.revise(target) as release:
        return _delete_orders(release, call, shop.codes).drop("request_id")
