"""Incremental ingestion of products, orders and order items, validated like the initial load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillworks.operators.constraints import (
    split,
    with_orphan_flag,
    with_rejection_reason,
)
from tillworks.operators.joins import union_all
from tillworks.plans.admin.load import LOOKUP, constraint_violations, with_null_key_salt
from tillworks.plans.integrity.values import row_identifier_columns
from tillworks.session import run_concurrently
from tillworks.sources.codes import LookupCodes
from tillworks.sources.keyed import append
from tillworks.sources.pruning import stored_keys
from tillworks.sources.schemas import (
    FOREIGN_KEYS,
    UNIQUE_KEYS,
    SchemaError,
    get_id_column,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease

# Order items load last so that they can reference products and orders from the same batch.
BATCH_STAGES = (("products", "customer_orders"), ("order_items",))
ALREADY_STORED = "already_stored"


def _ingest_table(
    database: DraftRelease, table: str, rows: DataFrame, codes: LookupCodes
) -> DataFrame:
    """Append valid new rows, quarantine newly rejected ones and return each row's outcome."""
    key = list(UNIQUE_KEYS[table])
    existing_keys = stored_keys(database[table], rows.select(*key)).withColumn(
        "is_stored", lit(True)
    )
    parent_keys = {
        column: stored_keys(
            database[parent], rows.select(col(column).alias(get_id_column(parent)))
        )
        for column, parent in FOREIGN_KEYS[table]
        if parent != LOOKUP
    }
    flagged = with_orphan_flag(rows.distinct(), parent_keys, "is_orphan").join(
        existing_keys, key, "left"
    )
    flagged = with_null_key_salt(flagged, key)
    violations = {
        ALREADY_STORED: col("is_stored"),
        **constraint_violations(table, codes),
    }
    validated = materialize(
        with_rejection_reason(flagged, violations).select(*rows.columns, "reason"),
        table,
    )

    accepted, rejected = split(validated)
    append(database, table, accepted)
    rejected = rejected.where(col("reason") != ALREADY_STORED)
    quarantine_table = f"quarantined_{table}"
    if quarantine_table in database:
        rejected = rejected.subtract(database[quarantine_table])
    append(database, quarantine_table, rejected)
    return validated.select(
        *row_identifier_columns(table),
        coalesce("reason", lit("admitted")).alias("outcome"),
    )


def ingest_batch(
    spark: SparkSession, source: str, batch: str, target: str | None = None
) -> DataFrame:
    """Append the products, orders and order items in the ``batch`` folder to a loaded database.

    A row is rejected with the first reason that applies: 'already_stored', 'missing_value',
    'check_failed', 'no_parent' among existing and accepted rows, or 'duplicate_key' if a different
    row in the batch has the same key. All but 'already_stored' go to ``quarantined_<table>``.
    Rejecting an order item does not reject its order.

    Existing rows are neither modified nor shuffled. All tables are committed in one release, so
    resubmitting a batch is idempotent, even after an interrupted run. Returns the outcome of each
    distinct row.
    """
    shop = Shop(spark, source)
    incoming = Shop(spark, batch)
    tables = [table for stage in BATCH_STAGES for table in stage if table in incoming]
    if not tables:
        raise SchemaError(
            f"{incoming.folder} holds no products, customer_orders or order_items"
        )
    incoming.require(*tables, each_file=True)
    outcomes = []
    with shop.revise(target) as database:
        for stage in BATCH_STAGES:
            stage_tables = [table for table in stage if table in incoming]
            ingest_tasks = [
                partial(_ingest_table, database, name, incoming[name], shop.codes)
                for name in stage_tables
            ]
            outcomes += run_concurrently(spark, *ingest_tasks)
    return union_all(outcomes)
