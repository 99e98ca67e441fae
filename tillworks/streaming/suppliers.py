"""Streaming job that applies supplier updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillworks.operators.constraints import split
from tillworks.operators.joins import union_all
from tillworks.rules.suppliers import (
    FIELDS,
    UPDATE_SUPPLIER,
    latest_field_values,
    validate_updates,
)
from tillworks.sources.keyed import KeyedTable
from tillworks.sources.scratch import materialize
from tillworks.sources.store import DraftRelease, Release
from tillworks.streaming.runner import AVAILABLE_NOW, StreamRunner, Pace

CURRENT_SUPPLIERS = KeyedTable("current_suppliers", ["supplier_id"])
REJECTED_UPDATES = KeyedTable("rejected_supplier_updates", ["request_id"])


def current_suppliers(release: Release) -> DataFrame:
    """Return suppliers as of any release published by ``stream_update_suppliers``."""
    value_columns = [col(f"{field}_setting.value").alias(field) for field in FIELDS]
    return CURRENT_SUPPLIERS.read(release).select(
        "supplier_id", *value_columns, "last_request_id"
    )


def stream_update_suppliers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge supplier updates into ``current_suppliers``, handling out-of-order arrival.

    Each field is stored with the ID of the request that set it, so a late-arriving request updates
    only the fields that no newer request has set.
    """
    runner = StreamRunner(spark, source, target, pace)
    suppliers = runner.shop["suppliers"]

    def process_batch(release: DraftRelease, batch_df: DataFrame) -> None:
        accepted, rejected = split(
            materialize(validate_updates(batch_df, suppliers), "patches")
        )
        REJECTED_UPDATES.upsert(release, rejected)
        if CURRENT_SUPPLIERS.name not in release:
            # Seed existing suppliers as patches with a null request ID, so any request overrides them.
            seed_patches = suppliers.select(
                "supplier_id", struct(*FIELDS).alias("patch")
            )
            accepted = union_all([accepted, seed_patches])
        latest_values = latest_field_values(accepted)
        CURRENT_SUPPLIERS.accumulate(
            release, latest_values, **dict.fromkeys(latest_values.columns, F.max)
        )

    requests = runner.feed("service_requests")
    updates = requests.where(col("request_type") == UPDATE_SUPPLIER)
    return current_suppliers(runner.follow(updates, process_batch))
