"""An incrementally maintained summary table of orders by day and status.

The ``open_orders`` state table holds the day, value, current status and winning change of every
order that was open at initialization. Each batch upserts only the orders it affects and moves their
counts and values between summary rows.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.functions.dates import cast_to_date, timestamp_literal
from tillworks.functions.money import sum_amounts
from tillworks.operators.fingerprints import fingerprints
from tillworks.operators.joins import union_all
from tillworks.rules.sales import with_totals
from tillworks.rules.statuses import winning_changes
from tillworks.sources.codes import LookupCodes
from tillworks.sources.files import source_file_path
from tillworks.sources.keyed import KeyedTable, append
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import Release, Store

SUMMARY = "order_summary"
OPEN_ORDERS = KeyedTable("open_orders", ["order_id"])
APPLIED_BATCHES = "applied_batches"
APPLIED_FILES = "applied_files"
CHANGE_COLUMNS = ["order_id", "change_ts", "change_id", "new_status_id"]


def _summarize(df: DataFrame) -> DataFrame:
    totals = df.groupBy("order_day", "status_id").agg(
        F.sum("order_count").alias("order_count"),
        sum_amounts(col("order_value")).alias("order_value"),
    )
    return totals.where(col("order_count") > 0)


def initialize_summary(shop: Shop, store: Store) -> None:
    """Publish the initial summary from the stored order statuses."""
    order_values = with_totals(shop["customer_orders"], shop["order_items"]).select(
        "order_id",
        cast_to_date("order_ts").alias("order_day"),
        "status_id",
        col("order_total").alias("order_value"),
    )
    order_values = materialize(order_values, "valued_orders")
    null_change_columns = {
        "change_ts": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("bigint"),
    }
    with store.publish() as release:
        release.write(
            SUMMARY, _summarize(order_values.withColumn("order_count", lit(1)))
        )
        OPEN_ORDERS.upsert(
            release,
            order_values.where(~shop.codes.is_closed()).withColumns(
                null_change_columns
            ),
        )
        release.notes[APPLIED_BATCHES] = []


def merge_batch(
    store: Store,
    batch_id: str,
    changes: DataFrame,
    codes: LookupCodes,
    completed_files: DataFrame | None = None,
) -> None:
    """Merge a batch of status changes into the summary, unless ``batch_id`` was already applied.

    Each order's previous winning change is ranked with the new changes, so late-arriving data
    corrects earlier batches. ``completed_files`` are recorded as applied in the same release.
    """
    current = store.current()
    if batch_id in current.notes[APPLIED_BATCHES]:
        return
    incoming = materialize(
        winning_changes(changes, codes).select(*CHANGE_COLUMNS), "batch_winners"
    )
    affected = materialize(OPEN_ORDERS.read(current, among=incoming), "touched_orders")
    previous = affected.dropna(subset="change_id").withColumnRenamed(
        "status_id", "new_status_id"
    )
    resolved = winning_changes(
        incoming.unionByName(previous.select(*CHANGE_COLUMNS)), codes
    ).select(*CHANGE_COLUMNS)
    updated = affected.select("order_id", "order_day", "order_value").join(
        resolved, "order_id"
    )
    updated = updated.withColumnRenamed("new_status_id", "status_id")

    def build_delta_columns(sign: int) -> dict[str, Column]:
        return {"order_count": lit(sign), "order_value": col("order_value") * sign}

    with store.publish(after=current) as release:
        updated = OPEN_ORDERS.upsert(release, updated)
        deltas = [
            affected.withColumns(build_delta_columns(-1)),
            updated.withColumns(build_delta_columns(1)),
        ]
        release.write(SUMMARY, _summarize(union_all([current[SUMMARY], *deltas])))
        release.notes[APPLIED_BATCHES] = [*current.notes[APPLIED_BATCHES], batch_id]
        if completed_files is not None:
            append(release, APPLIED_FILES, completed_files)


def _read_new_changes(shop: Shop, current: Release) -> tuple[DataFrame, DataFrame]:
    """Return the new or modified status feed files and their rows.

    Files are listed before they are read, so one that arrives in between is not marked as applied.
    """
    files = shop.files("status_changes").withColumn("path", source_file_path())
    if APPLIED_FILES not in current:
        return materialize(files, "new_files"), shop["status_changes"]
    files = materialize(files.subtract(current[APPLIED_FILES]), "new_files")
    is_new = source_file_path().isin([file.path for file in files.collect()])
    return files, shop["status_changes"].where(is_new)


def refresh_order_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_starts: Sequence[date] = (date(2025, 1, 1), date(2025, 2, 1)),
) -> DataFrame:
    """Incrementally refresh the summary of orders by day and status from the status feed.

    Only feed files that are not yet in ``applied_files`` are read. Their changes are split into
    batches by ``received_ts`` at ``batch_starts``, and an interrupted run resumes from the next
    unapplied batch.
    """
    shop = Shop(spark, source)
    store = Store(spark, target)
    if SUMMARY not in store.current():
        initialize_summary(shop, store)
    files, changes = _read_new_changes(shop, store.current())
    batches = {}
    for start, end in pairwise([None, *sorted(batch_starts), None]):
        batch = changes
        if start:
            batch = batch.where(col("received_ts") >= timestamp_literal(start))
        if end:
            batch = batch.where(col("received_ts") < timestamp_literal(end))
        batches[f"{start or ''}..{end or ''}"] = batch
    input_fingerprints = fingerprints({APPLIED_FILES: files, **batches})
    is_first_run = APPLIED_FILES not in store.current()
    periods = [
        period
        for period in batches
        if is_first_run or input_fingerprints[period].row_count
    ]
    for period in periods:
        batch_id = f"{period} {input_fingerprints[APPLIED_FILES].checksum}"
        is_last = period == periods[-1]
        merge_batch(
            store, batch_id, batches[period], shop.codes, files if is_last else None
        )
    return store.current()[SUMMARY]
