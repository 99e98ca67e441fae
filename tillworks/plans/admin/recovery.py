"""Point-in-time recovery: restore a backup and replay the status change log."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from tillworks.defaults import SNAPSHOT_TIME
from tillworks.functions.dates import timestamp_literal
from tillworks.functions.money import coalesce_to_zero
from tillworks.operators.constraints import first_true
from tillworks.operators.joins import union_all
from tillworks.plans.admin.backup import (
    CONTENTS,
    DIFFERENTIAL,
    TAKEN_AT,
    BackupError,
    read_verified,
    require_replaceable,
)
from tillworks.rules.statuses import (
    filter_to_open_orders,
    sortable_change,
    winning_changes,
    with_new_statuses,
)
from tillworks.rules.stock import returns_by_order, returns_by_product
from tillworks.sources.codes import LookupCodes
from tillworks.sources.schemas import SchemaError, get_id_column
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import Release, Store

ORDERS = "customer_orders"
LINES = "order_items"
STOCK = "inventory"
LOG = "status_changes"
Tables = Mapping[str, DataFrame]


def filter_change_log(
    log: Shop, until: datetime, since: datetime | None = None
) -> DataFrame:
    """Return the changes received between ``since`` (exclusive) and ``until`` (inclusive)."""
    if LOG not in log:
        raise SchemaError(
            f"{log.folder} has no {LOG}; name the folder that holds them as the log"
        )
    changes = log[LOG].where(col("received_ts") <= timestamp_literal(until))
    return (
        changes.where(col("received_ts") > timestamp_literal(since))
        if since
        else changes
    )


def replay_changes(
    tables: Tables | Shop, changes: DataFrame, codes: LookupCodes
) -> tuple[dict, DataFrame]:
    """Replay changes in arrival order; return orders, inventory and each order's last applied change."""
    candidates = winning_changes(changes, codes, time="received_ts")
    last_changes = materialize(
        filter_to_open_orders(candidates, tables[ORDERS], codes), "last_changes"
    )
    returns = returns_by_product(
        tables[LINES], last_changes.where(codes.is_cancelled("new_status_id"))
    )
    # Products without returns keep their stock quantity, even if it is null.
    stock_qty = coalesce(zeroifnull("stock_qty") + col("units_restored"), "stock_qty")
    stock = (
        tables[STOCK]
        .join(returns, "product_id", "full")
        .withColumn("stock_qty", stock_qty)
    )
    stock = stock.select(*tables[STOCK].columns)
    return {
        ORDERS: with_new_statuses(tables[ORDERS], last_changes),
        STOCK: stock,
    }, last_changes


def _validate_target(
    store: Store, replace: bool, *sources: Release | Shop | Store
) -> Release:
    if any(store.folder.uri == source.folder.uri for source in sources):
        raise ValueError("recover to a new location; the backups must stay unchanged")
    return require_replaceable(store, replace)


def restore_to_point_in_time(
    spark: SparkSession,
    backup: str,
    log: str | None = None,
    target: str | None = None,
    stop_time: datetime = SNAPSHOT_TIME,
    replace: bool = False,
) -> DataFrame:
    """Recover orders and stock to ``stop_time`` from a backup and the status change log.

    ``backup`` is a full or differential backup, which is verified, or any copy of the tables. The
    log is read from ``log``, which defaults to ``backup``, and replayed in ``received_ts`` order.
    Changes after an order reaches a terminal status are ignored. Overwriting an existing target
    requires ``replace``. Returns each order's recovered status, the number of changes replayed and
    the units returned to stock.
    """
    shop = Shop(spark, backup)
    store = Store(spark, target)
    current = _validate_target(store, replace, shop)
    backup_time = _taken_at(shop.release)
    if backup_time and backup_time > stop_time:
        raise BackupError(
            f"{shop.folder} was taken after the stop time, at {backup_time}"
        )
    changes = filter_change_log(Shop(spark, log or backup), stop_time, backup_time)
    if CONTENTS in shop.release.notes:
        tables = tables_to_copy = read_verified(shop.release)
    else:
        shop.require(ORDERS, STOCK)
        tables, tables_to_copy = shop, {}
    codes = LookupCodes.read(tables["lookup_codes"])
    updated, last_changes = replay_changes(tables, changes, codes)
    with store.publish(after=current, fresh=True) as recovered:
        recovered.tables.update(shop.release.tables)
        recovered.write_all(
            tables_to_copy | updated | {STOCK: updated[STOCK].fillna({"stock_qty": 0})}
        )

    # Every change up to and including an order's last applied change counts as replayed.
    arrival_key = sortable_change("received_ts")
    replay_counts = (
        changes.drop("change_ts")
        .distinct()
        .join(last_changes.select("order_id", arrival_key.alias("last")), "order_id")
        .where(arrival_key <= col("last"))
        .groupBy("order_id")
        .agg(count("*").alias("changes_replayed"))
    )
    cancelled = last_changes.where(codes.is_cancelled("new_status_id"))
    return (
        recovered[ORDERS]
        .join(replay_counts, "order_id", "left")
        .join(returns_by_order(recovered[LINES], cancelled), "order_id", "left")
        .select(
            "order_id",
            "status_id",
            *coalesce_to_zero("changes_replayed", "units_restored"),
        )
    )


def _taken_at(backup: Release) -> datetime | None:
    timestamp = backup.notes.get(DIFFERENTIAL, {}).get(TAKEN_AT)
    return timestamp and datetime.fromisoformat(timestamp)


def _latest_differential(store: Store, stop_time: datetime) -> Release | None:
    """Return the latest differential as of ``stop_time``. Fails on a version gap, which could hide it."""
    versions = store.versions()
    if not versions or len(versions) != versions[-1]:
        raise BackupError(f"a differential is missing from {store.folder}")
    backups = list(map(store.release, versions))
    if not all(map(_taken_at, backups)):
        raise BackupError(
            f"{store.folder} holds a backup that is no differential with a time"
        )
    candidates = [backup for backup in backups if _taken_at(backup) <= stop_time]
    return max(reversed(candidates), key=_taken_at, default=None)


def _trace_row_origins(
    table: str, value_column: str, recovered: Release, baseline: Tables, full: Release
) -> DataFrame:
    """Label each row of a table with the recovery step that last changed it."""
    key, df = get_id_column(table), recovered[table]
    row_struct, changed_by = struct(*df.columns), {}
    for step, previous_state in {"log": baseline, "differential": full}.items():
        df = df.join(
            previous_state[table].select(key, row_struct.alias(step)), key, "left"
        )
        changed_by[step] = ~col(step).eqNullSafe(row_struct)
    origin = first_true(changed_by, otherwise="full").alias("restored_from")
    return df.select(
        lit(table).alias("table_name"), col(key).alias("row_id"), value_column, origin
    )


def recover_from_backups(
    spark: SparkSession,
    full_backup: str,
    differentials: str,
    log: str,
    target: str | None = None,
    stop_time: datetime = SNAPSHOT_TIME,
    replace: bool = False,
) -> DataFrame:
    """Recover to ``stop_time`` from a full backup, a differential and the status change log.

    ``differentials`` is the folder of timestamped backups written by ``backup_changes``. The latest
    one taken at or before ``stop_time`` is restored, and changes received after it are replayed.
    Both backups are verified before anything is written, and all tables are published atomically,
    so a rerun never restocks twice. Overwriting an existing target requires ``replace``. Returns
    each order's status and each product's stock, with ``restored_from`` set to 'log',
    'differential' or 'full'.
    """
    full = Store(spark, full_backup).current()
    differential_store = Store(spark, differentials)
    store = Store(spark, target)
    change_log = Shop(spark, log)
    current = _validate_target(store, replace, full, differential_store)
    backup = _latest_differential(differential_store, stop_time) or full
    changes = filter_change_log(change_log, stop_time, _taken_at(backup))
    baseline = read_verified(backup, full)
    codes = (
        LookupCodes.read(baseline["lookup_codes"])
        if "lookup_codes" in baseline
        else change_log.codes
    )
    with store.publish(after=current, fresh=True) as recovered:
        baseline[LINES] = recovered.write(LINES, baseline[LINES])
        baseline[ORDERS] = materialize(baseline[ORDERS], "restored_orders")
        tables = baseline | replay_changes(baseline, changes, codes)[0]
        recovered.write_all({name: df for name, df in tables.items() if name != LINES})
    value_columns = {ORDERS: "status_id", STOCK: "stock_qty"}
    origins = union_all(
        _trace_row_origins(*item, recovered, baseline, full)
        for item in value_columns.items()
    )
    return origins.select(
        "table_name", "row_id", *value_columns.values(), "restored_from"
    )
