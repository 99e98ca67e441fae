"""Tests for recovery from a full backup, differential backups and the status change log."""

import shutil
from pathlib import Path

import pytest

from tests.support import (
    CANCELLED,
    DELIVERED,
    PENDING,
    SHIPPED,
    at,
    make_status_change,
    read_published_rows,
    collect_sorted_rows,
    write_shop,
)
from tillworks import Shop, Store
from tillworks.plans.admin.backup import BackupError, write_backup, write_differential
from tillworks.plans.admin.recovery import (
    recover_from_backups,
    restore_to_point_in_time,
)
from tillworks.sources.schemas import SchemaError

PLACED = at("2024-01-01")
TAKEN = at("2024-02-01")
STOP = at("2024-03-01")


def state(spark, folder: Path, status_by_order: dict, stock_qty: int) -> dict:
    orders = [
        (order_id, 1, PLACED, status) for order_id, status in status_by_order.items()
    ]
    lines = [(order_id, 1, 10, order_id) for order_id in status_by_order]
    shop = Shop(
        spark,
        write_shop(
            folder,
            customer_orders=orders,
            order_items=lines,
            inventory=[(10, stock_qty)],
        ),
    )
    return {
        name: shop[name]
        for name in ("lookup_codes", "customer_orders", "order_items", "inventory")
    }


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> list[str]:
    """Create a backup chain and return the full backup, differential backup and log paths.

    Order 1 is cancelled and order 4 deleted between the full backup and the first differential.
    The last differential is taken after the recovery point, ``STOP``.
    """
    root = tmp_path_factory.mktemp("chain")
    full_store = Store(spark, f"{root}/full")
    differential_store = Store(spark, f"{root}/differentials")
    full_backup = write_backup(
        full_store,
        state(spark, root / "0", {1: PENDING, 2: PENDING, 3: PENDING, 4: DELIVERED}, 0),
    )
    write_differential(
        differential_store,
        full_backup,
        state(spark, root / "1", {1: CANCELLED, 2: PENDING, 3: PENDING}, 1),
        TAKEN,
    )
    write_differential(
        differential_store,
        full_backup,
        state(spark, root / "2", {}, 99),
        at("2024-03-02"),
    )
    status_changes = [
        make_status_change(1, 1, CANCELLED, "2024-02-01"),
        make_status_change(2, 2, CANCELLED, "2024-03-01"),
        make_status_change(3, 3, SHIPPED, "2024-01-02", "2024-03-01T00:00:01"),
    ]
    return [
        f"{root}/full",
        f"{root}/differentials",
        write_shop(root / "log", status_changes=status_changes * 2),
    ]


def test_recovery_restores_latest_eligible_differential_and_replays_log_once(
    spark, chain, target, stopped_before_publishing
):
    with stopped_before_publishing():
        recover_from_backups(spark, *chain, target, STOP)
    assert collect_sorted_rows(recover_from_backups(spark, *chain, target, STOP)) == [
        ("customer_orders", 1, CANCELLED, None, "differential"),
        ("customer_orders", 2, CANCELLED, None, "log"),
        ("customer_orders", 3, PENDING, None, "full"),
        ("inventory", 10, None, 3, "log"),
    ]
    assert read_published_rows(spark, target, "order_items", "order_id") == [
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(FileExistsError):
        recover_from_backups(spark, *chain, target, STOP)
    earliest_recovery_df = recover_from_backups(
        spark, *chain, target, PLACED, replace=True
    )
    assert [row[-1] for row in collect_sorted_rows(earliest_recovery_df)] == [
        "full"
    ] * 5


def test_recovery_fails_on_mismatched_full_backup_or_missing_differential(
    spark, chain, tmp_path, target
):
    full_path, differential_path, log_path = chain
    write_backup(
        Store(spark, f"{tmp_path}/other"),
        state(spark, tmp_path / "shop", {1: PENDING}, 5),
    )
    with pytest.raises(BackupError, match="not taken from"):
        recover_from_backups(
            spark, f"{tmp_path}/other", differential_path, log_path, target, STOP
        )
    shutil.copytree(
        differential_path, tmp_path / "gap", ignore=shutil.ignore_patterns("*01.json")
    )
    with pytest.raises(BackupError, match="missing"):
        recover_from_backups(
            spark, full_path, f"{tmp_path}/gap", log_path, target, STOP
        )
    assert not Path(target).exists()


def test_point_in_time_restore_from_differential_requires_log_path(
    spark, chain, target
):
    _, differential_path, log_path = chain
    with pytest.raises(SchemaError, match="as the log"):
        restore_to_point_in_time(spark, differential_path, target=target)
    with pytest.raises(BackupError, match="after the stop"):
        restore_to_point_in_time(spark, differential_path, log_path, target, STOP)
    assert (
        restore_to_point_in_time(spark, differential_path, log_path, target).count()
        == 0
    )
    assert read_published_rows(spark, target, "inventory") == [(10, 99)]
