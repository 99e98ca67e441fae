"""Tests that backups restore data exactly and that invalid backups are rejected."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import read_published_rows, write_shop
from tillworks import Store
from tillworks.plans.admin.backup import (
    STORED_TABLES,
    BackupError,
    backup_changes,
    backup_database,
    restore,
    restore_backup,
    restore_database,
    verify_backup,
    write_backup,
    write_differential,
)
from tillworks.sources.store import DraftRelease

TABLES = (*STORED_TABLES, "review_submissions")


def assert_same_tables(spark, expected_folder: str, actual_folder: str) -> None:
    for table in TABLES:
        assert read_published_rows(
            spark, expected_folder, table
        ) == read_published_rows(spark, actual_folder, table), table


@pytest.fixture
def small_backup(spark, tmp_path):
    store = Store(spark, str(tmp_path / "backup"))
    return write_backup(store, {"numbers": spark.range(0, 10, 1, 2)})


def test_full_backup_restores_all_rows(spark, tmp_path, target):
    tables = generate_edge_case_tables(seed=2)
    source = write_shop(tmp_path / "shop", **tables)
    backup_path = str(tmp_path / "backup")
    manifest = {
        row.table_name: row
        for row in backup_database(spark, source, backup_path).collect()
    }
    assert {name: row.row_count for name, row in manifest.items()} == {
        name: len(tables[name]) for name in TABLES
    }
    assert manifest["inventory"].column_names == "product_id,stock_qty"
    restore_backup(spark, backup_path, target)
    assert_same_tables(spark, source, target)


def test_differential_backup_stores_only_changes_and_restores_latest_state(
    spark, tmp_path, target
):
    tables = generate_edge_case_tables(seed=3)
    base_source = write_shop(
        tmp_path / "earlier",
        **tables | {"inventory": [(1, 1), (2, None), (3, None), (4, 4)]},
    )
    updated_source = write_shop(
        tmp_path / "later",
        **tables | {"inventory": [(2, 0), (3, None), (4, 4), (5, 5)]},
    )
    full_backup_path = str(tmp_path / "full")
    diff_backup_path = str(tmp_path / "differential")
    backup_database(spark, base_source, full_backup_path)
    manifest_df = backup_changes(
        spark, updated_source, full_backup_path, diff_backup_path
    )
    row_counts = dict(manifest_df.select("table_name", "row_count").collect())
    assert (row_counts["inventory"], row_counts["order_items"]) == (3, 0)
    changes = read_published_rows(
        spark, diff_backup_path, "inventory", "product_id", "change_kind"
    )
    assert changes == [(1, "delete"), (2, "update"), (5, "insert")]
    restore_backup(spark, diff_backup_path, target)
    assert_same_tables(spark, updated_source, target)


# These helpers deliberately corrupt or delete a backup file that the test has just written.
def lose(file: Path) -> None:
    file.unlink()


def truncate(file: Path) -> None:
    file.write_bytes(file.read_bytes()[:-20])


def rewrite(file: Path, transform) -> None:
    pq.write_table(transform(pq.read_table(file)).replace_schema_metadata(), file)
    file.with_name(f".{file.name}.crc").unlink()


def alter_a_value(file: Path) -> None:
    rewrite(file, lambda table: table.take([0, 0, *range(2, table.num_rows)]))


def add_a_column(file: Path) -> None:
    rewrite(file, lambda table: table.append_column("extra", table["id"]))


@pytest.mark.parametrize("damage", [lose, truncate, alter_a_value, add_a_column])
def test_restore_from_corrupt_backup_leaves_target_untouched(
    spark, tmp_path, target, small_backup, damage
):
    damage(next((tmp_path / "backup").rglob("part-*.parquet")))
    with pytest.raises(BackupError):
        restore(small_backup, Store(spark, target))
    assert not Path(target).exists()


def test_differential_backup_fails_verification_when_full_backup_is_corrupt(
    spark, tmp_path, target, small_backup
):
    write_differential(Store(spark, target), small_backup, {"numbers": spark.range(4)})
    assert verify_backup(spark, target).first().row_count == 4
    alter_a_value(next((tmp_path / "backup").rglob("part-*.parquet")))
    with pytest.raises(BackupError):
        verify_backup(spark, target)


def test_interrupted_backup_cannot_be_restored(
    spark, tmp_path, target, stopped_before_publishing
):
    backup_path = str(tmp_path / "backup")
    with stopped_before_publishing():
        write_backup(Store(spark, backup_path), {"numbers": spark.range(3)})
    with pytest.raises(BackupError, match="no complete backup"):
        restore_backup(spark, backup_path, target)


def test_restore_overwrites_existing_target_only_with_replace(
    spark, shop_with, small_backup
):
    existing_store = Store(spark, shop_with(inventory=[(1, 1)]))
    with pytest.raises(FileExistsError):
        restore(small_backup, existing_store)
    restore(small_backup, existing_store, replace=True)
    assert list(existing_store.current().tables) == ["numbers"]


def test_interrupted_restore_can_be_retried_without_replace(
    spark, target, small_backup, stopped_before_publishing
):
    store = Store(spark, target)
    with stopped_before_publishing():
        restore(small_backup, store)
    assert restore(small_backup, store)["numbers"].count() == 10
    with pytest.raises(FileExistsError):
        restore(small_backup, store)


def test_restore_drill_does_not_overwrite_live_database_by_default(spark, shop_with):
    live_path = shop_with(inventory=[(1, 1)])
    with pytest.raises(FileExistsError):
        restore_database(spark, shop_with(), target=live_path)
    assert read_published_rows(spark, live_path, "inventory") == [(1, 1)]


def test_restore_with_missing_rows_is_not_published(
    spark, target, small_backup, monkeypatch
):
    original_write = DraftRelease.write
    monkeypatch.setattr(
        DraftRelease,
        "write",
        lambda draft, name, df: original_write(draft, name, df.limit(9)),
    )
    with pytest.raises(BackupError):
        restore(small_backup, Store(spark, target))
    assert Store(spark, target).versions() == []
