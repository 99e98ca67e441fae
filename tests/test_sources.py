"""Tests for releases, keyed tables, schema validation and intermediate tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import add_file, create_df, read_published_rows, collect_sorted_rows
from tillworks import Shop, Store
from tillworks.sources import keyed
from tillworks.sources.schemas import SchemaError
from tillworks.sources.scratch import (
    materialize,
    rolling_table,
    scratch_scope,
    get_shared_dir,
)
from tillworks.sources.store import ConcurrentWriteError

INVALID_INVENTORIES = {
    "missing": {"product_id": [2]},
    "mistyped": {"product_id": [2], "stock_qty": ["many"]},
}


def publish(store: Store, **row_counts: int) -> None:
    with store.publish() as release:
        release.write_all(
            {name: store.folder.spark.range(n) for name, n in row_counts.items()}
        )


def test_reader_stays_pinned_to_its_release_after_new_publish(spark, target):
    store = Store(spark, target)
    publish(store, first=1, second=1)
    reader = Shop(spark, target)
    publish(store, second=5)
    assert (reader["first"].count(), reader["second"].count()) == (1, 1)
    row_counts = {name: df.count() for name, df in store.current().read_all().items()}
    assert row_counts == {"first": 1, "second": 5}
    assert Shop(spark, target, version=1)["second"].count() == 1


def test_shop_snapshot_ignores_files_added_after_first_read(spark, shop_with):
    shop_dir = shop_with(inventory=[(1, 1)])
    shop = Shop(spark, shop_dir)
    assert shop["inventory"].count() == 1
    add_file(shop_dir, "inventory", [(2, 2)])
    assert shop["inventory"].count() == 1


def test_interrupted_job_publishes_nothing_and_leaves_stale_parts(
    spark, target, stopped_before_publishing
):
    store = Store(spark, target)
    publish(store, numbers=1)
    with stopped_before_publishing():
        publish(store, numbers=2)
    assert store.current()["numbers"].count() == 1
    publish(store, numbers=3)
    assert store.versions() == [1, 2]
    assert (len(store.stale_parts()), len(store.stale_parts(keep=2))) == (2, 1)


def test_second_concurrent_writer_fails(spark, shop_with):
    shop_dir = shop_with(inventory=[(1, 1)])
    first = Shop(spark, shop_dir)
    second = Shop(spark, shop_dir)
    with first.revise(shop_dir) as release:
        release.write(
            "inventory",
            first["inventory"].withColumn("stock_qty", col("stock_qty") + 1),
        )
    with pytest.raises(ConcurrentWriteError), second.revise(shop_dir) as release:
        release.write("inventory", second["inventory"])
    assert read_published_rows(spark, shop_dir, "inventory") == [(1, 2)]


def test_copied_store_reads_from_new_location(spark, target, tmp_path):
    publish(Store(spark, target), numbers=3)
    copy_dir = shutil.copytree(target, tmp_path / "a copy")
    numbers_df = Store(spark, str(copy_dir)).current()["numbers"]
    assert numbers_df.count() == 3
    assert all("copy" in path for path in numbers_df.inputFiles())


def test_keyed_table_keeps_latest_rows_after_compaction(spark, target, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    store = Store(spark, target)
    table = keyed.KeyedTable("totals", ["key"])
    schema = "key int, amount bigint"
    for key in range(4):
        with store.publish() as release:
            table.accumulate(release, create_df(spark, [(9, 1), (key, 10)], schema))
    with store.publish() as release:
        table.upsert(
            release,
            create_df(spark, [(1, 0)], schema),
            withdrawn=create_df(spark, [(2, 0)], schema),
        )
    assert collect_sorted_rows(table.read(store.current())) == [
        (0, 10),
        (1, 0),
        (3, 10),
        (9, 4),
    ]
    assert len(store.current().tables["totals"].parts) <= 3


def test_compaction_skips_large_old_part_and_preserves_deletes(
    spark, target, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    store = Store(spark, target)
    table = keyed.KeyedTable("numbers", ["id"])
    steps = [
        ((0, 50_000), (0, 0)),
        ((0, 0), (0, 10)),
        ((5, 6), (0, 0)),
        ((-1, 0), (0, 0)),
    ]
    for upsert_range, delete_range in steps:
        with store.publish() as release:
            table.upsert(
                release,
                spark.range(*upsert_range),
                withdrawn=spark.range(*delete_range),
            )
    parts = store.current().tables["numbers"].parts
    assert len(parts) == 3 and parts[:1] == store.release(1).tables["numbers"].parts
    assert collect_sorted_rows(
        table.read(store.current(), among=spark.range(-5, 11))
    ) == [(-1,), (5,), (10,)]


@pytest.mark.parametrize(
    "columns", INVALID_INVENTORIES.values(), ids=INVALID_INVENTORIES
)
def test_rejects_file_with_schema_mismatch(spark, tmp_path, columns):
    pq.write_table(pa.table(columns), tmp_path / "inventory.parquet")
    with pytest.raises(SchemaError, match="stock_qty"):
        Shop(spark, str(tmp_path)).require("inventory")


@pytest.mark.parametrize(
    "columns", INVALID_INVENTORIES.values(), ids=INVALID_INVENTORIES
)
def test_per_file_validation_detects_single_invalid_file(spark, shop_with, columns):
    shop_dir = shop_with(inventory=[(1, 1)])
    pq.write_table(pa.table(columns), f"{shop_dir}/inventory.parquet/part-1.parquet")
    with pytest.raises(SchemaError, match="inventory"):
        Shop(spark, shop_dir).require("inventory", each_file=True)


def test_intermediate_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch_scope(spark):
        df = materialize(spark.range(3), "rows")
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert files and all(path.is_relative_to(shared_dir) for path in files)
    assert not any(path.exists() for path in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_rolling_table_keeps_only_latest_write(spark):
    with rolling_table(spark, "numbers") as write:
        first_df = write(spark.range(3))
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, write(first_df))
        ]
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()
