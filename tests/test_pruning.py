"""Tests that ID range pruning keeps all matching rows while limiting scans and file rewrites."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import add_file, create_df, read_published_rows, collect_sorted_rows
from tillworks import Shop, Store
from tillworks.sources.pruning import MAX_RANGES, compute_id_ranges, pruned, pruned_join

RANDOM = random.Random(1)
ID_SETS = {
    "none": [],
    "null": [None],
    "extremes": [-(2**63), -(2**62), -1, 0, None, 2**63 - 1],
    "scattered": [
        RANDOM.randrange(-(10**exponent), 10**exponent)
        for exponent in range(19)
        for _ in range(9)
    ],
    "repeated": [5] * 50 + [6],
}


def products(spark, ids):
    return create_df(spark, zip(ids), "product_id bigint")


@pytest.mark.parametrize("ids", ID_SETS.values(), ids=ID_SETS)
def test_pruned_join_matches_unpruned_join(spark, ids):
    products_df = products(
        spark, [product_id for id_set in ID_SETS.values() for product_id in id_set]
    )
    keys_df = products(spark, ids)
    assert len(compute_id_ranges(keys_df, "product_id")) <= MAX_RANGES
    expected_df = products_df.join(keys_df, "product_id")
    assert collect_sorted_rows(
        pruned_join(products_df, keys_df, "product_id")
    ) == collect_sorted_rows(expected_df)


def test_outlier_ids_do_not_widen_ranges(spark):
    keys_df = products(spark, [7, 40_000, *range(90_000, 100_000), 10**12])
    products_df = spark.range(100_000).toDF("product_id")
    assert pruned(products_df, keys_df, "product_id").count() == 10_002


def delete_stock(spark, folder: str, *ids: int) -> None:
    delete_keys_df = products(spark, ids)
    with Shop(spark, folder).revise(folder) as release:
        release.amend(
            "inventory",
            delete_keys_df,
            "product_id",
            lambda df: df.join(delete_keys_df, "product_id", "anti"),
        )


def get_inventory_file_names(spark, folder: str) -> set[str]:
    return {
        name
        for (name,) in read_published_rows(
            spark, folder, "inventory", "_metadata.file_name"
        )
    }


def test_amend_rewrites_only_files_with_affected_rows(spark, tmp_path):
    folder = str(tmp_path / "50% off +é")
    for start_id in (0, 10, 20):
        add_file(folder, "inventory", [(start_id, 1), (start_id + 1, 1)])
    delete_stock(spark, folder, 10, 99)
    assert [row[0] for row in read_published_rows(spark, folder, "inventory")] == [
        0,
        1,
        11,
        20,
        21,
    ]
    files = get_inventory_file_names(spark, folder)
    assert {
        "part-0.parquet",
        "part-2.parquet",
    } < files and "part-1.parquet" not in files

    delete_stock(spark, folder, 99)
    assert get_inventory_file_names(spark, folder) == files
    delete_stock(spark, folder, 0, 1, 11, 20, 21)
    assert read_published_rows(spark, folder, "inventory") == []


def test_amend_preserves_partition_column_values(spark, target):
    stock_df = spark.range(4).select(
        col("id").alias("product_id"), col("id").alias("stock_qty")
    )
    stock_df.write.partitionBy("stock_qty").parquet(f"{target}/inventory.parquet")
    delete_stock(spark, target, 2)
    assert read_published_rows(spark, target, "inventory") == [(0, 0), (1, 1), (3, 3)]


def test_only_the_replaced_file_becomes_stale(spark, target):
    store = Store(spark, target)
    with store.publish() as release:
        release.write("inventory", spark.range(0, 9, 1, 3).toDF("product_id"))
    original_files = get_inventory_file_names(spark, target)
    delete_stock(spark, target, 4)
    (replaced_file,) = original_files - get_inventory_file_names(spark, target)
    assert [Path(path).name for path in store.stale_parts()] == [replaced_file]
    table = store.current().tables["inventory"]
    assert len(table.parts) == 2 and [Path(path).name for path in table.replaced] == [
        replaced_file
    ]
    assert store.stale_parts(keep=2) == []
