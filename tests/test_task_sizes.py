"""Tests that task sizes stay bounded as order lines grow, without changing the results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_matches_sql, create_df, collect_sorted_rows, write_shop
from tillworks import Shop
from tillworks.jobs import discover_jobs
from tillworks.operators.dealing import ROWS_PER_TASK, Partitioner
from tillworks.operators.joins import HOT_KEY_ROWS
from tillworks.plans.baskets.recommendations import _top_voted_products

JOBS = discover_jobs()
TABLES = generate_edge_case_tables(seed=1)
TASKS = 11
TASK_ROWS = -(-len(TABLES["order_items"]) // TASKS)
parametrize_hot_key_threshold = pytest.mark.parametrize("hot_rows", [5, 10**6])


@pytest.fixture
def large_shop(tmp_path, configure) -> str:
    """Write a shop whose order lines need more tasks than the session's shuffle partitions."""
    configure(ROWS_PER_TASK, TASK_ROWS)
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return write_shop(tmp_path / "shop", **TABLES)


@pytest.fixture
def dealt_keys(spark, capsys):
    """Return a helper that finds the leading keys of shuffles with ``TASKS`` or more partitions."""

    def get_shuffle_keys(df) -> set[str]:
        df.explain()
        shuffles = re.findall(
            r"partitioning\((\w+)#.*?, (\d+)\), ", capsys.readouterr().out
        )
        return {key for key, num_partitions in shuffles if int(num_partitions) >= TASKS}

    return get_shuffle_keys


def test_hot_and_null_keys_avoid_skew_and_aggregate_correctly(spark, configure):
    configure(ROWS_PER_TASK, 500)
    configure(HOT_KEY_ROWS, 500)
    skewed_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(12_000).withColumn("key", skewed_key)
    partitioner = Partitioner.of(df, ["id"])
    joined_df = partitioner.join(df, spark.range(12_000).toDF("key"), "key", "left")
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 12_000 and max(sizes) < 2000
    sums_df = partitioner.aggregate(df, ["key"], id=F.sum("id"))
    assert collect_sorted_rows(sums_df) == collect_sorted_rows(
        df.groupBy("key").sum("id")
    )


def test_load_validates_and_writes_lines_in_bounded_tasks(spark, large_shop, target):
    job = JOBS["load_shop_database"]
    assert assert_matches_sql(job(spark, large_shop, target), job, large_shop) > 0
    files = (
        Shop(spark, target)["order_items"]
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert (
        len(files) > TASKS // 2
        and max(row_count for _, row_count in files) < 2 * TASK_ROWS
    )


def test_root_causes_are_traced_from_dry_run_load_in_bounded_tasks(
    spark, large_shop, configure, monkeypatch
):
    configure(HOT_KEY_ROWS, 5)
    task_counts = []
    original_in_ranges = Partitioner.in_ranges

    def spy_in_ranges(partitioner, rows, *keys):
        task_counts.append(partitioner.tasks or 0)
        return original_in_ranges(partitioner, rows, *keys)

    monkeypatch.setattr(Partitioner, "in_ranges", spy_in_ranges)
    job = JOBS["quarantine_root_causes"]
    assert assert_matches_sql(job(spark, large_shop), job, large_shop) > 0
    assert max(task_counts) >= TASKS


@parametrize_hot_key_threshold
def test_root_causes_are_traced_per_foreign_key_in_bounded_tasks(
    spark, large_shop, target, configure, monkeypatch, capsys, hot_rows
):
    JOBS["load_shop_database"](spark, large_shop, target)
    configure(HOT_KEY_ROWS, hot_rows)
    configure(ROWS_PER_TASK, TASK_ROWS // 4)
    partition_keys = set()
    original_deal = Partitioner.deal

    def spy_deal(partitioner, rows, *keys):
        partition_keys.update(keys if partitioner.tasks else ())
        return original_deal(partitioner, rows, *keys)

    monkeypatch.setattr(Partitioner, "deal", spy_deal)
    job = JOBS["quarantine_root_causes"]
    result = job(spark, target)
    result.explain()
    assert "Join" not in capsys.readouterr().out
    assert partition_keys >= {"order_id", "customer_id", "product_id"}
    assert assert_matches_sql(result, job, large_shop) > 0


@parametrize_hot_key_threshold
def test_revenue_rollup_has_bounded_tasks(
    spark, large_shop, configure, dealt_keys, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    job = JOBS["category_revenue_rollup"]
    result = job(spark, large_shop)
    assert dealt_keys(result) >= {"order_id", "product_id"}
    assert assert_matches_sql(result, job, large_shop) > 0


@parametrize_hot_key_threshold
def test_supplier_scorecard_has_bounded_tasks(
    spark, large_shop, configure, dealt_keys, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    job = JOBS["supplier_scorecard"]
    result = job(spark, large_shop)
    assert dealt_keys(result) >= {"order_id", "product_id", "customer_id"}
    assert assert_matches_sql(result, job, large_shop) > 0


@parametrize_hot_key_threshold
def test_sales_backlog_has_bounded_tasks(
    spark, large_shop, configure, dealt_keys, monkeypatch, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    # Use a lower limit because the batch reads only the order lines near its own orders.
    configure(ROWS_PER_TASK, TASK_ROWS // 2)
    aggregated_dfs = []
    original_aggregate = Partitioner.aggregate

    def spy_aggregate(*args, **kwargs):
        aggregated_dfs.append(original_aggregate(*args, **kwargs))
        return aggregated_dfs[-1]

    monkeypatch.setattr(Partitioner, "aggregate", spy_aggregate)
    job = JOBS["stream_daily_category_sales"]
    assert assert_matches_sql(job(spark, large_shop), job, large_shop) > 0
    assert dealt_keys(aggregated_dfs[0]) >= {"order_id", "product_id"}


@parametrize_hot_key_threshold
def test_votes_are_generated_within_customer_partition(
    spark, configure, capsys, hot_rows
):
    configure(ROWS_PER_TASK, 5)
    configure(HOT_KEY_ROWS, hot_rows)
    purchases = [(1, 1, 2), (1, 2, 1), *((2, product, 1) for product in range(2, 10))]
    purchases_df = create_df(
        spark, purchases, "customer_id long, product_id long, times long"
    )
    rules = [
        (1, 2, 900_000),
        (1, 3, 250_000),
        (2, 3, 125_000),
        (2, 1, 500_000),
        (2, 4, 1),
    ]
    rules_df = create_df(spark, rules, "product_id long, suggested long, strength int")
    top_products_df = _top_voted_products(purchases_df, rules_df, places=1)
    top_products_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Exchange")
    assert collect_sorted_rows(top_products_df) == [(1, 1, 3, 0.625), (2, 1, 1, 0.5)]


@parametrize_hot_key_threshold
def test_order_history_has_bounded_tasks(
    spark, large_shop, configure, dealt_keys, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    job = JOBS["order_history"]
    result = job(spark, large_shop)
    assert dealt_keys(result) >= {"order_id", "product_id"}
    assert assert_matches_sql(result, job, large_shop) > 0


@parametrize_hot_key_threshold
def test_price_periods_have_bounded_tasks(
    spark, large_shop, configure, dealt_keys, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    job = JOBS["product_price_periods"]
    result = job(spark, large_shop)
    assert dealt_keys(result) >= {"order_id", "product_id"}
    assert assert_matches_sql(result, job, large_shop) > 0


@parametrize_hot_key_threshold
def test_invitations_have_bounded_tasks(
    spark, large_shop, configure, dealt_keys, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    job = JOBS["review_invitations"]
    result = job(spark, large_shop)
    assert dealt_keys(result) >= {"order_id", "product_id", "customer_id"}
    assert assert_matches_sql(result, job, large_shop) > 0
