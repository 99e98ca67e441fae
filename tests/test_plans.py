"""Tests for physical plans: predicate pushdown, column pruning, join strategy and skew handling."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when, xxhash64

from tests.support import PENDING, at, get_sample_folder
from tillworks.jobs import discover_jobs
from tillworks.operators.joins import (
    HOT_KEY_ROWS,
    lookup_join,
    many_to_many_join,
    salted_join,
    with_match_flag,
)

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("older_premium_buyers", "EqualTo(category_id,", "unit_price"),
        ("delivered_electronics_orders", "EqualTo(status_id,", "order_ts"),
        ("stock_cover", "GreaterThanOrEqual(order_ts,", "description"),
        ("stock_cover", "GreaterThanOrEqual(order_id,", "unit_price"),
        ("reconcile_legacy_orders", "LessThanOrEqual(order_id,", "unit_price"),
        ("orders_as_of", "LessThanOrEqual(change_ts,", "received_ts"),
        ("customer_day_products", "EqualTo(request_type,day_products)", "search_term"),
        ("verified_product_ratings", "GreaterThanOrEqual(rating,1)", "review_text"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, plan_of, name, pushed, unread):
    plan = plan_of(JOBS[name](spark, get_sample_folder("sf0.001")))
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize(
    "name",
    [
        "order_history",
        "sql_objects_report",
        "search_demand",
        "open_order_backlog",
        "supplier_scorecard",
        "check_foreign_keys",
        "category_revenue_rollup",
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(
    spark, configure, plan_of, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(JOBS[name](spark, get_sample_folder("sf0.001")))
    assert not [
        keyword
        for keyword in ("Broadcast", "Cartesian", "Python", "SinglePartition")
        if keyword in plan
    ]


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup_join(df, df.groupBy("key").count(), ["key"]),
        lambda df: with_match_flag(df, df, ["key"], "found"),
    ],
    ids=["lookup_join", "with_match_flag"],
)
def test_aqe_splits_skewed_join_partition(spark, configure, plan_of, join):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    joined_df = join(
        spark.range(0, 150_000, 1, 8).select(
            skewed_key, xxhash64("id").alias("payload")
        )
    )
    assert joined_df.toArrow().num_rows == 150_000
    assert "skew=true" in plan_of(joined_df)


@pytest.fixture
def many_tasks(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    configure(HOT_KEY_ROWS, 500)


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("huge_lines", [0, 3000])
def test_order_history_handles_skew_and_pushes_down_filters(
    spark, many_tasks, plan_of, shop_with, huge_lines
):
    lines = [(n // 3, n, n, 1) for n in range(3000)] + [
        (0, -n, n, 1) for n in range(1, huge_lines)
    ]
    orders = [(n, n, at("2025-01-01"), PENDING) for n in range(1000)]
    history_df = JOBS["order_history"](
        spark, shop_with(customer_orders=orders, order_items=lines)
    )
    plan_lines = plan_of(history_df.where("order_id = 77")).splitlines()
    scans = [line for line in plan_lines if "FileScan" in line and "order_id" in line]
    assert len(scans) >= 2 and all("EqualTo(order_id,77)" in scan for scan in scans)
    assert largest_partition_share(history_df.where("order_total = 0")) < 0.2


def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    joined_df = salted_join(skewed_df, spark.range(9000).toDF("key"), "key")
    assert joined_df.count() == 9000 and largest_partition_share(joined_df) < 0.15


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(3100).withColumn("key", greatest(col("id") - 2999, lit(0)))
    pairs_df = many_to_many_join(skewed_df, skewed_df.toDF("other", "key"), "key")
    assert pairs_df.count() == 3000**2 + 100 and largest_partition_share(pairs_df) < 0.3
