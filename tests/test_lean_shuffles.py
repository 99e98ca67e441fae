"""Test that optimizations to reduce shuffles or avoid single-node bottlenecks do not lose rows."""

from pyspark.sql.functions import col, expr

from tests.support import collect_sorted_rows
from tillworks.operators import profile
from tillworks.operators.diff import apply_diff, table_diff
from tillworks.operators.graph import pagerank
from tillworks.operators.sieve import BloomFilter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    bloom_filter = BloomFilter.of(
        df.where("id % 100 = 0").select(col("id").cast("int")), ["id"]
    )
    candidates_df = bloom_filter.passed(df)
    assert (
        candidates_df.where("id % 100 = 0").count() == 1000
        and candidates_df.count() < 1100
    )
    assert candidates_df.count() + bloom_filter.stopped(df).count() == 100_000


def test_computing_and_applying_diff_joins_only_changed_groups(spark, capsys):
    key_columns = ["owner", "line"]
    old_df = spark.range(4000).selectExpr(
        "id div 4 AS owner", "id % 4 AS line", "id AS value"
    )
    updated_value = expr(
        "CASE value WHEN 8 THEN 9 WHEN 9 THEN 8 WHEN 20 THEN NULL ELSE value END"
    )
    new_df = old_df.where("value != 40").withColumn("value", updated_value)
    new_df = new_df.union(spark.range(1).selectExpr("5000L", "0L", "1L"))
    diff_df = table_diff(old_df, new_df, key_columns)
    diff_df.explain()
    assert "sieve_bits" in capsys.readouterr().out
    assert collect_sorted_rows(
        diff_df.select(*key_columns, "change_kind", "old_row.value", "new_row.value")
    ) == [
        (2, 0, "update", 8, 9),
        (2, 1, "update", 9, 8),
        (5, 0, "update", 20, None),
        (10, 0, "delete", 40, None),
        (5000, 0, "insert", None, 1),
    ]
    assert collect_sorted_rows(
        apply_diff(old_df, diff_df, key_columns)
    ) == collect_sorted_rows(new_df)


def test_pagerank_does_not_broadcast_scores(spark, capsys):
    ring_df = spark.range(4).selectExpr(
        "id AS src", "(id + 1) % 4 AS dst", "1 AS weight"
    )
    scores_df = pagerank(ring_df, iterations=2, damping=0.5)
    scores_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") >= 2
    assert collect_sorted_rows(scores_df) == [(node, 2, 0.25) for node in range(4)]


def test_functional_dependencies_are_unaffected_by_common_value_threshold(
    spark, monkeypatch, capsys
):
    df = spark.range(60).selectExpr(
        "id % 2 AS a", "id % 6 AS b", "nullif(id % 20, 0) AS c"
    )
    expected = [
        ("a", "b", 2, 2, 40),
        ("a", "c", 2, 2, 54),
        ("b", "a", 6, 0, 0),
        ("b", "c", 6, 6, 54),
        ("c", "a", 19, 0, 0),
        ("c", "b", 19, 19, 38),
    ]
    for threshold in (1, 5, 100):
        monkeypatch.setattr(profile, "COMMON_ROWS", threshold)
        result_df = profile.functional_dependencies(df)
        result_df.explain()
        assert "Generate explode(later" in capsys.readouterr().out
        assert collect_sorted_rows(result_df) == expected
