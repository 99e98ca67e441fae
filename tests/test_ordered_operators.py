"""Tests comparing ordered operators to brute-force results, with and without hot-key slicing."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import at, create_df
from tillworks.operators.asof import asof_join
from tillworks.operators.joins import HOT_KEY_ROWS
from tillworks.operators.ordered import OrderedRows, least, nearest_non_null, total
from tillworks.operators.quantiles import exact_percentiles
from tillworks.operators.sessions import count_nearby, session_spans


@pytest.fixture(params=[10, 10_000], ids=["sliced", "whole"])
def rng(request, configure) -> random.Random:
    configure(HOT_KEY_ROWS, request.param)
    return random.Random(request.param)


def generate_skewed_key(rng: random.Random) -> int:
    return rng.choice([0, 0, 1, rng.randrange(2, 40)])


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_over_preceding_and_following_rows(spark, rng, keys):
    rows = [
        (
            rng.choice([None, generate_skewed_key(rng)]),
            n,
            rng.choice([None, None, None, rng.randint(-9, 9)]),
        )
        for n in range(300)
    ]
    value_col = col("value")
    actual = (
        OrderedRows.of(create_df(spark, rows, "key int, n int, value int"), keys, ["n"])
        .before(previous=nearest_non_null(value_col), sum_before=total(value_col))
        .through(lowest=least(value_col))
        .after(following=nearest_non_null(value_col), sum_after=total(value_col))
    ).rows.collect()
    assert len(actual) == len(rows)
    for row in actual:
        group = [
            (n, value)
            for key, n, value in rows
            if value is not None and (key == row.key or not keys)
        ]
        preceding = [value for n, value in group if n < row.n]
        following = [value for n, value in group if n > row.n]
        assert (row.previous, row.sum_before) == (
            preceding[-1] if preceding else None,
            sum(preceding),
        )
        assert (row.following, row.sum_after) == (
            following[0] if following else None,
            sum(following),
        )
        assert row.lowest == min(
            (value for n, value in group if n <= row.n), default=None
        )


def test_hot_key_is_split_into_balanced_slices(spark, configure):
    configure(HOT_KEY_ROWS, 1000)
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    ordered = OrderedRows.of(skewed_df, ["key"], ["id"])
    slice_sizes_df = ordered.table.groupBy(*ordered.table.drop("id").columns).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_500


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, rng, forward):
    def generate_rows(count: int) -> list[tuple]:
        return [
            (rng.choice([None, generate_skewed_key(rng)]), rng.randrange(30), n)
            for n in range(count)
        ]

    probes = generate_rows(150)
    events = generate_rows(200)
    actual = asof_join(
        create_df(spark, probes, "key int, asked int, probe_id bigint"),
        create_df(spark, events, "key int, happened int, event_id bigint"),
        ["key"],
        "asked",
        "happened",
        "event_id",
        forward,
    ).collect()
    assert sorted(row.probe_id for row in actual) == list(range(150))
    for row in actual:
        candidates = [
            (time, n) for key, time, n in events if key is not None and key == row.key
        ]
        if forward:
            expected = min(
                (event for event in candidates if event[0] >= row.asked),
                default=(None, None),
            )
        else:
            expected = max(
                (event for event in candidates if event[0] <= row.asked),
                default=(None, None),
            )
        assert (row.happened, row.event_id) == expected


def test_exact_percentiles(spark, rng):
    rows = [
        (generate_skewed_key(rng), rng.choice([None, 5, rng.randrange(100)]))
        for _ in range(600)
    ]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    result_df = exact_percentiles(
        create_df(spark, rows, "key int, value int"), ["key"], "value", percentiles
    )
    actual = result_df.collect()
    assert {row.key for row in actual} == {
        key for key, value in rows if value is not None
    }
    for row in actual:
        values = sorted(
            value for key, value in rows if key == row.key and value is not None
        )
        assert (row.value_count, row.value_sum) == (len(values), sum(values))
        for name, percentile in percentiles.items():
            assert row[name] == values[math.ceil(len(values) * percentile / 100) - 1]


def test_session_gap_threshold_is_inclusive(spark):
    times = [
        at(f"2025-01-01T{time}")
        for time in ("10:00", "10:30", "11:00", "11:30:00.000001")
    ]
    events_df = create_df(
        spark, [(1, time) for time in times], "key int, time timestamp_ntz"
    )
    sessions_df = session_spans(events_df, ["key"], "time", timedelta(minutes=30))
    assert sorted(map(tuple, sessions_df.collect())) == [
        (1, times[0], times[2]),
        (1, times[3], times[3]),
    ]


def test_count_nearby(spark, rng):
    window_radius = timedelta(hours=2)
    start = at("2025-01-01")
    rows = [
        (
            n,
            generate_skewed_key(rng),
            start + timedelta(hours=rng.randrange(40)),
            generate_skewed_key(rng),
        )
        for n in range(200)
    ]
    events_df = create_df(spark, rows, "n int, key int, time timestamp_ntz, member int")
    actual = count_nearby(events_df, ["key"], "time", "member", window_radius).collect()
    assert len(actual) == len(rows)
    for row in actual:
        window_members = [
            member
            for _, key, time, member in rows
            if key == row.key and abs(time - row.time) <= window_radius
        ]
        assert (row.nearby_events, row.nearby_members) == (
            len(window_members),
            len(set(window_members)),
        )
