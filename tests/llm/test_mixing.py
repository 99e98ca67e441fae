from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_df, collect_sorted_rows
from tillworks.llm.mixing import (
    find_backlog_minima,
    sqrt_sampling_targets,
    pfair_mix,
    pfair_schedule,
    schedule_range,
    to_integer_shares,
)


def corpus(spark, source_sizes: dict):
    return create_df(
        spark, enumerate(Counter(source_sizes).elements()), "doc_id long, source string"
    )


def collect_by_position(mixed_df) -> list:
    return mixed_df.dropna(subset="position").orderBy("position").collect()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_lag_is_below_one_block_for_every_prefix(shares):
    schedule = np.tile(pfair_schedule(shares), 2)
    for source, share in enumerate(shares):
        lags = (
            np.cumsum(schedule == source) * sum(shares)
            - np.arange(1, len(schedule) + 1) * share
        )
        assert abs(lags).max() < sum(shares)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=12))
def test_schedule_range_matches_slice_of_full_period(shares):
    full_schedule = schedule_range(shares, 0, sum(shares), [])
    for start in range(sum(shares)):
        end = min(start + len(shares), sum(shares))
        partial_schedule = schedule_range(
            shares, start, end, find_backlog_minima(shares, 0, start)
        )
        assert (partial_schedule == full_schedule[:, start:end]).all()


def test_sources_reach_targets_when_block_count_exceeds_max_period(spark):
    source_sizes = {"a": 2003, "b": 701, "c": 84, "d": 13, "e": 1}
    targets = sqrt_sampling_targets(source_sizes)
    rows = collect_by_position(
        pfair_mix(corpus(spark, source_sizes), block_size=1, max_period=20)
    )
    assert Counter(row.source for row in rows) == targets
    assert [row.position for row in rows] == list(range(len(rows)))
    assert [row.source for row in rows] == [
        "abcde"[n] for n in pfair_schedule([*targets.values()])
    ]
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_tiny_weight_is_not_rounded_up(spark):
    rows = collect_by_position(
        pfair_mix(corpus(spark, {"a": 80, "b": 8}), {"a": 1, "b": 1e-30}, max_period=5)
    )
    assert [(row.source, row.position) for row in rows] == [("a", n) for n in range(80)]


def test_weights_convert_to_exact_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([1, 2, 1e-9]) == [10**9, 2 * 10**9, 1]
    assert list(pfair_schedule([2, 1, 1])) == [0, 1, 0, 2]


def test_mix_respects_weights_until_a_source_is_exhausted(spark, configure):
    docs = corpus(spark, {"web": 600, "books": 60, None: 90, "spam": 9})
    weights = {"web": 5, "books": 3, "": 2}
    mixed_df = pfair_mix(docs, weights, block_size=2)
    rows = collect_by_position(mixed_df)
    block_counts = Counter()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert Counter(row.source for row in rows) == {"web": 102, "books": 60, None: 40}
    for row in rows[::2]:
        assert (
            row.release <= row.slot < row.deadline
            and row.block == block_counts[row.source or ""]
        )
        assert row.weight == weights[row.source or ""] / 10
        block_counts[row.source or ""] += 1
        assert all(
            abs(10 * block_counts[source] - (row.slot + 1) * weights[source]) < 10
            for source in weights
        )

    baseline_rows = collect_sorted_rows(mixed_df)
    assert len(baseline_rows) == 759
    configure("spark.sql.shuffle.partitions", 37)
    assert (
        collect_sorted_rows(pfair_mix(docs.repartition(5), weights, block_size=2))
        == baseline_rows
    )
    assert (
        collect_sorted_rows(pfair_mix(docs, weights, block_size=2, seed=1))
        != baseline_rows
    )


def test_small_source_repeats_up_to_max_epochs_then_leaves_empty_slots(spark):
    docs = corpus(spark, {"a": 3, "b": 50})
    rows = collect_by_position(
        pfair_mix(docs, {"a": 1, "b": 1}, slots=20, max_epochs=2, block_size=1)
    )
    small_source_rows = [row for row in rows if row.source == "a"]
    assert [(row.slot, row.epoch) for row in small_source_rows] == [
        (0, 0),
        (2, 0),
        (4, 0),
        (6, 1),
        (8, 1),
        (10, 1),
    ]
    assert len(rows) == 16 and len({row.doc_id for row in rows}) == 13


def test_default_mix_downsamples_only_sources_above_mean_size(spark):
    assert sqrt_sampling_targets({"hot": 100, "a": 7, "b": 1}) == {
        "hot": 60,
        "a": 7,
        "b": 1,
    }
    rows = collect_by_position(pfair_mix(corpus(spark, {"hot": 400, "a": 28, "b": 1})))
    assert Counter(row.source for row in rows) == {"hot": 240, "a": 28, "b": 1}


def test_weights_can_apply_to_token_counts(spark):
    doc_lengths = [("long", 30)] * 40 + [("short", 3)] * 900 + [("short", None)]
    docs = create_df(
        spark,
        [(n, *row) for n, row in enumerate(doc_lengths)],
        "doc_id long, source string, tokens int",
    )
    token_counts = Counter()
    for row in collect_by_position(
        pfair_mix(docs, {"long": 1, "short": 1}, size="tokens", block_size=50)
    ):
        token_counts[row.source] += row.tokens or 1
        assert abs(token_counts["long"] - token_counts.total() / 2) < 50 + 30
    assert token_counts["long"] == 1200


def test_rejects_invalid_settings(spark):
    for invalid_kwargs in ({"weights": {"a": -1}}, {"max_period": 1}):
        with pytest.raises(ValueError):
            pfair_mix(corpus(spark, {"a": 1, "b": 1}), **invalid_kwargs)
