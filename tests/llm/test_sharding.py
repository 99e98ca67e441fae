from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tillworks.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    assert set(np.bincount(build_lookup_table(100))) == {655, 656}
    assert (
        build_lookup_table([7, 3, 5], 101) == build_lookup_table([3, 5, 7], 101)
    ).all()


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(50)
    after = build_lookup_table([shard for shard in range(50) if shard != 20])
    assert 20 not in after
    assert (before != after)[before != 20].mean() < 0.02


@pytest.mark.parametrize("shards, size", [(3, 100), (0, 101), (200, 101)])
def test_lookup_table_rejects_invalid_shard_count_or_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assign_shards_uses_lookup_table_without_shuffle(spark):
    assigned_df = assign_shards(spark.range(8000).toDF("doc_id"), 8)
    lookup_table = build_lookup_table(8)
    rows = assigned_df.collect()
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert all(
        880 < size < 1120 for size in Counter(row.shard for row in rows).values()
    )
    assert (
        "hashpartitioning"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_shards_preserves_rows_and_colocates_equal_keys(spark, target):
    assigned_df = assign_shards(documents(spark, EDGE_CASE_TEXTS * 2), 4, keys=["text"])
    rows = collect_sorted_by_id(write_shards(assigned_df, target))
    assert rows == collect_sorted_by_id(assigned_df)
    assert len({(row["text"], row["shard"]) for row in rows}) == len(EDGE_CASE_TEXTS)
    assert {path.name for path in Path(target).glob("shard=*")} == {
        f"shard={row['shard']}" for row in rows
    }
