import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_long_text,
    generate_text,
)
from tillworks.llm.exact_dedup import (
    BUCKET_BYTES,
    RECORD_SCHEMA,
    GraceHashTable,
    find_exact_duplicates,
)


def record(doc_id: int, content: bytes, digest: bytes | None = None) -> pa.RecordBatch:
    values = doc_id, digest or hashlib.sha256(content).digest(), 1, content
    return pa.record_batch([[value] for value in values], schema=RECORD_SCHEMA)


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, 500])
def test_duplicate_groups_match_reference_with_and_without_spill(spark, bucket_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\t\r\n b",
        " a b",
        "a b ",
        "a b\n\n",
        "A b",
        "a b",
        " ",
    ]
    texts += [generate_text(20, n % 200 if n % 3 else 0) for n in range(900)]
    texts += [
        generate_long_text(),
        generate_long_text() + "!",
        generate_long_text().replace(" ", "\n"),
    ]
    normalized_texts = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    group_sizes = Counter(normalized_texts)
    expected = [
        (
            doc_id,
            normalized_texts.index(content),
            group_sizes[content],
            normalized_texts.index(content) == doc_id,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for doc_id, content in enumerate(normalized_texts)
    ]
    actual = collect_sorted_by_id(
        find_exact_duplicates(documents(spark, texts), bucket_bytes)
    )
    assert [tuple(row.values()) for row in actual] == expected


def test_splits_oversized_buckets_and_cleans_up_spill_files(tmp_path):
    buckets, max_spill_depth = [], 0
    with GraceHashTable(2000, f"file:{tmp_path}") as table:
        for doc_id in range(1500):
            table.add(record(doc_id, generate_text(15, doc_id % 500).encode()))
        for bucket in table.groups():
            buckets.append(bucket)
            max_spill_depth = max(max_spill_depth, len(list(tmp_path.iterdir())))
    groups = pa.concat_batches(buckets)
    assert sorted(groups["doc_id"].to_pylist()) == list(range(500))
    assert set(groups["group_size"].to_pylist()) == {3}
    assert max_spill_depth >= 2 and max(bucket.nbytes for bucket in buckets) <= 3000
    assert not list(tmp_path.iterdir())


def test_resolves_hash_collisions_by_comparing_content(tmp_path):
    with GraceHashTable(BUCKET_BYTES, f"file:{tmp_path}") as table:
        for i, content in enumerate([b"one", b"two", b"three", b"two"]):
            table.add(record(9 - i, content, digest=bytes(32)))
        (groups,) = table.groups()
    assert groups.select(["doc_id", "group_size"]).to_pydict() == {
        "doc_id": [9, 6, 7],
        "group_size": [1, 2, 1],
    }
