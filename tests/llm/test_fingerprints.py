import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_long_text,
    generate_text,
)
from tests.support import create_df
from tillworks.llm.fingerprints import SyncmerSettings, anchors


def fingerprints(spark, syncmers: SyncmerSettings, texts: list) -> list[str]:
    return collect_column(
        documents(spark, texts).withColumn("text", syncmers.fingerprint("text")), "text"
    )


def matches(spark, pairs: list[tuple]) -> list[dict]:
    syncmers = SyncmerSettings()
    pairs_df = create_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    pairs_df = pairs_df.withColumns({name: syncmers.fingerprint(name) for name in "ab"})
    return collect_column(
        pairs_df.select("doc_id", syncmers.match("a", "b").alias("match")), "match"
    )


@pytest.mark.parametrize("syncmers", [SyncmerSettings(), SyncmerSettings(7, 2)])
def test_anchors_are_closed_syncmers_and_boundary_kmers(spark, syncmers):
    def is_closed_syncmer(kmer: str) -> bool:
        smer_hashes = syncmers.inner_hashes(np.array(list(map(ord, kmer)), np.uint32))
        return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])

    k = syncmers.k
    texts = [
        generate_text(90),
        f"東京🙂 {generate_text(90)} é",
        "ab" * 40,
        "y" * syncmers.k,
    ]
    seen = set()
    for text, fingerprint in zip(
        texts, fingerprints(spark, syncmers, texts), strict=True
    ):
        hashes, offsets = anchors(fingerprint)
        last_offset = len(text) - k
        assert list(offsets) == [
            i
            for i in range(last_offset + 1)
            if i in (0, last_offset) or is_closed_syncmer(text[i : i + k])
        ]
        assert np.diff(offsets, prepend=0).max() <= k - syncmers.s
        seen |= {
            (text[i : i + k], kmer_hash)
            for i, kmer_hash in zip(offsets, hashes, strict=True)
        }
    assert len(seen) == len(dict(seen)) == len({kmer_hash for _, kmer_hash in seen})


def test_only_equal_texts_have_equal_fingerprints(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one ",
        generate_long_text(),
        generate_long_text()[:-1] + "!",
    ]
    actual = fingerprints(spark, SyncmerSettings(), texts * 2)
    assert actual[: len(texts)] == actual[len(texts) :]
    assert actual[:2] == ["", ""] and len(set(actual)) == len(texts) - 1


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(900)
    other_text = generate_text(900, 1)
    prefix_len = len(text) * 3 // 4
    pairs = [
        (text, text),
        (None, ""),
        (text, text[:prefix_len] + other_text[prefix_len:]),
        (text, other_text),
        ("", "a"),
    ]
    similarities = [match["likeness"] for match in matches(spark, pairs)]
    assert similarities == [1, 1, pytest.approx(0.6, abs=0.04), 0, 0]


def test_reordered_passages_match_at_correct_offsets(spark):
    first = generate_text(50, 1)
    second = generate_text(70, 2)
    text, other_text = (
        f"é🙂{generate_text(9, 3)}|{first}|{second}|",
        f"{second}#{generate_text(30, 4)}#{first}",
    )
    (match,) = matches(spark, [(text, other_text)])
    spans = sorted(tuple(span.values()) for span in match["shared"])
    for passage, (start, other_start, length) in zip(
        (first, second), spans, strict=True
    ):
        assert (
            text[start : start + length]
            == other_text[other_start : other_start + length]
        )
        assert text[start : start + length] in passage and length > len(passage) - 48
