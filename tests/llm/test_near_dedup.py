import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    generate_long_text,
    generate_words,
    generate_text,
    words_of,
)
from tillworks.llm import near_dedup
from tillworks.llm.minhash import compute_shingle_sets, compute_signatures
from tillworks.llm.near_dedup import SimilaritySettings, find_near_duplicates


def brute_force_near_duplicates(texts: list, shingle_size: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{rng.randrange(3)}" if i in edit_indices else word
        for i, word in enumerate(words)
    )


@pytest.mark.parametrize("size", [3, 30, 900])
def test_minhash_estimates_jaccard_similarity_for_sparse_and_dense_sets(size):
    texts = [
        " ".join(f"{pair_id}.{n}" for n in range(start, start + size))
        for pair_id in range(150)
        for start in (0, size // 3)
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 1), bins=160)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(1)
    chain_words = generate_words(400, 1)
    passage = generate_text(80, 2)
    texts = [
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{passage} {generate_text(rng.randint(7, 40), 100 + n)}"
            for n in range(120)
        ),
        *(
            apply_random_edits(generate_words(110, 3 + n % 4), rng.randint(1, 4), rng)
            for n in range(240)
        ),
        *(generate_text(30, 500 + n) for n in range(30)),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        generate_long_text(),
        f"{generate_long_text()} and a tail",
    ]
    rng.shuffle(texts)
    actual = [
        tuple(row.values())
        for row in collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    ]
    assert actual == brute_force_near_duplicates(texts, 5)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "p q r", "p q r s"]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilaritySettings(shingle_words=1)
    )
    assert collect_column(result_df, "component_id") == [0, 0, 2, 3]


def test_comparisons_stay_linear_for_large_clusters_and_boilerplate(spark, monkeypatch):
    pair_counts = []
    original_joined = near_dedup._joined

    def joined_spy(components, pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_joined(components, pairs, *args)

    monkeypatch.setattr(near_dedup, "_joined", joined_spy)
    texts = [generate_text(60)] * 1000
    texts += [f"{generate_text(60, 1)} tail{n}" for n in range(1000)]
    texts += [
        f"{generate_text(60, 2)} {generate_text(9 + n % 20, 10 + n)}"
        for n in range(1000)
    ]
    component_ids = collect_column(
        find_near_duplicates(documents(spark, texts)), "component_id"
    )
    assert component_ids == [0] * 1000 + [1000] * 1000 + list(range(2000, 3000))
    assert sum(pair_counts) < 10 * len(texts)
