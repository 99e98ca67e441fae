"""Test text and set joins against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import create_df, collect_sorted_rows
from tillworks.operators import joins
from tillworks.operators.similarity import find_similar_sets
from tillworks.operators.spelling import suggest_spellings
from tillworks.operators.substring import substring_join


def generate_strings(
    rng: random.Random, alphabet: str, count: int, max_length: int
) -> set[str]:
    return {
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    }


def test_substring_join_returns_each_match_once(spark):
    rng = random.Random(1)
    texts = sorted(generate_strings(rng, "aab %📦", 120, 30) | {"", "a" * 400 + "b"})
    terms = generate_strings(rng, "aab %📦z", 150, 6) | {
        text[3:] for text in texts if text[3:]
    }
    result_df = substring_join(
        create_df(spark, zip(terms), "term string"),
        create_df(spark, zip([*texts, None]), "text string"),
    )
    assert sorted(collect_sorted_rows(result_df)) == sorted(
        (a, b) for a in terms for b in texts if a in b
    )


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_suggests_highest_weight_word_at_edit_distance_one(spark):
    rng = random.Random(2)
    weights = {
        word: rng.randint(1, 3)
        for word in sorted(generate_strings(rng, "a1:é📦", 150, 5))
    }
    unknown_words = generate_strings(rng, "a1:é📦z", 300, 7) - set(weights)
    result_df = suggest_spellings(
        create_df(spark, zip(unknown_words), "word string"),
        create_df(spark, weights.items(), "word string, weight bigint"),
    )
    expected = []
    for word in unknown_words:
        if candidates := [
            candidate for candidate in weights if is_one_edit_apart(word, candidate)
        ]:
            best_match = min(
                candidates, key=lambda candidate: (-weights[candidate], candidate)
            )
            expected.append((word, best_match, weights[best_match]))
    assert sorted(collect_sorted_rows(result_df)) == sorted(expected)


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)]
    variants = set()
    for size in [*range(1, 24), 40]:
        base = rng.sample(vocabulary, size)
        for _ in range(8):
            words = {
                *base[rng.randrange(3) :],
                *rng.sample(vocabulary, rng.randrange(3)),
            }
            variants.add(tuple(sorted(words)))
    sets = dict(enumerate(sorted(variants - {()})))
    expected = []
    for a, b in combinations(sets, 2):
        similarity = Fraction(len({*sets[a]} & {*sets[b]}), len({*sets[a], *sets[b]}))
        if similarity >= Fraction(threshold):
            expected.append((a, b, float(similarity)))
    sets_df = create_df(spark, sets.items(), "set_id bigint, words array<string>")
    assert collect_sorted_rows(find_similar_sets(sets_df, float(threshold))) == expected


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    skewed_df = create_df(
        spark, [(7, n, 1500) for n in range(1500)], "key bigint, id bigint, size bigint"
    )
    joined_df = joins.tiled_join(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), "key", "size"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500**2
    assert max(partition_sizes) < 0.6 * 1500**2


def test_rows_are_repeated_across_chunks(spark):
    repeat_counts = [(1, 0), (2, -1), (3, 1), (4, joins.COPIES_PER_CHUNK * 2 + 1)]
    repeated_df = joins.repeat_rows(
        create_df(spark, repeat_counts, "id int, times bigint"), col("times"), "copy"
    )
    assert collect_sorted_rows(repeated_df) == [
        (n, times, i + 1) for n, times in repeat_counts for i in range(times)
    ]
