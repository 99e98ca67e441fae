import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import GroupedData, PandasCogroupedOps

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_long_text,
    words_of,
)
from tillworks.llm import branches, suffix_tree
from tillworks.llm.arrays import BLOCK_BYTES
from tillworks.llm.branches import LIFT_DTYPE, NO_WORD
from tillworks.llm.packets import unpack
from tillworks.llm.suffix_tree import TreeSettings, score_texts, train_suffix_tree

SETTINGS = TreeSettings(max_depth=3, hot_share=0.002)
TEXT_BOUNDARY = None


def made_up_text(seed: int) -> str:
    """Generate noise tokens and phrases whose last word depends on the word three positions back."""
    rng = random.Random(seed)
    phrases = [
        "North of the river",
        "south of the hills",
        *(f"n{rng.randrange(40)}" for _ in range(4)),
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(12)))


class ReferenceTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts: list):
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.steps(text):
                for context in contexts:
                    self.counts[context][symbol] += 1
        min_count = SETTINGS.min_count
        candidates = [
            context
            for context, counts in self.counts.items()
            if context and counts.total() >= min_count
        ]
        selected = [
            context
            for context in candidates
            if self.divergence(context) >= SETTINGS.min_divergence
        ]
        self.tried = len(candidates)
        self.kept = {
            (),
            *(context[start:] for context in selected for start in range(len(context))),
        }

    @staticmethod
    def steps(text):
        symbols = (TEXT_BOUNDARY, *words_of(text), TEXT_BOUNDARY)
        for i in range(1, len(symbols)):
            depths = range(min(i, SETTINGS.max_depth) + 1)
            yield [symbols[i - depth : i] for depth in depths], symbols[i]

    def p(self, context, symbol, held_out=0) -> float:
        counts = self.counts[context]
        count = counts[symbol] - held_out
        total = counts.total() - held_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(counts) + 1))
        num_distinct = len(counts) - (held_out and not count)
        backoff_mass = (
            SETTINGS.discount * num_distinct * self.p(context[1:], symbol, held_out)
        )
        return (max(count - SETTINGS.discount, 0) + backoff_mass) / total

    def divergence(self, context) -> float:
        counts = self.counts[context]
        gains = [
            math.log(self.p(context, s, 1) / self.p(context[1:], s, 1))
            for s in counts.elements()
        ]
        return sum(gains) / len(gains)

    def scores(self, text) -> tuple:
        steps = [
            (max(self.kept.intersection(contexts), key=len), symbol)
            for contexts, symbol in self.steps(text)
        ]
        return (
            len(steps),
            sum(symbol in self.counts[()] for _, symbol in steps),
            math.fsum(math.log10(self.p((), symbol)) for _, symbol in steps),
            math.fsum(math.log10(self.p(*step)) for step in steps),
        )


TRAINING_TEXTS = [*map(made_up_text, range(300)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def tree(spark):
    return train_suffix_tree(documents(spark, TRAINING_TEXTS), SETTINGS)


def measures(scores_df) -> list[tuple]:
    return [
        (row["n_tokens"], row["n_known"], row["base_score"], row["score"])
        for row in collect_sorted_by_id(scores_df)
    ]


def count_retained_context_lengths(tree) -> Counter:
    nodes, levels, _, symbols, _ = unpack(tree.lifts.toArrow(), LIFT_DTYPE)
    branch_depths = (tree.contexts.depths[nodes] + levels + 1)[symbols == NO_WORD]
    return Counter([*tree.contexts.depths[tree.contexts.is_kept], *branch_depths])


def test_pruning_retains_contexts_of_each_length_and_drops_others(tree):
    reference = ReferenceTree(TRAINING_TEXTS)
    length_counts = count_retained_context_lengths(tree)
    assert length_counts == Counter(map(len, reference.kept))
    assert (
        set(length_counts) == {0, 1, 2, 3} and length_counts.total() < reference.tried
    )
    for context in reference.kept:
        assert math.isclose(
            sum(
                reference.p(context, symbol)
                for symbol in [*reference.counts[()], "unseen"]
            ),
            1,
        )


@pytest.mark.parametrize("broadcast_entries", [0, 50, 10**6])
def test_scores_match_reference_for_any_broadcast_size(
    spark, tree, broadcast_entries, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "REQUEST_BYTES_PER_TASK", 500)
    texts = [
        *map(made_up_text, range(290, 340)),
        *EDGE_CASE_TEXTS,
        "of the unheard of",
    ]
    reference = ReferenceTree(TRAINING_TEXTS)
    actual = measures(score_texts(documents(spark, texts), tree, broadcast_entries))
    assert actual == [pytest.approx(reference.scores(text), rel=1e-9) for text in texts]


@pytest.mark.parametrize("hot_share", [0.15, 1])
def test_model_is_independent_of_hot_share(spark, hot_share):
    tree = train_suffix_tree(
        documents(spark, TRAINING_TEXTS), SETTINGS._replace(hot_share=hot_share)
    )
    texts = [*map(made_up_text, range(290, 340)), *EDGE_CASE_TEXTS]
    reference = ReferenceTree(TRAINING_TEXTS)
    assert tree.has_branches.any() and count_retained_context_lengths(tree) == Counter(
        map(len, reference.kept)
    )
    actual = measures(score_texts(documents(spark, texts), tree))
    assert actual == [pytest.approx(reference.scores(text), rel=1e-9) for text in texts]


def test_scoring_batches_requests_and_is_unaffected_by_saturated_bloom_filter(
    spark, tree, monkeypatch
):
    batch_sizes = []
    original_split = suffix_tree._split_busy_shards

    def split_spy(requests_df, counts, *args):
        if counts is tree.counts:
            batch_sizes.append(sum(len(row.packet) for row in requests_df.collect()))
        return original_split(requests_df, counts, *args)

    monkeypatch.setattr(suffix_tree, "_split_busy_shards", split_spy)
    saturated_filter = spark.sparkContext.broadcast(
        np.full(branches.BLOOM_FILTER_WORDS, -1)
    )
    monkeypatch.setattr(suffix_tree, "_kept_filter", lambda _: saturated_filter)
    texts = [*map(made_up_text, range(290, 340))]
    reference = ReferenceTree(TRAINING_TEXTS)
    actual = measures(score_texts(documents(spark, texts), tree, broadcast_entries=0))
    assert actual == [pytest.approx(reference.scores(text), rel=1e-9) for text in texts]
    assert max(batch_sizes) < 0.7 * sum(batch_sizes)


def test_shuffle_bytes_per_token_are_bounded_and_request_files_are_deleted(
    spark, monkeypatch
):
    packet_sizes, request_files = [], []
    original_positions = suffix_tree._positions
    original_split = suffix_tree._split_busy_shards

    def positions_spy(*args, **kwargs):
        packets_df = original_positions(*args, **kwargs)
        packet_sizes.append(
            sum(len(part) for row in packets_df.drop("shard").collect() for part in row)
        )
        return packets_df

    def split_spy(requests_df, counts, *args):
        if counts is tree.counts:
            request_files.extend(
                Path(urlparse(uri).path) for uri in requests_df.inputFiles()
            )
        return original_split(requests_df, counts, *args)

    monkeypatch.setattr(suffix_tree, "_positions", positions_spy)
    monkeypatch.setattr(suffix_tree, "_split_busy_shards", split_spy)
    docs_df = documents(spark, TRAINING_TEXTS)
    tree = train_suffix_tree(docs_df, SETTINGS._replace(hot_share=1))
    assert 0 < sum(packet_sizes) < 12 * tree.tokens
    packet_sizes.clear()
    scores_df = score_texts(docs_df, tree, broadcast_entries=0)
    assert 0 < sum(packet_sizes) < 20 * tree.tokens
    assert request_files and not any(path.exists() for path in request_files)
    reference = ReferenceTree(TRAINING_TEXTS)
    assert measures(scores_df) == [
        pytest.approx(reference.scores(text), rel=1e-9) for text in TRAINING_TEXTS
    ]


def test_learns_repeated_phrase_regardless_of_corpus_size(spark):
    phrase = "one small phrase that keeps coming back"
    tree = train_suffix_tree(documents(spark, [phrase] * 12 + ["filler " * 400_000]))
    ((*_, base_score, score),) = measures(score_texts(documents(spark, [phrase]), tree))
    assert base_score < -30 and score > -1


def test_partial_scores_use_native_spark_aggregation(spark, tree, capsys):
    score_texts(
        documents(spark, TRAINING_TEXTS[:20]), tree, broadcast_entries=0
    ).explain()
    assert "partial_sum(n_known" in (plan := capsys.readouterr().out)
    assert "FlatMapGroupsInArrow" not in plan


@pytest.fixture
def rows_made_with(monkeypatch):
    """Return a function that tracks row counts of applyInArrow results with the given columns."""

    def track_row_counts(*columns: str) -> list[int]:
        row_counts = []

        def with_row_count(original_apply):
            def wrapper(*args):
                result_df = original_apply(*args)
                if set(columns) <= set(result_df.columns):
                    row_counts.append(result_df.toArrow().num_rows)
                return result_df

            return wrapper

        for cls in (GroupedData, PandasCogroupedOps):
            monkeypatch.setattr(cls, "applyInArrow", with_row_count(cls.applyInArrow))
        return row_counts

    return track_row_counts


def test_intermediate_rows_per_document_are_bounded_across_shards(
    spark, tree, rows_made_with
):
    texts = [" ".join(map(made_up_text, range(seed, seed + 30))) for seed in range(300)]
    row_counts = rows_made_with("doc_id")
    reference = ReferenceTree(TRAINING_TEXTS)
    actual = measures(
        score_texts(documents(spark, texts).coalesce(2), tree, broadcast_entries=0)
    )
    assert actual == [pytest.approx(reference.scores(text), rel=1e-9) for text in texts]
    assert len(texts) <= max(row_counts) < 1.2 * len(texts)


def test_partial_gain_row_count_does_not_grow_with_shuffle_partitions(
    spark, configure, rows_made_with
):
    row_counts = rows_made_with("node", "gain")
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (cores, 4 * cores):
        configure("spark.sql.shuffle.partitions", num_partitions)
        tree = train_suffix_tree(documents(spark, TRAINING_TEXTS), SETTINGS)
    assert row_counts[0] == row_counts[1] > 0
    texts = TRAINING_TEXTS[280:]
    reference = ReferenceTree(TRAINING_TEXTS)
    actual = measures(score_texts(documents(spark, texts), tree, broadcast_entries=0))
    assert actual == [pytest.approx(reference.scores(text), rel=1e-9) for text in texts]


def test_task_with_multiple_batches_scores_each_document_independently(spark, tree):
    distinct_texts = [
        " ".join(map(made_up_text, range(seed, seed + 150))) for seed in range(7)
    ]
    reference = ReferenceTree(TRAINING_TEXTS)
    actual = measures(
        score_texts(documents(spark, distinct_texts * 130).coalesce(1), tree, 50)
    )
    assert sum(map(len, distinct_texts * 130)) > 2 * BLOCK_BYTES
    assert (
        actual
        == [pytest.approx(reference.scores(text), rel=1e-9) for text in distinct_texts]
        * 130
    )


def test_context_improves_held_out_scores_and_long_text_is_not_truncated(spark, tree):
    texts = [*map(made_up_text, range(500, 600)), f"{generate_long_text()} river"]
    *held_out, long_text_metrics = measures(score_texts(documents(spark, texts), tree))
    assert sum(score for *_, score in held_out) > 0.8 * sum(
        base_score for *_, base_score, _ in held_out
    )
    assert long_text_metrics[:2] == (400_002, 2)


def test_tree_trained_on_empty_corpus_has_no_known_tokens(spark):
    tree = train_suffix_tree(documents(spark, []))
    assert measures(score_texts(documents(spark, ["a b", None]), tree)) == [
        (3, 0, 0, 0),
        (1, 0, 0, 0),
    ]
