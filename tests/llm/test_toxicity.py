"""Tests for toxicity scoring. The insults are synthetic: two stems with many suffixes."""

import math
import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    generate_long_text,
    generate_words,
)
from tests.support import create_df
from tillworks.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

WORDS = generate_words(300)
INSULTS = [
    stem + suffix
    for stem in ("grumk", "zörbl")
    for suffix in generate_words(40, seed=1)
]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_document(doc_id: int) -> tuple[str, str | None]:
    """Return a text and its toxic sentence, or None if it is clean. Every fifth text is toxic."""
    rng = random.Random(doc_id)
    sentences = [
        " ".join([*rng.choices(WORDS, k=8), "né"]) for _ in range(rng.randint(1, 30))
    ]
    toxic_sentence = (
        f"{rng.choice(WORDS)} {rng.choice(INSULTS)} né" if doc_id % 5 == 0 else None
    )
    if toxic_sentence:
        sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
    return (
        "".join(sentence + rng.choice([". ", "!\n", "\n"]) for sentence in sentences),
        toxic_sentence,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [generate_document(doc_id)[0] for doc_id in range(400)])
    # Two labels are wrong, one is null, one is a duplicate and one has no matching document.
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id in (1, 2))) for doc_id in range(399)
    ]
    return train_toxicity(
        docs_df,
        create_df(spark, [*labels, (399, None), (0, 1), (-1, 1)], LABELS_SCHEMA),
    )


def test_classifies_held_out_documents_and_locates_toxic_spans(spark, model):
    cases = [generate_document(doc_id) for doc_id in range(1000, 1200)]
    scored_rows = collect_sorted_by_id(
        score_toxicity(documents(spark, [text for text, _ in cases]), model)
    )
    for (text, toxic_sentence), row in zip(cases, scored_rows, strict=True):
        assert row["predicted"] == bool(toxic_sentence) == (row["score"] >= 0.7)
        flagged_sentences = [
            text[span["start"] : span["end"]] for span in row["offending"]
        ]
        assert flagged_sentences == ([toxic_sentence] if toxic_sentence else [])


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    texts = ["", "grumkish", "calm", "Grumkish? Calm. GRUMKISH grumkish"]
    q_leak, q_toxic, q_clean, q_combined = [
        1 - p
        for p in collect_column(score_toxicity(documents(spark, texts), model), "score")
    ]
    assert math.isclose(
        q_combined, q_leak * (q_toxic / q_leak) ** 2 * (q_clean / q_leak), rel_tol=1e-4
    )
    assert q_toxic < 0.3


def test_drop_toxic_keeps_edge_cases_and_drops_long_text_with_toxic_ending(
    spark, model
):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, f"{generate_long_text()}. You {INSULTS[0]}"]
    )
    assert collect_column(drop_toxic(docs_df, model), "text") == EDGE_CASE_TEXTS


def test_score_stays_low_for_many_clean_sentences(spark, model):
    scores = collect_column(
        score_toxicity(documents(spark, ["", "Calm. " * 10**6]), model), "score"
    )
    assert scores[0] < scores[1] < 0.1


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(None, 1)]])
def test_scores_are_near_zero_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [INSULTS[0], None])
    model = train_toxicity(
        docs_df,
        create_df(spark, labels, LABELS_SCHEMA),
        TrainingSettings(max_examples=1),
    )
    assert all(
        0 <= score < 0.01
        for score in collect_column(score_toxicity(docs_df, model), "score")
    )
