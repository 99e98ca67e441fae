"""Toxicity classification by multiple-instance learning: train on documents, flag sentences.

A logistic model scores each sentence from its words and their stems. A document is toxic if any of
its sentences is, so its score is their noisy-OR: 1 - (1 - leak) * product of (1 - sentence score).
Only that score is fitted to the labels; the leak term absorbs labels that no sentence explains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    owners,
    run_start_mask,
    to_struct_array,
    iter_text_blocks,
)
from tillworks.llm.frames import (
    hash_to_unit_interval,
    sanitize_text,
    with_computed_fields,
)
from tillworks.llm.words import SPACE, TokenizedTexts, hash_spans, tokenize_words
from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
# Soft cap on the total hazard of featureless sentences, so length alone cannot make a text toxic.
BACKGROUND_HAZARD = 0.05
STEM_BYTES = (10, 9, 8, 7, 6, 5, 4)
# A feature's low bits encode its generality: 0 for a whole word, higher for shorter stems.
GENERALITY_BITS = 3
RESULT_SCHEMA = (
    "score double, predicted int, n_sentences int, "
    "offending array<struct<start: int, end: int, score: double>>"
)


class TrainingSettings(NamedTuple):
    """Hyperparameters for ``train_toxicity``."""

    max_examples: int = 50_000  # labelled documents to train on, sampled by id hash
    max_features: int = 5_000  # number of most informative words and stems to keep
    min_evidence: float = (
        5.0  # minimum log-likelihood ratio for a feature to be selected
    )
    min_odds_ratio: float = (
        3.0  # minimum effect size; in a large sample even 'the' is significant
    )
    penalty: float = 0.03  # L1 penalty per unit of weight, in nats
    steps: int = 400
    step_size: float = 0.2


def _find_sentence_offsets(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    A sentence ends at a newline, or at '.', '!' or '?' followed by whitespace.
    """
    byte, next_byte = words.raw[:-1], words.raw[1:]
    is_terminator = (byte == ord(".")) | (byte == ord("!")) | (byte == ord("?"))
    boundaries = np.flatnonzero(
        (is_terminator & (next_byte <= SPACE)) | (byte == ord("\n"))
    )
    first_words = np.searchsorted(words.starts, boundaries)
    return first_words[run_start_mask(first_words)]


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature table (one row per distinct word, 0 = no feature) and each word's row."""
    word_rows, unique_hashes = pd.factorize(words.hashes())
    word_idx = np.zeros(len(unique_hashes), np.int64)
    word_idx[word_rows] = np.arange(len(word_rows))
    starts = words.starts[word_idx]
    lengths = (words.ends - words.starts)[word_idx]
    table = np.zeros((len(unique_hashes), 1 + len(STEM_BYTES)), np.uint64)
    table[:, 0] = unique_hashes << GENERALITY_BITS
    for column, stem_length in enumerate(STEM_BYTES, start=1):
        eligible = np.flatnonzero(lengths >= stem_length)
        stems = hash_spans(
            words.folded, starts[eligible], np.full(len(eligible), stem_length)
        )
        table[eligible, column] = stems << GENERALITY_BITS | column
    return table.view(np.int64), word_rows


def _find_feature_occurrences(
    words: TokenizedTexts, sentence_offsets: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence index, feature index) pairs of ``features`` found."""
    table, word_rows = _extract_features(words)
    feature_idx = pd.Index(features).get_indexer(table.ravel()).reshape(table.shape)
    matched_words = np.flatnonzero((feature_idx >= 0).any(axis=1)[word_rows])
    matches = feature_idx[word_rows[matched_words]]
    sentence_idx = np.searchsorted(sentence_offsets, matched_words, "right") - 1
    pairs = np.sort((sentence_idx[:, None] << 32 | matches)[matches >= 0])
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over hashed words and stems. ``bias`` and ``leak`` are log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        words = tokenize_words(texts)
        sentence_offsets = _find_sentence_offsets(words)
        sentence_idx, feature_idx = _find_feature_occurrences(
            words, sentence_offsets, self.features
        )
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentence_offsets) - 1
        )
        # The hazard is -log(1 - p), which is additive under noisy-OR.
        hazards = np.logaddexp(0, logits)
        text_idx = words.text_of(sentence_offsets[:-1])
        has_feature = logits > self.bias
        feature_hazard, background_hazard = (
            np.bincount(text_idx, hazards * mask, len(texts))
            for mask in (has_feature, ~has_feature)
        )
        background_hazard = BACKGROUND_HAZARD * np.tanh(
            background_hazard / BACKGROUND_HAZARD
        )
        scores = -np.expm1(
            -np.logaddexp(0, self.leak) - feature_hazard - background_hazard
        )
        is_toxic = scores >= threshold

        max_hazard = np.zeros(len(texts))
        np.maximum.at(max_hazard, text_idx, hazards)
        is_most_toxic = (
            is_toxic[text_idx] & (hazards == max_hazard[text_idx]) & has_feature
        )
        offending = np.flatnonzero((logits >= 0) | is_most_toxic)
        start, end = words.spans(
            sentence_offsets[offending], sentence_offsets[offending + 1] - 1
        )
        spans = to_struct_array(
            start=start, end=end, score=-np.expm1(-hazards[offending])
        )
        return to_struct_array(
            score=scores,
            predicted=is_toxic.astype(np.int32),
            n_sentences=np.bincount(text_idx, minlength=len(texts)).astype(np.int32),
            offending=to_list_array(
                spans,
                counts_to_offsets(
                    np.bincount(text_idx[offending], minlength=len(texts))
                ),
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` for each ``text``, and ``predicted``: 1 at or above ``threshold``, else 0.

    ``offending`` lists the sentences that are more likely toxic than not, and always the
    highest-scoring sentence of a toxic document. Each span runs from the first word to the last,
    as zero-based, end-exclusive code point offsets.

    Rows are scored independently without a shuffle, so duplicate rows and null ids are preserved. A
    null or empty text has no sentences and scores the leak probability. Existing columns with the
    same names as the result columns are overwritten.
    """
    return with_computed_fields(
        docs,
        lambda texts: model.judge(texts, threshold),
        RESULT_SCHEMA,
        sanitize_text("text"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, preserving all input columns."""
    packed = docs.select(struct("*").alias("row"), "text")
    return (
        score_toxicity(packed, model, threshold)
        .where(col("predicted") == 0)
        .select("row.*")
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a sentence-level model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Spark samples at most ``settings.max_examples`` documents and selects the informative features.
    Only the occurrences of those features are collected to the driver to fit the weights.

    Null labels and labels without a document are ignored. Duplicate texts form one example, which
    is toxic if any of its labels is. With no toxic examples, or no examples at all, every text
    scores close to 0.
    """
    examples = _sample_examples(docs, labels, settings.max_examples)
    features = _select_features(examples, settings)

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = tokenize_words(block["text"])
            sentence_offsets = _find_sentence_offsets(words)
            sentence_idx, feature_idx = _find_feature_occurrences(
                words, sentence_offsets, features
            )
            first_sentences = np.searchsorted(sentence_offsets, words.offsets)
            offsets = np.searchsorted(sentence_idx, first_sentences)
            occurrences = [
                to_list_array(column.astype(np.int32), offsets)
                for column in (sentence_idx, feature_idx)
            ]
            columns = [block["toxic"], np.diff(first_sentences), *occurrences]
            yield pa.record_batch(
                columns, ["toxic", "n_sentences", "sentence", "feature"]
            )

    schema = "toxic boolean, n_sentences long, sentence array<int>, feature array<int>"
    return _fit(examples.mapInArrow(build_bags, schema).toArrow(), features, settings)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    # Pre-filter to about twice the limit so that each task contributes few rows to the top-k.
    candidates = valid_labels.where(
        hash_to_unit_interval("doc_id") * valid_labels.count() <= 2 * limit
    )
    sampled_labels = candidates.orderBy(xxhash64("doc_id")).limit(limit)
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    labelled = lookup_join(texts, sampled_labels, ["doc_id"], "inner", key_count=limit)
    examples = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize(examples, "examples")


def _log_likelihood(toxic: Column, total: Column) -> Column:
    """Return the log-likelihood of ``toxic`` positives out of ``total`` at their observed rate."""
    terms = [count * log(try_divide(count, total)) for count in (toxic, total - toxic)]
    return zeroifnull(terms[0]) + zeroifnull(terms[1])


def _select_features(examples: DataFrame, settings: TrainingSettings) -> np.ndarray:
    """Select the features most predictive of a toxic label, using a likelihood-ratio test."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = tokenize_words(block["text"])
            table, word_rows = _extract_features(words)
            codes, features = pd.factorize(table.ravel())
            text_idx = owners(np.diff(words.offsets))
            pairs = text_idx[:, None] << 32 | codes.reshape(table.shape)[word_rows]
            pairs = np.sort(pairs[(table != 0)[word_rows]])
            pairs = pairs[run_start_mask(pairs)]
            feature_idx, is_toxic = (
                pairs & 0xFFFFFFFF,
                np.asarray(block["toxic"])[pairs >> 32],
            )
            counts = [
                np.bincount(idx, minlength=len(features))
                for idx in (feature_idx, feature_idx[is_toxic])
            ]
            yield pa.record_batch([features, *counts], ["feature", "total", "toxic"])

    corpus_total, corpus_toxic = map(
        lit, examples.agg(F.count("*"), count_if("toxic")).first()
    )
    counts = examples.mapInArrow(
        count_documents, "feature long, total long, toxic long"
    )
    counts = counts.groupBy("feature").sum("total", "toxic").toDF(*counts.columns)
    total, toxic = col("total"), col("toxic")
    llr = (
        _log_likelihood(toxic, total)
        + _log_likelihood(corpus_toxic - toxic, corpus_total - total)
        - _log_likelihood(corpus_toxic, corpus_total)
    )
    candidates = counts.where(
        toxic * (corpus_total - corpus_toxic)
        > settings.min_odds_ratio * corpus_toxic * (total - toxic)
    )
    ranked = candidates.where(llr >= settings.min_evidence).orderBy(
        llr.desc(), "feature"
    )
    return np.array(
        [row.feature for row in ranked.take(settings.max_features)], np.int64
    )


def _is_best_in_any_sentence(
    features: np.ndarray,
    feature_idx: np.ndarray,
    sentence_idx: np.ndarray,
    in_toxic_doc: np.ndarray,
) -> np.ndarray:
    """Flag features with the top smoothed precision in some sentence; the most specific wins ties.

    The other features would only dilute its weight: a stem would no longer flag unseen suffixes on
    its own, or would flag harmless words because it happened to occur in just one insult.
    """
    toxic, total = (
        np.bincount(idx, minlength=len(features))
        for idx in (feature_idx[in_toxic_doc], feature_idx)
    )
    order = np.lexsort((features % (1 << GENERALITY_BITS), -(toxic + 1) / (total + 2)))
    best_ranks = np.minimum.reduceat(
        np.argsort(order)[feature_idx], np.flatnonzero(run_start_mask(sentence_idx))
    )
    return np.bincount(order[best_ranks], minlength=len(features)) > 0


def _fit(
    bags: pa.Table, features: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the labels with Adam, keeping weights non-negative."""
    is_toxic = np.asarray(bags["toxic"], bool)
    sentence_counts = np.asarray(bags["n_sentences"])
    occurrences = bags["feature"].combine_chunks()
    feature_idx, bag_idx = occurrences.flatten().to_numpy(), owners(
        occurrences.value_lengths().to_numpy()
    )
    is_sentence_start = run_start_mask(
        bag_idx, bags["sentence"].combine_chunks().flatten().to_numpy()
    )
    sentence_idx, bag_idx = np.cumsum(is_sentence_start) - 1, bag_idx[is_sentence_start]
    # Featureless sentences all have the same score, so only their count is needed.
    n_featureless = sentence_counts - np.bincount(bag_idx, minlength=len(is_toxic))
    is_trainable = _is_best_in_any_sentence(
        features, feature_idx, sentence_idx, is_toxic[bag_idx][sentence_idx]
    )

    def sigmoid(logits: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -logits))

    def compute_gradient(bias: float, leak: float, weights: np.ndarray) -> np.ndarray:
        logits = bias + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        hazard = np.logaddexp(0, leak) + n_featureless * np.logaddexp(0, bias)
        hazard += np.bincount(bag_idx, np.logaddexp(0, logits), len(is_toxic))
        grad_hazard = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_logits = grad_hazard[bag_idx] * sigmoid(logits)
        grad_bias = (
            grad_logits.sum() + sigmoid(bias) * (grad_hazard * n_featureless).sum()
        )
        grad_weights = (
            np.bincount(feature_idx, grad_logits[sentence_idx], len(weights))
            + settings.penalty
        )
        return np.concatenate(
            ([grad_bias, sigmoid(leak) * grad_hazard.sum()], grad_weights)
        )

    params = np.concatenate(([-6.0, -6.0], np.zeros(len(features))))
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, settings.steps + 1):
        grad = compute_gradient(*params[:2], params[2:])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= settings.step_size * direction
        params[2:] = params[2:].clip(0) * is_trainable
    is_nonzero = params[2:] > 0
    return ToxicityModel(
        features[is_nonzero], params[2:][is_nonzero], float(params[0]), float(params[1])
    )
