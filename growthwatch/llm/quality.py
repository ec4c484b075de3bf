"""A document quality classifier trained with weak supervision instead of manual labels.

The labelling functions in `weak_labels` vote on every document, and a label model is fitted to all the
votes. Its posteriors serve as soft labels for a logistic regression over hashed features. The regression
alone scores the corpus, so it also covers documents on which the labelling functions abstain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.arrays import (
    binary_array,
    flatten_binary_array,
    flatten_list_array,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
)
from growthwatch.llm.documents import drop_null_ids, select_texts
from growthwatch.llm.tasks import apply_to_texts, map_batches, text_chunks
from growthwatch.llm.weak_labels import (
    IS_CAPITAL,
    IS_LETTER,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    WordProfile,
    apply_labelling_functions,
    fit_label_model,
    logistic,
)
from growthwatch.llm.words import byte_set

FEATURE_BITS = 18
# Size limits for the scorer's training sample. The word limit is approximate.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_WORDS = 5_000_000
THRESHOLD = 0.5

# Target number of SGD steps, clamped by the minimum and maximum number of epochs.
_STEPS, _MIN_PASSES, _MAX_PASSES = 2000, 3, 100
_BATCH, _LEARNING_RATE = 32, 20.0
# Smoothing term added to the word count when averaging features, so very short texts do not get extreme scores.
_DAMPING_WORDS = 5
# Maps each byte to its character class (`A`, `a` or `0`). Other bytes map to themselves.
_BYTE_CLASS = np.select(
    [IS_CAPITAL, IS_LETTER, byte_set(b"0123456789")], list(b"Aa0"), np.arange(256)
)


def _extract_features(profile: WordProfile) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash slot of each feature.

    The features are each word, its shape (unless plain lowercase) and the distance to the previous
    occurrence of its trigram, if any. Ordinary prose therefore scores near the bias, however short it is.
    """
    first = profile.bounds[:-1]
    last = profile.bounds[1:] - 1
    classes = [
        _BYTE_CLASS[profile.data[pos]]
        for pos in (first, np.maximum(last - 1, first), last)
    ]
    shapes = mix64(1 << 24 | classes[0] << 16 | classes[1] << 8 | classes[2])
    non_lowercase = np.flatnonzero(
        (np.array(classes) != ord("a")).any(axis=0)[profile.words.index]
    )
    gaps = profile.gaps(3)
    repeats = np.flatnonzero(gaps)
    hashes = [
        profile.hashes,
        shapes[profile.words.index[non_lowercase]],
        mix64(np.frexp(gaps[repeats])[1]),
    ]
    row_indices = [
        profile.owners,
        profile.owners[non_lowercase],
        profile.owners[repeats],
    ]
    return np.concatenate(row_indices), (
        np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size linear scorer and the label model that produced its training labels."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def _score(self, texts: pa.Array) -> pa.Array:
        profile = WordProfile(texts)
        row_indices, slots = _extract_features(profile)
        weight_sums = np.bincount(row_indices, self.weights[slots], len(texts))
        word_counts = profile.words.counts
        return pa.array(
            logistic(self.bias + weight_sums / (word_counts + _DAMPING_WORDS))
            * (word_counts > 0)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        return apply_to_texts(self._score, text, "double")


def _count_votes(texts: DataFrame, labellers: Sequence[LabellingFunction]) -> pa.Table:
    """Count `documents`, distinct `texts` and `words` per `votes` combination, a low-cardinality key."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            profile = WordProfile(chunk["text"])
            votes = binary_array(
                apply_labelling_functions(profile, labellers).ravel(),
                len(labellers) * np.arange(len(chunk) + 1),
            )
            yield pa.record_batch(
                {"votes": votes, "words": profile.words.counts, "hash": chunk["hash"]}
            )

    hashed_df = texts.select("text", F.xxhash64("text").alias("hash"))
    votes_df = map_batches(
        hashed_df, compute_votes, "votes binary, words bigint, hash bigint"
    ).filter("words > 0")
    counts_df = votes_df.groupBy("votes").agg(
        F.count("*").alias("documents"),
        F.count_distinct("hash").alias("texts"),
        F.sum("words").alias("words"),
    )
    return counts_df.toArrow().sort_by("votes")


def _build_training_rows(
    sample_df: DataFrame,
    labellers: Sequence[LabellingFunction],
    label_model: LabelModel,
) -> DataFrame:
    """Return each document's sampling key (`draw`), soft `label` and sparse features (`slots` and `values`)."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            profile = WordProfile(chunk["text"])
            row_indices, slots = _extract_features(profile)
            keys, counts = np.unique(
                row_indices << FEATURE_BITS | slots, return_counts=True
            )
            row_indices, slots = np.divmod(keys, 1 << FEATURE_BITS)
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(chunk)))
            values = counts / (profile.words.counts + _DAMPING_WORDS)[row_indices]
            columns = {
                "draw": chunk["draw"],
                "label": label_model.posterior(
                    apply_labelling_functions(profile, labellers)
                ),
                "slots": list_array(slots.astype(np.int32), offsets),
                "values": list_array(values.astype(np.float32), offsets),
            }
            yield pa.record_batch(columns).filter(profile.words.counts > 0)

    return map_batches(
        sample_df,
        featurise,
        "draw double, label double, slots array<int>, values array<float>",
    )


def fit_scorer(rows: pa.Table, bias: float) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels using mini-batch SGD with linear learning rate decay."""
    (slots, offsets), (values, _) = (
        flatten_list_array(rows[name].combine_chunks()) for name in ("slots", "values")
    )
    labels = rows["label"].to_numpy()
    lengths = np.diff(offsets)
    weights = np.zeros(1 << FEATURE_BITS)
    batch_size = min(_BATCH, len(labels))
    num_batches = math.ceil(len(labels) / _BATCH)
    num_steps = min(max(_STEPS, _MIN_PASSES * num_batches), _MAX_PASSES * num_batches)
    for step in range(num_steps):
        batch = np.arange(step * batch_size, (step + 1) * batch_size) % len(labels)
        entries = ranges(offsets[batch], lengths[batch])
        row_indices = lengths_to_row_indices(lengths[batch])
        predictions = logistic(
            bias
            + np.bincount(
                row_indices, weights[slots[entries]] * values[entries], batch_size
            )
        )
        updates = (
            (labels[batch] - predictions)
            * _LEARNING_RATE
            * (1 - step / num_steps)
            / batch_size
        )
        np.add.at(weights, slots[entries], updates[row_indices] * values[entries])
        bias += updates.sum()
    return weights.astype(np.float32), float(bias)


def train_quality_classifier(
    documents: DataFrame,
    *,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
    max_training_words: int = MAX_TRAINING_WORDS,
) -> QualityClassifier:
    """Fit the label model to all documents that contain words, and the scorer to a bounded sample of them.

    Sampling uses a hash of the id and text, so the classifier is independent of partitioning and row
    order. Votes are counted once per distinct text, so that one heavily duplicated kind of low-quality
    text does not mask the others. Duplicate rows are sampled only once.
    """
    texts = select_texts(documents)
    vote_counts = _count_votes(texts, labellers)
    votes = flatten_binary_array(vote_counts["votes"].combine_chunks())[0].reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(votes, vote_counts["texts"].to_numpy())
    num_documents, num_words = (
        vote_counts[name].to_numpy().sum() for name in ("documents", "words")
    )
    downsample_factor = max(
        1, num_documents / max_training_documents, num_words / max_training_words
    )
    draw = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sample_df = (
        texts.select(draw.alias("draw"), "text")
        .filter(F.col("draw") <= float(1 / downsample_factor))
        .distinct()
    )
    rows = (
        _build_training_rows(sample_df, labellers, label_model)
        .orderBy("draw")
        .limit(max_training_documents)
        .toArrow()
    )
    prior_log_odds = float(
        np.log(label_model.good_share / (1 - label_model.good_share))
    )
    return QualityClassifier(*fit_scorer(rows, prior_log_odds), label_model)


def classify_quality(
    documents: DataFrame,
    classifier: QualityClassifier | None = None,
    *,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `score` and a `keep` flag (`score >= threshold`) for each row.

    If no classifier is given, one is trained on `documents`. Texts that are null or have no words
    score 0. Duplicate rows are preserved.
    """
    classifier = classifier or train_quality_classifier(documents)
    scored_df = select_texts(documents).select(
        "doc_id", classifier.score("text").alias("score")
    )
    return scored_df.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    documents: DataFrame,
    classifier: QualityClassifier | None = None,
    *,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to the documents that `classify_quality` flags as `keep`."""
    classifier = classifier or train_quality_classifier(documents)
    return drop_null_ids(documents).filter(classifier.score("text") >= threshold)
