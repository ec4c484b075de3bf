"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy without ground truth.

Each labelling function votes to keep or reject a document, or abstains. They overlap: low-quality text
triggers several, and a good document rarely triggers more than one. Expectation-maximisation estimates
each function's accuracy from that agreement (Dawid and Skene, 1979). It needs only the document count
for each vote pattern, which is a small table regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthwatch.llm.arrays import (
    flatten_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    fast_argsort,
)
from growthwatch.llm.words import ASCII_LETTERS, byte_set, split_words

REJECT, ABSTAIN, KEEP = range(3)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as by at be this from are
    der die und den von zu das mit sich des auf ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par au
    el y los del se las por con una su para al
""".split()

IS_LETTER = byte_set(ASCII_LETTERS + bytes(range(0x80, 0x100)))
IS_CAPITAL = byte_set(ASCII_LETTERS.upper())
IS_SYMBOL = byte_set(b"!#$%&*+<=>@[\\]^_`{|}~")


class WordProfile:
    """Word-level statistics for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        self.data, self.bounds = flatten_binary_array(self.words.distinct)
        self.hashes = self.words.distinct_hashes()[self.words.index]
        self.owners = lengths_to_row_indices(self.words.counts)

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each distinct word that match `byte_mask`."""
        return np.diff(lengths_to_offsets(byte_mask[self.data])[self.bounds])

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Return the mean per text, given one value per word occurrence. Texts with no words get 0."""
        return np.diff(
            lengths_to_offsets(word_values)[self.words.offsets]
        ) / np.maximum(self.words.counts, 1)

    def mean_of_distinct(self, distinct_word_values: np.ndarray) -> np.ndarray:
        """Return the mean over each text's word occurrences, given one value per distinct word."""
        return self.mean(distinct_word_values[self.words.index])

    def gaps(self, ngram_size: int) -> np.ndarray:
        """Return the distance from the n-gram ending at each word to its previous occurrence in the text; 0 if none."""
        positions = np.arange(len(self.hashes))
        keys = self.owners
        for lag in range(ngram_size):
            keys = mix64(keys) + np.roll(self.hashes, lag) * (
                positions - lag >= self.words.offsets[self.owners]
            )
        order = fast_argsort(keys)
        repeats = np.flatnonzero(np.diff(keys[order]) == 0)
        gaps = np.zeros(len(positions), np.int64)
        gaps[order[repeats + 1]] = order[repeats + 1] - order[repeats]
        return gaps


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes KEEP when its measure is `good` or better, and REJECT when it is `bad` or worse.

    It abstains between the two thresholds and on texts shorter than `min_words`.
    """

    name: str
    measure: Callable[[WordProfile], np.ndarray]
    good: float
    bad: float
    min_words: int = 5

    def vote(self, profile: WordProfile) -> np.ndarray:
        reject_score = (self.measure(profile) - self.good) / (self.bad - self.good)
        conditions = [
            profile.words.counts < self.min_words,
            reject_score <= 0,
            reject_score >= 1,
        ]
        return np.select(conditions, [ABSTAIN, KEEP, REJECT], ABSTAIN)


def _symbols_per_word(profile: WordProfile) -> np.ndarray:
    return profile.mean_of_distinct(profile.count_bytes(IS_SYMBOL))


def _uppercase_word_ratio(profile: WordProfile) -> np.ndarray:
    return profile.mean_of_distinct(profile.count_bytes(IS_CAPITAL) > 1)


def _plain_word_ratio(profile: WordProfile) -> np.ndarray:
    letter_counts = profile.count_bytes(IS_LETTER)
    return profile.mean_of_distinct(
        (letter_counts > 0) & (np.diff(profile.bounds) - letter_counts <= 1)
    )


def _stop_word_ratio(profile: WordProfile) -> np.ndarray:
    is_stop_word = pc.is_in(
        profile.words.distinct, pa.array(STOP_WORDS).cast(pa.binary())
    )
    return profile.mean_of_distinct(is_stop_word.to_numpy(zero_copy_only=False))


def _repeated_word_ratio(profile: WordProfile) -> np.ndarray:
    is_repeated = np.zeros(len(profile.hashes), bool)
    for lag in range(1, 5):
        same_text = profile.owners[lag:] == profile.owners[:-lag]
        is_repeated[lag:] |= same_text & (profile.hashes[lag:] == profile.hashes[:-lag])
    return profile.mean(is_repeated)


def _repeated_trigram_ratio(profile: WordProfile) -> np.ndarray:
    return profile.mean(profile.gaps(3) > 0)


def _heaps_exponent(profile: WordProfile) -> np.ndarray:
    """Estimate the Heaps' law exponent, which is far less sensitive to text length than the type-token ratio."""
    distinct_counts = profile.mean(profile.gaps(1) == 0) * profile.words.counts
    return np.log1p(distinct_counts) / np.log1p(np.maximum(profile.words.counts, 1))


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", _symbols_per_word, good=0.05, bad=0.25),
    LabellingFunction("shouting", _uppercase_word_ratio, good=0.1, bad=0.5),
    LabellingFunction("plain_words", _plain_word_ratio, good=0.9, bad=0.7),
    LabellingFunction(
        "stop_words", _stop_word_ratio, good=0.15, bad=0.04, min_words=30
    ),
    LabellingFunction(
        "stutters", _repeated_word_ratio, good=0.15, bad=0.3, min_words=15
    ),
    LabellingFunction(
        "repeated_phrases", _repeated_trigram_ratio, good=0.2, bad=0.5, min_words=15
    ),
    LabellingFunction("vocabulary", _heaps_exponent, good=0.85, bad=0.75, min_words=15),
)


def apply_labelling_functions(
    profile: WordProfile, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.column_stack([lf.vote(profile) for lf in labelling_functions]).astype(
        np.uint8
    )


@dataclass(frozen=True)
class LabelModel:
    """The parameters of a Dawid-Skene label model.

    Attributes:
        good_share: The prior probability that a document is good.
        chances: Conditional vote probabilities, indexed by true label (0 for bad, 1 for good),
            labelling function and vote.
    """

    good_share: float
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint_bad = self.chances[0] * (1 - self.good_share)
        joint_good = self.chances[1] * self.good_share
        return (joint_bad[:, REJECT] + joint_good[:, KEEP]) / (
            1 - joint_bad[:, ABSTAIN] - joint_good[:, ABSTAIN]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes."""
        log_ratio = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        return logistic(log_ratio + math.log(self.good_share / (1 - self.good_share)))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, *, max_iterations: int = 500
) -> LabelModel:
    """Fit the label model to vote patterns weighted by their document counts.

    Abstentions are treated as independent of the true label. A prior of ten pseudo-documents per class,
    with every labelling function correct on eight, prevents label switching and regularises small corpora.
    """
    vote_counts = (votes[:, :, None] == np.arange(3)) * counts[:, None, None]
    abstain_rates = (vote_counts[:, :, ABSTAIN].sum(axis=0) + 1) / (counts.sum() + 2)
    p_good = np.where((votes == REJECT).sum(axis=1) > 1, 0.05, 0.95)
    for _ in range(max_iterations):
        soft_counts = np.einsum(
            "tp,plv->tlv", np.array([1 - p_good, p_good]), vote_counts
        ) + np.array([[[8, 0, 2]], [[2, 0, 8]]])
        soft_counts[:, :, ABSTAIN] = 0
        vote_probs = (
            soft_counts
            / soft_counts.sum(axis=2, keepdims=True)
            * (1 - abstain_rates)[:, None]
        )
        vote_probs[:, :, ABSTAIN] = abstain_rates
        model = LabelModel(
            float((p_good @ counts + 10) / (counts.sum() + 20)), vote_probs
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
            break
    return model
