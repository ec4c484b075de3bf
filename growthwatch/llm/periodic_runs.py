"""Detect and collapse periodic runs: spans of text that repeat the same word sequence back to back.

A *run* is a maximal span in which words one period apart are equal, taking the smallest such period.
In the word equality matrix it is a contiguous diagonal whose lag is the period.

Words are scanned in order. Each previous occurrence of the current word increments the match length
for its lag, and all other lags reset to zero. A diagonal that ends with enough matches is a run. Only
pairs of equal words are visited, and two lossless pruning rules skip most of those:

- A run requires a contiguous range of previously seen words. The length of that range bounds the lag,
  which rules out every lag in ordinary prose.
- Deep inside a run, a longer lag cannot start a new run, so those occurrences are skipped.

Runs never span documents, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.arrays import (
    mix64,
    lengths_to_row_indices,
    iter_runs,
    fast_argsort,
    run_start_mask,
)
from growthwatch.llm.documents import drop_null_ids, select_texts, with_text
from growthwatch.llm.tasks import apply_to_texts
from growthwatch.llm.words import Words, byte_set, split_words

# Number of passes that tighten the lag bound. Affects performance only; three passes prune ordinary prose.
NARROWING_PASSES = 6
# Lags of at least this length are also bounded by repeated n-grams of this length. Must be a power of two.
PHRASE_WORDS = 32
# Words with at most this many previous occurrences are compared with all of them, without pruning.
FEW_OCCURRENCES = 64

_IS_SPACE = byte_set(b" \t\n\x0b\x0c\r")
_RUN = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_RESULT_TYPE = "struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed binary>"


@dataclass(frozen=True)
class RunThresholds:
    """Thresholds for reporting a run: at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise InvalidParameterError("a run says its period at least twice")

    def matches_needed(self, lags: np.ndarray) -> np.ndarray:
        """Return the minimum diagonal length required for each lag."""
        return np.maximum(self.min_words, self.min_repeats * lags) - lags


def _gaps_to_previous(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the distance to each key's previous occurrence, or the int64 maximum if there is none."""
    order = fast_argsort(keys)
    gaps = np.full(len(keys), np.iinfo(np.int64).max)
    repeats = np.flatnonzero(~run_start_mask(keys[order]))
    gaps[order[repeats]] = positions[order[repeats]] - positions[order[repeats - 1]]
    return gaps


def _consecutive_ranges(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each range of consecutive values in `positions`."""
    starts = np.flatnonzero(run_start_mask(positions - np.arange(len(positions))))
    return starts, np.diff(starts, append=len(positions))


def _max_lags_by_phrase(
    words: np.ndarray, positions: np.ndarray, rule: RunThresholds
) -> np.ndarray:
    """Bound the lag at each position by the longest span of repeated n-grams in its consecutive range.

    Without this bound, a long text with a tiny vocabulary, such as a table of digits, would compare
    every word with thousands of others. Hash collisions between n-grams only loosen the bound.
    """
    hashes, ngram_size = mix64(words), 1
    while ngram_size < PHRASE_WORDS:
        hashes = mix64(hashes[:-ngram_size]) + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    repeats = np.flatnonzero(
        _gaps_to_previous(hashes, np.arange(len(hashes))) < len(words)
    )
    lengths = _consecutive_ranges(repeats)[1]
    match_lengths = np.zeros(len(words), np.int64)
    match_lengths[repeats + PHRASE_WORDS - 1] = np.repeat(
        lengths + PHRASE_WORDS - 1, lengths
    )
    starts, lengths = _consecutive_ranges(positions)
    max_lags = np.maximum.reduceat(match_lengths[positions], starts) // (
        rule.min_repeats - 1
    )
    return np.repeat(np.maximum(max_lags, PHRASE_WORDS - 1), lengths)


def _find_candidate_positions(
    words: Words, rule: RunThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that may lie on a qualifying diagonal, and the maximum lag (reach) at each."""
    positions = np.arange(len(words.index))
    gaps = _gaps_to_previous(words.index, positions)
    row_indices = lengths_to_row_indices(words.counts)
    reach = np.minimum(
        positions - words.offsets[row_indices],
        words.counts[row_indices] // rule.min_repeats,
    )
    # Pruning a word splits its range in two, which lowers the maximum lag for the remaining words.
    for _ in range(NARROWING_PASSES):
        valid = np.flatnonzero(gaps <= reach)
        lengths = _consecutive_ranges(positions[valid])[1]
        max_lags = lengths // (rule.min_repeats - 1)
        max_lags[lengths + max_lags < rule.min_words] = 0
        positions = positions[valid]
        gaps = gaps[valid]
        reach = np.minimum(reach[valid], np.repeat(max_lags, lengths))
    return positions[gaps <= reach], reach[gaps <= reach]


def _occurrences_outside_run(
    words: np.ndarray, earlier: np.ndarray, pos: int, start: int, period: int
) -> np.ndarray:
    """Prune a word's previous occurrences whose diagonals lie at least one period from both ends of the run.

    Such a diagonal either ends within that period, or has a lag that is a multiple of it and is the same run.
    """
    lo, hi = earlier.searchsorted((start + period, pos - period))
    if hi - lo > FEW_OCCURRENCES and np.array_equal(
        words[pos - period : pos], words[pos : pos + period]
    ):
        return np.concatenate((earlier[:lo], earlier[hi:]))
    return earlier


def _scan_diagonals(
    words: np.ndarray, positions: np.ndarray, reach: np.ndarray, rule: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, length, period)` for each run in a single text as soon as its diagonal ends."""
    num_words = len(words)
    keys = words.astype(np.int64) * num_words + np.arange(num_words)
    sorted_keys = np.sort(keys)
    occurrences = sorted_keys % num_words
    lows = sorted_keys.searchsorted(keys[positions] - reach)
    highs = sorted_keys.searchsorted(keys[positions])

    min_matches = rule.matches_needed(np.arange(reach.max() + 1))
    match_lengths, active_lags, prev_pos = (
        np.zeros_like(min_matches),
        occurrences[:0],
        -1,
    )
    open_runs: dict[int, int] = {}
    for pos, lo, hi in zip(positions.tolist(), lows.tolist(), highs.tolist()):
        earlier = occurrences[lo:hi]
        if pos > prev_pos + 1:
            match_lengths[active_lags] = 0
        elif hi - lo > FEW_OCCURRENCES:
            for period, start in open_runs.items():
                earlier = _occurrences_outside_run(words, earlier, pos, start, period)
        lags = pos - earlier
        lengths = match_lengths[lags] + 1
        match_lengths[active_lags] = 0
        match_lengths[lags] = lengths
        for period in [period for period in open_runs if match_lengths[period] < 2]:
            start = open_runs.pop(period)
            yield start, prev_pos + 1 - start, period
        for lag in lags[lengths == min_matches[lags]][::-1].tolist():
            new_start = pos + 1 - int(min_matches[lag]) - lag
            # Inside a run with a shorter period, this lag is just a multiple of that period.
            if not any(
                period < lag and start <= new_start
                for period, start in open_runs.items()
            ):
                open_runs[lag] = new_start
        active_lags, prev_pos = lags, pos
    yield from (
        (start, prev_pos + 1 - start, period) for period, start in open_runs.items()
    )


def find_runs_in_texts(
    texts: pa.Array, rule: RunThresholds = RunThresholds()
) -> list[list[tuple[int, int, int]]]:
    """Return each text's runs as `(start, length, period)` tuples, sorted by start and then period."""
    words = split_words(texts)
    runs_by_row = [[] for _ in range(len(texts))]
    positions, reach = _find_candidate_positions(words, rule)
    for row, span in iter_runs(words.offsets.searchsorted(positions, "right") - 1):
        row_words = words.index[words.offsets[row] : words.offsets[row + 1]]
        row_positions = positions[span] - words.offsets[row]
        row_reach = reach[span]
        if row_reach.max() >= PHRASE_WORDS:
            row_reach = np.minimum(
                row_reach, _max_lags_by_phrase(row_words, row_positions, rule)
            )
        runs_by_row[row] = sorted(
            _scan_diagonals(row_words, row_positions, row_reach, rule),
            key=lambda run: run[::2],
        )
    return runs_by_row


def _collapse_text(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """Remove the words after the first period of each run, along with their leading whitespace."""
    data = np.frombuffer(text, np.uint8)
    word_ends = np.flatnonzero(np.diff(~_IS_SPACE[data], prepend=False, append=False))[
        1::2
    ]
    keep_mask = np.ones(len(data), bool)
    for start, length, period in runs:
        keep_mask[word_ends[start + period - 1] : word_ends[start + length - 1]] = False
    return data[keep_mask].tobytes()


def _build_run_structs(texts: pa.Array, rule: RunThresholds) -> pa.Array:
    runs_by_row = find_runs_in_texts(texts, rule)
    collapsed = [
        _collapse_text(texts[row].as_py(), runs) if runs else None
        for row, runs in enumerate(runs_by_row)
    ]
    fields = {
        "runs": pa.array(runs_by_row, pa.list_(_RUN)),
        "collapsed": pa.array(collapsed, pa.binary()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def periodic_runs(text: Column | str, rule: RunThresholds = RunThresholds()) -> Column:
    """Return a struct column with the text's `runs` and `collapsed` bytes (null if there are no runs)."""
    return apply_to_texts(partial(_build_run_structs, rule=rule), text, _RESULT_TYPE)


def find_periodic_runs(
    documents: DataFrame, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return `doc_id`, `runs` (`start`, `length`, `period`) and the `collapsed` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap or
    nest, and are sorted by start and then period, which is a total order. Collapsing removes the
    words after the first period of each run, along with their leading whitespace.

    Null text is treated as empty and has no runs. Duplicate rows are preserved. For a long text,
    runtime is proportional to the number of pairs of equal words within the maximum lag.
    """
    runs_df = select_texts(documents).withColumn("found", periodic_runs("text", rule))
    return runs_df.selectExpr(
        "doc_id", "found.runs", "string(coalesce(found.collapsed, text)) AS collapsed"
    )


def collapse_periodic_runs(
    documents: DataFrame, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse each document's text as in `find_periodic_runs`. Texts without runs, including nulls, are unchanged."""
    return with_text(
        drop_null_ids(documents),
        periodic_runs("text", rule)["collapsed"].cast("string"),
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Return each document's `n_runs`, its most repeated run, and digests of its runs and remaining words.

    Repeat counts are compared as exact fractions, and ties go to the first run. For documents with no
    runs, `start`, `length`, `period` and `exponent_milli` (the repeat count in thousandths) are null.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    # The pattern skips single spaces, which avoids nearly all replacements.
    normalised_text = F.trim(F.regexp_replace("collapsed", r"[\x09-\x0D]\s*| \s+", " "))
    return runs_df.withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalised_text, 256).alias("collapsed_sha256"),
    )
