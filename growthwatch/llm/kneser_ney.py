"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

    P(w | context) = (count - discount(count) + backoff_mass(context) * P(w | shorter context)) / total(context)

Lower orders use continuation counts: the number of distinct words that precede the n-gram. The
recursion ends in a uniform distribution over the vocabulary plus one entry for all unknown words.
`ngram_counts` stores the counts, and the formula is applied at lookup time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError, MissingInputError
from growthwatch.llm.documents import select_texts
from growthwatch.llm.hash_arrays import supports_mmap
from growthwatch.llm.ngram_counts import (
    START,
    CountFiles,
    count_ngrams,
    ngram_hashes,
    resolve_word_ids_by_shuffle,
    recognised_in_place,
    remote_count_tables,
    build_token_sequences,
)
from growthwatch.llm.remote_lookups import ArraysByTable, Chunk
from growthwatch.llm.tasks import map_batches
from growthwatch.storage.folders import Folder

ORDER = 3
# Every worker memory-maps a model up to this size. A larger one would not stay in a machine's page cache.
MAX_MAPPED_BYTES = 64 << 30
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
CHUNK_BYTES = 4 << 20

_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    n = counts_of_counts
    if not all(n[:3]):
        return FALLBACK_DISCOUNTS
    estimates = tuple(
        k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _rolling_ngram_hashes(ids: np.ndarray, order: int) -> np.ndarray:
    return ngram_hashes([np.roll(ids, lag) for lag in reversed(range(order))])


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in a folder. See `count_ngrams` for the format of `shards` and `summaries`."""

    uri: str
    shards: list[int]
    summaries: list[list[int]]

    @classmethod
    def train(
        cls, documents: DataFrame, path: str, *, order: int = ORDER
    ) -> LanguageModel:
        """Train on all documents and save the model to a new folder, which must be accessible to every executor.

        Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended. A null or
        empty text yields only the end token. Duplicate rows are counted each time they occur.
        """
        folder = Folder(documents.sparkSession, path)
        if order < 1:
            raise InvalidParameterError("the order must be at least 1")
        if folder.exists():
            raise FileExistsError(path)

        def write_model(staging: Folder) -> None:
            shards, summaries = count_ngrams(
                select_texts(documents), staging.uri, order
            )
            staging.write_note(
                _METADATA_FILE, json.dumps({"shards": shards, "summaries": summaries})
            )

        folder.publish(write_model)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model saved by `train`."""
        if (metadata := Folder(spark, path).read_note(_METADATA_FILE)) is None:
            raise MissingInputError(f"{path} holds no language model")
        return cls(Folder(spark, path).uri, **json.loads(metadata))

    @property
    def orders(self) -> range:
        return range(1, len(self.shards))

    @property
    def train_tokens(self) -> int:
        return self.summaries[0][0]

    @property
    def vocabulary_size(self) -> int:
        return self.summaries[0][1]

    def _log_probabilities(
        self, counts_by_order: ArraysByTable, is_token: np.ndarray
    ) -> np.ndarray:
        """Compute each position's log10 probability from the counts of the n-grams of each order that end there."""
        total, num_entries, once, twice, *_ = self.summaries[1]
        context_stats = np.array(
            [[total, total - once, twice, num_entries - once - twice]]
        )
        probabilities = np.full(len(is_token), 1 / (self.vocabulary_size + 1))
        for order, counts in counts_by_order.items():
            discount = np.array([0, *discounts(self.summaries[order][2:])])
            discounted = counts[:, 0] - discount[np.minimum(counts[:, 0], 3)]
            total, repeated, twice, three_plus = context_stats.T
            backoff_mass = (
                discount[1] * (total - repeated)
                + discount[2] * twice
                + discount[3] * three_plus
            )
            np.divide(
                discounted + backoff_mass * probabilities,
                total,
                out=probabilities,
                where=total > 0,
            )
            context_stats = np.roll(counts[:, 1:], 1, axis=0)
        return np.log10(probabilities) * is_token

    def _ngrams(self, chunk: Chunk) -> ArraysByTable:
        ids, _, _ = build_token_sequences(chunk, len(self.orders))
        return {order: _rolling_ngram_hashes(ids, order) for order in self.orders}

    def _scores(self, chunk: Chunk, counts_by_order: ArraysByTable) -> pa.RecordBatch:
        ids, train_counts, offsets = build_token_sequences(chunk, len(self.orders))
        per_token = {
            "n_tokens": (ids != START).astype(np.int64),
            "n_known": (train_counts > 0).astype(np.int64),
            "base_score": np.log10(
                (train_counts + 1.0) / (self.train_tokens + self.vocabulary_size + 1)
            )
            * (ids != START),
            "score": self._log_probabilities(counts_by_order, ids != START),
        }
        totals = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": chunk["doc_ids"], **totals})

    def _score_in_place(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        files = CountFiles(self.uri, self.shards)
        for chunk in recognised_in_place(batches, files, CHUNK_BYTES):
            yield self._scores(chunk, files.find_all(self._ngrams(chunk)))

    def score(
        self, documents: DataFrame, *, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

        `score` is the text's log10 probability, and `base_score` is the same under a baseline unigram
        model with add-one smoothing. `n_known` counts the tokens seen in training. A null or empty text
        is scored as a single end token, and duplicate rows are preserved. A model trained on an empty
        corpus gives every text a score of 0.

        If the model is on a mounted file system and within `max_mapped_bytes`, workers memory-map all of
        it and no shuffle is needed. Otherwise each worker maps part of it, and word and n-gram lookups
        are shuffled to that worker in compressed blocks. Both strategies give the same result.
        """
        texts = select_texts(documents)
        if (
            supports_mmap(self.uri)
            and Folder(documents.sparkSession, self.uri).size() <= max_mapped_bytes
        ):
            scored = map_batches(texts, self._score_in_place, _SCORES_SCHEMA)
        else:
            tables = remote_count_tables(self.uri, self.shards)
            chunks = resolve_word_ids_by_shuffle(texts, tables, CHUNK_BYTES)
            scored = tables.look_up(chunks, self._ngrams, self._scores, _SCORES_SCHEMA)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )
