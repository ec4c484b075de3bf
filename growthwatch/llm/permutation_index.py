"""Approximate nearest neighbour search with a permutation index (Amato and Savino, InfoScale 2008).

Nearby vectors rank a fixed set of pivots in a similar order. Each vector is represented by its nearest
pivots in order (its prefix), and added to each pivot's posting list with that pivot's position. The index
is sharded by nearest pivot, and `pivot_cells` routes each query to nearby shards. Within a shard, the
posting lists of the query's prefix give its footrule distance to every row. Rows are then reranked by
exact distance in that order, in batches of increasing size, until a batch does not improve the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.arrays import list_array, lengths_to_offsets, ranges
from growthwatch.llm.pivot_cells import PivotCells, order_pivots_by_proximity
from growthwatch.llm.tasks import map_batches
from growthwatch.llm.vector_search import (
    as_matrix,
    deduplicate_by_id,
    relative_distances,
    validate_k,
    search_shards,
    filter_valid_vectors,
    vector_chunks,
)
from growthwatch.operators.joins import union_all
from growthwatch.sources.schemas import empty_table
from growthwatch.storage.scratch import stored

# The pivot count defaults to the square root of the row count, clamped to these bounds.
MIN_PIVOTS, MAX_PIVOTS = 1024, 8192
PREFIX = 96
# Number of vectors sampled per pivot for pivot selection.
SAMPLE_ROWS_PER_PIVOT = 4
SHARD_ROWS, BLOCK_ROWS = 1 << 15, 1 << 15
# Number of candidates per requested neighbour in the first reranking batch.
FIRST_ROUND = 8
# Target fraction of true neighbours contained in the shards that a query probes.
COVERAGE = 0.995

_NEIGHBOURS = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}


def _farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal to avoid near-duplicate pivots in dense clusters."""
    selected = [0]
    sq_norms = (sample**2).sum(axis=1)
    min_sq_dists = np.full(len(sample), np.inf)
    while len(selected) < min(num_pivots, len(sample)):
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms + sq_norms[selected[-1]] - 2 * sample @ sample[selected[-1]],
        )
        min_sq_dists[selected[-1]] = -np.inf
        selected.append(int(min_sq_dists.argmax()))
    return sample[selected]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's `prefix` nearest pivots, sorted by distance."""
    distances = relative_distances(vectors, pivots)
    nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, axis=1).argsort(axis=1), axis=1
    )


class InvertedFiles:
    """Inverted index from each pivot to the rows whose prefix contains it, with its position in that prefix."""

    def __init__(self, prefixes: np.ndarray, pivots: int) -> None:
        self._count, self._prefix = prefixes.shape
        self._rows, positions = np.divmod(
            prefixes.ravel().argsort(kind="stable"), self._prefix
        )
        self._positions = positions.astype(np.int16)
        self._bounds = lengths_to_offsets(
            np.bincount(prefixes.ravel(), minlength=pivots)
        )

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to each row's prefix. Missing pivots rank just past the prefix end."""
        sizes = self._bounds[prefix + 1] - self._bounds[prefix]
        postings = ranges(self._bounds[prefix], sizes)
        ranks = np.repeat(np.arange(self._prefix, dtype=np.int16), sizes)
        # Disjoint prefixes have the maximum distance, and each shared pivot reduces it by this amount.
        reductions = 2.0 * (self._prefix - np.maximum(ranks, self._positions[postings]))
        row_reductions = np.bincount(
            self._rows[postings], reductions, self._count
        ).astype(np.int64)
        return self._prefix * (self._prefix + 1) - row_reductions


def _iter_candidate_batches(footrules: np.ndarray, first: int) -> Iterator[np.ndarray]:
    """Yield row batches by ascending footrule without sorting: at least `first` rows, then tripling the total."""
    cumulative_counts = np.bincount(footrules).cumsum()
    prev_cutoff = -1
    while prev_cutoff < len(cumulative_counts) - 1:
        cutoff = int(
            cumulative_counts.searchsorted(
                3 * cumulative_counts[prev_cutoff] if prev_cutoff >= 0 else first
            )
        )
        yield np.flatnonzero((prev_cutoff < footrules) & (footrules <= cutoff))
        prev_cutoff = cutoff


def _rerank(
    query: np.ndarray, vectors: np.ndarray, batches: Iterator[np.ndarray], k: int
) -> tuple[np.ndarray, ...]:
    """Return the top `k` rows and their exact distances, stopping early only if a batch leaves them unchanged."""
    top_k = np.empty(0, np.int64)
    distances = np.empty(0)
    for batch in batches:
        batch_distances = np.sqrt(
            ((vectors[batch].astype(np.float64) - query) ** 2).sum(axis=1)
        )
        in_range = batch_distances <= (distances[-1] if len(top_k) else np.inf)
        rows = np.append(top_k, batch[in_range])
        distances = np.append(distances, batch_distances[in_range])
        selected = np.lexsort([rows, distances])[:k]
        top_k, distances, unchanged = (
            rows[selected],
            distances[selected],
            selected.max() < len(top_k),
        )
        if unchanged:
            break
    return top_k, distances


def _search_shard(
    shard: pa.Table, block: pa.Table, pivots: int, k: int, exact: bool
) -> pa.Table:
    vectors = as_matrix(shard["embedding"])
    inverted_index = InvertedFiles(as_matrix(shard["prefix"]), pivots)
    # Deduplicate the query vectors so that each is searched only once.
    queries, indices, inverse = np.unique(
        as_matrix(block["embedding"]), axis=0, return_index=True, return_inverse=True
    )
    results = []
    for query, prefix in zip(queries, as_matrix(block["prefix"])[indices]):
        batches = _iter_candidate_batches(
            inverted_index.footrule(prefix), len(vectors) if exact else FIRST_ROUND * k
        )
        results.append(_rerank(query.astype(np.float64), vectors, batches, k))
    rows, distances = (np.array(column)[inverse] for column in zip(*results))
    query_ids = np.repeat(block["vec_id"].to_numpy(), rows.shape[1])
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": shard["vec_id"].take(rows.ravel()),
            "score": distances.ravel(),
        }
    )


def _with_prefixes(vectors: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    """Filter to vectors with the pivots' dimension, add a `prefix` column and materialise the result."""
    prefix = min(prefix, len(pivots))

    def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in vector_chunks(batches, len(pivots)):
            nearest = nearest_pivots(
                as_matrix(chunk["embedding"]), pivots, prefix
            ).astype(np.int16)
            yield chunk.append_column(
                "prefix",
                list_array(nearest.ravel(), prefix * np.arange(len(chunk) + 1)),
            )

    schema = f"vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}, prefix array<smallint>"
    prefixes_df = map_batches(
        deduplicate_by_id(vectors, "embedding").filter(_has_width(pivots.shape[1])),
        add_prefixes,
        schema,
    )
    return stored(prefixes_df.withColumn("width", F.size("embedding")))


def _has_width(width: int) -> Column:
    return F.size("embedding") == width


def _choose_pivots(
    vectors: DataFrame, num_pivots: int, sample_rows: int | None
) -> np.ndarray:
    sample_df = vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(
        sample_rows or SAMPLE_ROWS_PER_PIVOT * num_pivots
    )
    return order_pivots_by_proximity(
        _farthest_first_pivots(
            as_matrix(sample_df.toArrow()["embedding"]).astype(np.float64), num_pivots
        )
    )


@dataclass(frozen=True)
class PermutationIndex:
    """Indexed vectors and their prefixes, grouped by dimension and partitioned into cells by nearest pivot."""

    cells: dict[int, PivotCells]
    prefix: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        pivots: int | None = None,
        prefix: int = PREFIX,
        sample_rows: int | None = None,
    ) -> PermutationIndex:
        """Index every (`vec_id`, `embedding`) row. Only pivot selection uses a sample, which is hash-based.

        Null vectors, zero vectors and vectors with null or non-finite elements are excluded.
        Pivots are selected separately for each dimension. Rows are deduplicated by id, keeping the
        smallest vector in sort order.
        """
        if not 1 <= prefix <= (MIN_PIVOTS if pivots is None else pivots) < 2**15:
            raise InvalidParameterError(
                "the prefix must be from 1 to the number of pivots, which must be below 32768"
            )
        vectors = filter_valid_vectors(embeddings)
        cells = {}
        for width, row_count in vectors.groupBy(F.size("embedding")).count().collect():
            num_pivots = pivots or min(max(MIN_PIVOTS, isqrt(row_count)), MAX_PIVOTS)
            pivot_vectors = _choose_pivots(
                vectors.filter(_has_width(width)), num_pivots, sample_rows
            )
            cells[width] = PivotCells.of(
                _with_prefixes(vectors, pivot_vectors, prefix),
                pivot_vectors,
                SHARD_ROWS,
            )
        return cls(cells, prefix)

    def search(
        self, queries: DataFrame, *, k: int = 10, coverage: float = COVERAGE
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

        The score is the exact Euclidean distance in double precision. Only rows with the query's
        dimension are searched, excluding its own id, and ties go to the smaller id. Fewer than `k` rows
        are returned only if no more exist. Queries are filtered and deduplicated like indexed rows.

        The number of cells to probe is calibrated on a bounded sample of the queries, so that those
        cells contain the fraction `coverage` of the true neighbours. With a coverage of 1, every cell
        is probed and every row is scored, so the result is exact.
        """
        validate_k(k)
        if not 0 < coverage <= 1:
            raise InvalidParameterError("the coverage must be above 0 and at most 1")
        results = [empty_table(queries.sparkSession, _NEIGHBOURS)]
        for cells in self.cells.values():
            prefixed_queries = _with_prefixes(
                filter_valid_vectors(queries), cells.pivots, self.prefix
            )
            # Fetch k + 1 neighbours because one of them may be the query itself.
            routed_queries = cells.visits(
                prefixed_queries,
                cells.probes_needed(prefixed_queries, k, coverage),
                k + 1,
            )
            search_fn = partial(
                _search_shard, pivots=len(cells.pivots), k=k + 1, exact=coverage == 1
            )
            results.append(
                search_shards(
                    cells.rows, routed_queries, search_fn, k=k, block_rows=BLOCK_ROWS
                )
            )
        return union_all(results)
