"""Exact inner-product similarity joins on integer vectors, based on L2AP (Anastasiu and Karypis, ICDE 2014).

Dimensions are sorted by weight and indexed in bands. By the Cauchy-Schwarz inequality, a vector's suffix
contributes at most its norm times the query's suffix norm to a score. For a given threshold, the index
therefore omits each row's trailing bands that cannot reach it on their own. Queries accumulate partial
scores over the posting lists, pairs whose upper bound is below the threshold are pruned, and the
few remaining candidates are scored exactly.

A *window* requests a query's top-k rows within a score range. Its threshold starts near the top
of that range, where the index is smallest, and is lowered until the window is full or exhausted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.llm.arrays import (
    flatten_list_array,
    lengths_to_row_indices,
    positions_in_runs,
    ranges,
    iter_runs,
    run_start_mask,
)
from growthwatch.llm.vector_search import cogroup_in_blocks

BANDS = 6
PAIRS_AT_A_TIME = 1 << 20
# Batch sizes chosen so that the partial scores fit in the CPU cache.
ROWS_AT_A_TIME, QUERIES_AT_A_TIME = 512, 256
# Thresholds to try before a window's lower bound, as fractions of its maximum possible score.
THRESHOLD_SHARES = 0.8 ** np.arange(1, 10)
# With at most this many rows per requested result, intermediate thresholds have nothing to prune.
FEW_ROWS_PER_PLACE = 4

_HITS = pa.schema(dict.fromkeys(["query_id", "window", "vec_id", "score"], pa.int64()))


class TooManyPairsError(Exception):
    """Raised when a batch of multiple queries exceeds the candidate pair limit."""


class NormBoundedIndex:
    """An index with one posting list per band of dimensions, sorted by descending suffix norm from that band.

    The index for any threshold is therefore a prefix of each list, and grows as the threshold decreases.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._by_weight = np.argsort(-np.square(vectors, dtype=np.float32).sum(axis=0))
        self._band_starts = np.cumsum(
            [0, *map(len, np.array_split(self._by_weight, BANDS))]
        )
        self._values, self._end_norms = self._in_bands(vectors)
        self._postings = np.argsort(-self._end_norms[:-1], axis=1)
        self._posted_under = np.take_along_axis(
            -self._end_norms[:-1], self._postings, axis=1
        ).astype(np.float64)

    def _in_bands(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors with dimensions in band order, and their suffix norms (a row per band, then a zero row)."""
        values = vectors.astype(np.float32).take(self._by_weight, axis=1)
        squared_norms = np.array(
            [
                np.square(band).sum(axis=1)
                for band in np.hsplit(values, self._band_starts[1:])
            ]
        )
        return values, np.sqrt(squared_norms[::-1].cumsum(axis=0)[::-1])

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score: its norm times the largest row norm."""
        return np.linalg.norm(queries, axis=1) * self._end_norms[0].max()

    def indexed_bands(self, min_norm: float) -> np.ndarray:
        """Count each row's indexed bands, given that suffixes with a norm below `min_norm` cannot reach the threshold."""
        band_counts = np.zeros(len(self._vectors), np.int8)
        for rows, keys in zip(self._postings, self._posted_under):
            band_counts[rows[: keys.searchsorted(-min_norm, "right")]] += 1
        return band_counts

    def candidates(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and query indices of pairs whose partial score plus suffix bound meets the query's threshold.

        Rows indexed in the same bands are accumulated together, so that each pair is written once.
        """
        values, suffix_norms = self._in_bands(queries)
        band_counts = self.indexed_bands(
            (thresholds / np.maximum(suffix_norms[0], 1)).min()
        )
        # The float32 rounding error is less than this fraction of the product of the two full norms.
        margins = suffix_norms[0] * (queries.shape[1] + 2 * BANDS) * 2.0**-21
        pairs = [np.zeros((2, 0), np.int64)]
        num_pairs = 0
        thresholds = thresholds.astype(np.float32)
        for num_bands, width in enumerate(self._band_starts):
            group_rows = np.flatnonzero(band_counts == num_bands)
            query_matrix = np.vstack(
                [values[:, :width].T, suffix_norms[num_bands], margins]
            )
            for start in range(0, len(group_rows), ROWS_AT_A_TIME):
                rows = group_rows[start : start + ROWS_AT_A_TIME]
                norms = self._end_norms[num_bands, rows], self._end_norms[0, rows]
                upper_bounds = (
                    np.column_stack([self._values[rows, :width], *norms]) @ query_matrix
                )
                row_idx, query_idx = np.divmod(
                    np.flatnonzero(upper_bounds >= thresholds), len(queries)
                )
                pairs.append([rows[row_idx], query_idx])
                if (num_pairs := num_pairs + len(row_idx)) > PAIRS_AT_A_TIME and len(
                    queries
                ) > 1:
                    raise TooManyPairsError
        return tuple(np.hstack(pairs))

    def join(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, query index and exact score of every pair that meets the query's threshold."""
        row_idx, query_idx = self.candidates(queries, thresholds)
        chunks = np.array_split(
            np.arange(len(row_idx)),
            1 + len(row_idx) * queries.shape[1] // PAIRS_AT_A_TIME,
        )
        scores = np.concatenate(
            [
                np.einsum("ij,ij->i", self._vectors[row_idx[c]], queries[query_idx[c]])
                for c in chunks
            ]
        )
        is_match = scores >= thresholds[query_idx]
        return row_idx[is_match], query_idx[is_match], scores[is_match]


def _to_padded_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield each table's vectors as a matrix, zero-padded to the longest vector across all tables."""
    columns = [flatten_list_array(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max() for _, offsets in columns)
    for values, offsets in columns:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        yield matrix


def _fill_windows(
    index: NormBoundedIndex,
    rows: pa.Table,
    queries: pa.Table,
    query_vectors: np.ndarray,
    same_label: bool,
    size: int,
) -> Iterator[pa.Table]:
    """Join a query batch against the index at decreasing thresholds, yielding each window's hits once it is complete."""
    ids, labels, query_ids, query_labels = (
        t[name].to_numpy() for t in (rows, queries) for name in ("vec_id", "label")
    )
    (lows, offsets), (highs, _) = (
        flatten_list_array(queries[name].combine_chunks()) for name in ("lows", "highs")
    )
    window_to_query = lengths_to_row_indices(np.diff(offsets))
    max_scores = np.minimum(highs, index.highest_scores(query_vectors)[window_to_query])
    pending = np.flatnonzero(lows <= highs)
    ratios = THRESHOLD_SHARES if len(ids) > FEW_ROWS_PER_PLACE * size else []
    for window_thresholds in [
        *(np.maximum(lows, (ratio * max_scores).astype(np.int64)) for ratio in ratios),
        lows,
    ]:
        if not len(pending):
            return
        # Join each query once, using the lowest threshold among its pending windows.
        active_queries, starts, counts = np.unique(
            window_to_query[pending], return_index=True, return_counts=True
        )
        thresholds = np.minimum.reduceat(window_thresholds[pending], starts)
        row_idx, query_idx, scores = index.join(
            query_vectors[active_queries], thresholds
        )
        is_not_self = ids[row_idx] != query_ids[active_queries[query_idx]]
        hits = np.flatnonzero(
            is_not_self
            & (
                (labels[row_idx] == query_labels[active_queries[query_idx]])
                == same_label
            )
        )
        windows = pending[ranges(starts[query_idx[hits]], counts[query_idx[hits]])]
        hits = np.repeat(hits, counts[query_idx[hits]])
        in_range = (lows[windows] <= scores[hits]) & (scores[hits] <= highs[windows])

        is_complete = np.bincount(windows[in_range], minlength=len(lows)) >= size
        is_complete[pending] |= np.repeat(thresholds, counts) <= lows[pending]
        selected = np.flatnonzero(in_range & is_complete[windows])
        selected = selected[
            np.lexsort(
                [
                    ids[row_idx[hits[selected]]],
                    -scores[hits[selected]],
                    windows[selected],
                ]
            )
        ]
        selected = selected[positions_in_runs(run_start_mask(windows[selected])) < size]
        windows = windows[selected]
        hits = hits[selected]
        pending = pending[~is_complete[pending]]
        columns = [
            query_ids[window_to_query[windows]],
            windows - offsets[window_to_query[windows]],
            ids[row_idx[hits]],
            scores[hits],
        ]
        yield pa.table(columns, schema=_HITS)


def _cogroup_by_label(
    shard: pa.Table, block: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    shard, block = shard.sort_by("label"), block.sort_by("label")
    slices = dict(iter_runs(shard["label"].to_numpy()))
    return (
        (shard[slices[label]], block[run])
        for label, run in iter_runs(block["label"].to_numpy())
        if label in slices
    )


def _fill_windows_in_shard(
    shard: pa.Table, block: pa.Table, same_label: bool, size: int
) -> pa.Table:
    hits = [_HITS.empty_table()]
    for rows, queries in (
        _cogroup_by_label(shard, block) if same_label else [(shard, block)]
    ):
        row_vectors, query_vectors = _to_padded_matrices(rows, queries)
        index = NormBoundedIndex(row_vectors)
        start = 0
        batch_size = QUERIES_AT_A_TIME
        while start < len(queries):
            batch = slice(start, start + batch_size)
            try:
                hits += list(
                    _fill_windows(
                        index,
                        rows,
                        queries[batch],
                        query_vectors[batch],
                        same_label,
                        size,
                    )
                )
                start += batch_size
            except TooManyPairsError:
                # No threshold can prune a large group of identical vectors, so use smaller batches from here on.
                batch_size //= 2
    return pa.concat_tables(hits).combine_chunks()


def top_k_per_window(hits: DataFrame, size: int) -> DataFrame:
    """Return the top `size` hits per query and window, with a 1-based `rank`."""
    rank = F.row_number().over(
        Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= size)


def fill_windows(
    rows: DataFrame, visits: DataFrame, *, same_label: bool, size: int, block_rows: int
) -> DataFrame:
    """Return the top `size` rows per window as `query_id`, `window` (0-based), `rank` (1-based), `vec_id` and `score`.

    Both inputs have `vec_id`, `label`, `vector` and `shard`. `visits` has one row per query and
    shard to search, with the inclusive bounds of its windows in `lows` and `highs`. `same_label` selects
    either rows with the query's label or rows with any other label; self-matches are always excluded.
    Results are ranked by descending score, with ties broken by ascending id.
    """
    search = partial(_fill_windows_in_shard, same_label=same_label, size=size)
    return top_k_per_window(
        cogroup_in_blocks(
            rows, visits, search, _HITS, by=["shard"], block_rows=block_rows
        ),
        size,
    )
