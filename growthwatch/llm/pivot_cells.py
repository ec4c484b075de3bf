"""Route queries to the shards of a permutation index.

Rows with the same nearest pivot form a *cell*. Cells are concatenated and split into equal-sized
shards, so small cells share a shard and a large cell spans several. A query probes the cells of
its nearest pivots. The number of probes needed depends on how clustered the vectors are, so it
is calibrated against a brute-force search instead of being hard-coded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.llm.arrays import list_array, lengths_to_offsets
from growthwatch.llm.tasks import map_batches
from growthwatch.llm.vector_search import (
    as_matrix,
    balanced_partition_size,
    relative_distances,
    vector_chunks,
)
from growthwatch.storage.scratch import stored

# Maximum number of queries searched by brute force to find which cells contain the true neighbours.
NUM_TRIAL_QUERIES = 256


def order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest neighbour traversal, so that cells in the same shard are close together."""
    order, remaining = [0], np.arange(1, len(pivots))
    while len(remaining):
        nearest = relative_distances(pivots[order[-1:]], pivots[remaining]).argmin()
        order.append(remaining[nearest])
        remaining = np.delete(remaining, nearest)
    return pivots[order]


def _nearest_in_partition(
    batches: Iterator[pa.RecordBatch], trials: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    query_ids = trials["vec_id"].to_numpy()
    query_vectors = as_matrix(trials["embedding"])
    distances, cells = np.full((len(query_ids), k), np.inf), np.zeros(
        (len(query_ids), k), np.int16
    )
    for chunk in vector_chunks(batches, len(query_ids)):
        chunk_distances = relative_distances(
            query_vectors, as_matrix(chunk["embedding"]).astype(np.float64)
        )
        chunk_distances[query_ids[:, None] == chunk["vec_id"].to_numpy()] = np.inf
        distances = np.hstack([distances, chunk_distances])
        cells = np.hstack(
            [cells, np.broadcast_to(chunk["cell"].to_numpy(), chunk_distances.shape)]
        )
        top_k = distances.argpartition(k - 1, axis=1)[:, :k]
        distances, cells = (
            np.take_along_axis(matrix, top_k, axis=1) for matrix in (distances, cells)
        )
    valid = np.nonzero(distances < np.inf)
    yield pa.record_batch(
        {"trial": valid[0], "distance": distances[valid], "cell": cells[valid]}
    )


@dataclass(frozen=True)
class PivotCells:
    """Shard layout: the pivots, the row count per cell, and the rows with their `cell` and `shard` columns."""

    pivots: np.ndarray
    sizes: np.ndarray
    shard_rows: int
    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, pivots: np.ndarray, max_shard_rows: int) -> PivotCells:
        """Assign rows to cells and shards by their `prefix`. Only one row per pivot is collected and broadcast."""
        df = df.withColumn("cell", F.col("prefix")[0])
        cell_counts = df.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(pivots), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        shard_rows = balanced_partition_size(int(sizes.sum()), max_shard_rows)
        layout = pa.table(
            {
                "cell": np.arange(len(sizes)),
                "start": lengths_to_offsets(sizes)[:-1],
                "size": sizes,
            }
        )
        joined_df = df.join(
            F.broadcast(df.sparkSession.createDataFrame(layout)), "cell"
        )
        shard = F.expr(f"(start + pmod(xxhash64(vec_id), size)) div {shard_rows}")
        return cls(
            pivots,
            sizes,
            shard_rows,
            joined_df.select(*df.columns, shard.alias("shard")),
        )

    def probes_needed(self, queries: DataFrame, k: int, coverage: float) -> int:
        """Estimate from a query sample how many cells to probe to reach `coverage` of the true `k` neighbours."""
        trials = (
            queries.select("vec_id", "embedding")
            .orderBy(F.xxhash64("vec_id"))
            .limit(NUM_TRIAL_QUERIES)
            .toArrow()
        )
        if coverage == 1 or not len(trials):
            return len(self.pivots)
        scan_fn = partial(_nearest_in_partition, trials=trials, k=k)
        vectors_df = self.rows.select("vec_id", "embedding", "cell")
        candidates_df = map_batches(
            vectors_df, scan_fn, "trial bigint, distance double, cell smallint"
        )
        rank = F.row_number().over(
            Window.partitionBy("trial").orderBy("distance", "cell")
        )
        nearest = (
            candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()
        )
        cell_ranks = _cells_by_distance(trials, self.pivots).argsort(axis=1)
        probe_counts = (
            cell_ranks[nearest["trial"].to_numpy(), nearest["cell"].to_numpy()] + 1
        )
        return (
            int(np.quantile(probe_counts, coverage, method="higher"))
            if len(probe_counts)
            else len(self.pivots)
        )

    def visits(self, queries: DataFrame, probes: int, min_rows: int) -> DataFrame:
        """Return one row per query and `shard` of its `probes` nearest cells, adding cells to reach `min_rows`."""
        pivots = self.pivots
        sizes = self.sizes
        offsets = lengths_to_offsets(self.sizes)
        first_shards = offsets[:-1] // self.shard_rows
        last_shards = (offsets[1:] - 1) // self.shard_rows

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in vector_chunks(batches, len(pivots)):
                order = _cells_by_distance(chunk, pivots)
                rows_before = sizes[order].cumsum(axis=1) - sizes[order]
                probed = np.empty(order.shape, bool)
                np.put_along_axis(
                    probed,
                    order,
                    (np.arange(len(pivots)) < probes) | (rows_before < min_rows),
                    axis=1,
                )
                ends = np.where(probed & (sizes > 0), last_shards, -1)
                # Emit a shard shared by several cells only once, for the first probed cell.
                prev_ends = np.maximum.accumulate(
                    np.insert(ends[:, :-1], 0, -1, axis=1), axis=1
                )
                starts = np.maximum(first_shards, prev_ends + 1)
                is_new = starts <= ends
                for name, shards in (("firsts", starts), ("lasts", ends)):
                    chunk = chunk.append_column(
                        name,
                        list_array(
                            shards[is_new], lengths_to_offsets(is_new.sum(axis=1))
                        ),
                    )
                yield chunk

        routes_df = stored(
            map_batches(
                queries,
                route_queries,
                f"{queries.schema.toDDL()}, firsts array<long>, lasts array<long>",
            )
        )
        shard_ranges_df = routes_df.select(
            *queries.columns, F.inline(F.arrays_zip("firsts", "lasts"))
        )
        return shard_ranges_df.select(
            *queries.columns, F.explode(F.sequence("firsts", "lasts")).alias("shard")
        )


def _cells_by_distance(
    vectors: pa.Table | pa.RecordBatch, pivots: np.ndarray
) -> np.ndarray:
    return relative_distances(as_matrix(vectors["embedding"]), pivots).argsort(axis=1)
