"""Shared utilities for nearest-neighbour search: vector validation and distribution of work across tasks.

Indexed rows are partitioned into shards of bounded size. The queries routed to a shard are hashed by id
into a number of blocks proportional to their count, so a cluster of similar vectors cannot overload a
task, and shards with no queries are not shuffled. Each task searches one shard for one query block and
emits only the top results. Shards and blocks are both large, which limits the replication of either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.tasks import shard_count, ship_library
from growthwatch.operators.joins import lookup
from growthwatch.storage.scratch import stored

# Split even a small table into this many partitions, so that no single task processes all of it.
MIN_PARTS = 3
MAX_DISTANCES_PER_BATCH = 1 << 20

SearchFunction = Callable[[pa.Table, pa.Table], pa.Table]

_SHARD_KEYS = ["width", "shard"]


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, nonzero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )


def deduplicate_by_id(df: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate by `vec_id`, keeping the minimum of `value_col`."""
    return df.groupBy("vec_id").agg(F.min(value_col).alias(value_col))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def vector_chunks(
    batches: Iterable[pa.RecordBatch], num_points: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks to bound the size of their distance matrix against `num_points` points."""
    chunk_size = max(1, MAX_DISTANCES_PER_BATCH // num_points)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.slice(start, chunk_size)


def relative_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, omitting each vector's squared norm because it does not affect ranking."""
    return (points**2).sum(axis=1) - 2 * (vectors @ points.T)


def validate_k(k: int) -> None:
    """Raise `InvalidParameterError` if `k` is less than 1."""
    if k < 1:
        raise InvalidParameterError("k must be at least 1")


def balanced_partition_size(total_rows: int, limit: int) -> int:
    """Return the shard or block size that splits `total_rows` evenly without exceeding `limit`."""
    return shard_count(total_rows, max(MIN_PARTS, shard_count(total_rows, limit)))


def top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per `query_id` by ascending `score` and `vec_id`, with a 1-based `rank`."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def cogroup_in_blocks(
    index_df: DataFrame,
    queries_df: DataFrame,
    search: SearchFunction,
    schema: pa.Schema,
    *,
    by: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Cogroup each index shard, sorted by id, with each block of its queries and apply `search`.

    The `by` columns are the shard key on both sides.
    """
    ship_library(index_df.sparkSession)
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_counts_df = stored(
        queries_df.groupBy(*by).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        df = (
            lookup(df, block_counts_df, by, "inner")
            .withColumn("block", block)
            .drop("blocks")
        )
        return df.repartition(num_partitions, *by, "block").groupBy(*by, "block")

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        return search(shard.sort_by("vec_id"), block).cast(schema)

    shards = group_by_block(index_df, F.explode(F.expr("sequence(0L, blocks - 1)")))
    blocks = group_by_block(queries_df, F.pmod(F.xxhash64("vec_id"), "blocks"))
    return shards.cogroup(blocks).applyInArrow(search_block, from_arrow_schema(schema))


def search_shards(
    index_df: DataFrame,
    queries_df: DataFrame,
    search: SearchFunction,
    *,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return the `k` lowest-scoring rows per query as `query_id`, `rank`, `vec_id` and `score`.

    Each row of `index_df` has a `shard`, and `queries_df` has one row per query and `shard` to search.
    `search` takes a shard and a query block, and must return `query_id`, `vec_id` and `score` for at least
    the top `k` rows per query, excluding self-matches. Rows and queries are compared only if they
    have the same `width`. Ties are broken by ascending id.
    """
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    candidates_df = cogroup_in_blocks(
        index_df, queries_df, search, schema, by=_SHARD_KEYS, block_rows=block_rows
    )
    return top_k_per_query(candidates_df.where(F.col("query_id") != F.col("vec_id")), k)
