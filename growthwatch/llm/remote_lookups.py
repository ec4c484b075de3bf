"""Distributed hash lookups in sharded tables that are too large to memory-map on every worker.

The input is materialized as a table with one *chunk* of a few megabytes per row. Each chunk's distinct
hashes are shuffled in blocks to tasks that scan the shard files in order, reading each file once, and
the results are shuffled back to the chunk. Repeated words or phrases are requested only once per chunk.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.arrays import lengths_to_offsets, iter_runs
from growthwatch.llm.hash_arrays import lookup_by_shard
from growthwatch.llm.parcels import (
    ADDRESSED,
    to_shuffle_blocks,
    shuffle_by_address,
    read_shuffle_blocks,
    shuffle_in_stages,
    strides,
)
from growthwatch.llm.tasks import map_batches, map_shards, shard_by_hash
from growthwatch.storage.scratch import stored

CHUNK_SCHEMA = "content binary"

Chunk = dict[str, np.ndarray]
# Maps a table index to its lookup hashes or result rows.
ArraysByTable = dict[int, np.ndarray]
KeyExtractor = Callable[[Chunk], ArraysByTable]
ResultHandler = Callable[[Chunk, ArraysByTable], pa.RecordBatch]
# Takes a table index, a shard index and hashes; returns one numeric row per hash.
ShardLookup = Callable[[int, int, np.ndarray], np.ndarray]

# Use several response partitions per chunk so that few chunks hash to the same one.
_PARTITIONS_PER_CHUNK = 4


def as_row(chunk: Chunk) -> pa.RecordBatch:
    """Serialize a chunk's arrays into a single row matching `CHUNK_SCHEMA`."""
    content = pa.BufferOutputStream()
    with pa.CompressedOutputStream(content, "zstd") as stream:
        np.savez(archive := io.BytesIO(), **chunk)
        stream.write(archive.getbuffer())
    return pa.record_batch({"content": [content.getvalue().to_pybytes()]})


def deserialize_chunk(content: pa.Scalar) -> Chunk:
    return dict(
        np.load(io.BytesIO(pa.input_stream(content.as_buffer(), "zstd").read()))
    )


@dataclass(frozen=True)
class RemoteTables:
    """Sharded lookup tables: `shards` per table, an `open` callback run in each task, and the maximum `columns` per row."""

    shards: Sequence[int]
    open: Callable[[], ShardLookup]
    columns: int

    def look_up(
        self, chunks: DataFrame, ask: KeyExtractor, use: ResultHandler, schema: str
    ) -> DataFrame:
        """Look up the hashes that `ask` extracts from each chunk, then apply `use` to the chunk and its result rows."""
        chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()))
        num_partitions = _PARTITIONS_PER_CHUNK * max(1, chunks.count())
        chunks = chunks.withColumn("shard", shard_by_hash(num_partitions, "chunk"))
        request_strides = strides(sum(self.shards))
        response_strides = strides(num_partitions)
        requests = shuffle_in_stages(
            map_batches(
                chunks,
                partial(self._requests, ask=ask, stride=request_strides[0]),
                ADDRESSED,
            ),
            request_strides,
        )
        responses = map_batches(
            shuffle_by_address(requests),
            partial(self.answers, stride=response_strides[0]),
            ADDRESSED,
        )
        routed_responses = shuffle_in_stages(
            responses, response_strides
        ).withColumnRenamed("address", "shard")
        combined = chunks.unionByName(routed_responses, allowMissingColumns=True)
        return map_shards(combined, partial(self._finish, ask=ask, use=use), schema)

    def _distinct(
        self, keys_by_table: ArraysByTable
    ) -> tuple[np.ndarray, np.ndarray, ArraysByTable]:
        """Return the file and hash of each distinct request, and the index (slot) of each input key among them."""
        file_offsets, files, hashes, num_requests = (
            lengths_to_offsets(np.array(self.shards)),
            [],
            [],
            0,
        )

        def register_requests(table: int, shard: int, keys: np.ndarray) -> np.ndarray:
            nonlocal num_requests
            files.append(np.full(len(keys), file_offsets[table] + shard))
            hashes.append(keys)
            num_requests += len(keys)
            return np.arange(num_requests - len(keys), num_requests)

        slots = {
            table: lookup_by_shard(
                keys, self.shards[table], partial(register_requests, table)
            )
            for table, keys in keys_by_table.items()
        }
        return np.concatenate(files), np.concatenate(hashes), slots

    def _requests(
        self, batches: Iterator[pa.RecordBatch], ask: KeyExtractor, stride: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, *origin in zip(
                batch["content"], batch["shard"], batch["chunk"]
            ):
                files, hashes, _ = self._distinct(ask(deserialize_chunk(content)))
                partition_ids, chunk_ids = (
                    np.full(len(files), value.as_py()) for value in origin
                )
                yield to_shuffle_blocks(
                    [files, hashes, partition_ids, chunk_ids, np.arange(len(files))],
                    stride,
                )

    def answers(
        self, requests: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        """Resolve blocks of (file, hash, partition, chunk, slot), sorted by file, to (partition, chunk, slot, *result)."""
        shard_lookup = self.open()
        file_offsets = lengths_to_offsets(np.array(self.shards))
        for files, hashes, *origin in read_shuffle_blocks(requests):
            results = np.zeros((self.columns, len(files)), np.int64)
            for file, rows in iter_runs(files):
                table = int(file_offsets.searchsorted(file, "right")) - 1
                shard_results = shard_lookup(
                    table,
                    file - int(file_offsets[table]),
                    hashes[rows].astype(np.uint64),
                )
                results[: shard_results.shape[1], rows] = shard_results.T
            yield to_shuffle_blocks([*origin, *results], stride)

    def _finish(
        self, partition: pa.Table, ask: KeyExtractor, use: ResultHandler
    ) -> pa.Table:
        responses = list(
            read_shuffle_blocks(partition.select(["parcel"]).drop_null().to_batches())
        )
        chunks = partition.select(["chunk", "content"]).drop_null()
        output_batches = []
        for chunk_id, content in zip(chunks["chunk"].to_pylist(), chunks["content"]):
            files, _, slots = self._distinct(ask(chunk := deserialize_chunk(content)))
            results = np.empty((len(files), self.columns), np.int64)
            for _, chunk_ids, response_slots, *columns in responses:
                chunk_rows = np.flatnonzero(chunk_ids == chunk_id)
                results[response_slots[chunk_rows]] = np.column_stack(
                    [column[chunk_rows] for column in columns]
                )
            output_batches.append(
                use(
                    chunk, {table: results[indices] for table, indices in slots.items()}
                )
            )
        return pa.Table.from_batches(output_batches)
