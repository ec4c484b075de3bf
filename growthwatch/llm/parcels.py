"""Shuffle integer columns as compressed blocks (stored in the `parcel` column), using a few bytes per row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from growthwatch.llm.arrays import iter_runs, fast_argsort
from growthwatch.llm.hash_arrays import downcast_counts
from growthwatch.llm.tasks import map_batches, shard_count

# Maximum fan-out: a task splits its buffered rows into at most this many blocks.
MAX_PARCELS = 2048
ROWS_AT_A_TIME = 1 << 20
ADDRESSED = "address bigint, parcel binary"

Columns = list[np.ndarray]


def compress_columns(columns: Columns) -> bytes:
    """Compress columns, grouping bytes by significance. The first column is delta-encoded and must be sorted."""
    columns = [
        downcast_counts(column)
        for column in (np.diff(columns[0].astype(np.int64), prepend=0), *columns[1:])
    ]
    planes = b"".join(
        column.view(np.uint8).reshape(len(column), -1).T.tobytes() for column in columns
    )
    widths = bytes([len(columns), *(column.itemsize for column in columns)])
    return (
        len(columns[0]).to_bytes(4) + widths + pa.compress(planes, "zstd", asbytes=True)
    )


def decompress_columns(parcel: bytes) -> Columns:
    num_rows = int.from_bytes(parcel[:4])
    widths = parcel[5 : 5 + parcel[4]]
    planes = np.frombuffer(
        pa.decompress(parcel[5 + len(widths) :], num_rows * sum(widths), "zstd"),
        np.uint8,
    )
    column_planes = np.split(planes.reshape(-1, num_rows), np.cumsum(list(widths))[:-1])
    deltas, *other_columns = (
        np.ascontiguousarray(part.T).view(f"u{len(part)}").ravel()
        for part in column_planes
    )
    return [downcast_counts(np.cumsum(deltas)), *other_columns]


def strides(destinations: int) -> list[int]:
    """Return the number of destinations per block for each shuffle stage. The last stride is always 1.

    If there are so many destinations that per-destination blocks would be nearly empty, blocks are first
    routed to destination ranges, then merged and split again in later stages.
    """
    return (
        [1]
        if destinations <= MAX_PARCELS
        else [stride := shard_count(destinations, MAX_PARCELS), *strides(stride)]
    )


def to_shuffle_blocks(columns: Columns, stride: int) -> pa.RecordBatch:
    """Build one block per destination range. The first column is the destination; at least one row is required."""
    sort_indices = fast_argsort(columns[0])
    runs = iter_runs(columns[0][sort_indices].astype(np.int64) // stride)
    blocks = {
        address: compress_columns([column[sort_indices[rows]] for column in columns])
        for address, rows in runs
    }
    return pa.record_batch({"address": list(blocks), "parcel": list(blocks.values())})


def read_shuffle_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Decompress blocks and yield their rows in order, in batches of bounded size."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for block in batch["parcel"]:
            buffer.append(decompress_columns(block.as_py()))
            buffered_rows += len(buffer[-1][0])
            if buffered_rows >= ROWS_AT_A_TIME:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, buffered_rows = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def shuffle_by_address(blocks: DataFrame) -> DataFrame:
    """Partition and sort blocks by address. The rebalance hint spreads skewed addresses over several tasks."""
    return blocks.hint("rebalance", "address").sortWithinPartitions("address")


def _reroute_blocks(
    batches: Iterator[pa.RecordBatch], stride: int
) -> Iterator[pa.RecordBatch]:
    return (
        to_shuffle_blocks(columns, stride) for columns in read_shuffle_blocks(batches)
    )


def shuffle_in_stages(blocks: DataFrame, stage_strides: list[int]) -> DataFrame:
    """Reroute blocks built with the first stride through the remaining stages, until each has a single destination."""
    for stride in stage_strides[1:]:
        blocks = map_batches(
            shuffle_by_address(blocks),
            partial(_reroute_blocks, stride=stride),
            ADDRESSED,
        )
    return blocks
