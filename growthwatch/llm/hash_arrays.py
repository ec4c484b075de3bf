"""Lookup tables that are kept as shards of sorted hashes, which tasks write and memory-map.

A file on a mounted file system is mapped in place, so all workers of a machine share one copy in its
page cache. A file in any other store is read into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from growthwatch.llm.arrays import (
    list_array,
    mix64,
    iter_runs,
    fast_argsort,
    run_start_mask,
)


def downcast_counts(values: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def supports_mmap(uri: str) -> bool:
    """Whether files at this address can be memory-mapped."""
    return uri.startswith("file:")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def write_arrays(uri: str, **arrays: np.ndarray) -> None:
    """Write a file under another name and then rename it, so that a task may die, or run twice."""
    files, path = _resolve_uri(uri)
    batch = pa.record_batch(
        {
            name: list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )
    files.create_dir(path.rpartition("/")[0])
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    files.move(unfinished, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays in a file by name, without copying them."""
    files, path = _resolve_uri(uri)
    with (
        pa.memory_map(path) if supports_mmap(uri) else files.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def hashes_to_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash. It depends on the low half only, which leaves the high half evenly spread in a shard."""
    return downcast_counts(hashes.astype(np.uint32) % np.uint32(shards))


def lookup_by_shard(
    hashes: np.ndarray, shards: int, find: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Look hashes up with one call per shard, which gets its distinct hashes in order and returns a row for each."""
    order = fast_argsort(hashes)
    is_first = run_start_mask(ordered := hashes[order])
    distinct = ordered[is_first]
    owners = hashes_to_shards(distinct, shards)
    by_owner = owners.argsort(kind="stable")
    found = [
        find(shard, distinct[by_owner[rows]])
        for shard, rows in iter_runs(owners[by_owner])
    ]
    row_of_distinct = np.empty_like(by_owner)
    row_of = np.empty_like(order)
    row_of_distinct[by_owner] = np.arange(len(distinct))
    row_of[order] = row_of_distinct[np.cumsum(is_first) - 1]
    return np.concatenate(found).take(row_of, axis=0)


def write_counts(uri: str, hashes: np.ndarray, counts: list[np.ndarray]) -> None:
    """Store a row of counts for each of some distinct hashes, in eight bytes.

    Few rows of counts are distinct. They are listed once, and a row's number takes the place of the
    hash's lowest bits. About 50 bits are left, besides those that the shard implies.
    """
    signatures = np.zeros(len(hashes), np.uint64)
    for column in counts:
        signatures = mix64(signatures + column.astype(np.uint64))
    distinct = np.unique(signatures)
    numbers = np.searchsorted(distinct, signatures)
    # The last row stays zero, and is what a missing hash gets.
    rows = np.zeros((len(distinct) + 1, len(counts)), np.int64)
    for position, column in enumerate(counts):
        rows[numbers, position] = column
    bits = np.uint64(len(distinct).bit_length())
    # The greatest entry closes the shard, so that every search ends on one.
    entries = np.append(
        np.sort(hashes >> bits << bits | numbers.view(np.uint64)), ~np.uint64(0)
    )
    write_arrays(uri, entries=entries, rows=downcast_counts(rows.ravel()))


def lookup_counts(
    arrays: dict[str, np.ndarray], hashes: np.ndarray, columns: int
) -> np.ndarray:
    """The row that `write_counts` stored for each hash, or zeros."""
    rows = arrays["rows"].reshape(-1, columns)
    bits = np.uint64((len(rows) - 1).bit_length())
    wanted = hashes >> bits << bits
    # For another hash's entry, the difference exceeds every row number.
    numbers = arrays["entries"][np.searchsorted(arrays["entries"], wanted)] - wanted
    return rows.take(np.minimum(numbers, len(rows) - 1).view(np.int64), axis=0)
