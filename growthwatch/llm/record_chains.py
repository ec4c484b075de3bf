"""Find record boundaries in unindexed files by scanning splits in parallel.

Each record starts with a magic string and gives the offset of the next record. A payload may contain
the same string, or even a nested archive, so a split cannot validate its candidates in isolation.
The valid records are those reachable by following successors from the start of the file:

1. Each task lists the candidates in its split and their successors, then uses pointer jumping to
   find the offset at which each candidate's chain exits the split.
2. Self-joins apply pointer jumping to those exits, doubling the distance each iteration. Finding the
   entry offset of every split takes log2(n) iterations, where n is the largest file's split count.
3. The candidates reachable from a split's entry offset are its records.

Only offsets are shuffled, and each iteration processes about one row per split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError, JobRefused
from growthwatch.llm.tasks import map_batches, shard_count
from growthwatch.operators.joins import lookup
from growthwatch.storage.scratch import scratch_tables, stored

SPLIT_BYTES = 8 << 20
SPLITS_PER_TASK = 16

# Takes a file, its path and a byte range; returns the candidate offsets (ascending) and their successors.
Scanner = Callable[[pa.NativeFile, str, int, int], tuple[np.ndarray, np.ndarray]]

_LOCATION_COLUMNS = ["path", "offset"]


class BrokenChainError(JobRefused):
    """Raised when a file's records do not form an unbroken chain from start to end."""


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading inside a task, given its path as listed by Spark."""
    filesystem, fs_path = FileSystem.from_uri(quote(unquote(path), safe=":/@"))
    return filesystem.open_input_file(fs_path)


def create_file(uri: str) -> pa.NativeFile:
    """Create a file for writing inside a task. No compression is applied, regardless of the file extension."""
    filesystem, fs_path = FileSystem.from_uri(quote(uri, safe=":/@"))
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def jump_pointers(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the candidates reachable from `entry`, and the exit offset of each candidate's chain."""
    targets = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
    pointers = np.where(
        offsets[targets] == successors, targets, np.arange(len(offsets))
    )
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return reachable, successors[pointers]


def _single_row_batch(path: str, begin: int, **columns: np.ndarray) -> pa.RecordBatch:
    list_columns = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in columns.items()
    }
    return pa.record_batch({"path": [path], "begin": [begin], **list_columns})


def _list_candidates(
    splits: Iterator[pa.RecordBatch], scan: Scanner
) -> Iterator[pa.RecordBatch]:
    for batch in splits:
        for path, begin, end in zip(*batch.to_pydict().values()):
            with open_file(path) as file:
                offsets, successors = scan(file, path, begin, end)
            _, exits = jump_pointers(offsets, successors)
            yield _single_row_batch(
                path, begin, offsets=offsets, successors=successors, exits=exits
            )


def _filter_reachable(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in splits:
        for path, begin, offsets, successors, entry in zip(*batch.columns):
            offsets = offsets.values.to_numpy()
            successors = successors.values.to_numpy()
            reachable, _ = jump_pointers(offsets, successors, entry.as_py())
            yield _single_row_batch(
                path.as_py(),
                begin.as_py(),
                offsets=offsets[reachable],
                successors=successors[reachable],
            )


def _entries(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the entry `offset` and the `exit` of the valid chain for each split in which a record starts."""
    links = candidates.select("path", F.inline(F.arrays_zip("offsets", "exits"))).toDF(
        *_LOCATION_COLUMNS, "exit"
    )
    possible_entries = candidates.select(
        "path", F.explode(F.array_union("exits", F.expr("array(0L)"))).alias("offset")
    )
    initial_state = {"target": F.col("exit"), "reached": F.col("offset") == 0}
    pointers = links.join(
        possible_entries.distinct(), _LOCATION_COLUMNS, "left_semi"
    ).withColumns(initial_state)
    with scratch_tables(candidates.sparkSession) as materialize:
        for _ in range((max_splits - 1).bit_length()):
            pointers = materialize(pointers)
            next_hops = pointers.selectExpr(
                "path", "offset AS target", "target AS beyond"
            )
            reached_targets = pointers.filter("reached").selectExpr(
                "path", "target AS offset", "true AS arrived"
            )
            doubled = lookup(
                pointers.join(reached_targets, _LOCATION_COLUMNS, "left"),
                next_hops,
                ["path", "target"],
            )
            pointers = doubled.selectExpr(
                *_LOCATION_COLUMNS,
                "exit",
                "beyond AS target",
                "reached OR arrived IS NOT NULL AS reached",
            )
        return stored(pointers.filter("reached").select(*_LOCATION_COLUMNS, "exit"))


def _validate_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = files.join(
        entries.groupBy("path").agg(F.max("exit").alias("end")), "path", "left"
    ).fillna({"end": 0})
    if broken := chain_ends.filter("end <> size").orderBy("path").first():
        raise BrokenChainError(
            f"{broken.path} has no whole record at byte {broken.end}; salvage it to read those before"
        )


def find_verified_records(
    files: DataFrame,
    scan: Scanner,
    *,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Return record `offsets` and `successors` for each split of `files` (`path`, `size`) in which a record starts.

    Raises `BrokenChainError` if a file's chain does not reach the end of the file. With `salvage`, the
    records before the break are returned instead; anything after it is indistinguishable from payload data.
    """
    if split_bytes < 1:
        raise InvalidParameterError("a split needs at least one byte")
    files = files.filter("size > 0")
    total_bytes, max_file_bytes = files.agg(F.sum("size"), F.max("size")).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        shard_count(total_bytes, SPLITS_PER_TASK * SPLIT_BYTES),
    )
    split_starts = files.withColumn(
        "begin", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)"))
    )
    splits = split_starts.selectExpr(
        "path", "begin", f"least(begin + {split_bytes}, size) AS end"
    ).repartition(num_partitions)
    schema = (
        "path string, begin bigint, offsets array<bigint>, successors array<bigint>"
    )
    candidates = stored(
        map_batches(
            splits,
            partial(_list_candidates, scan=scan),
            f"{schema}, exits array<bigint>",
        )
    )

    entries = _entries(candidates, shard_count(max_file_bytes, split_bytes))
    if not salvage:
        _validate_chains(files, entries)
    split_entries = entries.selectExpr(
        "path", f"offset - offset % {split_bytes} AS begin", "offset AS entry"
    )
    candidates_with_entry = candidates.drop("exits").join(
        split_entries, ["path", "begin"]
    )
    return map_batches(
        candidates_with_entry.repartition(num_partitions), _filter_reachable, schema
    )
