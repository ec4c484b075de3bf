"""Utilities for running this package's NumPy code in Spark tasks with bounded memory usage."""

from __future__ import annotations

import ctypes
import io
import math
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.llm.arrays import bounded_slices
from growthwatch.storage.scratch import new_temporary_folder

# Intermediate arrays use tens of bytes per byte of text, so text is processed in chunks of this size.
CHUNK_BYTES = 2 << 20

_applications_with_library: set[str] = set()
# malloc_trim is only available in glibc.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was imported from an archive they already have."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = new_temporary_folder(spark)
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri)
    _applications_with_library.add(context.applicationId)


def as_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `limit` bytes of `text`. An oversized row gets its own chunk."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def list_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by the element count of a numeric list column."""
    for batch in batches:
        for row_slice in bounded_slices(
            batch[column].value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES // 4
        ):
            yield batch[row_slice]


def _release_freed_memory() -> None:
    """Return memory from freed intermediate arrays to the operating system.

    Python workers are reused across tasks, and an executor may have several per core. Without this,
    each would retain its peak allocation, once for NumPy and again for Arrow.
    """
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(ctypes.c_size_t(0))


def apply_to_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to a text column as an Arrow UDF, passing it chunks of binary values."""
    ship_library(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(texts).to_numpy(), limit)
        results = pa.concat_arrays([function(texts[row_slice]) for row_slice in slices])
        _release_freed_memory()
        return results

    return F.arrow_udf(apply_in_chunks, result_type)(as_bytes(text))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `function`."""
    ship_library(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def map_shards(
    rows: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `function` to each `shard` group. The caller must ensure that shard sizes are bounded.

    Shards are compute-heavy relative to their size, so they are assigned to partitions round-robin.
    By default, Spark would coalesce partitions, and hash partitioning would give some twice as many shards as others.
    """
    ship_library(rows.sparkSession)

    def process_shard(shard: pa.Table) -> pa.Table:
        result = function(shard)
        _release_freed_memory()
        return result

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = rows.withColumn(
        "shard", F.col("shard").cast("int")
    ).repartitionById(num_partitions, "shard")
    return partitioned_df.groupBy("shard").applyInArrow(process_shard, schema)


def shard_count(total: int | None, per_shard: int) -> int:
    """Return the number of shards needed to keep the average shard size at or below `per_shard`."""
    return max(1, math.ceil((total or 0) / per_shard))


def shard_by_hash(num_shards: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic shard id in [0, num_shards)."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_shards))
