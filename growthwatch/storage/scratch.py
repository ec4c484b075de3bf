"""Intermediate data, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.session import configured, is_local
from growthwatch.storage.folders import Folder

# Upstream shuffle files are not needed once a table is written, so free their disk space immediately.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unconfigured only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise InvalidParameterError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="growthwatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique, unused path under the shared root."""
    return Folder(spark, _get_shared_root(spark)) / f"growthwatch-{uuid.uuid4().hex}"


def new_temporary_folder(spark: SparkSession) -> Folder:
    """Return a new folder under the shared root that is deleted when the application exits."""
    return Folder(spark, _get_shared_root(spark)).temporary_child()


def _materialize_as_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    target = folder / uuid.uuid4().hex
    with configured(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(target.path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a temporary Parquet table that lasts until the application exits.

    Unlike a checkpoint, the table is computed once, is compressed, and supports column pruning.
    """
    return _materialize_as_parquet(rows, new_temporary_folder(rows.sparkSession))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage with a reliable checkpoint, which survives executor loss."""
    _get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_position(rows: DataFrame) -> DataFrame:
    """Materialize the rows with a unique `position` column. Used as the last sort key, it prevents skew from ties."""
    return materialize(rows.withColumn("position", F.monotonically_increasing_id()))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a scratch table and reads it back. The tables are deleted on exit.

    Intended for iterative self-joins. A checkpoint inherits its plan's size estimate, which would
    be squared on every iteration, whereas a table's size comes from its files.
    """
    with new_scratch_folder(spark).staging() as folder:
        yield partial(_materialize_as_parquet, folder=folder)
