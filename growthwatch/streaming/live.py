"""Shared streaming utilities for reading tables as streams and applying each micro-batch exactly once."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from growthwatch.session import configured, is_local
from growthwatch.sources.books import SourceTables
from growthwatch.sources.schemas import SCHEMAS, to_ddl
from growthwatch.storage.folders import Folder
from growthwatch.storage.runs import write_once
from growthwatch.streaming.copies import TableCopy

# State is never evicted, so store it on disk rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark ignores a new file whose modification time is over a week older than the latest file's.
MAX_FILE_AGE = "36500d"
SPLIT_FILES_PER_BATCH = 3
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options for a stream.

    Attributes:
        batches: Approximate number of micro-batches to split the files into when not polling.
        max_files_per_batch: Maximum files per micro-batch. A large backlog may therefore need more than `batches`.
        poll_seconds: If set, keep running and poll for new files at this interval; otherwise stop once caught up.
    """

    batches: int = 3
    max_files_per_batch: int = 1_000
    poll_seconds: int | None = None

    def files_per_batch(self, num_files: int) -> int:
        if self.poll_seconds:
            return self.max_files_per_batch
        return max(
            1, min(math.ceil(num_files / self.batches), self.max_files_per_batch)
        )


DEFAULT_INGEST_OPTIONS = Pace()


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts, without overriding the session's own settings."""
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, configured(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    ):
        yield


class StreamingJob:
    """A streaming job with its own workspace folder for its checkpoint and tables.

    `settings` are the parameters that affect its results. Resuming with different ones raises `RunConflictError`.
    """

    def __init__(
        self,
        source_tables: SourceTables,
        folder: Folder,
        pace: Pace,
        **settings: object,
    ) -> None:
        self.books = source_tables
        self.spark = source_tables.spark
        self.folder = folder
        self.pace = pace
        self._copies: dict[str, TableCopy] = {}
        if settings:
            write_once(self.folder / "settings", settings)

    def feed(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame.

        A table stored as a folder is read in place, and new files are picked up as they are added.
        Any other table is copied, and new rows are synced to the copy at startup and on every poll.
        Each sync requires a full table scan, so store large tables as folders.
        """
        df = self.books[table]
        location = self.books.files_of(table)
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if location is None or not location.is_directory():
            copy = TableCopy(
                self.folder / "feeds" / table,
                SCHEMAS[table],
                self.pace.batches * SPLIT_FILES_PER_BATCH,
            )
            copy.catch_up(df)
            self._copies[table] = copy
            df = copy.read()
            location = copy.folder
            reader = reader.option("recursiveFileLookup", True)
        files_per_batch = self.pace.files_per_batch(len(df.inputFiles()))
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            .parquet(location.path)
            .select(*SCHEMAS[table])
        )

    def fixed(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` as a static table on first start, so it is not recomputed and stays the same across batches."""
        folder = self.folder / name
        if not folder.is_finished():
            with folder.committing():
                df.write.parquet(folder.path)
        return folder.read(dict(df.dtypes))

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows and a label that is reused only on replay."""
        checkpoint = self.folder / "checkpoint"
        may_be_replay = checkpoint.exists()

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            if may_be_replay:
                # Force evaluation: Spark only commits state for a consumed batch, and sinks skip batches they already have.
                batch_df.write.format("noop").mode("append").save()
                may_be_replay = False
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            process_batch(batch_df, f"{query_id}-{batch_id}")

        poll_seconds = self.pace.poll_seconds
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(
                **(
                    {"processingTime": f"{poll_seconds} seconds"}
                    if poll_seconds
                    else {"availableNow": True}
                )
            )
        )
        with _apply_state_store_settings(self.spark):
            query = writer.start()
        try:
            while (
                poll_seconds
                and self._copies
                and not query.awaitTermination(poll_seconds)
            ):
                for table, copy in self._copies.items():
                    copy.catch_up(self.books.reopen(table))
            query.awaitTermination()
        finally:
            query.stop()
