"""Parquet files bucketed by key, so that Spark can join and aggregate on that key without a shuffle.

Spark only supports bucketing for catalog tables. Folders are registered as external tables just
long enough to write or open them, so they need no metastore and can be read by any later
session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from growthwatch.errors import InvalidParameterError
from growthwatch.session import is_local
from growthwatch.sources.schemas import Schema, to_ddl
from growthwatch.storage.folders import Folder

_BUCKET_COUNT_FILE = "_buckets"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files are kept."""
    table_name = f"spark_catalog.default.growthwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """The bucketing columns and number of buckets. Each bucket is read by one task."""

    keys: Sequence[str]
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise InvalidParameterError("there must be at least one bucket")

    @classmethod
    def like_shuffles(cls, spark: SparkSession, keys: Sequence[str]) -> BucketSpec:
        """Use one bucket per shuffle partition, so that data shuffled on the same keys is co-partitioned."""
        conf_key = "spark.sql.shuffle.partitions"
        # Spark's default of 200 would produce hundreds of tiny files on a single machine.
        is_local_default = is_local(spark) and spark.conf.get(conf_key, None) is None
        num_buckets = (
            spark.sparkContext.defaultParallelism
            if is_local_default
            else int(spark.conf.get(conf_key))
        )
        return cls(
            keys,
            min(
                num_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    @classmethod
    def of(cls, folder: Folder, keys: Sequence[str]) -> BucketSpec | None:
        """Return the spec that a folder was written with, or None if it is not bucketed."""
        num_buckets = folder.read_note(_BUCKET_COUNT_FILE)
        return None if num_buckets is None else cls(keys, int(num_buckets))

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write one file per non-empty bucket, sorted by the keys."""
        writer = (
            df.repartition(self.count, *self.keys)
            .write.bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        with _temporary_table_name(folder.spark) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder.uri)
        folder.write_note(_BUCKET_COUNT_FILE, str(self.count))

    def read(
        self, folder: Folder, children: Sequence[str], schema: Schema
    ) -> DataFrame:
        """Read one or more subfolders, all written with this spec, as a single bucketed table."""
        pattern = children[0] if len(children) == 1 else f"{{{','.join(children)}}}"
        location = f"{folder.uri}/{pattern}".replace("\\", "\\\\").replace("'", "\\'")
        bucketing = f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
        with _temporary_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet {bucketing} LOCATION '{location}'"
            )
            return folder.spark.table(table_name)
