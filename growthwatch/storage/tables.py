"""Parquet tables with snapshot reads and idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.settings import validate_folder_name
from growthwatch.sources.schemas import Schema, to_ddl, empty_table
from growthwatch.storage.buckets import BucketSpec
from growthwatch.storage.folders import Folder

_FULL = "full"
_CHANGES = "changes"


class _Version(NamedTuple):
    number: str
    kind: str
    label: str

    @property
    def folder_name(self) -> str:
        return "-".join(self)


class _VersionLog:
    """Tracks all version labels and the active versions: the latest full version and the deltas after it."""

    def __init__(self, versions: Iterable[_Version]) -> None:
        self.labels: dict[str, None] = {}
        self.in_force: list[_Version] = []
        for version in versions:
            self.add(version)

    def add(self, version: _Version) -> None:
        self.labels[version.label] = None
        if version.kind == _FULL:
            self.in_force.clear()
        self.in_force.append(version)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as immutable, numbered version folders.

    A version holds either the full table or a delta, so an upsert writes only its own rows and an
    interrupted write leaves earlier versions readable. Each write has a label that serves as an
    idempotency key: known labels are skipped, so replaying a batch is a no-op. After every
    `check_every` upserts, the table checks whether to compact the deltas into a new full version.
    """

    def __init__(
        self, folder: Folder, schema: Schema, keys: Sequence[str], check_every: int = 16
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.check_every = check_every
        self._remembered: _VersionLog | None = None

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache the version log so that write cost does not grow with the table's history. Assumes a single writer."""
        self._remembered = self._log()
        try:
            yield
        finally:
            self._remembered = None

    def exists(self) -> bool:
        return bool(self._log().in_force)

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return list(self._log().labels)

    def read(self) -> DataFrame:
        """Read the current rows, or an empty DataFrame if never written. Later writes do not affect the result."""
        versions = self._versions_in_force()
        if not versions:
            return empty_table(self.folder.spark, self.schema)
        df = self._scan(
            versions, {**self.schema, "_withdrawn": "boolean", "_version": "int"}
        )
        if len(versions) > 1:
            agg_exprs = [
                self._combined(name).cast(data_type).alias(name)
                for name, data_type in self.schema.items()
                if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(
                *agg_exprs, F.max_by("_withdrawn", "_version").alias("_withdrawn")
            )
        return df.filter(~F.col("_withdrawn")).select(*self.schema)

    def written_as(self, label: str) -> DataFrame:
        """Read the rows written under the given label."""
        (name,) = (
            name
            for name in self.folder.names()
            if _Version(*name.split("-", 2)).label == label
        )
        return (self.folder / name).read(self.schema)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from `read()`."""
        self._write(df, _FULL, label or uuid.uuid4().hex, F.lit(False))

    def upsert(self, df: DataFrame, label: str, withdraw: Column | None = None) -> None:
        """Insert or update one row per key. Where `withdraw` is true, delete the key instead."""
        self._write(df, _CHANGES, label, F.lit(False) if withdraw is None else withdraw)
        if self._needs_compacting():
            self.replace(self.read())

    def _combined(self, column: str) -> Column:
        """Return the aggregate expression that merges a key's values across the active versions."""
        return F.max_by(column, "_version")

    def _needs_compacting(self) -> bool:
        """Check whether the deltas have reached the size of the base version. This threshold bounds write amplification."""
        base, *deltas = self._versions_in_force()
        if not deltas or len(deltas) % self.check_every:
            return False
        return sum(version.size() for version in deltas) >= base.size()

    def _write(self, df: DataFrame, kind: str, label: str, is_deleted: Column) -> None:
        log = self._log()
        if label in log.labels:
            return
        number = int(log.in_force[-1].number) + 1 if log.in_force else 1
        version = _Version(f"{number:010d}", kind, validate_folder_name(label))
        columns = [
            F.col(name).cast(data_type) for name, data_type in self.schema.items()
        ]
        output_df = df.select(
            *columns,
            is_deleted.eqNullSafe(True).alias("_withdrawn"),
            F.lit(number).alias("_version"),
        )
        base = (
            self.folder / log.in_force[0].folder_name
            if log.in_force and kind == _CHANGES
            else None
        )
        with (self.folder / version.folder_name).committing() as target:
            self._store(output_df, target, base)
        log.add(version)

    def _scan(self, versions: Sequence[Folder], schema: Schema) -> DataFrame:
        return self.folder.spark.read.schema(to_ddl(schema)).parquet(
            *[version.path for version in versions]
        )

    def _store(self, df: DataFrame, version: Folder, base: Folder | None) -> None:
        """Write a version's files. `base` is the first active version, or None if this version becomes the base."""
        df.write.parquet(version.path)

    def _log(self) -> _VersionLog:
        return self._remembered or _VersionLog(
            _Version(*name.split("-", 2)) for name in self.folder.names()
        )

    def _versions_in_force(self) -> list[Folder]:
        return [self.folder / version.folder_name for version in self._log().in_force]


class BucketedTable(KeyedTable):
    """A keyed table whose versions are all bucketed by key with the same layout.

    Deltas are merged within each bucket, so reading the table or joining on its key does not shuffle it.
    """

    def _scan(self, versions: Sequence[Folder], schema: Schema) -> DataFrame:
        if spec := BucketSpec.of(versions[0], self.keys):
            return spec.read(
                self.folder, [version.name for version in versions], schema
            )
        return super()._scan(versions, schema)

    def _store(self, df: DataFrame, version: Folder, base: Folder | None) -> None:
        # A table created without bucketing becomes bucketed at its next full version.
        if spec := (
            BucketSpec.of(base, self.keys)
            if base
            else BucketSpec.like_shuffles(version.spark, self.keys)
        ):
            spec.write(df, version)
        else:
            super()._store(df, version, base)


class SumTable(KeyedTable):
    """A keyed table of counts and sums, where an upsert increments a key's values without reading them."""

    def _combined(self, column: str) -> Column:
        return F.sum(column)


class BatchLog:
    """An append-only table with one partition per batch, so replaying a batch is a no-op."""

    def __init__(self, folder: Folder, schema: Schema) -> None:
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        target = self.folder / f"batch={label}"
        if not target.is_finished():
            with target.committing():
                df.select(*self.schema).write.parquet(target.path)
        return target.read(self.schema)

    def labels(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self.folder.names()]

    def read(self) -> DataFrame:
        return self.read_with_labels().drop("batch")

    def read_with_labels(self) -> DataFrame:
        """Read all rows, with each row's batch label in a `batch` column."""
        return self.folder.read({**self.schema, "batch": "string"}, self.folder.names())

    def read_batches(self, labels: Iterable[str]) -> DataFrame:
        """Read one or more batches without listing the other partitions."""
        paths = [(self.folder / f"batch={label}").path for label in labels]
        return self.folder.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
