"""Folder operations and all-or-nothing writes on any file system that Spark supports.

While a folder is being written, a sibling marker file flags it as uncommitted, and deleting that
marker commits it. Nothing relies on atomic renames, which object stores do not provide. Each folder
must have only one writer at a time. Only markers, staging folders and temporary folders are ever
deleted, and only by the run that created them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from growthwatch.sources.schemas import Schema, to_ddl, empty_table

logger = logging.getLogger(__name__)

# Holds a folder's previous content between the two renames that replace it.
_OUTGOING = "_outgoing"
# Prefixed to a folder's name to form its marker file names. The dot hides them from Spark readers.
_UNFINISHED = ".unfinished."
_REPLACED = ".replaced."


class Folder:
    """A path with the file system operations that the DataFrame API lacks. `folder / name` returns a child."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def name(self) -> str:
        return self._location.getName()

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so that it also resolves outside Spark."""
        return self._file_system.makeQualified(self._location).toString()

    @cached_property
    def parent(self) -> Folder:
        return Folder(
            self.spark,
            self._file_system.makeQualified(self._location).getParent().toString(),
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_directory(self) -> bool:
        return self._file_system.isDirectory(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def _entries(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def names(self) -> list[str]:
        """Return the sorted names of visible, committed entries, or an empty list if the folder is missing."""
        entries = set(self._entries())
        return sorted(
            name
            for name in entries
            if not name.startswith(("_", ".")) and _UNFINISHED + name not in entries
        )

    def files(self) -> dict[str, list[int]]:
        """Map the relative path of each visible file at or under this path to its size and modification time."""
        if not self.exists():
            return {}
        file_stats = {}
        for status in self._file_system.listStatus(self._location):
            if (name := status.getPath().getName()).startswith(("_", ".")):
                continue
            if status.isDirectory():
                file_stats |= {
                    f"{name}/{subpath}": stats
                    for subpath, stats in (self / name).files().items()
                }
            else:
                file_stats[name] = [status.getLen(), status.getModificationTime()]
        return file_stats

    def read(self, schema: Schema, children: Iterable[str] | None = None) -> DataFrame:
        """Read the folder as Parquet. If `children` is given, only those entries are listed and read."""
        reader = self.spark.read.schema(to_ddl(schema))
        if children is None:
            return reader.parquet(self.path)
        paths = [(self / child).path for child in children]
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def write_bytes(self, content: bytes) -> None:
        """Create a small file at this path."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the content of the small file at this path."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small metadata file alongside the data."""
        (self / name).write_bytes(text.encode())

    def read_note(self, name: str) -> str | None:
        """Read a metadata file written by `write_note`, or return None if it is missing."""
        return (self / name).read_bytes().decode() if (self / name).exists() else None

    def temporary_child(self) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self / f"growthwatch-temporary-{uuid.uuid4().hex}"
        self._file_system.mkdirs(child._location)
        self._file_system.deleteOnExit(child._location)
        return child

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging folder next to this one. Anything left in it is deleted on exit."""
        staging_dir = self.parent / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._location, True)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target.parent._location)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        logger.info("stored %s", target.path)

    def publish(self, write: Callable[[Folder], None]) -> None:
        """Call `write` on a staging folder and rename it to this path, for readers that do not check markers."""
        with self.staging() as staging_dir:
            write(staging_dir)
            staging_dir.move_to(self)

    def _marker(self, prefix: str) -> Folder:
        return self.parent / (prefix + self.name)

    def _remove_marker(self) -> None:
        self._file_system.delete(self._location, False)

    def _set_aside(self, beside: Folder | None = None) -> None:
        """Archive anything at this path under `_superseded`."""
        if self.exists():
            timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
            self.move_to(
                (beside or self).parent / "_superseded" / timestamp / self.name
            )

    def is_under_way(self) -> bool:
        """Return whether the folder has an uncommitted write, either still running or interrupted."""
        return self._marker(_UNFINISHED).exists()

    def is_finished(self) -> bool:
        return self.exists() and not self.is_under_way()

    @contextmanager
    def under_way(self) -> Iterator[None]:
        """Mark the folder as uncommitted until the block succeeds, in this attempt or a retry."""
        marker = self._marker(_UNFINISHED)
        if marker.exists():
            yield
            marker._set_aside()
        else:
            marker.write_bytes(b"")
            yield
            marker._remove_marker()

    @contextmanager
    def committing(self) -> Iterator[Folder]:
        """Write this folder in place and commit on success. Output of an interrupted attempt is archived first."""
        if self.is_finished():
            raise FileExistsError(self.path)
        with self.under_way():
            self._set_aside()
            yield self
        logger.info("stored %s", self.path)

    def replace_with(self, staging_dir: Folder) -> None:
        """Replace this folder with a fully written one. The previous content is archived under `_superseded`.

        A partitioned write creates no folder for an empty partition, so a missing `staging_dir` is treated as empty.
        """
        self.recover()
        self._file_system.mkdirs(staging_dir._location)
        backup = self.parent / _OUTGOING / self.name
        replaced_marker = self._marker(_REPLACED)
        had_content = self.exists()
        try:
            if had_content:
                self.move_to(backup)
            with self.under_way():
                staging_dir.move_to(self)
                if had_content:
                    replaced_marker.write_bytes(b"")
        except BaseException:
            self.recover()
            raise
        if had_content:
            backup._set_aside(beside=self)
            replaced_marker._remove_marker()

    def _return_to(self, origin: Folder) -> None:
        """Roll back a rename, even one that moved only some of the files."""
        if not origin.exists():
            self.move_to(origin)
        elif self.is_directory():
            for name in self._entries():
                (self / name)._return_to(origin / name)

    def recover(self) -> None:
        """Recover from an interrupted replacement, restoring the previous content unless the new content is complete.

        Recovery is safe to rerun if it is itself interrupted.
        """
        backup = self.parent / _OUTGOING / self.name
        replaced_marker = self._marker(_REPLACED)
        is_complete = replaced_marker.exists()
        if self.is_under_way():
            if not is_complete:
                self._set_aside()
            self._marker(_UNFINISHED)._set_aside()
        if backup.exists():
            if not is_complete:
                backup._return_to(self)
            backup._set_aside(beside=self)
        if is_complete:
            replaced_marker._set_aside()

    def recover_children(self) -> None:
        """Recover every subfolder whose replacement was interrupted."""
        for name in (self / _OUTGOING).names():
            (self / name).recover()

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the folder with `df` as Parquet and return a DataFrame that reads the written files."""
        with self.staging() as staging_dir:
            df.write.partitionBy(*partition_by).parquet(staging_dir.path)
            self.replace_with(staging_dir)
        return self.read(dict(df.dtypes)).select(*df.columns)
