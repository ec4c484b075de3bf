"""Incremental copies of tables that cannot be read as a file stream, such as a single file or a database table."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame

from growthwatch.errors import RunConflictError
from growthwatch.operators.checksums import tally
from growthwatch.sources.schemas import Schema, to_ddl
from growthwatch.storage.folders import Folder


class TableCopy:
    """An append-only copy of a table. Each sync that finds new rows adds one folder of about `num_files` files."""

    def __init__(self, folder: Folder, schema: Schema, num_files: int) -> None:
        self.folder = folder
        self.schema = schema
        self.files = num_files
        self._copied = tally(self.read()) if folder.names() else None

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(to_ddl(self.schema)).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def catch_up(self, table: DataFrame) -> None:
        """Append new source rows, including duplicates. Raise if any copied row was updated or deleted in the source."""
        if self._copied is None:
            self._copied = self._add(table, table.count())
        elif tally(table) != self._copied:
            if not self.read().exceptAll(table).isEmpty():
                raise RunConflictError(
                    f"rows of {self.folder.name} that the stream has counted are changed or gone; use a new workspace"
                )
            new_rows = table.exceptAll(self.read())
            row_count, checksum = self._add(new_rows, new_rows.count())
            self._copied = self._copied[0] + row_count, self._copied[1] + checksum

    def _add(self, df: DataFrame, row_count: int) -> tuple[int, int]:
        target = self.folder / uuid.uuid4().hex
        writer = df.write.option("maxRecordsPerFile", math.ceil(row_count / self.files))
        target.publish(lambda staged: writer.parquet(staged.path))
        return tally(target.read(self.schema))
