"""Zero-copy import of a source table into the workspace."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.errors import MissingInputError
from growthwatch.operators.checksums import checksum, tally
from growthwatch.sources.schemas import SCHEMAS, empty_table
from growthwatch.storage.folders import Folder


@dataclass(frozen=True)
class PinnedTable:
    """A reference to a snapshot table, pinned to its state at import time.

    Attributes:
        table: Name of the source table.
        path: Path to its Parquet file or folder.
        files: Size and modification time of each file. If these are unchanged, the rows are assumed unchanged.
        last_id: Highest snapshot id. Used with `rows` and `checksum` to identify the pinned rows in other files.
    """

    table: str
    path: str
    files: dict[str, list[int]]
    last_id: int | None
    rows: int
    checksum: int

    @classmethod
    def of(cls, table: str, location: Folder) -> PinnedTable:
        files = location.files()
        df = location.read(SCHEMAS[table])
        last_id, row_count, table_checksum = df.agg(
            F.max("snapshot_id"), F.count("*"), checksum(*SCHEMAS[table])
        ).first()
        return cls(
            table, location.uri, files, last_id, row_count, int(table_checksum or 0)
        )

    @classmethod
    def parse(cls, metadata_json: str) -> PinnedTable:
        return cls(**json.loads(metadata_json))

    @property
    def note(self) -> str:
        return json.dumps(asdict(self))

    @property
    def size(self) -> int:
        """Total size of the pinned files in bytes."""
        return sum(size for size, _ in self.files.values())

    def read(
        self, spark: SparkSession, fallback_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the pinned rows, excluding any added since the import.

        If the original files have been rewritten, search the current files and then `fallback_df`,
        which requires a scan.
        """
        location = Folder(spark, self.path)
        schema = SCHEMAS[self.table]
        if not self.rows:
            return empty_table(spark, schema)
        files = location.files()
        if files == self.files:
            return location.read(schema)
        if all(
            files.get(name) == file_stats for name, file_stats in self.files.items()
        ):
            return location.read(
                schema, [re.sub(r"[][{}*?\\]", r"\\\g<0>", name) for name in self.files]
            )
        for candidate_df in (location.read(schema) if files else None, fallback_df):
            if candidate_df is not None:
                snapshots = candidate_df.filter(
                    F.col("snapshot_id") <= self.last_id
                ).select(*schema)
                if tally(snapshots) == (self.rows, self.checksum):
                    return snapshots
        raise MissingInputError(
            f"{self.path} no longer has the {self.rows} snapshots that the workspace took over from it; "
            "run history_import with a source that has them"
        )
