"""Resolve and load a job's input tables from any supported location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from os import PathLike
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from growthwatch.concurrency import run_concurrently
from growthwatch.errors import MissingInputError
from growthwatch.metrics import MONEY_METRICS
from growthwatch.settings import Period
from growthwatch.sources.database import Database
from growthwatch.sources.schemas import (
    OPTIONAL_TABLES,
    SCHEMAS,
    validate_schema,
    empty_table,
)
from growthwatch.storage.folders import Folder
from growthwatch.storage.payroll import PAYROLL_TABLES
from growthwatch.storage.workspace import Workspace

CATALOG_PREFIX = "catalog:"
WORKSPACE_PREFIX = "workspace:"

# One of: a folder with a `<table>.parquet` file or folder per table, a Spark catalog schema
# (`catalog:<schema>`), a workspace's ledger and payroll (`workspace:<folder>`), a database, or
# a mapping of table names to DataFrames.
Location = str | PathLike | Database | Mapping[str, DataFrame]
# One or more locations. Each table is read from the first location that contains it.
Source = Location | Sequence[Location]

_METRIC_BY_TABLE = {metric.document_table: metric for metric in MONEY_METRICS}


class _Table(NamedTuple):
    rows: DataFrame
    files: Folder | None
    in_database: bool = False


def _locations(source: Source) -> list[Location]:
    return list(source) if isinstance(source, (list, tuple)) else [source]


def _is_workspace(location: Location) -> bool:
    return isinstance(location, str) and location.startswith(WORKSPACE_PREFIX)


def overlay_workspace(workspace: Workspace, source: Source) -> Source:
    """Return a source in which the workspace's ledger and payroll tables take precedence."""
    return [WORKSPACE_PREFIX + workspace.root.path, *_locations(source)]


class SourceTables:
    """Access to source tables by name, e.g. `tables["companies"]`, with lazy loading and schema validation."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._locations = _locations(source)
        self._reads_by_period = any(
            isinstance(location, Database) or _is_workspace(location)
            for location in self._locations
        )
        self._opened: dict[tuple[str, Period | None], _Table] = {}

    def __getitem__(self, table: str) -> DataFrame:
        return self.open(table)[0]

    def open(self, *tables: str, period: Period | None = None) -> list[DataFrame]:
        """Open tables concurrently, failing fast on a missing table or schema mismatch.

        `period` is a pruning hint: a ledger reads only the matching months, and a database partitions
        only the matching rows across connections. The caller must still filter by date.
        """
        return [table.rows for table in self._open(tables, period)]

    def documents(self, table: str, period: Period | None) -> DataFrame:
        """Return a document table containing at least the rows dated within the period."""
        return self.open(table, period=period)[0]

    def reopen(self, table: str) -> DataFrame:
        """Reload the table to pick up any file changes since it was opened."""
        self._opened.pop((table, None), None)
        return self[table]

    def files_of(self, table: str, period: Period | None = None) -> Folder | None:
        """Return the table's Parquet file or folder, or None for other source types."""
        return self._open([table], period)[0].files

    def in_database(self, table: str) -> bool:
        return self._open([table], None)[0].in_database

    def _open(self, tables: Sequence[str], period: Period | None) -> list[_Table]:
        cache_keys = [
            (
                table,
                period if self._reads_by_period and table in _METRIC_BY_TABLE else None,
            )
            for table in tables
        ]
        uncached_keys = [
            key for key in dict.fromkeys(cache_keys) if key not in self._opened
        ]
        self._opened.update(
            zip(
                uncached_keys,
                run_concurrently(
                    self.spark, [partial(self._find, *key) for key in uncached_keys]
                ),
            )
        )
        return [self._opened[key] for key in cache_keys]

    def _find(self, table: str, period: Period | None) -> _Table:
        for location in self._locations:
            table_path = None
            if isinstance(location, Database):
                df = (
                    location.read(self.spark, table, period)
                    if location.has_table(self.spark, table)
                    else None
                )
            elif isinstance(location, Mapping):
                df = location.get(table)
            elif _is_workspace(location):
                df = self._in_workspace(
                    Workspace(self.spark, location.removeprefix(WORKSPACE_PREFIX)),
                    table,
                    period,
                )
            elif str(location).startswith(CATALOG_PREFIX):
                df = self._in_catalog(str(location).removeprefix(CATALOG_PREFIX), table)
            else:
                table_path = Folder(self.spark, location) / f"{table}.parquet"
                df = self._in_files(table_path, table)
            if df is not None:
                return _Table(
                    validate_schema(table, df),
                    table_path,
                    isinstance(location, Database),
                )
        if table in OPTIONAL_TABLES:
            return _Table(empty_table(self.spark, SCHEMAS[table]), None)
        raise MissingInputError(
            f"the source has no table {table}"
            + (f" that covers {period}" if period else "")
        )

    def _in_workspace(
        self, workspace: Workspace, table: str, period: Period | None
    ) -> DataFrame | None:
        if not workspace.root.exists():
            raise MissingInputError(
                f"the workspace {workspace.root.path} does not exist"
            )
        if table in _METRIC_BY_TABLE:
            return workspace.ledger.documents(_METRIC_BY_TABLE[table], period)
        return (
            workspace.payroll.read(table)
            if table in PAYROLL_TABLES and workspace.payroll.exists()
            else None
        )

    def _in_catalog(self, schema: str, table: str) -> DataFrame | None:
        # `listTables` raises if the schema does not exist, so a typo is not mistaken for an empty history.
        matches = self.spark.catalog.listTables(schema, table)
        if not any(entry.namespace for entry in matches):
            return None
        # The session's cached file listing may be stale if other writers have appended to the table.
        self.spark.catalog.refreshTable(f"{schema}.{table}")
        return self.spark.table(f"{schema}.{table}")

    def _in_files(self, table_path: Folder, table: str) -> DataFrame | None:
        if not table_path.exists():
            if not table_path.parent.exists():
                raise MissingInputError(
                    f"the source folder {table_path.parent.path} does not exist"
                )
            return None
        try:
            return self.spark.read.parquet(table_path.path)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # A folder with no data files yet has no schema to infer, so use the declared schema.
            return table_path.read(SCHEMAS[table])
