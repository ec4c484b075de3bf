"""Employee and leave tables, bucketed on the same key so they can be joined without a shuffle."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from growthwatch.concurrency import run_concurrently
from growthwatch.session import configured
from growthwatch.settings import LoadMode
from growthwatch.sources.schemas import EMPLOYEE_KEY, SCHEMAS
from growthwatch.storage.buckets import BucketSpec
from growthwatch.storage.folders import Folder
from growthwatch.storage.scratch import scratch_tables

# Maps each payroll table to the columns that uniquely identify a row.
PAYROLL_TABLES = {
    "employees": EMPLOYEE_KEY,
    "employee_leaves": list(SCHEMAS["employee_leaves"]),
}
# By default, Spark ignores bucketing when a join has keys beyond the bucket columns.
_BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_LOAD_TIME_FILE = "_delivered"


class Payroll:
    """Payroll tables stored as numbered loads. The active loads are the latest full load and later incremental ones.

    Tables are bucketed by both company and employee, so a large company does not cause skew. Leave
    records are deduplicated, which does not affect headcounts and prevents duplicates from skewing
    a single bucket.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def exists(self) -> bool:
        return bool(self.folder.names())

    def delivered_at(self) -> datetime:
        """Return the time of the latest load, or `datetime.min` if nothing has been loaded."""
        names = self.folder.names()
        return (
            datetime.fromisoformat((self.folder / names[-1]).read_note(_LOAD_TIME_FILE))
            if names
            else datetime.min
        )

    def read(self, table: str) -> DataFrame:
        """Read a payroll table. Later loads do not affect the returned DataFrame."""
        loads = self._in_force()
        return self._buckets(loads).read(
            self.folder, [f"{name}/{table}" for name in loads], SCHEMAS[table]
        )

    def replace(
        self, employees: DataFrame, leaves: DataFrame, num_buckets: int | None = None
    ) -> None:
        """Replace both tables with a full load of the given rows."""
        spark = self.folder.spark
        spec = (
            BucketSpec.like_shuffles(spark, EMPLOYEE_KEY)
            if num_buckets is None
            else BucketSpec(EMPLOYEE_KEY, num_buckets)
        )
        self._store(LoadMode.WHOLE, spec, [employees, leaves.distinct()])

    def add(self, employees: DataFrame, leaves: DataFrame) -> None:
        """Append employees and leave records that are not already stored. Only the incoming rows are shuffled."""
        spark = self.folder.spark
        with configured(spark, _BUCKET_JOIN_SETTINGS), scratch_tables(spark) as store:
            new_dfs = [
                store(self.lacking(table, df))
                for table, df in zip(PAYROLL_TABLES, (employees, leaves))
            ]
            if not all(df.isEmpty() for df in new_dfs):
                self._store(
                    LoadMode.INCREMENT, self._buckets(self._in_force()), new_dfs
                )

    def lacking(self, table: str, df: DataFrame) -> DataFrame:
        """Return the distinct rows of `df` whose keys are not yet in the given table."""
        incoming = df.distinct()
        existing = self.read(table)
        conditions = [
            incoming[name].eqNullSafe(existing[name])
            for name in PAYROLL_TABLES[table][len(EMPLOYEE_KEY) :]
        ]
        return incoming.join(
            existing,
            [*(incoming[key] == existing[key] for key in EMPLOYEE_KEY), *conditions],
            "left_anti",
        )

    def _in_force(self) -> list[str]:
        names = self.folder.names()
        return names[
            max(
                index
                for index, name in enumerate(names)
                if name.endswith(LoadMode.WHOLE)
            ) :
        ]

    def _buckets(self, loads: list[str]) -> BucketSpec:
        return BucketSpec.of(self.folder / loads[0] / "employees", EMPLOYEE_KEY)

    def _store(
        self, load_mode: LoadMode, spec: BucketSpec, dfs: list[DataFrame]
    ) -> None:
        load_number = (
            max(
                (int(name.partition("-")[0]) for name in self.folder.names()), default=0
            )
            + 1
        )
        with (self.folder / f"{load_number:010d}-{load_mode}").committing() as target:
            writes = [
                partial(spec.write, df, target / table)
                for table, df in zip(PAYROLL_TABLES, dfs)
            ]
            run_concurrently(target.spark, writes)
            target.write_note(_LOAD_TIME_FILE, datetime.now().isoformat())
