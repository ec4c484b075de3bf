"""Data access for jobs: the source tables, plus the state that earlier jobs stored in the workspace."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from growthwatch.errors import RunConflictError
from growthwatch.metrics import METRICS, Metric
from growthwatch.operators.companies import join_companies, with_state
from growthwatch.operators.evaluation import evaluate
from growthwatch.operators.joins import union_all
from growthwatch.operators.registry import client_batch
from growthwatch.operators.snapshots import IMPORTED_RUN_ID, as_history, baselines
from growthwatch.operators.totals import current_totals
from growthwatch.settings import Run
from growthwatch.sources.books import SourceTables, Source
from growthwatch.storage.workspace import Workspace

# Below this size, scanning a history twice is faster than running the extra jobs needed to avoid the second scan.
LONG_HISTORY_BYTES = 16 << 20


class DataContext:
    """Combined access to the source tables and the workspace.

    The source tables are read-only. The client registry and snapshot history are read from the source
    until a job imports them into the workspace, after which the workspace versions take precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        workspace: str | None = None,
        *,
        is_migrating: bool = False,
    ) -> None:
        self.spark = spark
        self.books = SourceTables(spark, source)
        self._workspace_path = workspace
        if workspace and not is_migrating and self.workspace.migration.is_under_way():
            raise RunConflictError(
                f"a migration of the tax ids in {workspace} has not finished; run tax_id_migration again"
            )

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace, opened lazily so that read-only jobs do not need a writable directory."""
        workspace = Workspace(self.spark, self._workspace_path)
        self._workspace_path = workspace.root.path
        return workspace

    def registry(self) -> DataFrame:
        """Return the client registry from the workspace, falling back to the source."""
        if self._workspace_path and self.workspace.registry.exists():
            return self.workspace.registry.read()
        return self.books["client_registry"]

    def import_registry(self) -> None:
        """Copy the source registry into the workspace, unless the workspace already has one."""
        if not self.workspace.registry.exists():
            self.workspace.registry.replace(self.books["client_registry"])

    def with_own_history(self, metrics: Sequence[Metric] = METRICS) -> list[Metric]:
        """Return the metrics whose history is managed by the workspace."""
        return [
            metric
            for metric in metrics
            if self._workspace_path and self.workspace.history.has_metric(metric.name)
        ]

    def _given_history(
        self, metrics: Sequence[Metric], workspace_metrics: Sequence[Metric]
    ) -> list[DataFrame]:
        source_metrics = [
            metric for metric in metrics if metric not in workspace_metrics
        ]
        return list(
            map(
                as_history,
                self.books.open(*[metric.snapshot_table for metric in source_metrics]),
                source_metrics,
            )
        )

    def history(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Return each metric's snapshot history from the workspace, falling back to the source."""
        workspace_metrics = self.with_own_history(metrics)
        workspace_histories = [
            self.workspace.history.read_metric(metric.name)
            for metric in workspace_metrics
        ]
        return union_all(
            [*self._given_history(metrics, workspace_metrics), *workspace_histories]
        )

    def baselines(
        self, metrics: Sequence[Metric] = METRICS, before: datetime | None = None
    ) -> DataFrame:
        """Return the first and latest snapshots in the history, using stored baselines where available."""
        workspace_metrics = self.with_own_history(metrics)
        baseline_dfs = [
            self.workspace.baselines.read(metric.name, before)
            for metric in workspace_metrics
        ]
        if source_histories := self._given_history(metrics, workspace_metrics):
            baseline_dfs.append(baselines(union_all(source_histories), before))
        return union_all(baseline_dfs)

    def import_history(self, metric: Metric) -> None:
        """Initialise the metric's workspace history from the source snapshots, unless it already exists.

        External files are pinned in place. Files inside the workspace, which its jobs may overwrite,
        and tables that are not file-based are copied.
        """
        if self.workspace.history.has_metric(metric.name):
            return
        files = self.books.files_of(metric.snapshot_table)
        if files and not files.uri.startswith(f"{self.workspace.root.uri}/"):
            self.workspace.history.pin(metric, files)
        else:
            snapshots = self.history([metric])
            self.workspace.history.add_run(
                metric.name, IMPORTED_RUN_ID, {}, lambda: snapshots
            )

    def has_backlog(self, metric: Metric, before: datetime) -> bool:
        """Return whether computing the metric's baselines requires scanning a large or database-backed history."""
        if self.with_own_history([metric]):
            return (
                self.workspace.baselines.backlog(metric.name, before)
                > LONG_HISTORY_BYTES
            )
        files = self.books.files_of(metric.snapshot_table)
        return (
            files.size() > LONG_HISTORY_BYTES
            if files
            else self.books.in_database(metric.snapshot_table)
        )

    def store_baselines(self, metric: Metric, before: datetime) -> None:
        """Import the metric's history and store the baselines for a run at the given time."""
        self.import_history(metric)
        self.workspace.baselines.roll_forward(
            metric.name, before - timedelta.resolution
        )

    def evaluation(
        self, metrics: Sequence[Metric], run: Run, *attributes: str
    ) -> DataFrame:
        """Compare each known company's totals with its baselines, including the company columns in `attributes`."""
        tables = [
            table
            for metric in metrics
            for table in (metric.snapshot_table, *metric.measured_tables)
        ]
        self.books.open("companies", *tables, period=run.period)
        totals = current_totals(self.books, metrics, run)
        enriched_totals = join_companies(
            totals, self.books["companies"], "tax_id", "short_name", *attributes
        )
        return evaluate(enriched_totals, self.baselines(metrics, run.run_time), run)

    def client_batch(self) -> DataFrame:
        """Build the batch of candidate registry rows from the companies table."""
        return client_batch(*self.books.open("companies", "municipalities", "states"))

    def with_state(self, df: DataFrame) -> DataFrame:
        """Add the `state_code` of each row's municipality."""
        return with_state(df, *self.books.open("municipalities", "states"))
