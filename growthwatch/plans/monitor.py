"""Monitoring run for a single metric: evaluate totals, write the audit log, queue alerts and save snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from enum import StrEnum
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.concurrency import beside, run_concurrently
from growthwatch.errors import InvalidParameterError
from growthwatch.functions.dates import wall_clock
from growthwatch.functions.growth import NO_HISTORY
from growthwatch.functions.text import audit_line
from growthwatch.metrics import Metric
from growthwatch.operators.digests import build_digest_document
from growthwatch.operators.evaluation import BaselineRule, alerts
from growthwatch.operators.snapshots import IMPORTED_RUN_ID, build_snapshots, registered
from growthwatch.plans.office import DataContext
from growthwatch.settings import Run
from growthwatch.storage.runs import RunTable, write_once
from growthwatch.storage.scratch import materialize

logger = logging.getLogger(__name__)


class SnapshotSavePolicy(StrEnum):
    """Controls which totals a run appends to the snapshot history."""

    NONE = "none"
    ALERTED = "alerted"
    KNOWN = "known"
    ALL = "all"


class Monitor:
    """Executes a run as idempotent steps: each stores its output under the run id and is skipped if that output exists.

    Later steps read the stored evaluation rather than the source. An interrupted run is resumed by
    rerunning it, and the totals it saves match those it reported, even if the source has since changed.
    """

    def __init__(
        self,
        context: DataContext,
        metric: Metric,
        run: Run,
        rules: Sequence[BaselineRule] = (BaselineRule.PREVIOUS,),
    ) -> None:
        if run.run_id == IMPORTED_RUN_ID:
            raise InvalidParameterError(
                f"the run id {IMPORTED_RUN_ID!r} is kept for the snapshots taken over from the books"
            )
        self.office = context
        self.workspace = context.workspace
        self.metric = metric
        self.run = run
        self.rules = sorted(set(map(BaselineRule, rules)))
        self._settings = vars(run)
        self._alert_settings = {**self._settings, "rules": ",".join(self.rules)}

    def execute(self, save_policy: SnapshotSavePolicy) -> None:
        """Run all pending steps. No alerts are queued if there are no rules.

        Snapshots are saved last because they become the next run's baseline, so any alert not yet
        queued by then would be lost.
        """
        save_policy = SnapshotSavePolicy(save_policy)
        self.check_inputs(save_policy)
        self.evaluate(save_policy)
        spark = self.office.spark
        with beside(spark, self.write_audit_log), beside(
            spark, self.hand_off
        ) as wait_for_alerts:
            self.save(save_policy, wait_for_alerts)

    def check_inputs(self, save_policy: SnapshotSavePolicy) -> None:
        """Fail before any write if a table required by a pending step is missing or has the wrong column types."""
        if save_policy is SnapshotSavePolicy.ALERTED and not self.rules:
            raise InvalidParameterError(
                "saving the alerted totals takes at least one rule"
            )
        tables = [self.metric.snapshot_table]
        if not self._has_stored(self.workspace.evaluations):
            tables += ["companies", *self.metric.measured_tables]
        if self.rules and not self._has_stored(self.workspace.outbox):
            tables.append("alert_routes")
        if self.metric.registered_only and save_policy is not SnapshotSavePolicy.NONE:
            tables.append("client_registry")
        self.office.books.open(*tables, period=self.run.period)

    def _has_stored(self, table: RunTable) -> bool:
        return table.has_run(self.metric.name, self.run.run_id)

    def stored(self, table: RunTable) -> DataFrame:
        """Read this run's output from a workspace table."""
        return table.read_run(self.metric.name, self.run.run_id)

    def evaluate(
        self, save_policy: SnapshotSavePolicy = SnapshotSavePolicy.NONE
    ) -> None:
        """Compare the current totals with the snapshots written before the run.

        Saving snapshots reuses the baselines, so a run that saves persists them first if they are expensive to compute.
        """
        reuses_baselines = (
            save_policy is not SnapshotSavePolicy.NONE
            and not self._has_stored(self.workspace.evaluations)
        )
        if reuses_baselines and self.office.has_backlog(self.metric, self.run.run_time):
            self.office.store_baselines(self.metric, self.run.run_time)
        self.workspace.evaluations.add_run(
            self.metric.name,
            self.run.run_id,
            self._settings,
            lambda: self.office.evaluation([self.metric], self.run),
        )

    def write_audit_log(self) -> None:
        """Write one audit log line per evaluated total."""

        def build_audit_lines() -> DataFrame:
            return self.stored(self.workspace.evaluations).withColumn(
                "line", audit_line(self.metric.total_type)
            )

        self.workspace.audit_log.add_run(
            self.metric.name, self.run.run_id, self._settings, build_audit_lines
        )

    def write_alerts(self) -> None:
        """Write one alert row per evaluated total and triggered rule."""

        def build_alerts() -> DataFrame:
            return alerts(
                self.stored(self.workspace.evaluations), self.run.threshold, self.rules
            )

        self.workspace.alerts.add_run(
            self.metric.name, self.run.run_id, self._alert_settings, build_alerts
        )

    def write_digest(self) -> DataFrame | None:
        """Write the HTML alert digest and return its outbox message, or None if there are no alerts or no route."""
        run_alerts = self.stored(self.workspace.alerts)
        route = self.office.books["alert_routes"].filter(
            F.col("metric") == self.metric.name
        )
        alert_count, is_route_missing = run_concurrently(
            self.office.spark, [run_alerts.count, route.isEmpty]
        )
        if not alert_count:
            return None
        if is_route_missing:
            logger.warning(
                "%s has %d alerts but no route, so no message is queued",
                self.metric.name,
                alert_count,
            )
            return None
        digest = self.workspace.digest(self.metric.name, self.run.run_id)
        document = build_digest_document(
            run_alerts, route, self.metric, labelled=len(self.rules) > 1
        )
        write_once(digest, self._alert_settings, document.write.text)
        return route.withColumns(
            {
                "recipients": F.array_compact("recipients"),
                "alert_count": F.lit(alert_count).cast("bigint"),
                "body_ref": F.lit(digest.path),
            }
        )

    def hand_off(self) -> None:
        """Write the alerts and their digest before queuing the outbox message that references the digest."""
        if not self.rules:
            return
        self.write_alerts()
        if (
            not self._has_stored(self.workspace.outbox)
            and (message := self.write_digest()) is not None
        ):
            self.workspace.outbox.add_run(
                self.metric.name, self.run.run_id, self._alert_settings, lambda: message
            )

    def _snapshots(self, save_policy: SnapshotSavePolicy) -> DataFrame:
        """Build snapshot rows for the totals selected by the save policy. The result is deterministic if recomputed."""
        evaluations = self.stored(self.workspace.evaluations)
        if save_policy is SnapshotSavePolicy.ALERTED:
            evaluations = evaluations.filter(
                reduce(or_, (rule.fires(self.run.threshold) for rule in self.rules))
            )
        elif save_policy is SnapshotSavePolicy.KNOWN:
            evaluations = evaluations.filter(F.col("outcome") != NO_HISTORY)
        if self.metric.registered_only:
            clients = self.office.registry().select("tax_id")
            # Materialize a database-backed registry: unlike files, it may return different rows on each read.
            evaluations = registered(
                evaluations, clients if clients.inputFiles() else materialize(clients)
            )
        return build_snapshots(evaluations, self.metric, wall_clock(self.run.run_time))

    def save(
        self, save_policy: SnapshotSavePolicy, wait: Callable[[], None] = lambda: None
    ) -> None:
        """Append the selected totals to the history after `wait` returns, and update the baselines to include them."""
        if save_policy is SnapshotSavePolicy.NONE:
            return
        workspace = self.workspace
        metric = self.metric.name
        run = self.run
        settings = {
            **(
                self._alert_settings
                if save_policy is SnapshotSavePolicy.ALERTED
                else self._settings
            ),
            "save": save_policy.value,
        }
        get_snapshots = cache(partial(self._snapshots, save_policy))

        def append_snapshots() -> None:
            wait()
            workspace.history.add_run(metric, run.run_id, settings, get_snapshots)

        if run.run_id in workspace.history.run_ids(metric):
            append_snapshots()
            workspace.baselines.roll_forward(metric, run.run_time)
        else:
            run_concurrently(
                self.office.spark,
                [partial(self.office.import_history, self.metric), get_snapshots],
            )
            workspace.baselines.roll_over(
                metric, run.run_time, {run.run_id: get_snapshots()}, append_snapshots
            )


def execute_concurrently(
    context: DataContext,
    metrics: Sequence[Metric],
    run: Run,
    save_policy: SnapshotSavePolicy,
    concurrent_task: Callable[[], None] | None = None,
) -> list[Monitor]:
    """Run monitors for several metrics concurrently. They share the source tables and write to separate directories.

    `concurrent_task` runs alongside the evaluations and completes before any alerts are queued or snapshots saved.
    """
    monitors = [Monitor(context, metric, run) for metric in metrics]
    for monitor in monitors:
        monitor.check_inputs(save_policy)
    if concurrent_task:
        run_concurrently(
            context.spark,
            [
                concurrent_task,
                *(partial(monitor.evaluate, save_policy) for monitor in monitors),
            ],
        )
    run_concurrently(
        context.spark, [partial(monitor.execute, save_policy) for monitor in monitors]
    )
    return monitors
