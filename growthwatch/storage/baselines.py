"""The first and latest snapshot per tax id, updated incrementally so that runs avoid scanning the history.

Each row is a *summary* of one tax id's snapshots: the `first`, the `latest`, and their count. Summaries
merge in any order, so a new version needs only the previous one and the latest run, whatever the history size.

A run may only compare against snapshots that predate it, but clock skew can produce future-dated ones.
A version therefore compacts snapshots up to a cutoff (`through`) into one summary per tax id, and keeps
a separate summary for each later timestamp until it is `due`.

The history remains the source of truth. A version records the revisions of its source runs and is
skipped once any of them changes, so neither a rollback nor a crash between saving and rolling
forward can leave a stale baseline. Any version can safely be deleted at any time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.concurrency import run_concurrently
from growthwatch.functions.dates import wall_clock
from growthwatch.functions.money import MONEY
from growthwatch.operators.joins import union_all
from growthwatch.operators.snapshots import baselines, snapshot_record
from growthwatch.storage.folders import Folder
from growthwatch.storage.history import HistoryTable

_SNAPSHOT_RECORD_TYPE = (
    f"struct<snapshot_ts timestamp_ntz, run_id string, seq bigint, total {MONEY}>"
)
_SUMMARY_SCHEMA = {
    "tax_id": "string",
    "due": "timestamp_ntz",
    "first": _SNAPSHOT_RECORD_TYPE,
    "latest": _SNAPSHOT_RECORD_TYPE,
    "snapshot_count": "bigint",
}
_COVERAGE_FILE = "_covers.json"

_Revisions = dict[str, str | None]


class _Version(NamedTuple):
    folder: Folder
    through: datetime
    revisions: _Revisions


def _to_snapshot_summaries(snapshots: DataFrame) -> DataFrame:
    record = snapshot_record().cast(_SNAPSHOT_RECORD_TYPE)
    valid_df = snapshots.filter(F.col("tax_id").isNotNull())
    return valid_df.select("tax_id", "snapshot_ts", record, record, F.lit(1)).toDF(
        *_SUMMARY_SCHEMA
    )


def _combined(summaries: DataFrame, *group_columns: Column) -> DataFrame:
    return summaries.groupBy("tax_id", *group_columns).agg(
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
        F.sum("snapshot_count").alias("snapshot_count"),
    )


def _find_uncovered_runs(revisions: _Revisions, version: _Version | None) -> list[str]:
    return [
        run_id for run_id in revisions if not version or run_id not in version.revisions
    ]


class BaselineTable:
    """Numbered versions of each metric's snapshot summaries, stored under `metric=<name>`."""

    def __init__(self, folder: Folder, history: HistoryTable) -> None:
        self.folder = folder
        self.history = history

    def read(self, metric: str, before: datetime | None = None) -> DataFrame:
        """Return the same result as `baselines` on the full history, scanning only runs that no version covers."""
        revisions = self.history.revisions(metric)
        cutoff = datetime.max if before is None else before - timedelta.resolution
        if (version := self._starting_point(metric, revisions, cutoff)) is None:
            return baselines(self.history.read_runs(metric, revisions), before)
        is_due = F.col("due") <= wall_clock(cutoff)
        summaries = self._spans(metric, revisions, version).filter(
            F.col("due").isNull() | is_due
        )
        # Usually nothing is due, which Parquet statistics reveal, and the stored rows need no re-aggregation.
        if version.revisions != revisions or not summaries.filter(is_due).isEmpty():
            summaries = _combined(summaries)
        return summaries.select(
            "tax_id",
            F.lit(metric).alias("metric"),
            F.col("first.total").alias("first_total"),
            F.col("first.snapshot_ts").alias("first_ts"),
            F.col("latest.total").alias("latest_total"),
            F.col("latest.snapshot_ts").alias("latest_ts"),
            "snapshot_count",
        )

    def backlog(self, metric: str, before: datetime) -> int:
        """Return the size in bytes of the history that `read` would scan because no version covers it."""
        revisions = self.history.revisions(metric)
        version = self._starting_point(metric, revisions, before - timedelta.resolution)
        return sum(
            self.history.size(metric, run_id)
            for run_id in _find_uncovered_runs(revisions, version)
        )

    def roll_forward(self, metric: str, cutoff: datetime) -> None:
        """Write a version that covers every stored run and is valid for runs after `cutoff`, unless one exists."""
        latest = next(self._versions(metric), None)
        if not (
            latest
            and latest.through >= cutoff
            and latest.revisions == self.history.revisions(metric)
        ):
            self.roll_over(metric, cutoff, {}, save=lambda: None)

    def roll_over(
        self,
        metric: str,
        cutoff: datetime,
        new_runs: Mapping[str, DataFrame],
        save: Callable[[], None],
    ) -> None:
        """Write a new version while `save` appends `new_runs` to the history, and commit it once both finish."""
        revisions = self.history.revisions(metric)
        latest = next(self._versions(metric), None)
        dfs = [
            _to_snapshot_summaries(df.withColumn("run_id", F.lit(run_id)))
            for run_id, df in new_runs.items()
        ]
        dfs.append(
            self._spans(
                metric, revisions, self._starting_point(metric, revisions, cutoff)
            )
        )
        compacted_df = _combined(
            union_all(dfs),
            F.when(F.col("due") > wall_clock(cutoff), F.col("due")).alias("due"),
        )
        version_number = int(latest.folder.name) + 1 if latest else 1
        with (
            self.folder / f"metric={metric}" / f"{version_number:010d}"
        ).committing() as version_dir:
            run_concurrently(
                version_dir.spark,
                [save, partial(compacted_df.write.parquet, version_dir.path)],
            )
            revisions |= {
                run_id: self.history.revision(metric, run_id) for run_id in new_runs
            }
            version_dir.write_note(
                _COVERAGE_FILE,
                json.dumps({"through": cutoff.isoformat(), "revisions": revisions}),
            )

    def follow_changes(self, metric: str, since: datetime = datetime.max) -> None:
        """Refresh the baselines after runs were rewritten. Does nothing if the metric has no versions.

        The result is valid for runs from `since` onward or after the latest version's cutoff.
        """
        if latest := next(self._versions(metric), None):
            self.roll_forward(metric, min(latest.through, since - timedelta.resolution))

    def _versions(self, metric: str) -> Iterator[_Version]:
        """Yield the stored versions, newest first."""
        metric_dir = self.folder / f"metric={metric}"
        for name in reversed(metric_dir.names()):
            coverage = json.loads((metric_dir / name).read_note(_COVERAGE_FILE))
            yield _Version(
                metric_dir / name,
                datetime.fromisoformat(coverage["through"]),
                coverage["revisions"],
            )

    def _starting_point(
        self, metric: str, revisions: _Revisions, cutoff: datetime
    ) -> _Version | None:
        """Return the latest version whose runs are all unchanged and that compacted nothing after `cutoff`."""
        candidates = (
            version
            for version in self._versions(metric)
            if version.revisions.items() <= revisions.items()
        )
        return next(
            (version for version in candidates if version.through <= cutoff), None
        )

    def _spans(
        self, metric: str, revisions: _Revisions, version: _Version | None
    ) -> DataFrame:
        """Return the version's summaries, plus one per snapshot from the runs it does not cover."""
        summaries = _to_snapshot_summaries(
            self.history.read_runs(metric, _find_uncovered_runs(revisions, version))
        )
        return (
            version.folder.read(_SUMMARY_SCHEMA).union(summaries)
            if version
            else summaries
        )
