"""Documents partitioned by metric and month, so that each month can be read or overwritten independently."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import RunConflictError
from growthwatch.metrics import MONEY_METRICS, Metric
from growthwatch.operators.checksums import checksum
from growthwatch.operators.joins import union_all
from growthwatch.settings import Period, format_compact_timestamp
from growthwatch.sources.schemas import SCHEMAS
from growthwatch.storage.folders import Folder

LOADED = "loaded"
UNKNOWN_COMPANY = "unknown_company"
LEDGER_SCHEMA = {
    **SCHEMAS["sales_docs"],
    "outcome": "string",
    "metric": "string",
    "month_start": "date",
}

# Holds the timestamp of the load that wrote a partition. A full load writes it to the metric's folder.
_LOAD_METADATA_FILE = "_load"
_CONFIRMATIONS = "_confirmed"


class MonthStats(NamedTuple):
    """A month's row count and checksums as of `loads`. `listed_checksum` covers only documents of known companies."""

    metric: str
    month_start: str | None
    loads: list[str]
    rows: int = 0
    checksum: int = 0
    listed_checksum: int = 0


def _month_partition_name(month: date | str | None) -> str:
    return f"month_start={month or '__HIVE_DEFAULT_PARTITION__'}"


def _parse_partition_month(partition: str) -> str | None:
    return (
        None
        if partition.endswith(_month_partition_name(None))
        else partition.rpartition("=")[2]
    )


class Ledger:
    """Two identically partitioned datasets: usable rows, and rejected rows with any other `outcome`."""

    def __init__(self, usable: Folder, set_aside: Folder) -> None:
        self._halves = {"usable=false": set_aside, "usable=true": usable}
        self._usable = usable

    def replace(
        self,
        entries: DataFrame,
        months_by_metric: Mapping[Metric, Sequence[date | None] | None],
    ) -> None:
        """Overwrite the given months of each metric with `entries`, or all of its months if the list is None."""
        partitions = []
        for metric, months in months_by_metric.items():
            name = f"metric={metric.name}"
            partitions += (
                [name]
                if months is None
                else [f"{name}/{_month_partition_name(month)}" for month in months]
            )
            for dataset in self._halves.values():
                (dataset / name).recover()
        partition_by = ["usable", "metric", "month_start"]
        load_ts = datetime.now().isoformat()
        with self._usable.staging() as staging_dir:
            # Rebalancing keeps the file count per month low while still splitting a skewed month across tasks.
            df = entries.withColumn("usable", F.col("outcome") == LOADED).hint(
                "rebalance", *partition_by
            )
            df.write.partitionBy(*partition_by).parquet(staging_dir.path)
            for partition in partitions:
                for name, dataset in self._halves.items():
                    (staging_dir / name / partition).write_note(
                        _LOAD_METADATA_FILE, load_ts
                    )
                    (dataset / partition).replace_with(staging_dir / name / partition)

    def read(self) -> DataFrame:
        """Read the usable rows. Filters on `metric` or `month_start` prune partitions."""
        return self._read(self._usable, MONEY_METRICS)

    def entries(
        self, metrics: Sequence[Metric] = MONEY_METRICS, period: Period | None = None
    ) -> DataFrame:
        """Read usable and rejected rows for the months overlapping `period`, without listing other months' files."""
        df = union_all(
            self._read(dataset, metrics, period) for dataset in self._halves.values()
        )
        return (
            df.filter(
                F.col("month_start").between(period.first_month, period.last_month)
            )
            if period
            else df
        )

    def has_all_months(self, metric: Metric) -> bool:
        """Return whether a full load of the metric has completed."""
        loads = self._loads(f"metric={metric.name}")
        return len(loads) == 1 and None not in loads

    def unfinished_months(
        self, metric: Metric, period: Period | None = None
    ) -> list[date | None]:
        """Return the months that an interrupted load overwrote in only one of the two datasets."""
        partitions = {
            name
            for dataset in self._halves.values()
            for name in self._partitions(dataset, metric, period)
        }
        inconsistent = [
            name.rpartition("/")[2]
            for name in sorted(partitions)
            if len(self._loads(name)) > 1
        ]
        return [
            (
                None
                if name == _month_partition_name(None)
                else date.fromisoformat(name.partition("=")[2])
            )
            for name in inconsistent
        ]

    def tallies(self, metric: Metric) -> list[MonthStats]:
        """Return stats for each stored month, scanning only months loaded since their stats were last cached."""
        partitions = {
            dataset: self._partitions(dataset, metric, None)
            for dataset in self._halves.values()
        }
        full_loads = self._loads(f"metric={metric.name}")
        cached_stats = self._noted_tallies(metric)
        reused_stats, new_stats = [], {}
        for name in sorted(set().union(*partitions.values())):
            month = _parse_partition_month(name)
            loads = sorted(map(str, [*full_loads, *self._loads(name)]))
            if month in cached_stats and cached_stats[month].loads == loads:
                reused_stats.append(cached_stats[month])
            else:
                new_stats[month] = MonthStats(metric.name, month, loads)
        changed_df = union_all(
            dataset.read(
                LEDGER_SCHEMA,
                [name for name in names if _parse_partition_month(name) in new_stats],
            )
            for dataset, names in partitions.items()
        )
        by_outcome = changed_df.groupBy(
            F.col("month_start").cast("string").alias("month"), "outcome"
        )
        stats_df = by_outcome.agg(
            F.count("*").alias("rows"),
            checksum(*SCHEMAS["sales_docs"]).alias("checksum"),
        )
        listed_checksum = F.when(
            F.col("outcome") != UNKNOWN_COMPANY, F.col("checksum")
        ).otherwise(0)
        # Safe to collect: there is only one row per calendar month.
        for month, *totals in (
            stats_df.groupBy("month")
            .agg(F.sum("rows"), F.sum("checksum"), F.sum(listed_checksum))
            .collect()
        ):
            new_stats[month] = MonthStats(
                metric.name, month, new_stats[month].loads, *map(int, totals)
            )
        return [*reused_stats, *new_stats.values()]

    def confirm(
        self, metric: Metric, confirmed_at: datetime, month_stats: Sequence[MonthStats]
    ) -> None:
        """Record that all of the metric's months, reloaded or not, matched the source at `confirmed_at`.

        The stats are cached with the confirmation, and each entry stays valid until its month is reloaded.
        """
        (self._usable / _CONFIRMATIONS / metric.name).write_note(
            format_compact_timestamp(confirmed_at), json.dumps(month_stats)
        )

    def current_as_of(self, metric: Metric, period: Period) -> datetime:
        """Return the latest time as of which every month in `period` is known to be in sync with the source."""
        name = f"metric={metric.name}"
        full_syncs = [
            *self._loads(name),
            *(self._usable / _CONFIRMATIONS / metric.name).names(),
        ]
        month_syncs = (
            [*full_syncs, *self._loads(f"{name}/{_month_partition_name(month)}")]
            for month in period.months()
        )
        latest_syncs = (
            max(map(datetime.fromisoformat, filter(None, syncs)), default=datetime.min)
            for syncs in month_syncs
        )
        return min(latest_syncs, default=datetime.max)

    def documents(self, metric: Metric, period: Period | None) -> DataFrame | None:
        """Return the metric's rows for the months in `period`, or for all months if there is no period.

        Returns None unless those months were all synced after the period ended or, with no period, fully loaded.
        Rejected rows are included, so any job produces the same result as it would from the source.
        """
        if (
            self.unfinished_months(metric, period)
            or len(self._loads(f"metric={metric.name}")) > 1
        ):
            raise RunConflictError(
                f"a load of the {metric.name} into {self._usable.path} was stopped; run it again"
            )
        is_covered = (
            self.current_as_of(metric, period).date() > period.end
            if period
            else self.has_all_months(metric)
        )
        return self.entries([metric], period) if is_covered else None

    def _noted_tallies(self, metric: Metric) -> dict[str | None, MonthStats]:
        """Return the latest confirmation's stats by month, or an empty dict if a crash truncated the file."""
        confirmations_dir = self._usable / _CONFIRMATIONS / metric.name
        try:
            records = (
                json.loads(confirmations_dir.read_note(names[-1]))
                if (names := confirmations_dir.names())
                else []
            )
        except json.JSONDecodeError:
            return {}
        return {stats.month_start: stats for stats in map(MonthStats._make, records)}

    def _loads(self, partition: str) -> set[str | None]:
        """Return the partition's distinct load timestamps across the two datasets."""
        folders = [dataset / partition for dataset in self._halves.values()]
        return {
            folder.read_note(_LOAD_METADATA_FILE) if folder.is_finished() else None
            for folder in folders
        }

    def _partitions(
        self, dataset: Folder, metric: Metric, period: Period | None
    ) -> list[str]:
        metric_dir = dataset / f"metric={metric.name}"
        dataset.recover_children()
        metric_dir.recover_children()
        names = metric_dir.names() if metric_dir.is_finished() else []
        selected_names = (
            set(map(_month_partition_name, period.months())) if period else names
        )
        return [f"{metric_dir.name}/{name}" for name in names if name in selected_names]

    def _read(
        self, dataset: Folder, metrics: Sequence[Metric], period: Period | None = None
    ) -> DataFrame:
        return dataset.read(
            LEDGER_SCHEMA,
            [
                name
                for metric in metrics
                for name in self._partitions(dataset, metric, period)
            ],
        )
