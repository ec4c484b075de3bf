"""Tables partitioned by run, with idempotent writes."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import RunConflictError
from growthwatch.sources.schemas import Schema
from growthwatch.storage.folders import Folder

logger = logging.getLogger(__name__)

_SETTINGS_FILE = "_settings.json"


def write_once(
    folder: Folder,
    settings: Mapping[str, object],
    write: Callable[[str], None] | None = None,
) -> None:
    """Commit the settings and the output of `write`, unless already committed with the same settings."""
    requested = json.dumps(dict(settings), sort_keys=True, default=str)
    if folder.is_finished():
        if (saved := folder.read_note(_SETTINGS_FILE)) != requested:
            raise RunConflictError(
                f"{folder.path} was written with {saved}; use a new run id or workspace for {requested}"
            )
        logger.info("kept %s from an earlier attempt", folder.path)
        return
    with folder.committing():
        if write:
            write(folder.path)
        folder.write_note(_SETTINGS_FILE, requested)


class RunTable:
    """A Parquet table partitioned as `metric=<name>/run_id=<id>`. Only `rewrite_run` modifies an existing partition."""

    def __init__(self, folder: Folder, schema: Schema) -> None:
        self.folder = folder
        self.schema = schema

    def location(self, metric: str, run_id: str) -> Folder:
        return self.folder / f"metric={metric}" / f"run_id={run_id}"

    def run_ids(self, metric: str) -> list[str]:
        """Return the ids of the metric's committed runs."""
        metric_folder = self.folder / f"metric={metric}"
        metric_folder.recover_children()
        return [name.removeprefix("run_id=") for name in metric_folder.names()]

    def has_metric(self, metric: str) -> bool:
        return bool(self.run_ids(metric))

    def has_run(self, metric: str, run_id: str) -> bool:
        return self.location(metric, run_id).is_finished()

    def read_runs(self, metric: str, run_ids: Iterable[str]) -> DataFrame:
        """Read the given committed runs with `metric` and `run_id` columns, without listing other partitions."""
        partitions = [f"run_id={run_id}" for run_id in run_ids]
        df = (self.folder / f"metric={metric}").read(
            {**self.schema, "run_id": "string"}, partitions
        )
        return df.select(F.lit(metric).alias("metric"), "run_id", *self.schema)

    def read_metric(self, metric: str) -> DataFrame:
        """Read all runs for the metric."""
        return self.read_runs(metric, self.run_ids(metric))

    def read_run(self, metric: str, run_id: str) -> DataFrame:
        """Read one run with a `metric` column. Return an empty DataFrame if the run is not committed."""
        return self.read_runs(
            metric, [run_id] if self.has_run(metric, run_id) else []
        ).drop("run_id")

    def add_run(
        self,
        metric: str,
        run_id: str,
        settings: Mapping[str, object],
        build_df: Callable[[], DataFrame],
    ) -> None:
        """Write the run's partition. `build_df` is not called if an earlier attempt already committed it."""
        location = self.location(metric, run_id)
        write_once(location, settings, lambda _: self._write(build_df(), location))

    def add_runs(self, metric: str, df: DataFrame) -> None:
        """Write multiple runs in one pass, partitioned by `run_id`. Existing runs are left unchanged."""
        target = self.folder / f"metric={metric}"
        with target.staging() as staged:
            self._write(df, staged, "run_id")
            for name in sorted(set(staged.names()) - set(target.names())):
                with (target / name).committing() as run_folder:
                    (staged / name).move_to(run_folder)

    def rewrite_run(self, metric: str, run_id: str, df: DataFrame) -> None:
        """Overwrite a run's partition, preserving its settings. `df` may be derived from the existing rows."""
        location = self.location(metric, run_id)
        with location.staging() as staged:
            self._write(df, staged)
            if (settings := location.read_note(_SETTINGS_FILE)) is not None:
                staged.write_note(_SETTINGS_FILE, settings)
            location.replace_with(staged)

    def remove_rows(self, metric: str, run_id: str, condition: Column) -> None:
        """Delete a run's rows that match the condition. The partition is rewritten only if any match."""
        df = self.read_runs(metric, [run_id])
        if not df.filter(condition).isEmpty():
            self.rewrite_run(metric, run_id, df.filter(~condition.eqNullSafe(True)))

    def _write(self, df: DataFrame, folder: Folder, *partition_by: str) -> None:
        df.select(*partition_by, *self.schema).write.partitionBy(*partition_by).parquet(
            folder.path
        )
