"""A workspace's snapshot history, laid out for point lookups by tax id without a full scan."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from growthwatch.functions.money import MONEY
from growthwatch.metrics import Metric, metric_named
from growthwatch.operators.snapshots import IMPORTED_RUN_ID, as_history
from growthwatch.storage.folders import Folder
from growthwatch.storage.pins import PinnedTable
from growthwatch.storage.runs import RunTable

HISTORY_SCHEMA = {
    "tax_id": "string",
    "total": MONEY,
    "snapshot_ts": "timestamp_ntz",
    "seq": "bigint",
}
ROW_GROUP_ROWS = 250_000

_PIN_NOTE = "_pin.json"
_REVISION_NOTE = "_revision"
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#tax_id": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 1 << 19,
    # Parquet writes no Bloom filter for a dictionary-encoded column, and the dictionary is slower to read.
    "parquet.enable.dictionary#tax_id": False,
}


class HistoryTable(RunTable):
    """The snapshots of all runs. Files are sorted by tax id, and each row group has a Bloom filter on tax id.

    Sorting prunes a lookup to about one row group per file, and the Bloom filter skips that row group
    in files without a match. The imported run may be stored as just a pinned reference to the source
    files until it has to be modified.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, HISTORY_SCHEMA)

    def pin(self, metric: Metric, source_dir: Folder) -> None:
        """Initialize the metric's history by pinning the snapshot files currently in `source_dir`."""
        pin = PinnedTable.of(metric.snapshot_table, source_dir)
        with self.location(metric.name, IMPORTED_RUN_ID).committing() as run_dir:
            run_dir.write_note(_PIN_NOTE, pin.note)

    def pin_of(self, metric: str) -> PinnedTable | None:
        """Return the pin for the metric's imported snapshots, or None if they are absent or stored in the workspace."""
        pin_json = self.location(metric, IMPORTED_RUN_ID).read_note(_PIN_NOTE)
        return None if pin_json is None else PinnedTable.parse(pin_json)

    def revision(self, metric: str, run_id: str) -> str | None:
        """Return the run's revision id, which changes whenever its rows do."""
        return self.location(metric, run_id).read_note(_REVISION_NOTE)

    def revisions(self, metric: str) -> dict[str, str | None]:
        return {
            run_id: self.revision(metric, run_id) for run_id in self.run_ids(metric)
        }

    def size(self, metric: str, run_id: str) -> int:
        """Return the size in bytes of the run's files, whether stored in the workspace or pinned."""
        pin = self.pin_of(metric) if run_id == IMPORTED_RUN_ID else None
        return pin.size if pin else self.location(metric, run_id).size()

    def read_runs(self, metric: str, run_ids: Iterable[str]) -> DataFrame:
        run_ids = list(run_ids)
        if IMPORTED_RUN_ID not in run_ids or not (pin := self.pin_of(metric)):
            return super().read_runs(metric, run_ids)
        run_ids.remove(IMPORTED_RUN_ID)
        return as_history(pin.read(self.folder.spark), metric_named(metric)).union(
            super().read_runs(metric, run_ids)
        )

    def _write(self, df: DataFrame, folder: Folder, *partition_by: str) -> None:
        sorted_df = df.select(*partition_by, *self.schema).sortWithinPartitions(
            *partition_by, "tax_id"
        )
        writer = sorted_df.write.options(**_BLOOM_FILTER_OPTIONS).option(
            "parquet.block.row.count.limit", ROW_GROUP_ROWS
        )
        writer.partitionBy(*partition_by).parquet(folder.path)
        for run_dir in (
            [folder / name for name in folder.names()] if partition_by else [folder]
        ):
            run_dir.write_note(_REVISION_NOTE, uuid.uuid4().hex)
