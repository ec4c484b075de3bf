"""The workspace folder, where jobs persist state and results across runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from growthwatch.functions.money import MONEY
from growthwatch.sources.schemas import SCHEMAS
from growthwatch.storage.baselines import BaselineTable
from growthwatch.storage.folders import Folder
from growthwatch.storage.history import HISTORY_SCHEMA, HistoryTable
from growthwatch.storage.ledger import Ledger
from growthwatch.storage.payroll import Payroll
from growthwatch.storage.runs import RunTable
from growthwatch.storage.scratch import new_scratch_folder
from growthwatch.storage.tables import BatchLog, BucketedTable

_COMPARED_TOTALS_SCHEMA = {
    "company_id": "bigint",
    "month_start": "date",
    "tax_id": "string",
    "short_name": "string",
    "first_total": MONEY,
    "previous_total": MONEY,
    "current_total": MONEY,
}
EVALUATION_SCHEMA = {
    **_COMPARED_TOTALS_SCHEMA,
    "growth_first": "double",
    "growth_previous": "double",
    "outcome": "string",
}
ALERTS_SCHEMA = {
    **_COMPARED_TOTALS_SCHEMA,
    "alert_type": "string",
    "base_total": MONEY,
    "growth": "double",
}
AUDIT_LOG_SCHEMA = {"company_id": "bigint", "month_start": "date", "line": "string"}
ARCHIVED_SNAPSHOTS_SCHEMA = {"metric": "string", "run_id": "string", **HISTORY_SCHEMA}
OUTBOX_SCHEMA = {
    "sender": "string",
    "recipients": "array<string>",
    "subject": "string",
    "alert_count": "bigint",
    "body_ref": "string",
}


class Workspace:
    """The layout of a workspace. Without a path it is a new folder under `spark.checkpoint.dir`.

    Nothing is created until a job writes.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.root = Folder(spark, path) if path else new_scratch_folder(spark)
        self.registry = BucketedTable(
            self.root / "registry", SCHEMAS["client_registry"], ["tax_id"]
        )
        self.history = HistoryTable(self.root / "history")
        self.baselines = BaselineTable(self.root / "baselines", self.history)
        self.evaluations = RunTable(self.root / "evaluations", EVALUATION_SCHEMA)
        self.audit_log = RunTable(self.root / "audit_log", AUDIT_LOG_SCHEMA)
        self.alerts = RunTable(self.root / "alerts", ALERTS_SCHEMA)
        self.outbox = RunTable(self.root / "outbox", OUTBOX_SCHEMA)
        self.ledger = Ledger(self.table("ledger"), self.quarantine("ledger"))
        self.payroll = Payroll(self.table("payroll"))
        self.archived_clients = BatchLog(
            self.root / "archive" / "clients", SCHEMAS["client_registry"]
        )
        self.archived_snapshots = BatchLog(
            self.root / "archive" / "snapshots", ARCHIVED_SNAPSHOTS_SCHEMA
        )
        # Never created as a folder. The path is only marked as in progress while a tax id migration is running.
        self.migration = self.root / "migration"

    def digest(self, metric: str, run_id: str) -> Folder:
        """Return the folder of a run's HTML digest. Concatenating its part files in name order gives the document."""
        return self.root / "digests" / f"metric={metric}" / f"run_id={run_id}"

    def export(self, name: str) -> Folder:
        return self.root / "exports" / name

    def quarantine(self, name: str) -> Folder:
        """Return the folder for rows that a job rejected as invalid."""
        return self.root / "quarantine" / name

    def table(self, name: str) -> Folder:
        return self.root / "tables" / name

    def stream(self, name: str) -> Folder:
        """Return the folder for a stream's checkpoint and working tables."""
        return self.root / "streams" / name
