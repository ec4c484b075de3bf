"""Output tables of the streaming jobs. It is safe to call `read()` on any of them while its stream is running.

Each table is stored in its stream's directory next to the checkpoint, because the two are only valid together.
"""

from __future__ import annotations

from growthwatch.functions.money import MONEY
from growthwatch.settings import Run
from growthwatch.sources.schemas import SCHEMAS
from growthwatch.storage.tables import BatchLog, KeyedTable, SumTable
from growthwatch.storage.workspace import Workspace


def monthly_purchases(workspace: Workspace) -> KeyedTable:
    """Return the table of purchase totals per company and month."""
    schema = {
        "company_id": "bigint",
        "month_start": "date",
        "row_count": "bigint",
        "total": MONEY,
        "last_booked_at": "timestamp_ntz",
    }
    return KeyedTable(
        workspace.stream("monthly_purchases") / "totals",
        schema,
        ["company_id", "month_start"],
    )


def daily_sales(workspace: Workspace) -> SumTable:
    """Return the table of sales totals and distinct row and document counts per company and day."""
    schema = {
        "company_id": "bigint",
        "doc_date": "date",
        "row_count": "bigint",
        "doc_count": "bigint",
        "total": MONEY,
    }
    return SumTable(
        workspace.stream("daily_sales") / "days", schema, ["company_id", "doc_date"]
    )


def headcounts(workspace: Workspace) -> SumTable:
    """Return the table of active and former employee counts per company. Rows remain when headcount drops to 0."""
    schema = {"company_id": "bigint", "headcount": "bigint", "leavers": "bigint"}
    return SumTable(
        workspace.stream("active_headcount") / "headcounts", schema, ["company_id"]
    )


def sales_baselines(workspace: Workspace) -> KeyedTable:
    """Return the table of first and latest sales snapshots per tax ID."""
    schema = {
        "tax_id": "string",
        "first_total": MONEY,
        "first_ts": "timestamp_ntz",
        "latest_total": MONEY,
        "latest_ts": "timestamp_ntz",
        "snapshot_count": "bigint",
    }
    return KeyedTable(
        workspace.stream("sales_baselines") / "baselines", schema, ["tax_id"]
    )


def sales_alerts(workspace: Workspace, run: Run) -> KeyedTable:
    """Return the table of companies with an active sales alert for the run's month."""
    schema = {
        "company_id": "bigint",
        "tax_id": "string",
        "previous_total": MONEY,
        "current_total": MONEY,
        "growth": "double",
    }
    return KeyedTable(
        workspace.stream(f"sales_alerts-{run.run_id}") / "alerts",
        schema,
        ["company_id"],
    )


def crossings(workspace: Workspace, run: Run) -> KeyedTable:
    """Return the table of each company's running sales for the run's month and threshold crossing time, if any."""
    schema = {
        "company_id": "bigint",
        "previous_total": MONEY,
        "crossed_at": "timestamp_ntz",
        "crossing_total": MONEY,
        "final_total": MONEY,
    }
    return KeyedTable(
        workspace.stream(f"threshold_crossing-{run.run_id}") / "crossings",
        schema,
        ["company_id"],
    )


def late_purchases(workspace: Workspace) -> BatchLog:
    """Return the log of late-arriving purchase rows, booked after their month's snapshot was saved."""
    schema = {
        **SCHEMAS["purchase_docs"],
        "month_start": "date",
        "closed_at": "timestamp_ntz",
    }
    return BatchLog(workspace.stream("late_purchases") / "late_rows", schema)
