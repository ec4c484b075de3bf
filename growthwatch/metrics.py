"""Definitions of the three monitored metrics. The rest of the library is metric-agnostic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthwatch.functions.money import MONEY


@dataclass(frozen=True)
class Metric:
    """Configuration for a monitored metric.

    Attributes:
        name: The value of the `metric` column.
        snapshot_table: The source table that holds its historical snapshots.
        document_table: The table whose amounts it sums by month, or None if it counts employees.
        total_type: The data type of its totals in reports. Stored totals always use `MONEY`.
        registered_only: Whether its history is restricted to tax ids in the client registry.
    """

    name: str
    snapshot_table: str
    document_table: str | None
    total_type: str
    registered_only: bool

    def __str__(self) -> str:
        return self.name

    @property
    def measured_tables(self) -> tuple[str, ...]:
        """The source tables used to compute this metric's totals."""
        return (
            (self.document_table,)
            if self.document_table
            else ("employees", "employee_leaves")
        )

    def report_order(self) -> list[Column]:
        """Return the sort order used to list companies in digests and to save their snapshots."""
        primary_sort = (
            F.asc("month_start") if self.document_table else F.desc("current_total")
        )
        return [primary_sort, F.asc("company_id")]

    def shown(self, *total_columns: str) -> list[Column]:
        """Cast the given total columns to this metric's reporting type."""
        return [F.col(name).cast(self.total_type).alias(name) for name in total_columns]


HEADCOUNT = Metric(
    "headcount", "headcount_snapshots", None, "bigint", registered_only=False
)
PURCHASES = Metric(
    "purchases", "purchase_snapshots", "purchase_docs", MONEY, registered_only=True
)
SALES = Metric("sales", "sales_snapshots", "sales_docs", MONEY, registered_only=True)

MONEY_METRICS = (PURCHASES, SALES)
METRICS = (HEADCOUNT, *MONEY_METRICS)


def metric_named(name: str) -> Metric:
    for metric in METRICS:
        if metric.name == name:
            return metric
    raise ValueError(name)
