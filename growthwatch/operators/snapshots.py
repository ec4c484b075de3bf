"""Snapshot history: totals saved per tax id by earlier runs, and the baselines derived from them.

Snapshots have a write timestamp but no business period, so "previous" always means the most
recently written snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.functions.dates import wall_clock
from growthwatch.functions.money import MONEY
from growthwatch.metrics import Metric
from growthwatch.operators.joins import lookup
from growthwatch.operators.ordering import with_row_number
from growthwatch.settings import Period

# The tax id comes first because Spark sorts much faster when the leading column has high cardinality.
HISTORY_KEY = ["tax_id", "metric"]
# The run id for snapshots imported from the source snapshot tables.
IMPORTED_RUN_ID = "imported"


def as_history(snapshots: DataFrame, metric: Metric) -> DataFrame:
    """Convert a source snapshot table to the history schema shared by all metrics, using `snapshot_id` as `seq`."""
    return snapshots.select(
        F.lit(metric.name).alias("metric"),
        F.lit(IMPORTED_RUN_ID).alias("run_id"),
        "tax_id",
        F.col("total").cast(MONEY),
        "snapshot_ts",
        F.col("snapshot_id").alias("seq"),
    )


def snapshot_fields() -> list[Column]:
    """Return the columns that sort history rows in write order, followed by `total`.

    Imported rows sort first when timestamps tie.
    """
    run_sort_key = F.nullif(F.col("run_id"), F.lit(IMPORTED_RUN_ID))
    return [F.col("snapshot_ts"), run_sort_key, F.col("seq"), F.col("total")]


def snapshot_record() -> Column:
    """Return a history row as a struct that sorts in write order."""
    return F.struct(*snapshot_fields())


def baselines(history: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return the first snapshot, latest snapshot and snapshot count for each metric and tax id.

    Uses a single aggregation with a map-side combine, so a tax id with a very large history costs no
    more than many small ones. Streams are also supported. A null total is preserved and never filled
    from another snapshot.
    """
    filtered_history = history.filter(F.col("tax_id").isNotNull())
    if before is not None:
        filtered_history = filtered_history.filter(
            F.col("snapshot_ts") < wall_clock(before)
        )
    record = snapshot_record()
    first, latest = F.min(record), F.max(record)
    return filtered_history.groupBy(*HISTORY_KEY).agg(
        first["total"].alias("first_total"),
        first["snapshot_ts"].alias("first_ts"),
        latest["total"].alias("latest_total"),
        latest["snapshot_ts"].alias("latest_ts"),
        F.count("*").alias("snapshot_count"),
    )


def registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep only rows whose tax id is in the client registry."""
    return lookup(df, registry.select("tax_id"), ["tax_id"], "left_semi")


def build_snapshots(
    totals: DataFrame, metric: Metric, snapshot_ts: Column
) -> DataFrame:
    """Build snapshot history rows from the given totals.

    Companies that share a tax id each get their own row. `seq` numbers them in the metric's report
    order, and the highest becomes the next baseline. Totals with a null tax id are dropped.
    """
    snapshots = totals.filter(F.col("tax_id").isNotNull()).select(
        "tax_id",
        "company_id",
        "month_start",
        "current_total",
        snapshot_ts.alias("snapshot_ts"),
    )
    numbered = with_row_number(
        snapshots, "seq", by=["tax_id", "snapshot_ts"], order=metric.report_order()
    )
    return numbered.select(
        "tax_id", F.col("current_total").alias("total"), "snapshot_ts", "seq"
    )


def forward_fill_months(
    changes: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Forward-fill each key's latest row across the months in `period`, turning an as-of join into an equi-join.

    `changes` has one row per key and `month_start`, the month in which the row takes effect. For each
    key, both the window and the output size are bounded by the number of months.
    """
    next_change = F.lead("month_start").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    validity_ranges = changes.withColumns(
        {
            "_from": F.greatest("month_start", F.lit(period.first_month)),
            "_until": F.least(F.add_months(next_change, -1), F.lit(period.last_month)),
        }
    )
    month_sequence = F.sequence("_from", "_until", F.expr("INTERVAL 1 MONTH"))
    return (
        validity_ranges.filter(F.col("_from") <= F.col("_until"))
        .withColumn("month_start", F.explode(month_sequence))
        .drop("_from", "_until")
    )
