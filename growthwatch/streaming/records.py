"""Streaming jobs that maintain the client registry and the baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthwatch.metrics import SALES
from growthwatch.operators.registry import (
    to_registry_rows,
    deduplicate_active_companies,
)
from growthwatch.operators.snapshots import as_history, baselines
from growthwatch.plans.office import DataContext
from growthwatch.sources.books import Source
from growthwatch.streaming import tables
from growthwatch.streaming.live import DEFAULT_INGEST_OPTIONS, StreamingJob, Pace


def stream_registry_sync(
    spark: SparkSession,
    source: Source,
    *,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Keep the workspace's client registry in sync with a stream of company rows.

    The state store tracks the company selected for each tax id, so a duplicate does not replace it
    just by arriving later.
    """
    context = DataContext(spark, source, workspace)
    context.books.open("companies", "municipalities", "states")
    job = StreamingJob(context.books, context.workspace.stream("registry_sync"), pace)
    registry = context.workspace.registry
    context.import_registry()
    deduplicated_df = deduplicate_active_companies(job.feed("companies"))
    with registry.as_only_writer():
        job.run(
            deduplicated_df,
            lambda df, label: registry.upsert(
                to_registry_rows(context.with_state(df)), label
            ),
        )
    return registry.read()


def stream_snapshot_baselines(
    spark: SparkSession,
    source: Source,
    *,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Maintain the first and latest sales snapshot for each tax id, by event time rather than arrival order."""
    context = DataContext(spark, source, workspace)
    table = tables.sales_baselines(context.workspace)
    job = StreamingJob(context.books, table.folder.parent, pace)
    with table.as_only_writer():
        job.run(
            baselines(as_history(job.feed(SALES.snapshot_table), SALES)), table.upsert
        )
    return table.read()
