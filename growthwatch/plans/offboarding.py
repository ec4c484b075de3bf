"""Client offboarding: move departed clients from the live tables to the archive."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.concurrency import run_concurrently
from growthwatch.metrics import (
    HEADCOUNT,
    METRICS,
    MONEY_METRICS,
    PURCHASES,
    SALES,
    Metric,
)
from growthwatch.operators.companies import is_active
from growthwatch.operators.joins import flag_matches, lookup
from growthwatch.operators.totals import union_metric_documents, headcounts
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, EXIT_LEAVE_TYPE
from growthwatch.sources.books import Source
from growthwatch.storage.scratch import materialize
from growthwatch.storage.workspace import Workspace

_ROW_COUNT_COLUMNS = {
    HEADCOUNT: "headcount_rows",
    PURCHASES: "purchase_rows",
    SALES: "sales_rows",
}


def _find_departed_clients(
    context: DataContext, cutoff: date, leave_type: int
) -> DataFrame:
    """Return the registry rows whose tax id matches no current company."""
    companies, employees, leaves = context.books.open(
        "companies", "employees", "employee_leaves"
    )
    trading_ids = (
        union_metric_documents(context.books, MONEY_METRICS)
        .filter(F.col("doc_date") >= cutoff)
        .select("company_id")
    )
    ids_with_activity = trading_ids.union(
        headcounts(employees, leaves, leave_type).select("company_id")
    ).distinct()
    current_companies = flag_matches(
        companies, ids_with_activity, ["company_id"], "is_busy"
    ).filter(is_active() | F.col("is_busy"))
    return context.registry().join(
        current_companies.select("tax_id").distinct(), "tax_id", "left_anti"
    )


def _archive_snapshots(
    stored: Workspace, metric: Metric, clients: DataFrame, label: str
) -> None:
    """For each affected run, copy the clients' snapshots to the archive before deleting them from the history."""
    history = stored.history
    tax_ids = clients.select("tax_id")
    filter_to_clients = partial(lookup, table=tax_ids, keys=["tax_id"], how="left_semi")
    # Safe to collect: one id per run, regardless of the number of snapshots.
    for (run_id,) in (
        filter_to_clients(history.read_metric(metric.name))
        .select("run_id")
        .distinct()
        .collect()
    ):
        snapshots = history.read_runs(metric.name, [run_id])
        stored.archived_snapshots.append(
            filter_to_clients(snapshots), f"{label}-{metric.name}-{run_id}"
        )
        history.rewrite_run(
            metric.name, run_id, lookup(snapshots, tax_ids, ["tax_id"], "left_anti")
        )
    stored.baselines.follow_changes(metric.name)


def _finish(stored: Workspace, label: str) -> None:
    """Remove a batch of archived clients from the live tables. The registry is updated last, marking the batch complete."""
    clients = stored.archived_clients.read_batches([label])
    run_concurrently(
        clients.sparkSession,
        [
            partial(_archive_snapshots, stored, metric, clients, label)
            for metric in METRICS
        ],
    )
    stored.registry.upsert(clients, label, withdraw=F.lit(True))


def _summarise_client_snapshots(
    store_name: str, clients: DataFrame, snapshots: DataFrame
) -> DataFrame:
    counts = [
        F.count_if(F.col("metric") == metric.name).alias(name)
        for metric, name in _ROW_COUNT_COLUMNS.items()
    ]
    # Aggregate before the join to avoid skew from tax ids with many snapshots.
    joined = clients.join(
        snapshots.groupBy("tax_id").agg(*counts), "tax_id", "full"
    ).fillna(0)
    return joined.select(
        F.lit(store_name).alias("store"),
        "tax_id",
        "client_name",
        "phone",
        *_ROW_COUNT_COLUMNS.values(),
    )


def client_offboarding(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = DEFAULT_RUN.period.start,
    leave_type: int = EXIT_LEAVE_TYPE,
    workspace: str | None = None,
) -> DataFrame:
    """Move departed clients and all their snapshots from the registry and history to the archive.

    A client has departed if no company with its tax id is active, has employees, or has a document dated
    on or after the cutoff. The batch of departed clients is persisted first, so a rerun resumes an
    interrupted move and is otherwise a no-op. Returns a summary per tax id of the `live` and `archive`
    stores. A returning client starts a new history and appears in both.
    """
    context = DataContext(spark, source, workspace)
    tables = [
        table
        for metric in METRICS
        for table in (metric.snapshot_table, *metric.measured_tables)
    ]
    context.books.open("companies", "client_registry", *tables)
    storage = context.workspace
    run_concurrently(
        spark,
        [
            context.import_registry,
            *(partial(context.import_history, metric) for metric in METRICS),
        ],
    )

    batch_labels = storage.archived_clients.labels()
    for label in sorted(set(batch_labels) - set(storage.registry.labels())):
        _finish(storage, label)
    departed_clients = materialize(_find_departed_clients(context, cutoff, leave_type))
    if not departed_clients.isEmpty():
        label = f"offboarding-{len(batch_labels) + 1:06d}"
        storage.archived_clients.append(departed_clients, label)
        _finish(storage, label)
    archive_summary = _summarise_client_snapshots(
        "archive", storage.archived_clients.read(), storage.archived_snapshots.read()
    )
    return _summarise_client_snapshots(
        "live", context.registry(), context.history()
    ).union(archive_summary)
