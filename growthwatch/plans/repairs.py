"""Data repair jobs: roll back a faulty run and normalise tax ids."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.concurrency import run_concurrently
from growthwatch.functions.dates import wall_clock
from growthwatch.functions.tax_ids import canonical_tax_id
from growthwatch.metrics import METRICS, Metric
from growthwatch.operators.joins import lookup, union_all
from growthwatch.operators.ordering import with_row_number
from growthwatch.operators.snapshots import IMPORTED_RUN_ID, snapshot_record
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, format_compact_timestamp
from growthwatch.sources.books import SourceTables, Source
from growthwatch.storage.folders import Folder
from growthwatch.storage.history import HISTORY_SCHEMA
from growthwatch.storage.runs import write_once
from growthwatch.storage.workspace import Workspace

DEFAULT_WRITTEN_FROM = datetime(2026, 2, 10)
DEFAULT_WRITTEN_BEFORE = datetime(2026, 2, 15)
# Maps each table with tax ids, other than the registry, to its row count column in the report.
MIGRATED_ROWS = {
    "companies": "company_rows",
    "headcount_snapshots": "headcount_rows",
    "purchase_snapshots": "purchase_rows",
    "sales_snapshots": "sales_rows",
}

_TAX_ID_MAPPING_SCHEMA = {"old_tax_id": "string", "tax_id": "string"}


def _quarantine_snapshots(
    office: DataContext,
    metric: Metric,
    in_span: Column,
    since: datetime,
    set_aside: Folder,
) -> DataFrame:
    """Quarantine and return a metric's snapshots in the time range, copying them before deleting them from history."""
    history = office.workspace.history
    quarantine_dir = set_aside / f"metric={metric.name}"
    office.import_history(metric)
    write_once(
        quarantine_dir,
        {},
        history.read_metric(metric.name).filter(in_span).drop("metric").write.parquet,
    )
    quarantined = quarantine_dir.read({"run_id": "string", **HISTORY_SCHEMA})
    # Safe to collect: one row per affected run, regardless of the number of snapshots.
    for (run_id,) in quarantined.select("run_id").distinct().collect():
        history.remove_rows(metric.name, run_id, in_span)
    office.workspace.baselines.follow_changes(metric.name, since)
    return quarantined.withColumns(
        {"metric": F.lit(metric.name), "withdrawn": F.lit(True)}
    )


def run_rollback(
    spark: SparkSession,
    source: Source,
    *,
    written_from: datetime = DEFAULT_WRITTEN_FROM,
    written_before: datetime = DEFAULT_WRITTEN_BEFORE,
    next_run_time: datetime = DEFAULT_RUN.run_time,
    workspace: str | None = None,
) -> DataFrame:
    """Roll back the snapshots a faulty run wrote in a time range and report how the baselines change.

    The snapshots move from the workspace's history to its quarantine. The job is idempotent, and
    rerunning it completes an interrupted rollback. The faulty run's id stays reserved so that a retry
    cannot restore the snapshots; use a new id for the corrected run.
    """
    context = DataContext(spark, source, workspace)
    context.books.open(*[metric.snapshot_table for metric in METRICS])
    snapshot_ts = F.col("snapshot_ts")
    in_span = (snapshot_ts >= wall_clock(written_from)) & (
        snapshot_ts < wall_clock(written_before)
    )
    span_label = f"{format_compact_timestamp(written_from)}_to_{format_compact_timestamp(written_before)}"
    quarantine_dir = (
        context.workspace.quarantine("withdrawn_snapshots") / f"span={span_label}"
    )
    quarantine_metric = partial(
        _quarantine_snapshots,
        context,
        in_span=in_span,
        since=written_from,
        set_aside=quarantine_dir,
    )
    quarantined_dfs = run_concurrently(
        spark, [partial(quarantine_metric, metric) for metric in METRICS]
    )

    is_retained = F.col("withdrawn").isNull()
    baseline_candidate = F.when(
        F.col("tax_id").isNotNull() & (snapshot_ts < wall_clock(next_run_time)),
        snapshot_record(),
    )
    return (
        union_all([context.history(), *quarantined_dfs])
        .groupBy("metric", "tax_id")
        .agg(
            F.count("withdrawn").alias("withdrawn_rows"),
            F.count_if(is_retained).alias("kept_rows"),
            F.max(baseline_candidate)["total"].alias("baseline_before"),
            F.max(F.when(is_retained, baseline_candidate))["total"].alias(
                "baseline_after"
            ),
        )
        .filter(F.col("withdrawn_rows") > 0)
    )


def _normalise_tax_ids(df: DataFrame) -> DataFrame:
    """Convert `tax_id` to its canonical form where it has one, keeping the original as `old_tax_id`."""
    tax_id = F.col("tax_id")
    return df.withColumns(
        {"old_tax_id": tax_id, "tax_id": F.coalesce(canonical_tax_id(tax_id), tax_id)}
    )


def _is_tax_id_changed() -> Column:
    return F.col("tax_id") != F.col("old_tax_id")


def _migrate_history(stored: Workspace, metric: Metric) -> None:
    """Rewrite the runs that contain non-canonical tax ids.

    If a run saved several variants of one id, row order is preserved within each and the canonical one sorts last.
    """
    changed_rows = _normalise_tax_ids(stored.history.read_metric(metric.name)).filter(
        _is_tax_id_changed()
    )
    # Safe to collect: one row per run, regardless of the number of snapshots.
    for (run_id,) in changed_rows.select("run_id").distinct().collect():
        snapshots = _normalise_tax_ids(stored.history.read_runs(metric.name, [run_id]))
        if run_id != IMPORTED_RUN_ID:
            sort_keys = [~_is_tax_id_changed(), "old_tax_id", "old_seq"]
            snapshots = with_row_number(
                snapshots.withColumnRenamed("seq", "old_seq"),
                "seq",
                by=["tax_id"],
                order=sort_keys,
            )
        stored.history.rewrite_run(metric.name, run_id, snapshots)
    stored.baselines.follow_changes(metric.name)


def _build_migration_report(
    context: DataContext, tax_id_mapping: DataFrame
) -> DataFrame:
    """Count rows per tax id across all tables in one aggregation, so skewed keys are combined before the shuffle."""
    tables = [
        context.books["companies"],
        *(context.history([metric]) for metric in METRICS),
    ]
    tables_by_column = {
        "spellings": tax_id_mapping,
        **dict(zip(MIGRATED_ROWS.values(), tables)),
    }
    flagged_dfs = [
        df.select("tax_id", F.lit(True).alias(name))
        for name, df in tables_by_column.items()
    ]
    counts = (
        union_all(flagged_dfs)
        .dropna(subset="tax_id")
        .groupBy("tax_id")
        .agg(*[F.count(c).alias(c) for c in tables_by_column])
    )
    with_clients = counts.join(context.registry(), "tax_id", "left")
    return with_clients.select(
        "tax_id", "spellings", "client_name", "phone", *MIGRATED_ROWS.values()
    )


def _write_migrated_tables(
    office: DataContext, staging_dir: Folder, earlier: Folder
) -> None:
    """Write the five migrated tables and the audit tables, merging in audit records from any earlier migration."""
    source_tables = {
        "client_registry": office.registry(),
        **dict(zip(MIGRATED_ROWS, office.books.open(*MIGRATED_ROWS))),
    }
    tables = {name: _normalise_tax_ids(df) for name, df in source_tables.items()}
    normalised_dfs = [
        *tables.values(),
        *(
            _normalise_tax_ids(office.history([metric]))
            for metric in office.with_own_history()
        ),
    ]
    union_all(
        df.select(*_TAX_ID_MAPPING_SCHEMA) for df in normalised_dfs
    ).distinct().write.parquet((staging_dir / "spellings").path)

    dedup_order = F.struct(_is_tax_id_changed(), "old_tax_id")
    survivors = (
        tables["client_registry"]
        .groupBy("tax_id")
        .agg(F.min(dedup_order)["old_tax_id"].alias("survivor"))
    )
    clients = lookup(tables["client_registry"], survivors, ["tax_id"])
    is_survivor = F.expr("old_tax_id = survivor")
    tables["client_registry"] = clients.filter(is_survivor).drop("survivor")

    outputs = {f"{name}.parquet": df.drop("old_tax_id") for name, df in tables.items()}
    audit_tables = {
        "respellings": (staging_dir / "spellings")
        .read(_TAX_ID_MAPPING_SCHEMA)
        .filter(_is_tax_id_changed()),
        "merged_clients": clients.filter(~is_survivor).drop("survivor"),
    }
    for name, df in audit_tables.items():
        previous_dir = earlier / name
        outputs[name] = (
            df.union(previous_dir.read(dict(df.dtypes))).distinct()
            if previous_dir.exists()
            else df
        )
    run_concurrently(
        office.spark,
        [
            partial(df.write.parquet, (staging_dir / name).path)
            for name, df in outputs.items()
        ],
    )


def tax_id_migration(
    spark: SparkSession, source: Source, *, workspace: str | None = None
) -> DataFrame:
    """Normalise tax ids to 14 digits in companies, registry and snapshots, merging histories split by formatting.

    Invalid ids are left unchanged. Registry rows are deduplicated on the normalised id, keeping the
    row that was already canonical, or else the one whose original id sorts first.

    The five tables are published together to the workspace's `tables/migrated_books`; downstream jobs
    list that folder as their first source. It also holds two audit tables, cumulative across migrations:
    `respellings` maps every changed id, and `merged_clients` has the dropped duplicate registry rows.

    The workspace's own registry and history, if any, are migrated too, including every saved run.
    If that step is interrupted, other jobs reject the workspace until the migration is rerun.
    """
    context = DataContext(spark, source, workspace, is_migrating=True)
    storage = context.workspace
    target_dir = context.workspace.table("migrated_books")
    target_dir.recover()
    with target_dir.staging() as staging_dir:
        _write_migrated_tables(context, staging_dir, earlier=target_dir)
        with storage.migration.under_way():
            target_dir.replace_with(staging_dir)
            run_concurrently(
                spark,
                [
                    partial(_migrate_history, storage, metric)
                    for metric in context.with_own_history()
                ],
            )
            if (
                not _normalise_tax_ids(storage.registry.read())
                .filter(_is_tax_id_changed())
                .isEmpty()
            ):
                storage.registry.replace(
                    SourceTables(spark, target_dir.path)["client_registry"]
                )
    return _build_migration_report(
        DataContext(spark, target_dir.path, storage.root.path),
        (target_dir / "spellings").read(_TAX_ID_MAPPING_SCHEMA),
    )
