"""Jobs for the ledger, a copy of the source documents partitioned by month so that jobs touch only the months they need."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.concurrency import run_concurrently
from growthwatch.errors import InvalidParameterError
from growthwatch.functions.dates import month_pushdown_filter, is_in_period, month_start
from growthwatch.functions.money import WIDE_MONEY, money_sum
from growthwatch.metrics import MONEY_METRICS, SALES, Metric
from growthwatch.operators.checksums import checksum
from growthwatch.operators.joins import flag_matches, union_all
from growthwatch.operators.totals import union_metric_documents
from growthwatch.plans.cycles import full_cycle
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, Period, Run
from growthwatch.sources.books import Source, overlay_workspace
from growthwatch.sources.schemas import SCHEMAS, empty_table
from growthwatch.storage.ledger import LOADED, UNKNOWN_COMPANY, MonthStats
from growthwatch.storage.scratch import stored

_DOCUMENT_SCHEMA = SCHEMAS["sales_docs"]
_PARTITION_COLUMNS = ["metric", "month_start"]
_MONTH_STATS_SCHEMA = "struct<metric string, month_start date, rows bigint, checksum decimal(38), listed_checksum decimal(38)>"


def _filter_money_metrics(metrics: Sequence[Metric]) -> list[Metric]:
    if not metrics or not set(metrics) <= set(MONEY_METRICS):
        raise InvalidParameterError("the ledger takes purchases, sales or both")
    return [metric for metric in MONEY_METRICS if metric in metrics]


def _read_source_documents(
    context: DataContext, metrics: Sequence[Metric], months: Period | None = None
) -> DataFrame:
    """Read source documents for the given calendar months (all by default), adding `metric` and `month_start`."""
    period = months and Period.of_months(months.start, months.end)
    documents = union_all(
        [
            empty_table(context.spark, _DOCUMENT_SCHEMA),
            union_metric_documents(context.books, metrics, period),
        ]
    )
    return (documents.filter(is_in_period(period)) if period else documents).withColumn(
        "month_start", month_start("doc_date")
    )


def _with_outcome(documents: DataFrame, companies: DataFrame) -> DataFrame:
    outcome = (
        F.when(~F.col("is_listed"), UNKNOWN_COMPANY)
        .when(F.isnull("doc_date"), "null_date")
        .when(F.isnull("amount"), "null_amount")
        .otherwise(LOADED)
    )
    return (
        flag_matches(documents, companies, ["company_id"], "is_listed")
        .withColumn("outcome", outcome)
        .drop("is_listed")
    )


def _load(
    context: DataContext, metrics: Sequence[Metric], months: Period | None
) -> None:
    entries = _with_outcome(
        _read_source_documents(context, metrics, months), context.books["companies"]
    )
    context.workspace.ledger.replace(
        entries, dict.fromkeys(metrics, months and months.months())
    )


def ledger_load(
    spark: SparkSession,
    source: Source,
    *,
    metrics: Sequence[Metric] = MONEY_METRICS,
    months: Period | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Load purchases and sales into a ledger partitioned by metric and month, and summarise its contents.

    Rows with an unknown company, null date or null amount are quarantined with the reason, in the same
    pass as the valid rows. Only the given metrics and months are overwritten (all by default). Jobs
    read the ledger from the source `workspace:<folder>`.
    """
    context = DataContext(spark, source, workspace)
    _load(context, _filter_money_metrics(metrics), months)
    return (
        context.workspace.ledger.entries()
        .groupBy("metric", "outcome", "month_start")
        .agg(
            F.count("*").alias("row_count"),
            money_sum("amount", WIDE_MONEY).alias("total"),
        )
    )


def _compare_monthly_checksums(
    documents: DataFrame, stored_stats: Sequence[MonthStats], companies: DataFrame
) -> DataFrame:
    """Return `rows_before` (ledger), `row_count` (source) and an `is_same` flag for each metric and month.

    The source is pre-aggregated by company before the join to avoid shuffling individual documents.
    """
    aggregates = [
        F.count("*").alias("rows"),
        checksum(*_DOCUMENT_SCHEMA).alias("checksum"),
    ]
    source_stats = flag_matches(
        documents.groupBy(*_PARTITION_COLUMNS, "company_id").agg(*aggregates),
        companies,
        ["company_id"],
        "is_listed",
    )
    # The second checksum detects companies added to or removed from the companies table.
    source_stats = source_stats.withColumn(
        "listed_checksum", F.when(F.col("is_listed"), F.col("checksum")).otherwise(0)
    )
    stats_array = F.from_json(
        F.lit(json.dumps([stats._asdict() for stats in stored_stats])),
        f"array<{_MONTH_STATS_SCHEMA}>",
    )
    ledger_stats = documents.sparkSession.range(1, numPartitions=1).select(
        F.inline(stats_array)
    )
    sign = F.col("sign")
    differences = [
        F.sum(sign * F.col(name)) for name in ("rows", "checksum", "listed_checksum")
    ]
    return (
        union_all(
            [
                source_stats.withColumn("sign", F.lit(1)),
                ledger_stats.withColumn("sign", F.lit(-1)),
            ]
        )
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum(F.when(sign < 0, F.col("rows")).otherwise(0)).alias("rows_before"),
            F.sum(F.when(sign > 0, F.col("rows")).otherwise(0)).alias("row_count"),
            (~reduce(or_, (difference != 0 for difference in differences))).alias(
                "is_same"
            ),
        )
    )


def ledger_refresh(
    spark: SparkSession,
    source: Source,
    *,
    metrics: Sequence[Metric] = MONEY_METRICS,
    workspace: str | None = None,
) -> DataFrame:
    """Sync the ledger with the source, reloading only the months changed by late-arriving rows or corrections.

    Months are compared by checksum in a single source scan. The ledger caches its checksums, so each
    stored month is read only once per load. Metrics that have never been fully loaded get a full
    load, and interrupted loads are completed. Returns the action taken for each month.
    """
    context, metrics = DataContext(spark, source, workspace), _filter_money_metrics(
        metrics
    )
    started_at = datetime.now()
    ledger = context.workspace.ledger
    documents = _read_source_documents(context, metrics)
    companies = context.books["companies"]
    stats_per_metric = run_concurrently(
        spark, [partial(ledger.tallies, metric) for metric in metrics]
    )
    comparison = stored(
        _compare_monthly_checksums(
            documents,
            [
                stats
                for metric_stats in stats_per_metric
                for stats in metric_stats
                if stats.rows
            ],
            companies,
        )
    )
    # Safe to collect: there is only one row per metric and month.
    mismatches = comparison.filter(~F.col("is_same")).collect()
    months_to_reload = {}
    should_reload = F.lit(False)
    for metric in metrics:
        metric_filter = F.col("metric") == metric.name
        month = F.col("month_start").cast("string")
        changed_months = {
            row.month_start for row in mismatches if row.metric == metric.name
        }
        if not ledger.has_all_months(metric):
            months_to_reload[metric] = None
            should_reload |= metric_filter
        elif stale_months := list(
            changed_months.union(ledger.unfinished_months(metric))
        ):
            months_to_reload[metric] = stale_months
            should_reload |= metric_filter & F.coalesce(
                month.isin(*map(str, stale_months)), F.lit(None in stale_months)
            )
    if months_to_reload:
        date_filters = {
            metric: month_pushdown_filter(stale_months) if stale_months else F.lit(True)
            for metric, stale_months in months_to_reload.items()
        }
        filtered_documents = union_all(
            _read_source_documents(context, [metric]).filter(date_filters[metric])
            for metric in months_to_reload
        )
        ledger.replace(
            _with_outcome(filtered_documents.filter(should_reload), companies),
            months_to_reload,
        )
    for metric, metric_stats in zip(metrics, stats_per_metric):
        ledger.confirm(metric, started_at, metric_stats)
    action = F.when(should_reload, "loaded").otherwise("kept").alias("action")
    return comparison.select(*_PARTITION_COLUMNS, "rows_before", "row_count", action)


def ledger_cycle(
    spark: SparkSession,
    source: Source,
    *,
    metric: Metric = SALES,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Run the purchase or sales cycle from the ledger, reading only the partitions for the run's months.

    Those months are loaded first, unless they have been loaded or refreshed since the run time.
    """
    context = DataContext(spark, source, workspace)
    metrics = _filter_money_metrics([metric])
    storage = context.workspace
    if storage.ledger.current_as_of(
        metric, run.period
    ) < run.run_time or storage.ledger.unfinished_months(metric, run.period):
        _load(context, metrics, run.period)
    return full_cycle(
        DataContext(spark, overlay_workspace(storage, source), storage.root.path),
        metric,
        run,
    )
