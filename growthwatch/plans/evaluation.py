"""Evaluation reports for the current run across metrics: growth, coverage gaps and threshold sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.functions.growth import ALERT, NO_HISTORY
from growthwatch.metrics import METRICS, MONEY_METRICS, PURCHASES
from growthwatch.operators.companies import is_active, join_companies
from growthwatch.operators.evaluation import BaselineRule, with_baselines
from growthwatch.operators.joins import flag_matches, lookup
from growthwatch.operators.totals import current_totals
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, Period, Run, shift_month
from growthwatch.sources.books import Source

_MONTH = DEFAULT_RUN.period.start
DEFAULT_QUARTER_RUN = replace(
    DEFAULT_RUN, period=Period.of_months(shift_month(_MONTH, -2), _MONTH)
)


def _explode_metrics(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "metric", F.explode(F.lit([metric.name for metric in METRICS]))
    )


def growth_evaluation(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Evaluate every company on all three metrics against its first and latest snapshots."""
    evaluation = DataContext(spark, source, workspace).evaluation(METRICS, run)
    return evaluation.select(
        "metric",
        "company_id",
        "tax_id",
        "first_total",
        "previous_total",
        "current_total",
        "growth_first",
        "growth_previous",
        "outcome",
    )


def purchase_range_evaluation(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_QUARTER_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Evaluate several months of purchases against the same latest snapshot rather than month on month."""
    evaluation = DataContext(spark, source, workspace).evaluation([PURCHASES], run)
    growth = F.col("growth_previous").alias("growth")
    return evaluation.select(
        "company_id",
        "month_start",
        "previous_total",
        "current_total",
        growth,
        "outcome",
    )


def companies_without_history(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """List the companies that have a current total but no baseline snapshot, and so cannot trigger an alert."""
    evaluation = DataContext(spark, source, workspace).evaluation(METRICS, run)
    without_history = evaluation.filter(F.col("outcome") == NO_HISTORY)
    return without_history.select(
        "metric", "company_id", "tax_id", "short_name", "current_total"
    )


def silent_companies(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Find active companies whose latest snapshot is positive but that now have no active employees or no documents.

    A company without rows has no total, so it would otherwise drop out of monitoring unnoticed.
    """
    ctx = DataContext(spark, source, workspace)
    expected = _explode_metrics(ctx.books["companies"].filter(is_active()))
    missing_totals = expected.join(
        current_totals(ctx.books, METRICS, run), ["metric", "company_id"], "left_anti"
    )
    return (
        with_baselines(missing_totals, ctx.baselines(METRICS, run.run_time))
        .filter(F.col("previous_total") > 0)
        .select("metric", "company_id", "tax_id", "previous_total", "previous_ts")
    )


def unregistered_totals(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """List the purchase and sales totals excluded from the history because their tax id is not in the registry.

    `reason` is `no_tax_id`, `awaiting_sync` if the next registry sync will add the tax id, or otherwise `not_active`.
    """
    ctx = DataContext(spark, source, workspace)
    companies = ctx.books["companies"]
    unregistered = lookup(
        companies, ctx.registry().select("tax_id"), ["tax_id"], "left_anti"
    )
    active_tax_ids = companies.filter(is_active()).select("tax_id").distinct()
    reason = (
        F.when(F.col("tax_id").isNull(), "no_tax_id")
        .when(F.col("proposed"), "awaiting_sync")
        .otherwise("not_active")
    )
    with_reason = flag_matches(
        unregistered, active_tax_ids, ["tax_id"], "proposed"
    ).withColumn("reason", reason)
    totals = join_companies(
        current_totals(ctx.books, MONEY_METRICS, run), with_reason, "tax_id", "reason"
    )
    return totals.select("metric", "company_id", "tax_id", "current_total", "reason")


def company_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Pivot each company's growth into one column per metric and count the metrics that triggered an alert."""
    run.period.require_one_month()
    growth_cols = [
        F.max(F.when(F.col("metric") == metric.name, F.col("growth_previous"))).alias(
            f"{metric.name}_growth"
        )
        for metric in METRICS
    ]
    alert_count = F.count_if(F.col("outcome") == ALERT).cast("int").alias("alert_count")
    evaluation = DataContext(spark, source, workspace).evaluation(METRICS, run)
    return evaluation.groupBy("company_id", "short_name").agg(*growth_cols, alert_count)


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    percentages: Sequence[int] = (5, 10, 20, 30, 50, 100),
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Count the alerts that each threshold and rule would raise, to help tune the threshold.

    All combinations are counted in a single aggregation, without exploding the evaluated rows.
    """
    percentages = sorted(set(percentages))
    count_exprs = {rule.value: F.count(rule.growth) for rule in BaselineRule} | {
        f"{rule.value}_{index}": F.count_if(rule.fires(Decimal(percentage) / 100))
        for rule in BaselineRule
        for index, percentage in enumerate(percentages)
    }
    evaluation = DataContext(spark, source, workspace).evaluation(METRICS, run)
    metric_counts = evaluation.groupBy("metric").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    row_structs = [
        F.struct(
            F.lit(rule.value).alias("alert_type"),
            F.lit(percentage).alias("threshold_pct"),
            F.col(rule.value).alias("compared"),
            F.col(f"{rule.value}_{index}").alias("alerts"),
        )
        for rule in BaselineRule
        for index, percentage in enumerate(percentages)
    ]
    all_metrics = _explode_metrics(spark.range(1, numPartitions=1))
    return (
        all_metrics.join(metric_counts, "metric", "left")
        .fillna(0)
        .select("metric", F.inline(F.array(*row_structs)))
    )
