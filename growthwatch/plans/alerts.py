"""Alert jobs that report growth without modifying the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.metrics import HEADCOUNT, METRICS, PURCHASES, SALES, Metric
from growthwatch.operators.digests import build_digest_pages, build_digest_rows
from growthwatch.operators.evaluation import BaselineRule, alerts
from growthwatch.operators.joins import union_all
from growthwatch.plans.monitor import Monitor, SnapshotSavePolicy, execute_concurrently
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, Run
from growthwatch.sources.books import Source


def _report_alerts(ctx: DataContext, metric: Metric, run: Run) -> DataFrame:
    monitor = Monitor(ctx, metric, run)
    monitor.execute(SnapshotSavePolicy.NONE)
    return monitor.stored(ctx.workspace.alerts).select(
        "company_id",
        "tax_id",
        "short_name",
        *metric.shown("previous_total", "current_total"),
        "growth",
    )


def headcount_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Report the companies whose active headcount has grown by the threshold since their latest snapshot.

    Writes an audit line for every evaluated company. If there are any alerts, queues one message
    with a digest sorted by headcount in descending order.
    """
    return _report_alerts(DataContext(spark, source, workspace), HEADCOUNT, run)


def purchase_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Report the companies whose monthly purchases have grown by the threshold since their latest snapshot.

    Writes an audit line for every evaluated company. If there are any alerts, queues one message.
    """
    return _report_alerts(DataContext(spark, source, workspace), PURCHASES, run)


def sales_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Report the companies whose monthly sales have grown by the threshold since their latest snapshot.

    Writes an audit line for every evaluated company. If there are any alerts, queues one message.
    """
    return _report_alerts(DataContext(spark, source, workspace), SALES, run)


def headcount_alerts_both_rules(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Return headcount alerts against both the first and the latest snapshot, labelled by rule.

    The first-snapshot rule detects gradual growth that stays below the threshold in any single month.
    A company that meets both rules appears twice.
    """
    evaluation = DataContext(spark, source, workspace).evaluation([HEADCOUNT], run)
    return alerts(evaluation, run.threshold, list(BaselineRule)).select(
        "company_id",
        "alert_type",
        "tax_id",
        "short_name",
        *HEADCOUNT.shown("first_total", "previous_total", "current_total"),
        "growth",
    )


def purchase_audit_lines(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Write the audit log of a purchase run: one line per company with its baselines, total and growth."""
    monitor = Monitor(DataContext(spark, source, workspace), PURCHASES, run)
    monitor.evaluate()
    monitor.write_audit_log()
    return monitor.stored(monitor.workspace.audit_log).select("company_id", "line")


def _headcount_digest(
    ctx: DataContext, run: Run, rules: list[BaselineRule]
) -> DataFrame:
    monitor = Monitor(ctx, HEADCOUNT, run, rules)
    monitor.evaluate()
    monitor.write_alerts()
    monitor.write_digest()
    return build_digest_rows(
        monitor.stored(monitor.workspace.alerts), HEADCOUNT, labelled=len(rules) > 1
    )


def headcount_alert_digest(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Write the HTML digest of the headcount alerts without queuing a message, and return its numbered rows."""
    digest_rows = _headcount_digest(
        DataContext(spark, source, workspace), run, [BaselineRule.PREVIOUS]
    )
    return digest_rows.select("line_no", "company_id", "row_html")


def rule_labelled_digest(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Write one HTML digest of the headcount alerts for both rules, labelled by rule, and return its rows."""
    digest_rows = _headcount_digest(
        DataContext(spark, source, workspace), run, list(BaselineRule)
    )
    return digest_rows.select("line_no", "company_id", "alert_type", "row_html")


def sales_alert_digest_pages(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    page_size: int = 50,
    workspace: str | None = None,
) -> DataFrame:
    """Paginate the sales digest to limit message size without dropping any alerts."""
    evaluation = DataContext(spark, source, workspace).evaluation([SALES], run)
    return build_digest_pages(alerts(evaluation, run.threshold), SALES, page_size)


def alert_outbox(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Queue one routed message for each metric that has alerts, for delivery by a downstream mail sender.

    `body_ref` is the directory containing the message's HTML digest. This job does not send mail.
    """
    ctx = DataContext(spark, source, workspace)
    monitors = execute_concurrently(ctx, METRICS, run, SnapshotSavePolicy.NONE)
    return union_all(
        monitor.stored(ctx.workspace.outbox) for monitor in monitors
    ).select(
        "metric",
        "sender",
        F.array_join("recipients", ",").alias("recipients"),
        "subject",
        "alert_count",
        "body_ref",
    )
