"""Historical replay jobs: backfill history and measure the effect of alternative rules or late-arriving data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthwatch.errors import RunConflictError
from growthwatch.functions.dates import (
    month_close_time,
    is_in_period,
    month_index,
    month_start,
)
from growthwatch.functions.growth import (
    ALERT,
    OK,
    growth,
    outcome,
    meets_growth_threshold,
)
from growthwatch.functions.money import MONEY, money_sum
from growthwatch.metrics import PURCHASES, SALES
from growthwatch.operators.companies import join_companies
from growthwatch.operators.joins import lookup
from growthwatch.operators.smoothing import with_smoothed_baseline
from growthwatch.operators.snapshots import (
    forward_fill_months,
    build_snapshots,
    registered,
    snapshot_record,
)
from growthwatch.operators.sticky_baselines import with_sticky_baseline
from growthwatch.operators.totals import monthly_series, monthly_totals, lagged_total
from growthwatch.plans.office import DataContext
from growthwatch.settings import (
    CLOSING_DAY,
    DEFAULT_MONTHS,
    DEFAULT_THRESHOLD,
    Period,
    exact_threshold,
    shift_month,
)
from growthwatch.sources.books import SourceTables, Source
from growthwatch.storage.scratch import materialize

BACKFILL_PREFIX = "backfill-"
# An increase is sustained if the following months average no more than this fraction below the new total.
DEFAULT_TOLERANCE = Decimal("0.10")


def _compare_as_of(
    totals: DataFrame, baseline_updates: DataFrame, months: Period, threshold: Decimal
) -> DataFrame:
    """Compare each monthly total with its tax id's `previous_total` as of that month."""
    baselines = forward_fill_months(baseline_updates, ["tax_id"], months).withColumn(
        "_known", F.lit(True)
    )
    return lookup(totals, baselines, ["tax_id", "month_start"]).withColumns(
        {
            "growth": growth("current_total", "previous_total"),
            "outcome": outcome(F.col("_known").isNotNull(), threshold),
        }
    )


def sales_backfill(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    threshold: Decimal = DEFAULT_THRESHOLD,
    workspace: str | None = None,
) -> DataFrame:
    """Backfill the sales history from scratch, evaluating all months in one pass as if they had run sequentially.

    Each month is stored as run `backfill-<yyyy-mm>`, timestamped at month close. Existing months
    are left unchanged and serve as baselines, so a backfill can be resumed. No messages are queued.
    Sales snapshots in the source are ignored, and later runs in this workspace will not import them.
    Raises `RunConflictError` if non-backfill runs have written snapshots for these or earlier months.
    """
    context = DataContext(spark, source, workspace)
    history = context.workspace.history
    is_backfill = F.col("run_id").startswith(BACKFILL_PREFIX)
    closed_month = F.add_months(month_start("snapshot_ts"), -1)
    if (
        not history.read_metric(SALES.name)
        .filter(~is_backfill & (closed_month <= months.last_month))
        .isEmpty()
    ):
        raise RunConflictError(
            f"the workspace has sales snapshots of other runs for {months} or before; use a new one"
        )
    sales = context.books.documents("sales_docs", months)
    monthly_sales = monthly_totals(sales, months).withColumnRenamed(
        "total", "current_total"
    )
    totals = materialize(
        join_companies(monthly_sales, context.books["companies"], "tax_id")
    )
    snapshots = build_snapshots(
        registered(totals, context.registry()), SALES, month_close_time("month_start")
    )
    run_id = F.concat(F.lit(BACKFILL_PREFIX), F.date_format(closed_month, "yyyy-MM"))
    history.add_runs(SALES.name, snapshots.withColumn("run_id", run_id))

    latest_snapshots = (
        history.read_metric(SALES.name)
        .filter(is_backfill)
        .groupBy("tax_id", month_start("snapshot_ts").alias("month_start"))
        .agg(F.max_by("total", "seq").alias("previous_total"))
    )
    return _compare_as_of(totals, latest_snapshots, months, threshold).select(
        "company_id",
        "month_start",
        "previous_total",
        "current_total",
        "growth",
        "outcome",
    )


def purchase_asof_replay(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    threshold: Decimal = DEFAULT_THRESHOLD,
    workspace: str | None = None,
) -> DataFrame:
    """Evaluate each past month's purchases against the latest snapshot as of month end."""
    context = DataContext(spark, source, workspace)
    totals = monthly_series(
        *context.books.open("purchase_docs", "companies", period=months),
        months,
        "tax_id",
    )
    latest_record = F.max(snapshot_record())
    latest_snapshots = (
        context.history([PURCHASES])
        .groupBy(
            "tax_id",
            F.greatest(month_start("snapshot_ts"), F.lit(months.first_month)).alias(
                "month_start"
            ),
        )
        .agg(
            latest_record["total"].alias("previous_total"),
            latest_record["snapshot_ts"].alias("previous_ts"),
        )
    )
    return _compare_as_of(
        totals.withColumnRenamed("total", "current_total"),
        latest_snapshots,
        months,
        threshold,
    ).select(
        "company_id",
        "month_start",
        "current_total",
        "previous_total",
        "previous_ts",
        "growth",
        "outcome",
    )


def late_alert_changes(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find the months whose sales alert was `missed` or must be `withdrawn` because of rows booked after month close.

    A single scan computes three totals per month: as of its close, as of the next month's close, and final.
    """
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=months
    )
    amount = F.col("amount")
    month_end = F.col("month_end")

    def sum_as_of_close(period_end: Column) -> Column:
        return money_sum(
            F.when(
                F.date_diff(F.col("booked_at").cast("date"), period_end) < CLOSING_DAY,
                amount,
            )
        )

    as_of_totals = (
        sales.filter(is_in_period(months) & amount.isNotNull())
        .withColumn("month_end", F.last_day("doc_date"))
        .groupBy("company_id", month_end)
        .agg(
            month_start("month_end").alias("month_start"),
            sum_as_of_close(month_end).alias("early_total"),
            sum_as_of_close(F.last_day(month_end + 1)).alias("total_at_next_closing"),
            money_sum(amount).alias("final_total"),
        )
    )
    alert_flags = {
        "alerted_early": meets_growth_threshold(
            "early_total", lagged_total(1, "total_at_next_closing"), threshold
        ),
        "alerts_finally": meets_growth_threshold(
            "final_total", lagged_total(1, "final_total"), threshold
        ),
    }
    change_type = F.when(F.col("alerts_finally"), "missed").otherwise("withdrawn")
    return (
        join_companies(as_of_totals, companies)
        .withColumns(alert_flags)
        .filter(F.col("alerted_early") != F.col("alerts_finally"))
        .select(
            "company_id",
            "month_start",
            "early_total",
            "final_total",
            change_type.alias("change_type"),
        )
    )


def alert_follow_through(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    months_after: int = 3,
    threshold: Decimal = DEFAULT_THRESHOLD,
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Measure alert quality by checking whether each past month-on-month sales increase was sustained.

    `lasted` is true if the average of the following months, counting missing months as 0, falls below
    the alerted month's total by no more than the tolerance. A total of 0 never counts as sustained.
    Increases too recent to have a full follow-up window are excluded.
    """
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=months
    )
    following_window = (
        Window.partitionBy("company_id")
        .orderBy(month_index("month_start"))
        .rangeBetween(1, months_after)
    )
    is_sustained = meets_growth_threshold(
        "following_total",
        F.col("current_total") * months_after,
        -exact_threshold(tolerance),
    )
    return (
        monthly_series(sales, companies, months)
        .select(
            "company_id",
            "month_start",
            lagged_total(1).alias("previous_total"),
            F.col("total").alias("current_total"),
            F.coalesce(F.sum("total").over(following_window), F.lit(0))
            .cast(MONEY)
            .alias("following_total"),
        )
        .filter(F.col("month_start") <= shift_month(months.end, -months_after))
        .filter(meets_growth_threshold("current_total", "previous_total", threshold))
        .withColumn("lasted", is_sustained & (F.col("current_total") != 0))
    )


def alerted_baseline_replay(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replay monthly sales with a baseline seeded once and updated only on alerts, so gradual growth accumulates."""
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=months
    )
    companies = companies.filter(F.col("tax_id").isNotNull())
    totals = monthly_series(sales, companies, months, "tax_id")
    outcome_expr = F.when(F.col("baseline").isNull(), "seeded").when(
        meets_growth_threshold("total", "baseline", threshold), ALERT
    )
    return with_sticky_baseline(totals, companies, months, threshold).select(
        "company_id",
        "month_start",
        F.col("total").alias("current_total"),
        "baseline",
        outcome_expr.otherwise(OK).alias("outcome"),
    )


def smoothed_baseline_alerts(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Alert on purchases against an exponential moving average (alpha = 0.5), reducing the effect of one low month.

    The threshold comparison is exact over any number of months; only the output `baseline` is rounded.
    """
    purchases, companies = SourceTables(spark, source).open(
        "purchase_docs", "companies", period=months
    )
    smoothed = with_smoothed_baseline(
        monthly_series(purchases, companies, months), threshold
    )
    return smoothed.withColumnRenamed("total", "current_total")
