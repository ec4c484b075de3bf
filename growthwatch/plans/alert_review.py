"""Alert triage reports: rankings, regional rollups and false-positive checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthwatch.functions.dates import is_in_period, month_total_column_name
from growthwatch.functions.growth import ALERT, meets_growth_threshold
from growthwatch.functions.money import MONEY, WIDE_MONEY, money_sum_or_zero
from growthwatch.metrics import PURCHASES, SALES
from growthwatch.operators.joins import lookup, union_all
from growthwatch.operators.totals import monthly_totals
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, Period, Run, shift_month
from growthwatch.sources.books import Source
from growthwatch.storage.scratch import stored


def _sales_alerts(ctx: DataContext, run: Run, *attributes: str) -> DataFrame:
    run.period.require_one_month()
    return ctx.evaluation([SALES], run, *attributes).filter(F.col("outcome") == ALERT)


def top_growers_by_state(
    spark: SparkSession,
    source: Source,
    *,
    places: int = 10,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Return the top `places` sales alerts in each state, ranked by the increase in sales amount.

    Spark applies the limit in each task before the shuffle, so a large state is never fully sorted in one task.
    """
    ctx = DataContext(spark, source, workspace)
    rank_window = Window.partitionBy("state_code").orderBy(F.desc("gain"), "company_id")
    return (
        ctx.with_state(_sales_alerts(ctx, run, "municipality_id"))
        .withColumn(
            "gain", (F.col("current_total") - F.col("previous_total")).cast(MONEY)
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "company_id",
            "state_code",
            "place",
            "previous_total",
            "current_total",
            "gain",
        )
    )


def regional_alert_rollup(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Roll up evaluated company counts, purchase alerts and purchase totals by city, by state and overall."""
    run.period.require_one_month()
    ctx = DataContext(spark, source, workspace)
    companies = ctx.with_state(
        ctx.evaluation([PURCHASES], run, "city", "municipality_id")
    )
    # A rollup of empty input has no grand total row. A null placeholder guarantees one without affecting the counts.
    placeholder = spark.range(1, numPartitions=1).select(
        F.lit(None).cast("bigint").alias("company_id")
    )
    grain = (
        F.when(F.grouping("state_code") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        union_all([companies, placeholder])
        .rollup("state_code", "city")
        .agg(
            grain.alias("grain"),
            F.count("company_id").alias("company_count"),
            F.count_if(F.col("outcome") == ALERT).alias("alerts"),
            money_sum_or_zero("current_total", WIDE_MONEY).alias("total"),
        )
        .filter((F.col("company_count") > 0) | (F.col("grain") == "all"))
        .select("grain", "state_code", "city", "company_count", "alerts", "total")
    )


def alert_driver_documents(
    spark: SparkSession,
    source: Source,
    *,
    places: int = 3,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Return the largest documents for each sales alert; `decisive` flags those without which it would not fire."""
    ctx = DataContext(spark, source, workspace)
    rank_window = Window.partitionBy("company_id").orderBy(
        F.desc("doc_total"), "doc_id"
    )
    # Storing the alerts as a table gives Spark size statistics, so it can broadcast them and avoid shuffling all documents.
    alerts = stored(
        _sales_alerts(ctx, run).select("company_id", "previous_total", "current_total")
    )
    documents = ctx.books.documents("sales_docs", run.period).filter(
        is_in_period(run.period) & F.isnotnull("doc_id")
    )
    top_documents = (
        lookup(documents, alerts.select("company_id"), ["company_id"], "left_semi")
        .groupBy("company_id", "doc_id")
        .agg(money_sum_or_zero("amount").alias("doc_total"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    is_decisive = ~meets_growth_threshold(
        F.col("current_total") - F.col("doc_total"), "previous_total", run.threshold
    )
    return top_documents.join(alerts, "company_id").select(
        "company_id",
        "place",
        "doc_id",
        "doc_total",
        "current_total",
        is_decisive.alias("decisive"),
    )


def shared_tax_id_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Recheck the sales alerts of companies that share a tax id, as their baseline may come from another company.

    An alert is `confirmed` if it also fires against the company's own total for the previous month,
    which is returned in a column named after that month.
    """
    ctx = DataContext(spark, source, workspace)
    previous_month = shift_month(run.period.start, -1)
    shared_tax_ids = (
        ctx.books["companies"]
        .groupBy("tax_id")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    previous_period = Period.of_months(previous_month)
    previous_totals = monthly_totals(
        ctx.books.documents("sales_docs", previous_period), previous_period
    ).drop("month_start")
    alerts_with_totals = _sales_alerts(ctx, run).join(
        previous_totals, "company_id", "left"
    )
    return lookup(alerts_with_totals, shared_tax_ids, ["tax_id"], "inner").select(
        "company_id",
        "tax_id",
        "holders",
        "previous_total",
        F.col("total").alias(month_total_column_name(previous_month)),
        "current_total",
        meets_growth_threshold("current_total", "total", run.threshold).alias(
            "confirmed"
        ),
    )
