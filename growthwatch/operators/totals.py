"""Aggregations for the monitored metrics: active headcount and monthly document totals.

Large tables are aggregated before they are joined to limit the effect of skew: even a company with a
third of all rows shuffles only one row per task and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from growthwatch.functions.dates import is_in_period, month_index, month_start
from growthwatch.functions.money import MONEY, money_sum
from growthwatch.metrics import Metric
from growthwatch.operators.companies import join_companies
from growthwatch.operators.joins import union_all
from growthwatch.settings import Period, Run
from growthwatch.sources.books import SourceTables
from growthwatch.sources.schemas import EMPLOYEE_KEY


def headcounts(employees: DataFrame, leaves: DataFrame, leave_type: int) -> DataFrame:
    """Return each company's `headcount` of employees with no `leave_type` leave on any date. Zero counts are omitted."""
    excluded_employees = (
        leaves.filter(F.col("leave_type") == leave_type)
        .select(*EMPLOYEE_KEY)
        .distinct()
    )
    active_employees = employees.join(excluded_employees, EMPLOYEE_KEY, "left_anti")
    return active_employees.groupBy("company_id").agg(F.count("*").alias("headcount"))


def union_metric_documents(
    tables: SourceTables, metrics: Sequence[Metric], period: Period | None = None
) -> DataFrame:
    """Union the documents of the given money metrics and add a `metric` column. May include rows outside `period`."""
    document_dfs = tables.open(
        *[metric.document_table for metric in metrics], period=period
    )
    return union_all(
        df.withColumn("metric", F.lit(metric.name))
        for metric, df in zip(metrics, document_dfs)
    )


def monthly_totals(documents: DataFrame, period: Period | None = None) -> DataFrame:
    """Sum document amounts by company and `month_start`. `total` is null if all amounts in the group are null."""
    return (
        documents.filter(is_in_period(period))
        .groupBy("company_id", month_start("doc_date").alias("month_start"))
        .agg(money_sum("amount").alias("total"))
    )


def monthly_series(
    documents: DataFrame, companies: DataFrame, period: Period | None, *attributes: str
) -> DataFrame:
    """Return monthly totals for the given companies, excluding months in which all amounts are null."""
    return join_companies(
        monthly_totals(documents.filter(F.col("amount").isNotNull()), period),
        companies,
        *attributes,
    )


def group_purchases_and_sales(
    purchases: DataFrame, sales: DataFrame, period: Period | None
) -> GroupedData:
    """Group documents with non-null amounts by company and `month_start`, renaming `amount` to `bought` or `sold`."""
    predicate = is_in_period(period) & F.col("amount").isNotNull()
    dfs_by_amount_col = {"bought": purchases, "sold": sales}
    documents = union_all(
        df.filter(predicate).withColumnRenamed("amount", name)
        for name, df in dfs_by_amount_col.items()
    )
    return documents.groupBy("company_id", month_start("doc_date").alias("month_start"))


def lagged_total(
    months: int, total_col: str = "total", partition_col: str = "company_id"
) -> Column:
    """Return the total from `months` calendar months earlier in a monthly series, or null if there is none.

    Each window partition has one row per month, so its size is bounded by the number of months.
    """
    lag_window = (
        Window.partitionBy(partition_col)
        .orderBy(month_index("month_start"))
        .rangeBetween(-months, -months)
    )
    return F.max(total_col).over(lag_window)


def current_totals(
    tables: SourceTables, metrics: Sequence[Metric], run: Run
) -> DataFrame:
    """Return the run's `current_total` per metric, company and month, before joining to the companies table.

    Headcount is not tied to a month, so its `month_start` is null.
    """

    def compute_metric_totals(metric: Metric) -> DataFrame:
        if metric.document_table:
            totals = monthly_totals(
                tables.documents(metric.document_table, run.period), run.period
            )
            month = F.col("month_start")
            total = F.col("total")
        else:
            totals = headcounts(
                tables["employees"], tables["employee_leaves"], run.leave_type
            )
            month = F.lit(None).cast("date")
            total = F.col("headcount").cast(MONEY)
        return totals.select(
            F.lit(metric.name).alias("metric"),
            "company_id",
            month.alias("month_start"),
            total.alias("current_total"),
        )

    tables.open(
        *[table for metric in metrics for table in metric.measured_tables],
        period=run.period,
    )
    return union_all(compute_metric_totals(metric) for metric in metrics)
