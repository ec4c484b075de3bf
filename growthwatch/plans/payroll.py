"""Jobs that store employees and leaves in bucketed workspace tables, so computing headcount shuffles neither."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.metrics import HEADCOUNT
from growthwatch.plans.cycles import headcount_cycle
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, EXIT_LEAVE_TYPE, LoadMode, Run
from growthwatch.sources.books import Source, overlay_workspace
from growthwatch.sources.schemas import EMPLOYEE_KEY


def payroll_load(
    spark: SparkSession,
    source: Source,
    *,
    delivery: LoadMode = LoadMode.WHOLE,
    buckets: int | None = None,
    leave_type: int = EXIT_LEAVE_TYPE,
    workspace: str | None = None,
) -> DataFrame:
    """Load employees and leaves into tables co-bucketed by employee, and return the stored counts per company.

    A full load overwrites the payroll. An incremental load is idempotent: it appends only new
    employees and leave records, without rewriting existing rows. Both tables are committed
    together. Jobs read them from the source `workspace:<folder>`.
    """
    context = DataContext(spark, source, workspace)
    payroll = context.workspace.payroll
    source_dfs = context.books.open(*HEADCOUNT.measured_tables)
    if LoadMode(delivery) is LoadMode.INCREMENT and payroll.exists():
        payroll.add(*source_dfs)
    else:
        payroll.replace(*source_dfs, buckets)

    employees, leaves = map(payroll.read, HEADCOUNT.measured_tables)
    has_left = F.bool_or(F.col("leave_type") == leave_type).alias("has_left")
    leave_summary = leaves.groupBy(*EMPLOYEE_KEY).agg(
        F.count("*").alias("records"), has_left
    )
    return (
        employees.join(leave_summary, EMPLOYEE_KEY, "left")
        .fillna({"records": 0, "has_left": False})
        .groupBy("company_id")
        .agg(
            F.count("*").alias("employees"),
            F.sum("records").alias("leave_records"),
            F.count_if(~F.col("has_left")).alias("headcount"),
        )
    )


def payroll_cycle(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    workspace: str | None = None,
) -> DataFrame:
    """Run the headcount cycle on the workspace payroll, reloading the payroll first if it predates the run.

    Former employees are filtered out within each bucket, so only partial counts per company are shuffled.
    """
    context = DataContext(spark, source, workspace)
    storage = context.workspace
    if storage.payroll.delivered_at() < run.run_time:
        storage.payroll.replace(*context.books.open(*HEADCOUNT.measured_tables))
    return headcount_cycle(
        spark, overlay_workspace(storage, source), run=run, workspace=storage.root.path
    )
