"""Streaming alerts: month-to-date results of the monthly run, and late data that arrived after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.functions.dates import is_in_period, month_start, wall_clock
from growthwatch.functions.growth import growth, meets_growth_threshold
from growthwatch.functions.money import MONEY, money_sum, money_sum_or_zero
from growthwatch.metrics import PURCHASES, SALES
from growthwatch.operators.crossings import update_threshold_crossings
from growthwatch.operators.evaluation import with_baselines
from growthwatch.operators.joins import lookup
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_RUN, Run
from growthwatch.sources.books import Source
from growthwatch.storage.scratch import materialize, scratch_tables
from growthwatch.storage.tables import BatchLog, KeyedTable
from growthwatch.streaming import tables
from growthwatch.streaming.live import DEFAULT_INGEST_OPTIONS, StreamingJob, Pace

BOOKINGS_SCHEMA = {
    "company_id": "bigint",
    "booked_at": "timestamp_ntz",
    "amount": MONEY,
}


def _build_monthly_job(
    context: DataContext, table: KeyedTable, run: Run, pace: Pace
) -> tuple[StreamingJob, DataFrame]:
    """Return the streaming job for a run's table, and the `previous_total` of each company with a sales baseline."""
    run.period.require_one_month()
    companies, *_ = context.books.open("companies", "sales_docs", "sales_snapshots")
    job = StreamingJob(context.books, table.folder.parent, pace, **vars(run))
    baselines = context.baselines([SALES], run.run_time)
    joined_df = with_baselines(
        companies.withColumn("metric", F.lit(SALES.name)), baselines
    )
    baseline_df = joined_df.filter(F.col("previous_total").isNotNull()).select(
        "company_id", "tax_id", "previous_total"
    )
    return job, job.fixed("baselines", baseline_df)


def stream_sales_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Upsert the month's sales alerts as rows arrive, deleting any that sales returns bring below the threshold."""
    context = DataContext(spark, source, workspace)
    table = tables.sales_alerts(context.workspace, run)
    job, baseline_df = _build_monthly_job(context, table, run, pace)

    def update_alerts(batch_df: DataFrame, label: str) -> None:
        growth_df = batch_df.join(baseline_df, "company_id").withColumn(
            "growth", growth("current_total", "previous_total")
        )
        table.upsert(
            growth_df,
            label,
            withdraw=~meets_growth_threshold(
                "current_total", "previous_total", run.threshold
            ),
        )

    sales = job.feed("sales_docs").filter(is_in_period(run.period))
    with table.as_only_writer():
        job.run(
            sales.groupBy("company_id").agg(money_sum("amount").alias("current_total")),
            update_alerts,
        )
    return table.read()


def stream_threshold_crossing(
    spark: SparkSession,
    source: Source,
    *,
    run: Run = DEFAULT_RUN,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Record the booking time at which each company's month-to-date sales first reach the threshold.

    An out-of-order row can shift or invalidate a crossing, so the month's bookings are retained
    and each affected company is reprocessed from the earliest booking time among its new rows.
    """
    context = DataContext(spark, source, workspace)
    table = tables.crossings(context.workspace, run)
    job, baseline_df = _build_monthly_job(context, table, run, pace)
    bookings = BatchLog(job.folder / "bookings", BOOKINGS_SCHEMA)
    # Track the latest booking time in each of the month's batches, so they can be pruned without reading their files.
    max_time_by_batch = dict(
        bookings.read_with_labels().groupBy("batch").agg(F.max("booked_at")).collect()
    )

    def update_crossings(batch_df: DataFrame, label: str) -> None:
        new_bookings = bookings.append(batch_df, label)
        earliest, latest = new_bookings.agg(
            F.min("booked_at"), F.max("booked_at")
        ).first()
        if earliest is None:
            return
        max_time_by_batch[label] = latest
        candidate_df = bookings.read_batches(
            batch
            for batch, max_time in max_time_by_batch.items()
            if max_time >= earliest
        )
        affected_companies = (
            new_bookings.groupBy("company_id")
            .agg(F.sum("amount").alias("added"), F.min("booked_at").alias("since"))
            .join(baseline_df.drop("tax_id"), "company_id")
            .join(table.read().drop("previous_total"), "company_id", "left")
            .withColumn(
                "final_total", F.coalesce("final_total", F.lit(0)) + F.col("added")
            )
        )
        # Materialize the affected companies so Spark knows their size and can avoid shuffling the bookings when possible.
        with scratch_tables(spark) as store:
            recent_bookings = candidate_df.filter(
                F.col("booked_at") >= wall_clock(earliest)
            )
            table.upsert(
                update_threshold_crossings(
                    store(affected_companies), recent_bookings, run.threshold
                ),
                label,
            )

    with table.as_only_writer():
        job.run(
            job.feed("sales_docs").filter(
                is_in_period(run.period) & F.col("amount").isNotNull()
            ),
            update_crossings,
        )
    return table.read().dropna(subset="crossed_at")


def stream_late_purchases(
    spark: SparkSession,
    source: Source,
    *,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Store purchases booked after their month was closed, and return the months that need reprocessing.

    A month is closed as of the tax id's first snapshot in the following month. The history is only
    read at startup, so restart the stream after a monthly run.
    """
    context = DataContext(spark, source, workspace)
    companies, *_ = context.books.open(
        "companies", "purchase_docs", "purchase_snapshots"
    )
    table = tables.late_purchases(context.workspace)
    keys = ["company_id", "month_start"]
    job = StreamingJob(context.books, table.folder.parent, pace)
    closed_months = (
        context.history([PURCHASES])
        .groupBy(
            "tax_id", F.add_months(month_start("snapshot_ts"), -1).alias("month_start")
        )
        .agg(F.min("snapshot_ts").alias("closed_at"))
    )
    close_times = materialize(
        companies.join(closed_months, "tax_id").select(*keys, "closed_at")
    )

    def append_late_rows(batch_df: DataFrame, label: str) -> None:
        table.append(
            lookup(batch_df, close_times, keys, "inner").filter(
                F.col("booked_at") > F.col("closed_at")
            ),
            label,
        )

    # Most rows are booked within their document month and cannot be late, so filter them out before the join.
    after_month_end = job.feed("purchase_docs").filter(
        F.col("booked_at").cast("date") > F.last_day("doc_date")
    )
    job.run(
        after_month_end.withColumn("month_start", month_start("doc_date")),
        append_late_rows,
    )
    return (
        table.read()
        .groupBy(*keys)
        .agg(
            F.min("closed_at").alias("closed_at"),
            F.count("*").alias("late_rows"),
            money_sum_or_zero("amount").alias("late_total"),
        )
    )
