"""Streaming aggregations. Each micro-batch upserts only the keys that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.functions.dates import is_in_period, month_start
from growthwatch.functions.money import money_sum
from growthwatch.operators.companies import join_companies
from growthwatch.operators.deliveries import deduplicate_stream
from growthwatch.operators.joins import union_all
from growthwatch.plans.office import DataContext
from growthwatch.settings import EXIT_LEAVE_TYPE
from growthwatch.sources.books import Source
from growthwatch.sources.schemas import EMPLOYEE_KEY
from growthwatch.streaming import tables
from growthwatch.streaming.live import DEFAULT_INGEST_OPTIONS, StreamingJob, Pace


def stream_monthly_purchases(
    spark: SparkSession,
    source: Source,
    *,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Incrementally update monthly purchase totals per company, including arbitrarily late rows."""
    context = DataContext(spark, source, workspace)
    companies, _ = context.books.open("companies", "purchase_docs")
    table = tables.monthly_purchases(context.workspace)
    job = StreamingJob(context.books, table.folder.parent, pace)
    totals = (
        job.feed("purchase_docs")
        .filter(is_in_period(None))
        .groupBy("company_id", month_start("doc_date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            money_sum("amount").alias("total"),
            F.max("booked_at").alias("last_booked_at"),
        )
    )
    with table.as_only_writer():
        job.run(
            totals,
            lambda batch_df, batch_label: table.upsert(
                join_companies(batch_df, companies), batch_label
            ),
        )
    return table.read()


def stream_daily_sales(
    spark: SparkSession,
    source: Source,
    *,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Incrementally update daily sales counts and totals from a stream that may redeliver a row at any time.

    Each row is exploded into a row-level and a document-level record, so a single deduplication yields both
    the distinct rows and the distinct documents.
    """
    context = DataContext(spark, source, workspace)
    companies, _ = context.books.open("companies", "sales_docs")
    table = tables.daily_sales(context.workspace)
    job = StreamingJob(context.books, table.folder.parent, pace)
    is_row = F.col("is_row")

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        deltas = batch_df.groupBy(*table.keys).agg(
            F.count_if(is_row).alias("row_count"),
            F.count_if(~is_row).alias("doc_count"),
            money_sum("amount").alias("total"),
        )
        table.upsert(join_companies(deltas, companies), batch_label)

    rows_and_documents = (
        job.feed("sales_docs")
        .filter(is_in_period(None))
        .withColumn("is_row", F.explode(F.lit([True, False])))
        .filter(is_row | F.col("doc_id").isNotNull())
        .withColumns(
            {name: F.when(is_row, F.col(name)) for name in ("amount", "booked_at")}
        )
    )
    with table.as_only_writer():
        job.run(deduplicate_stream(rows_and_documents), upsert_batch)
    return table.read()


def stream_active_headcount(
    spark: SparkSession,
    source: Source,
    *,
    leave_type: int = EXIT_LEAVE_TYPE,
    pace: Pace = DEFAULT_INGEST_OPTIONS,
    workspace: str | None = None,
) -> DataFrame:
    """Incrementally update each company's active headcount from the employee and leave streams.

    Counts the distinct employees who were hired, who left, and who did either. These counts never
    decrease, and their differences give the headcount regardless of which stream delivers an employee first.
    """
    context = DataContext(spark, source, workspace)
    companies, *_ = context.books.open("companies", "employees", "employee_leaves")
    table = tables.headcounts(context.workspace)
    job = StreamingJob(context.books, table.folder.parent, pace, leave_type=leave_type)

    def explode_facts(df: DataFrame, fact: str) -> DataFrame:
        return df.select(
            *EMPLOYEE_KEY, F.explode(F.lit([fact, "either"])).alias("fact")
        )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        hired, left, either = (
            F.count_if(F.col("fact") == fact) for fact in ("hired", "left", "either")
        )
        deltas = batch_df.groupBy("company_id").agg(
            (either - left).alias("headcount"), (hired + left - either).alias("leavers")
        )
        table.upsert(join_companies(deltas, companies), batch_label)

    exits = job.feed("employee_leaves").filter(F.col("leave_type") == leave_type)
    with table.as_only_writer():
        job.run(
            deduplicate_stream(
                union_all(
                    [
                        explode_facts(job.feed("employees"), "hired"),
                        explode_facts(exits, "left"),
                    ]
                )
            ),
            upsert_batch,
        )
    return table.read().filter(F.col("headcount") > 0)
