"""Reporting jobs over the source tables: company directory, headcount, purchases and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthwatch.functions.dates import is_in_period
from growthwatch.functions.money import money_sum
from growthwatch.operators.companies import is_active, join_companies, with_state
from growthwatch.operators.joins import lookup
from growthwatch.operators.ordering import sort_and_number_rows, with_preceding_sum
from growthwatch.operators.totals import headcounts, monthly_totals
from growthwatch.plans.office import DataContext
from growthwatch.settings import (
    DEFAULT_COMPANY_ID,
    DEFAULT_LISTING_PERIOD,
    DEFAULT_RUN,
    EXIT_LEAVE_TYPE,
    Period,
)
from growthwatch.sources.books import SourceTables, Source
from growthwatch.storage.exports import export_report, export_sorted, should_export
from growthwatch.storage.scratch import materialize, stored


def _build_monthly_report(
    documents: DataFrame, companies: DataFrame, period: Period | None
) -> DataFrame:
    return join_companies(
        monthly_totals(documents, period), companies, "city", "tax_id", "short_name"
    ).select(
        F.year("month_start").alias("doc_year"),
        F.month("month_start").alias("doc_month"),
        "company_id",
        "city",
        "tax_id",
        "short_name",
        "total",
    )


def _rank_headcounts(company_headcounts: DataFrame) -> DataFrame:
    """Compute `size_rank` for each distinct `headcount` from a histogram, avoiding a global window over companies.

    The window is partitioned by digit count, with a leading row that counts all headcounts with more digits.
    Partitions stay small because k distinct headcounts require at least k * (k + 1) / 2 employees.
    """
    digit_count = F.length(F.col("headcount").cast("string"))
    rank_window = Window.partitionBy("digits").orderBy(F.desc_nulls_first("headcount"))
    return (
        company_headcounts.withColumn(
            "digits", F.explode(F.sequence(F.lit(1), digit_count))
        )
        .groupBy(
            "digits",
            F.when(F.col("digits") == digit_count, F.col("headcount")).alias(
                "headcount"
            ),
        )
        .count()
        .select(
            "headcount",
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias("size_rank"),
        )
        .dropna(subset="headcount")
    )


def active_company_directory(
    spark: SparkSession, source: Source, *, workspace: str | None = None
) -> DataFrame:
    """List the active companies with their state and city, and export the list in tax id order."""
    context = DataContext(spark, source, workspace)
    companies, municipalities, states = context.books.open(
        "companies", "municipalities", "states"
    )
    return export_report(
        with_state(companies.filter(is_active()), municipalities, states),
        context.workspace.export("active_company_directory"),
        columns=["legal_name", "tax_id", "state_code", "city"],
        order=["tax_id", "city", "short_name", "company_id"],
    )


def active_headcount(
    spark: SparkSession, source: Source, *, leave_type: int = EXIT_LEAVE_TYPE
) -> DataFrame:
    """Rank companies by active employee count in descending order; ties share a rank."""
    employees, leaves, companies = SourceTables(spark, source).open(
        "employees", "employee_leaves", "companies"
    )
    company_headcounts = join_companies(
        headcounts(employees, leaves, leave_type), companies, "short_name", "tax_id"
    )
    return (
        lookup(company_headcounts, _rank_headcounts(company_headcounts), ["headcount"])
        .select("company_id", "short_name", "tax_id", "headcount", "size_rank")
        .orderBy("size_rank", "company_id")
    )


def monthly_purchase_report(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_RUN.period,
    workspace: str | None = None,
) -> DataFrame:
    """Sum each company's purchases by month for a period, and export the report."""
    context = DataContext(spark, source, workspace)
    report = _build_monthly_report(
        *context.books.open("purchase_docs", "companies", period=period), period
    )
    return export_report(
        report,
        context.workspace.export("monthly_purchase_report"),
        columns=report.columns,
        order=["doc_year", "doc_month", "company_id"],
    )


def monthly_sales_totals(
    spark: SparkSession, source: Source, *, period: Period | None = None
) -> DataFrame:
    """Sum each company's sales by month, for a period or for every month in the source."""
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=period
    )
    return _build_monthly_report(sales, companies, period)


def daily_sales_summary(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_LISTING_PERIOD,
    company_id: int | None = None,
) -> DataFrame:
    """Count the distinct sales documents and sum their amounts per day, for one company or for all."""
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=period
    )
    sales = sales.filter(is_in_period(period))
    if company_id is not None:
        sales = sales.filter(F.col("company_id") == company_id)
    daily_totals = sales.groupBy("company_id", "doc_date").agg(
        F.count_distinct("doc_id").alias("doc_count"),
        money_sum("amount").alias("total"),
    )
    return join_companies(daily_totals, companies, "short_name").select(
        "doc_date", "company_id", "short_name", "doc_count", "total"
    )


def sales_listing(
    spark: SparkSession,
    source: Source,
    *,
    company_id: int = DEFAULT_COMPANY_ID,
    period: Period = DEFAULT_LISTING_PERIOD,
    workspace: str | None = None,
) -> DataFrame:
    """List one company's sales rows for a period, and export them sorted by date and document id."""
    context = DataContext(spark, source, workspace)
    sales, companies = context.books.open("sales_docs", "companies", period=period)
    company_filter = F.col("company_id") == company_id
    # Safe to broadcast: company ids are unique, so this side of the join has at most one row.
    company = F.broadcast(companies.filter(company_filter))
    return export_report(
        join_companies(
            sales.filter(company_filter & is_in_period(period)), company, "short_name"
        ),
        context.workspace.export("sales_listing"),
        columns=["doc_date", "short_name", "company_id", "doc_id", "amount"],
        order=["doc_date", "doc_id"],
    )


def sales_listing_all_companies(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_LISTING_PERIOD,
    workspace: str | None = None,
) -> DataFrame:
    """Number every company's sales rows for a period by date, document and amount, and export them all.

    The rows are sorted once. Each line number is the global row number minus the row count of all
    preceding companies, which avoids shuffling all of a company's rows into a single partition.
    """
    context = DataContext(spark, source, workspace)
    sales, companies = context.books.open("sales_docs", "companies", period=period)
    # `position` spreads identical rows across partitions. It is only guaranteed deterministic for file sources.
    period_sales = (
        sales.filter(is_in_period(period))
        .drop("booked_at")
        .withColumn("position", F.monotonically_increasing_id())
    )
    if context.books.files_of("sales_docs", period) is None:
        period_sales = materialize(period_sales)
    row_counts = join_companies(
        period_sales.groupBy("company_id").count(), companies, "short_name"
    )
    offsets = stored(
        with_preceding_sum(
            row_counts, "earlier_rows", "count", by=[], order=["company_id"]
        )
    )
    sort_keys = ["company_id", "doc_date", "doc_id", "amount", "position"]
    numbered_sales = sort_and_number_rows(
        join_companies(period_sales, offsets, "short_name", "earlier_rows"),
        "place",
        sort_keys,
    )
    line_no = (F.col("place") - F.col("earlier_rows")).alias("line_no")
    listing = numbered_sales.select(
        "company_id", line_no, "short_name", "doc_date", "doc_id", "amount"
    )
    if should_export(
        offsets, export_dir := context.workspace.export("sales_listing_all_companies")
    ):
        export_sorted(listing, export_dir)
    return listing
