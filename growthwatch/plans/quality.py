"""Data quality checks for source rows that the jobs would drop, misinterpret or double-count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.functions.dates import (
    month_close_time,
    is_in_period,
    month_index,
    month_start,
)
from growthwatch.functions.money import MONEY
from growthwatch.functions.tax_ids import canonical_tax_id, has_digit, tax_id_form
from growthwatch.metrics import METRICS, MONEY_METRICS
from growthwatch.operators.joins import flag_matches, lookup, union_all
from growthwatch.operators.totals import union_metric_documents
from growthwatch.plans.office import DataContext
from growthwatch.settings import DEFAULT_MONTHS, Period
from growthwatch.sources.books import SourceTables, Source
from growthwatch.sources.schemas import EMPLOYEE_KEY, SCHEMAS

# Small, manually maintained lookup tables with no rows at risk of being dropped.
UNCHECKED_TABLES = ("states", "alert_routes")


class _TableChecks(NamedTuple):
    """Data quality checks for one table, expressed as row-level failure conditions.

    Conditions can reference `has_parent`, which is true if the row's `keys` exist in the `parent` table.
    """

    table: str
    parent: DataFrame
    keys: Sequence[str]
    failures: dict[str, Column]

    def failing_rows(self, tables: SourceTables) -> DataFrame:
        """Return the table's invalid rows, once per failed check."""
        failed_checks = F.array(
            *[F.when(condition, name) for name, condition in self.failures.items()]
        )
        check_name = F.explode(F.array_compact(failed_checks))
        return (
            flag_matches(tables[self.table], self.parent, self.keys, "has_parent")
            .filter(reduce(or_, self.failures.values()))
            .select(
                F.lit(self.table).alias("table_name"),
                check_name.alias("check_name"),
                *tables[self.table].columns,
            )
        )

    def table_size(self, tables: SourceTables) -> DataFrame:
        """Return one row per check, with the table's row count as `total_rows`."""
        count_df = tables[self.table].agg(
            F.lit(self.table).alias("table_name"), F.count("*").alias("total_rows")
        )
        return count_df.withColumn("check_name", F.explode(F.lit(list(self.failures))))


def _build_table_checks(context: DataContext) -> list[_TableChecks]:
    tables = context.books
    registry = context.registry()
    is_orphan = ~F.col("has_parent")
    company_checks = {
        "no_tax_id": ~has_digit(F.col("tax_id")),
        "unknown_municipality": is_orphan,
    }
    leave_checks = {"unknown_employee": is_orphan, "null_type": F.isnull("leave_type")}
    doc_checks = {
        "unknown_company": is_orphan,
        "null_date": F.isnull("doc_date"),
        "null_amount": F.isnull("amount"),
    }
    snapshot_checks = {"null_total": F.isnull("total"), "unregistered": is_orphan}
    return [
        _TableChecks(
            "companies", tables["municipalities"], ["municipality_id"], company_checks
        ),
        _TableChecks(
            "employees",
            tables["companies"],
            ["company_id"],
            {"unknown_company": is_orphan},
        ),
        _TableChecks(
            "employee_leaves", tables["employees"], EMPLOYEE_KEY, leave_checks
        ),
        *[
            _TableChecks(
                metric.document_table, tables["companies"], ["company_id"], doc_checks
            )
            for metric in MONEY_METRICS
        ],
        *[
            _TableChecks(metric.snapshot_table, registry, ["tax_id"], snapshot_checks)
            for metric in METRICS
        ],
    ]


def source_validation(
    spark: SparkSession, source: Source, *, workspace: str | None = None
) -> DataFrame:
    """Validate the source tables before a run, and count the rows that jobs would silently drop or misinterpret.

    A schema mismatch fails the job. Invalid rows are quarantined with the name of the failed
    check, and the report is written to the workspace.
    """
    context = DataContext(spark, source, workspace)
    context.books.open(*[table for table in SCHEMAS if table not in UNCHECKED_TABLES])
    table_checks = _build_table_checks(context)
    join_keys = ["table_name", "check_name"]
    row_counts = union_all(checks.table_size(context.books) for checks in table_checks)
    invalid_rows = union_all(
        checks.failing_rows(context.books) for checks in table_checks
    )
    quarantined_rows = context.workspace.quarantine("source_validation").replace(
        invalid_rows, "table_name"
    )
    report = row_counts.join(
        quarantined_rows.groupBy(*join_keys).count(), join_keys, "left"
    ).select(*join_keys, F.coalesce("count", F.lit(0)).alias("bad_rows"), "total_rows")
    return context.workspace.table("source_validation").replace(report)


def tax_id_audit(
    spark: SparkSession, source: Source, *, workspace: str | None = None
) -> DataFrame:
    """Find missing, malformed, shared and inconsistently formatted tax ids, which split or merge company histories."""
    context = DataContext(spark, source, workspace)
    tax_id = F.col("tax_id")
    companies = context.books["companies"].select(
        "company_id", tax_id, canonical_tax_id(tax_id).alias("canonical")
    )
    id_counts = (
        companies.dropna(subset="canonical")
        .groupBy("canonical")
        .agg(F.count("*").alias("holders"), F.count_distinct(tax_id).alias("spellings"))
    )
    return lookup(
        flag_matches(companies, context.registry(), ["tax_id"], "registered"),
        id_counts,
        ["canonical"],
    ).select(
        "company_id",
        tax_id_form(tax_id).alias("id_form"),
        "canonical",
        "holders",
        "spellings",
        "registered",
    )


def repeated_sales_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate sales rows and the `excess` amount that they add to the totals."""
    dedup_keys = ["company_id", "doc_id", "doc_date", "amount"]
    return (
        SourceTables(spark, source)["sales_docs"]
        .filter(
            F.col("doc_id").isNotNull()
            & F.col("doc_date").isNotNull()
            & F.col("amount").isNotNull()
        )
        .groupBy(*dedup_keys)
        .agg(
            F.count("*").alias("copies"),
            F.min("booked_at").alias("first_booked_at"),
            F.max("booked_at").alias("last_booked_at"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("excess", (F.col("amount") * (F.col("copies") - 1)).cast(MONEY))
        .select(*dedup_keys, "copies", "excess", "first_booked_at", "last_booked_at")
    )


def cancelled_sales_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales entries reversed by a row with the opposite amount on the same document and date.

    Each pair nets to zero, but a run between the two bookings sees only one side. The nth entry
    is paired with the nth reversal, and `spans_closing` is true if any pair was booked across the
    close of the document's month. The first and last booking times include unmatched rows.
    """
    amount = F.col("amount")
    booked_at = F.col("booked_at")
    pair_count = F.least(F.count_if(amount > 0), F.count_if(amount < 0))
    before_close = booked_at < month_close_time("doc_date")
    entry_count, reversal_count = (
        F.least(F.count_if(side & before_close), pair_count)
        for side in (amount > 0, amount < 0)
    )
    return (
        SourceTables(spark, source)["sales_docs"]
        .filter(
            F.col("doc_id").isNotNull() & F.col("doc_date").isNotNull() & (amount != 0)
        )
        .groupBy(
            "company_id", "doc_id", "doc_date", F.abs(amount).alias("cancelled_amount")
        )
        .agg(
            pair_count.alias("pairs"),
            F.min(booked_at).alias("first_booked_at"),
            F.max(booked_at).alias("last_booked_at"),
            (entry_count != reversal_count).alias("spans_closing"),
        )
        .filter(F.col("pairs") > 0)
    )


def mistyped_document_dates(
    spark: SparkSession, source: Source, *, max_days_apart: int = 365
) -> DataFrame:
    """Find purchases and sales dated implausibly far from their booking date, which count towards the wrong month.

    `likely_date` keeps the day and month and uses the year that puts it closest to the booking date.
    """
    booking_date = F.col("booked_at").cast("date")
    year_offset = F.floor(
        (month_index(booking_date) - month_index("doc_date") + 5) / 12
    ).cast("int")
    likely_date = F.add_months("doc_date", year_offset * 12).alias("likely_date")
    return (
        union_metric_documents(SourceTables(spark, source), MONEY_METRICS)
        .filter(F.abs(F.date_diff(booking_date, "doc_date")) > max_days_apart)
        .select(
            "metric",
            "company_id",
            "doc_id",
            "doc_date",
            "amount",
            "booked_at",
            likely_date,
        )
    )


def booking_completeness(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    days_waited: Sequence[int] = (0, 4, 9, 14, 30, 60, 90),
) -> DataFrame:
    """Compute the share of each month's rows booked within N days of month end, to help choose a closing day.

    The denominator is the rows booked so far, so completeness is overstated for recent months.
    """
    delay = F.date_diff(F.col("booked_at").cast("date"), F.last_day("doc_date"))
    counts = [
        F.struct(
            F.lit(days).alias("days_waited"),
            F.count_if(F.col("delay") <= days).alias("booked_rows"),
        )
        for days in sorted(set(days_waited))
    ]
    return (
        union_metric_documents(SourceTables(spark, source), MONEY_METRICS)
        .filter(is_in_period(months))
        .withColumn("delay", delay)
        .groupBy("metric", month_start("doc_date").alias("month_start"))
        .agg(F.array(*counts).alias("counts"), F.count("*").alias("row_count"))
        .select("metric", "month_start", F.inline("counts"), "row_count")
        .withColumn("share", F.col("booked_rows") / F.col("row_count"))
    )
