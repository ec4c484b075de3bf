"""Monthly trend reports per company, computed directly from the source tables.

Documents are first aggregated to monthly totals. Every subsequent window and array holds one company's
months, so its size is bounded by the number of months rather than by document volume.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthwatch.functions.arrays import array_median
from growthwatch.functions.dates import month_index, month_start
from growthwatch.functions.growth import growth, meets_growth_threshold
from growthwatch.functions.money import MONEY, money_sum, money_sum_or_zero
from growthwatch.operators.companies import join_companies
from growthwatch.operators.totals import (
    group_purchases_and_sales,
    monthly_series,
    lagged_total,
)
from growthwatch.settings import (
    DEFAULT_MONTHS,
    DEFAULT_THRESHOLD,
    EXIT_LEAVE_TYPE,
    Period,
    shift_month,
)
from growthwatch.sources.books import SourceTables, Source
from growthwatch.sources.schemas import EMPLOYEE_KEY

MONTHS_PER_QUARTER = 3


def sales_growth_streaks(
    spark: SparkSession,
    source: Source,
    *,
    min_months: int = 2,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find streaks of consecutive calendar months in which a company's sales growth met the threshold."""
    sales, companies = SourceTables(spark, source).open("sales_docs", "companies")
    # Gaps and islands: month index minus row number is constant across consecutive growth months.
    streak_id = month_index("month_start") - F.row_number().over(
        Window.partitionBy("company_id").orderBy("month_start")
    )
    return (
        monthly_series(sales, companies, None)
        .withColumn("earlier_total", lagged_total(1))
        .filter(meets_growth_threshold("total", "earlier_total", threshold))
        .withColumn("streak", streak_id)
        .groupBy("company_id", "streak")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.min_by("earlier_total", "month_start").alias("base_total"),
            F.max_by("total", "month_start").alias("last_total"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("streak")
    )


def sales_year_over_year(
    spark: SparkSession, source: Source, *, threshold: Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare monthly sales year over year; `seasonal` means MoM growth meets the threshold but YoY does not."""
    sales, companies = SourceTables(spark, source).open("sales_docs", "companies")
    is_seasonal = meets_growth_threshold(
        "total", "month_ago_total", threshold
    ) & ~meets_growth_threshold("total", "year_ago_total", threshold)
    return (
        monthly_series(sales, companies, None)
        .withColumns(
            {"year_ago_total": lagged_total(12), "month_ago_total": lagged_total(1)}
        )
        .filter(F.col("year_ago_total").isNotNull())
        .select(
            "company_id",
            "month_start",
            F.col("total").alias("current_total"),
            "year_ago_total",
            growth("total", "year_ago_total").alias("growth_year"),
            growth("total", "month_ago_total").alias("growth_month"),
            is_seasonal.alias("seasonal"),
        )
    )


def rolling_quarter_purchases(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    threshold: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare each company's rolling three-month purchases with the prior three months to smooth monthly noise.

    Each monthly total is exploded into the six months it contributes to, so a month with no
    purchases still gets a row.
    """
    purchases, companies = SourceTables(spark, source).open(
        "purchase_docs", "companies", period=months
    )
    month_offset, total = F.col("age"), F.col("total")
    return (
        monthly_series(purchases, companies, months)
        .repartition("company_id")
        .withColumn("age", F.explode(F.lit(list(range(2 * MONTHS_PER_QUARTER)))))
        .groupBy(
            "company_id", F.add_months("month_start", month_offset).alias("month_start")
        )
        .agg(
            money_sum(F.when(month_offset < MONTHS_PER_QUARTER, total)).alias(
                "current_total"
            ),
            money_sum(F.when(month_offset >= MONTHS_PER_QUARTER, total)).alias(
                "previous_total"
            ),
        )
        .filter(
            F.col("month_start").between(
                shift_month(months.start, 2 * MONTHS_PER_QUARTER - 1), months.last_month
            )
        )
        .filter(F.col("current_total").isNotNull())
        .withColumns(
            {
                "growth": growth("current_total", "previous_total"),
                "is_alert": meets_growth_threshold(
                    "current_total", "previous_total", threshold
                ),
            }
        )
    )


def purchase_sales_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each company's monthly purchases and sales, including the year-to-date balance."""
    purchases, sales, companies = SourceTables(spark, source).open(
        "purchase_docs", "sales_docs", "companies"
    )
    totals = group_purchases_and_sales(purchases, sales, None).agg(
        money_sum_or_zero("bought").alias("purchase_total"),
        money_sum_or_zero("sold").alias("sales_total"),
    )
    purchase_total = F.col("purchase_total")
    sales_total = F.col("sales_total")
    ytd_window = Window.partitionBy("company_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return join_companies(totals, companies).withColumns(
        {
            "balance": (sales_total - purchase_total).cast(MONEY),
            "year_balance": F.sum(sales_total - purchase_total)
            .over(ytd_window)
            .cast(MONEY),
            "purchase_ratio": F.try_divide(
                purchase_total.cast("double"), sales_total.cast("double")
            ),
        }
    )


def headcount_timeline(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    leave_type: int = EXIT_LEAVE_TYPE,
) -> DataFrame:
    """Reconstruct each company's month-end headcount, hires and exits from payroll dates.

    Null dates are treated as preceding the period. Each employee emits a few events and headcount is
    their running sum, which avoids generating a row per employee per month.
    """
    leaves, employees, companies = SourceTables(spark, source).open(
        "employee_leaves", "employees", "companies"
    )
    month_before = shift_month(months.start, -1)
    month_after = shift_month(months.end, 1)

    def clamp_month(date_col: str) -> Column:
        return F.least(
            F.greatest(month_start(date_col), F.lit(month_before)), F.lit(month_after)
        )

    def build_event(
        month: Column, hires: int = 0, exits: int = 0, change: int = 0
    ) -> Column:
        counts = {"hires": hires, "exits": exits, "change": change}
        return F.struct(
            month.alias("month_start"),
            *[F.lit(count).alias(name) for name, count in counts.items()],
        )

    employee_exits = (
        leaves.filter(F.col("leave_type") == leave_type)
        .groupBy(*EMPLOYEE_KEY)
        .agg(F.min(clamp_month("leave_date")).alias("exit_month"))
    )
    hire_month = clamp_month("hired_on")
    exit_month = F.col("exit_month")
    # If an exit precedes the hire date, decrement headcount in the hire month so the events cancel out.
    decrement_month = F.when(exit_month.isNotNull(), F.greatest(hire_month, exit_month))
    events = F.array(
        build_event(hire_month, hires=1, change=1),
        build_event(exit_month, exits=1),
        build_event(decrement_month, change=-1),
    )
    monthly_counts = (
        employees.join(employee_exits, EMPLOYEE_KEY, "left")
        .select("company_id", F.inline(events))
        .filter(F.col("month_start").isNotNull())
        .groupBy("company_id", "month_start")
        .agg(
            F.struct(
                *[F.sum(name).alias(name) for name in ("hires", "exits", "change")]
            ).alias("counts")
        )
        .groupBy("company_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_start", "counts"))).alias(
                "by_month"
            )
        )
    )
    counts = F.try_element_at("by_month", F.col("month_start"))
    cumulative_window = Window.partitionBy("company_id").orderBy("month_start")
    return (
        join_companies(monthly_counts, companies)
        .withColumn("month_start", F.explode(F.lit([month_before, *months.months()])))
        .select(
            "company_id",
            "month_start",
            F.sum(counts["change"]).over(cumulative_window).alias("headcount"),
            counts["hires"].alias("hires"),
            counts["exits"].alias("exits"),
        )
        .filter(F.col("month_start") > month_before)
        .fillna(0, ["headcount", "hires", "exits"])
    )


def sales_month_outliers(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    min_months: int = 6,
    spreads: int = 5,
) -> DataFrame:
    """Return months whose sales deviate from the company's median by more than `spreads` times the spread.

    The spread is the median absolute deviation (MAD), which is robust to a few extreme months.
    """
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=months
    )
    totals = F.col("series.total")
    median = F.col("median_total")
    mad = F.col("spread")
    return (
        monthly_series(sales, companies, months)
        .groupBy("company_id")
        .agg(F.collect_list(F.struct("month_start", "total")).alias("series"))
        .filter(F.size("series") >= min_months)
        .withColumn("median_total", array_median(totals))
        .withColumn(
            "spread",
            array_median(F.transform(totals, lambda total: F.abs(total - median))),
        )
        .select("company_id", F.inline("series"), median, mad)
        .filter(F.abs(F.col("total") - median) > mad * spreads)
        .withColumns(
            {"median_total": median.cast("double"), "spread": mad.cast("double")}
        )
    )


def sales_trend_fit(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = DEFAULT_MONTHS,
    min_months: int = 6,
) -> DataFrame:
    """Fit a linear regression to each company's monthly sales to detect steady growth without spikes.

    Covariance is computed from exact sums, so a series with no trend has a slope of exactly 0.
    `r_squared` is null for a constant series.
    """
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=months
    )
    x = month_index("month_start") - month_index(F.lit(months.start))
    y = F.col("total")
    n = F.col("month_count")
    regression_stats = (
        monthly_series(sales, companies, months)
        .groupBy("company_id")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.sum(x).cast("int").alias("x"),
            F.sum(x * x).alias("xx"),
            F.sum(y).cast("decimal(22,2)").alias("y"),
            F.sum(x * y).cast("decimal(26,2)").alias("xy"),
            # Merging partial variances can introduce floating-point error even when all totals are equal.
            F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("y_variance"),
        )
        .filter(n >= min_months)
    )
    covariance = (n * F.col("xy") - F.col("x") * F.col("y")).cast("double") / (n * n)
    x_variance = (n * F.col("xx") - F.pow("x", 2)) / (n * n)
    slope = F.try_divide(covariance, x_variance)
    r_squared = F.try_divide(slope * covariance, F.col("y_variance"))
    return regression_stats.select(
        "company_id",
        "month_count",
        (F.col("y").cast("double") / n).alias("mean_total"),
        slope.alias("slope"),
        F.when(r_squared > 1, 1.0).otherwise(r_squared).alias("r_squared"),
    )
