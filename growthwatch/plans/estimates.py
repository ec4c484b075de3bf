"""Approximate reports built on sketches, which use bounded memory and merge across tasks regardless of group size."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.functions.dates import is_in_period, month_start
from growthwatch.functions.growth import growth
from growthwatch.operators.companies import join_companies, with_state
from growthwatch.operators.joins import lookup
from growthwatch.operators.ordering import with_preceding_sum
from growthwatch.operators.totals import monthly_series, lagged_total
from growthwatch.settings import DEFAULT_MONTHS, Period
from growthwatch.sources.books import SourceTables, Source
from growthwatch.storage.scratch import materialize, stored

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Distinct counts are exact up to 2 ** 14 values and have a relative standard error of 0.8% above that.
SKETCH_BITS = 14
AMOUNT_PERCENTILES = (50, 90, 99)
# The quantile sketch stores doubles (15 significant digits), which preserve cent precision up to this amount.
MAX_SKETCHED_AMOUNT = Decimal("9999999999999.99")


def _approx_percentiles(value: Column, *percents: int) -> list[Column]:
    """Return approximate percentile columns such as `p50` and `p90`, computed from a single sketch."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def approx_growth_quantiles(
    spark: SparkSession, source: Source, *, months: Period = DEFAULT_MONTHS
) -> DataFrame:
    """Estimate quantiles of month-on-month sales growth across companies, for comparison with the alert threshold."""
    sales, companies = SourceTables(spark, source).open(
        "sales_docs", "companies", period=months
    )
    return (
        monthly_series(sales, companies, months)
        .withColumn("earlier_total", lagged_total(1))
        .filter(F.col("earlier_total") > 0)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("company_count"),
            *_approx_percentiles(growth("total", "earlier_total"), 10, 50, 90, 99),
        )
    )


def _compute_exact_profiles(purchases: DataFrame) -> DataFrame:
    """Compute each company's amount profile with exact percentiles from the sorted amounts."""
    amount_counts = materialize(purchases.groupBy("company_id", "amount").count())
    row_counts = amount_counts.groupBy("company_id").agg(
        F.sum("count").alias("row_count")
    )
    ranked = with_preceding_sum(
        amount_counts, "below", "count", by=["company_id"], order=["amount"]
    )
    percentiles = [
        F.max(
            F.when(F.col("below") * 100 < F.col("row_count") * percent, F.col("amount"))
        ).alias(f"p{percent}")
        for percent in AMOUNT_PERCENTILES
    ]
    by_company = lookup(ranked, row_counts, ["company_id"]).groupBy(
        "company_id", "row_count"
    )
    return by_company.agg(F.max("amount").alias("max_amount"), *percentiles)


def approx_amount_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each company's purchase amount percentiles, to help identify alerts caused by data entry errors.

    Falls back to exact percentiles for the rare company with an amount too large for the sketch.
    """
    purchases, companies = SourceTables(spark, source).open(
        "purchase_docs", "companies"
    )
    amount = F.col("amount")
    purchases = purchases.filter(amount.isNotNull())
    profiles = purchases.groupBy("company_id").agg(
        F.count("*").alias("row_count"),
        F.max(amount).alias("max_amount"),
        *_approx_percentiles(amount, *AMOUNT_PERCENTILES),
    )
    in_sketch_range = amount.between(-MAX_SKETCHED_AMOUNT, MAX_SKETCHED_AMOUNT)
    fallback_companies = (
        purchases.filter(~in_sketch_range).select("company_id").distinct()
    )
    if not fallback_companies.isEmpty():
        exact_profiles = _compute_exact_profiles(
            lookup(purchases, fallback_companies, ["company_id"], "left_semi")
        )
        profiles = profiles.join(
            fallback_companies, "company_id", "left_anti"
        ).unionByName(exact_profiles)
    return join_companies(profiles, companies)


def approx_document_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of sales documents and selling companies per state, by month and over all months.

    Each task builds partial sketches per state and month, so its shuffle output is bounded. A
    merged sketch depends only on the set of input values, so duplicates do not affect the estimate.
    """
    sales, companies, *region_tables = SourceTables(spark, source).open(
        "sales_docs", "companies", "municipalities", "states"
    )
    # Storing this narrow table gives Spark size statistics, so it can broadcast it and avoid shuffling the documents.
    company_states = stored(
        with_state(companies, *region_tables).select("company_id", "state_code")
    )
    return (
        join_companies(
            sales.filter(is_in_period(None) & F.col("doc_id").isNotNull()),
            company_states,
            "state_code",
        )
        .groupBy("state_code", month_start("doc_date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("company_id", "doc_id"), SKETCH_BITS).alias(
                "documents"
            ),
            F.theta_sketch_agg("company_id", SKETCH_BITS).alias("sellers"),
        )
        .groupingSets(
            [["state_code", "month_start"], ["state_code"]], "state_code", "month_start"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("documents", SKETCH_BITS)).alias(
                "doc_count"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sellers", SKETCH_BITS)).alias(
                "company_count"
            ),
        )
    )
