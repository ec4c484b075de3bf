"""Sticky baselines, which once initialized change only on an alert, replayed over multiple months.

Each month's baseline depends on the previous month, so each tax id must be processed in month order.
Most tax ids belong to a few companies and are computed with an array fold within one row. The rare
skewed tax id shared by many companies uses one distributed aggregation per month. Both are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.functions.growth import meets_growth_threshold
from growthwatch.functions.money import MONEY
from growthwatch.operators.joins import lookup, union_all
from growthwatch.settings import Period
from growthwatch.sources.schemas import empty_table
from growthwatch.storage.scratch import materialize

# Maximum number of companies whose totals are collected into a single row.
MAX_FOLD_COMPANIES_PER_TAX_ID = 1000


def _should_update_baseline(
    total: Column, baseline: Column, threshold: Decimal
) -> Column:
    return baseline.isNull() | meets_growth_threshold(total, baseline, threshold)


def _compute_baselines_by_fold(
    totals: DataFrame, months: Period, threshold: Decimal
) -> DataFrame:
    """Compute baselines by collecting each tax id's totals into one row and folding over the months."""
    month_starts = F.lit(months.months())

    def append_next_baseline(baselines: Column, month: Column) -> Column:
        current_baseline = F.element_at(baselines, -1)
        month_rows = F.filter("rows", lambda row: row["month_start"] == month)
        updates = F.filter(
            month_rows,
            lambda row: _should_update_baseline(
                row["total"], current_baseline, threshold
            ),
        )
        return F.array_append(
            baselines, F.coalesce(F.array_max(updates)["total"], current_baseline)
        )

    return (
        totals.groupBy("tax_id")
        .agg(
            F.collect_list(F.struct("company_id", "month_start", "total")).alias("rows")
        )
        .withColumn(
            "baselines",
            F.aggregate(
                month_starts, F.array(F.lit(None).cast(MONEY)), append_next_baseline
            ),
        )
        .select("tax_id", "baselines", F.inline("rows"))
        .withColumn(
            "baseline",
            F.element_at(
                "baselines",
                F.array_position(month_starts, F.col("month_start")).cast("int"),
            ),
        )
        .drop("baselines")
    )


def _compute_baselines_iteratively(
    totals: DataFrame, months: Period, threshold: Decimal
) -> DataFrame:
    """Compute baselines for all tax ids with one distributed aggregation per month."""
    totals = materialize(totals)
    join_keys = ["tax_id", "month_start"]
    current_baselines = empty_table(
        totals.sparkSession,
        {"tax_id": "string", "month_start": "date", "baseline": MONEY},
    )
    monthly_baselines = [current_baselines]
    for month in months.months()[:-1]:
        month_totals = lookup(
            totals.filter(F.col("month_start") == month), current_baselines, join_keys
        )
        updates = month_totals.filter(
            _should_update_baseline(F.col("total"), F.col("baseline"), threshold)
        )
        current_baselines = materialize(
            union_all([updates, current_baselines])
            .groupBy("tax_id", F.add_months("month_start", 1).alias("month_start"))
            .agg(
                F.coalesce(F.max_by("total", "company_id"), F.max("baseline")).alias(
                    "baseline"
                )
            )
        )
        monthly_baselines.append(current_baselines)
    return lookup(totals, union_all(monthly_baselines), join_keys)


def with_sticky_baseline(
    totals: DataFrame,
    companies: DataFrame,
    months: Period,
    threshold: Decimal,
    max_holders: int = MAX_FOLD_COMPANIES_PER_TAX_ID,
) -> DataFrame:
    """Add the start-of-month `baseline` for the company's `tax_id` to each monthly `total`.

    After each month, the baseline becomes the total of the highest company id that initialized it or alerted.
    """
    company_counts = (
        companies.filter(F.col("tax_id").isNotNull()).groupBy("tax_id").count()
    )
    skewed_tax_ids = company_counts.filter(F.col("count") > max_holders).select(
        "tax_id"
    )
    if skewed_tax_ids.isEmpty():
        return _compute_baselines_by_fold(totals, months, threshold)
    totals = materialize(totals)
    return union_all(
        [
            _compute_baselines_by_fold(
                lookup(totals, skewed_tax_ids, ["tax_id"], "left_anti"),
                months,
                threshold,
            ),
            _compute_baselines_iteratively(
                lookup(totals, skewed_tax_ids, ["tax_id"], "left_semi"),
                months,
                threshold,
            ),
        ]
    )
