"""Exponentially smoothed baselines (alpha = 0.5) with exact threshold checks over any number of months.

The smoothed level needs one more bit of precision each month, so it soon exceeds any numeric type.
However, the alert check only compares the threshold-scaled level with integers, and round-to-odd
preserves that comparison: the scaled level is stored doubled, and is odd if a remainder was dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.settings import exact_threshold

_INTEGER_DECIMAL_TYPE = "decimal(30,0)"
# Thresholds have at most four decimal places.
_SCALE_FACTOR = 10_000


def _smoothed_levels(
    totals: Column, data_type: str, midpoint: Callable[[Column, Column], Column]
) -> Column:
    """Return the smoothed level before each total (null before the first), followed by the final level."""

    def append_level(levels: Column, total: Column) -> Column:
        return F.array_append(
            levels,
            F.coalesce(midpoint(F.element_at(levels, -1), total), total).cast(
                data_type
            ),
        )

    return F.aggregate(totals, F.array(F.lit(None).cast(data_type)), append_level)


def _midpoint_rounded_to_odd(level: Column, total: Column) -> Column:
    remainder = F.pmod(level + total, F.lit(4))
    return (level + total - remainder) * F.lit(Decimal("0.5")) + (remainder != 0).cast(
        "int"
    )


def with_smoothed_baseline(monthly_totals: DataFrame, threshold: Decimal) -> DataFrame:
    """Add the smoothed `baseline` from prior months and an `is_alert` flag to each company's monthly `total`.

    Each company's months are collected into one row, whose size is bounded by the number of months.
    """
    growth_factor = int((1 + exact_threshold(threshold)) * _SCALE_FACTOR)

    def to_doubled_cents(total: Column, scale: int) -> Column:
        return (total * F.lit(Decimal(200 * scale))).cast(_INTEGER_DECIMAL_TYPE)

    scaled_totals = F.transform(
        "months.total", lambda total: to_doubled_cents(total, abs(growth_factor) or 1)
    )
    cents = F.transform("months.total", lambda total: (total * 100).cast("double"))
    monthly_levels = F.arrays_zip(
        "months",
        _smoothed_levels(
            scaled_totals, _INTEGER_DECIMAL_TYPE, _midpoint_rounded_to_odd
        ).alias("level"),
        _smoothed_levels(
            cents, "double", lambda level, total: (level + total) / 2
        ).alias("shown"),
    )
    level = F.col("level")
    current = to_doubled_cents(F.col("months.total"), _SCALE_FACTOR)
    target = level * ((growth_factor > 0) - (growth_factor < 0))
    is_alert = (
        F.when(level > 0, current >= target)
        .when(level < 0, current <= target)
        .when(level == 0, growth_factor <= 2 * _SCALE_FACTOR)
        .otherwise(False)
    )
    return (
        monthly_totals.groupBy("company_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_start", "total"))).alias(
                "months"
            )
        )
        .select("company_id", F.inline(F.slice(monthly_levels, 1, F.size("months"))))
        .select(
            "company_id",
            "months.*",
            (F.col("shown") / 100).alias("baseline"),
            is_alert.alias("is_alert"),
        )
    )
