"""Incrementally track when a running total first reaches the growth threshold as bookings arrive."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.functions.growth import meets_growth_threshold
from growthwatch.functions.money import MONEY
from growthwatch.operators.joins import lookup
from growthwatch.operators.ordering import with_preceding_sum
from growthwatch.storage.scratch import materialize


def update_threshold_crossings(
    companies: DataFrame, bookings: DataFrame, threshold: Decimal
) -> DataFrame:
    """Update `crossed_at` and `crossing_total` for companies with new bookings.

    `companies` holds each company's `previous_total`, updated `final_total`, existing crossing, and
    earliest new booking time as `since`. Running totals before `since` are unchanged, and the rest are
    derived backwards from the final total, so older `bookings` do not need to be reprocessed.
    """
    since = F.col("since")
    company_bookings = lookup(
        bookings, companies.select("company_id", since), ["company_id"], "inner"
    )
    recent_bookings = company_bookings.filter(F.col("booked_at") >= since)
    amounts_by_ts = materialize(
        recent_bookings.groupBy("company_id", "booked_at").agg(
            F.sum("amount").alias("amount")
        )
    )
    suffix_sums = with_preceding_sum(
        amounts_by_ts,
        "booked_later",
        "amount",
        by=["company_id"],
        order=[F.desc("booked_at")],
    )
    running_total = (F.col("final_total") - F.col("booked_later")).cast(MONEY)
    crossing_time = F.when(
        meets_growth_threshold(running_total, "previous_total", threshold),
        F.col("booked_at"),
    )
    keep_existing = F.col("crossed_at") < since
    return (
        lookup(suffix_sums, companies, ["company_id"], "inner")
        .groupBy(*companies.columns)
        .agg(
            F.min(crossing_time).alias("found_at"),
            F.min_by(running_total, crossing_time).alias("found_total"),
        )
        .withColumns(
            {
                "crossed_at": F.when(keep_existing, F.col("crossed_at")).otherwise(
                    F.col("found_at")
                ),
                "crossing_total": F.when(
                    keep_existing, F.col("crossing_total")
                ).otherwise(F.col("found_total")),
            }
        )
        .select(*companies.columns)
    )
