"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthwatch.settings import CLOSING_DAY, Period

MONTH_NAMES = "january february march april may june july august september october november december".split()


def wall_clock(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, matching how the accounting data stores timestamps."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_local_timestamp(time_zone: str, column: str) -> Column:
    """Convert a `timestamp_ltz` column to wall-clock time in the given time zone."""
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(column), wall_clock(datetime(1970, 1, 1))
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def from_local_timestamp(time_zone: str, column: str) -> Column:
    """Convert a column of wall-clock times in the given time zone to `timestamp_ltz`."""
    return F.concat(F.col(column).cast("string"), F.lit(f" {time_zone}")).cast(
        "timestamp_ltz"
    )


def month_start(column: str) -> Column:
    """Truncate a date or `timestamp_ntz` column to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_index(column: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(column) * 12 + F.month(column)


def month_close_time(column: str) -> Column:
    """Return the month-end close time for a date column, as `timestamp_ntz`."""
    return F.date_add(F.last_day(column), CLOSING_DAY).cast("timestamp_ntz")


def is_in_period(period: Period | None) -> Column:
    """Check whether `doc_date` is within the period, or is non-null if no period is given."""
    doc_date = F.col("doc_date")
    return (
        doc_date.between(period.start, period.end) if period else doc_date.isNotNull()
    )


def month_pushdown_filter(
    months: Collection[date | None], max_ranges: int = 32
) -> Column:
    """Build a pushdown predicate that matches all documents in the given months; None matches null dates.

    The predicate uses at most `max_ranges` date ranges. If necessary, ranges are merged across the
    smallest gaps, so other months may also match.
    """
    dates = sorted(filter(None, months))
    doc_date = F.col("doc_date")
    split_indices = sorted(range(1, len(dates)), key=lambda i: dates[i - 1] - dates[i])[
        : max_ranges - 1
    ]
    bounds = [
        (dates[start], dates[end - 1])
        for start, end in pairwise(sorted({0, *split_indices, len(dates)}))
    ]
    ranges = [
        doc_date.between(F.lit(str(first)).cast("date"), F.last_day(F.lit(str(last))))
        for first, last in bounds
    ]
    return reduce(or_, ranges, doc_date.isNull() if None in months else F.lit(False))


def month_total_column_name(month: date) -> str:
    """Return the report column name for a month's total, such as `january_total`."""
    return f"{MONTH_NAMES[month.month - 1]}_total"
