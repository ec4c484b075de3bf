"""Statistics over small array columns, such as one company's monthly totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column, count: Column | None = None) -> Column:
    """Return the exact median of a non-empty array, averaging the two middle values for an even count.

    If the array contains nulls, `count` must be the number of non-null values.
    """
    sorted_desc = F.sort_array(values, asc=False)
    mid = ((F.size(values) if count is None else count) - 1) / 2
    upper = F.get(sorted_desc, F.floor(mid).cast("int"))
    lower = F.get(sorted_desc, F.ceil(mid).cast("int"))
    return (upper + lower) * F.lit(Decimal("0.5"))


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)
