"""Monetary aggregations. Amounts stay decimal end to end, so totals do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Higher precision for sums across many companies.
WIDE_MONEY = "decimal(28,2)"


def money_sum(amount: Column | str, result_type: str = MONEY) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(result_type)


def money_sum_or_zero(amount: Column | str, result_type: str = MONEY) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(result_type)
