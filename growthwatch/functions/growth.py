"""Expressions for growth against a baseline and for alert threshold checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthwatch.settings import exact_threshold

ALERT = "alert"
OK = "ok"
NO_HISTORY = "no_history"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def growth(current: Column | str, baseline: Column | str) -> Column:
    """Return `(current - baseline) / baseline` as a double: 1 for a zero baseline, null if either input is null.

    The divisor keeps its sign, so going from -100 to -150 is growth of 0.5. This value is for
    display only; alerts are determined by `meets_growth_threshold`.
    """
    current = _to_column(current)
    baseline = _to_column(baseline)
    ratio = F.try_divide((current - baseline).cast("double"), baseline.cast("double"))
    return F.when((baseline == 0) & current.isNotNull(), 1.0).otherwise(ratio)


def meets_growth_threshold(
    current: Column | str, baseline: Column | str, threshold: Decimal
) -> Column:
    """Check whether growth is at least the threshold. Null inputs yield false, never null.

    Uses multiplication to avoid rounding errors: double division puts 1.00 to 1.20 just below 20%,
    and decimal division rounds 100000.00 to 119999.99 up to 20%.
    """
    current = _to_column(current)
    baseline = _to_column(baseline)
    threshold = exact_threshold(threshold)
    target = baseline * F.lit(1 + threshold)
    meets_threshold = (
        F.when(baseline > 0, current >= target)
        .when(baseline < 0, current <= target)
        .when((baseline == 0) & current.isNotNull(), threshold <= 1)
    )
    return F.coalesce(meets_threshold, F.lit(False))


def outcome(has_history: Column, threshold: Decimal) -> Column:
    """Classify a row with `current_total` and `previous_total` as `no_history`, `alert` or `ok`."""
    is_alert = meets_growth_threshold("current_total", "previous_total", threshold)
    return F.when(~has_history, NO_HISTORY).when(is_alert, ALERT).otherwise(OK)
