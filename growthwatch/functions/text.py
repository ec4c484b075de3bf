"""Formatting of totals and growth for digests and audit logs.

The HTML row and audit line expressions are cached because building them takes hundreds of JVM calls.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthwatch.functions.growth import NO_HISTORY

# Characters to escape in HTML text. The ampersand comes first to avoid double-escaping the other entities.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Audit line separator and field labels, in output order.
AUDIT_SEPARATOR = " | "
AUDIT_LABELS = {
    "first_total": "primeiro=",
    "previous_total": "anterior=",
    "current_total": "atual=",
    "growth_first": "crescimento_primeiro=",
    "growth_previous": "crescimento_anterior=",
}


def _to_string_or_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def escape_html(value: Column) -> Column:
    """Escape a value for use as HTML text. Null becomes an empty string."""
    text = _to_string_or_empty(value)
    for character, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_growth_percent(current: Column, baseline: Column) -> Column:
    """Format growth between two monetary values as a percentage with two decimals, such as `28.12%`.

    Uses half-even rounding. Ties are detected from the division remainder, because a fixed-precision
    quotient can make a near tie look exact. Negative growth keeps its minus sign even when it
    rounds to zero.
    """
    dividend = F.abs(current - baseline) * 10_000
    divisor = F.abs(baseline)
    remainder = F.try_mod(dividend, divisor)
    basis_points = F.try_divide(dividend - remainder, divisor).cast("decimal(24,0)")
    midpoint_diff = remainder * 2 - divisor
    should_round_up = (midpoint_diff > 0) | (
        (midpoint_diff == 0) & (basis_points % 2 == 1)
    )
    abs_percent = (basis_points + should_round_up.cast("int")) * F.lit(Decimal("0.01"))
    sign = F.when(F.signum(current - baseline) * F.signum(baseline) < 0, "-").otherwise(
        ""
    )
    return F.when((baseline == 0) & current.isNotNull(), "100.00%").otherwise(
        F.concat(sign, abs_percent.cast("string"), F.lit("%"))
    )


@cache
def alert_row_html(total_type: str, *, labelled: bool = False) -> Column:
    """Render an alert as an HTML table row: company, tax id, name, baseline, current total and growth.

    If `labelled` is true, the row starts with the alert type and always uses the latest snapshot as its baseline.
    """
    current = F.col("current_total")
    baseline = F.col("previous_total" if labelled else "base_total")
    cells = [
        *([F.col("alert_type")] if labelled else []),
        _to_string_or_empty(F.col("company_id")),
        escape_html(F.col("tax_id")),
        escape_html(F.col("short_name")),
        _to_string_or_empty(baseline.cast(total_type)),
        _to_string_or_empty(current.cast(total_type)),
        _to_string_or_empty(format_growth_percent(current, baseline)),
    ]
    return F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )


@cache
def audit_line(total_type: str) -> Column:
    """Format an evaluation row as an audit log line. Rows without history omit the baseline and growth fields."""
    first = F.col("first_total")
    previous = F.col("previous_total")
    current = F.col("current_total")
    values = {
        "first_total": first.cast(total_type),
        "previous_total": previous.cast(total_type),
        "current_total": current.cast(total_type),
        "growth_first": format_growth_percent(current, first),
        "growth_previous": format_growth_percent(current, previous),
    }
    fields = {
        name: F.concat(F.lit(label), _to_string_or_empty(values[name]))
        for name, label in AUDIT_LABELS.items()
    }
    metrics_text = F.when(
        F.col("outcome") == NO_HISTORY, fields["current_total"]
    ).otherwise(F.concat_ws(AUDIT_SEPARATOR, *fields.values()))
    company_fields = [
        _to_string_or_empty(F.col(name))
        for name in ("tax_id", "company_id", "short_name")
    ]
    return F.concat_ws(AUDIT_SEPARATOR, *company_fields, metrics_text)
