from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from growthwatch.errors import InvalidParameterError
from growthwatch.settings import Period, Run, exact_threshold, shift_month


@pytest.mark.parametrize(
    ("text", "start", "end", "months"),
    [
        ("2024-02", date(2024, 2, 1), date(2024, 2, 29), 1),
        ("2025-12..2026-02", date(2025, 12, 1), date(2026, 2, 28), 3),
        ("2026-01-31..2026-02-01", date(2026, 1, 31), date(2026, 2, 1), 2),
        ("2026-01-20..2026-01-10", date(2026, 1, 20), date(2026, 1, 10), 0),
    ],
)
def test_period_parses_and_round_trips(text, start, end, months):
    period = Period.parse(text)
    assert (period.start, period.end, len(period.months())) == (start, end, months)
    assert Period.parse(str(period)) == period


def test_shift_month_crosses_year_boundaries():
    assert shift_month(date(2026, 1, 31), -1) == date(2025, 12, 1)
    assert shift_month(date(2025, 12, 31), 14) == date(2027, 2, 1)


def test_run_defaults_to_previous_month_and_timestamp_id():
    run = Run(datetime(2026, 1, 10, 8, 30))
    assert (run.period, run.run_id) == (Period.parse("2025-12"), "20260110T083000")


def test_float_threshold_converts_to_exact_decimal():
    assert exact_threshold(0.2) == Decimal("0.2")


@pytest.mark.parametrize("threshold", [0.1 + 0.2, "20%", float("nan"), 100])
def test_rejects_threshold_without_exact_representation(threshold):
    with pytest.raises(InvalidParameterError, match="threshold"):
        exact_threshold(threshold)


@pytest.mark.parametrize("run_id", ["../elsewhere", "a/b", "_hidden", "two words"])
def test_rejects_run_id_unsafe_as_folder_name(run_id):
    with pytest.raises(InvalidParameterError, match="folder"):
        Run(datetime(2026, 1, 10), run_id=run_id)


def test_rejects_timezone_aware_run_time():
    with pytest.raises(InvalidParameterError, match="time zone"):
        Run(datetime(2026, 1, 10, tzinfo=timezone.utc))
