"""Job parameters and their defaults."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from enum import StrEnum

from growthwatch.errors import InvalidParameterError

DEFAULT_THRESHOLD = Decimal("0.20")
# Payroll leave code that removes an employee from the headcount.
EXIT_LEAVE_TYPE = 8
# A month is evaluated at the start of this day of the following month.
CLOSING_DAY = 10


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def format_compact_timestamp(timestamp: datetime) -> str:
    """Format a timestamp for use in folder names, e.g. `20260310T000000`."""
    return re.sub(r"[-:]", "", timestamp.isoformat())


def exact_threshold(value: Decimal | float | str) -> Decimal:
    """Parse a growth threshold, limiting its digits so Spark can multiply totals by it without precision loss."""
    if not re.fullmatch(r"-?\d{1,2}(\.\d{1,4}0*)?", str(value)):
        raise InvalidParameterError(
            f"a threshold is a ratio below 100 with up to four decimals, such as 0.20, not {value}"
        )
    return round(Decimal(str(value)), 4)


def validate_folder_name(name: str) -> str:
    """Validate that `name` is safe to use in a folder name on any file system, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise InvalidParameterError(
            f"{name!r} names a folder, so it may hold only letters, digits, '_', '.' and '-'"
        )
    return name


class LoadMode(StrEnum):
    """Whether a source provides a full load of a table or an incremental load of new rows only."""

    WHOLE = "whole"
    INCREMENT = "increment"


@dataclass(frozen=True)
class Period:
    """An inclusive date range, which is empty if `start` is after `end`."""

    start: date
    end: date

    @classmethod
    def of_months(cls, first: date, last: date | None = None) -> Period:
        """Create a period covering the full calendar months from `first` through `last`."""
        return cls(
            shift_month(first, 0), shift_month(last or first, 1) - timedelta(days=1)
        )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period such as `2026-02`, `2025-01..2026-02` or `2026-01-01..2026-01-30`."""
        if ".." in text:
            first, last = text.split("..")
            return cls(cls.parse(first).start, cls.parse(last).end)
        if re.fullmatch(r"\d{4}-\d{2}", text):
            return cls.of_months(date.fromisoformat(f"{text}-01"))
        return cls(date.fromisoformat(text), date.fromisoformat(text))

    @property
    def first_month(self) -> date:
        return shift_month(self.start, 0)

    @property
    def last_month(self) -> date:
        return shift_month(self.end, 0)

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        if self.start > self.end:
            return []
        month_count = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [shift_month(self.start, offset) for offset in range(month_count)]

    def require_one_month(self) -> None:
        """Raise if the period spans multiple months, which would produce multiple totals per company."""
        if len(self.months()) > 1:
            raise InvalidParameterError(
                f"this job looks at one month at a time, but {self} spans several"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"


@dataclass(frozen=True, init=False)
class Run:
    """Parameters for a single evaluation of the source data.

    Attributes:
        run_time: Local wall-clock time of the run. Only earlier snapshots serve as baselines, and
            the run's own snapshots use this timestamp.
        period: Date range of the documents to include. Defaults to the calendar month before the run.
        threshold: Growth ratio that triggers an alert for a company.
        leave_type: Leave code that removes an employee from the headcount.
        run_id: Identifies all output of the run, so reusing an ID retries that run instead of starting
            a new one. Derived from `run_time` by default.
    """

    run_time: datetime
    period: Period
    threshold: Decimal
    leave_type: int
    run_id: str

    def __init__(
        self,
        run_time: datetime,
        period: Period | None = None,
        threshold: Decimal | float | str = DEFAULT_THRESHOLD,
        leave_type: int = EXIT_LEAVE_TYPE,
        run_id: str | None = None,
    ) -> None:
        if run_time.tzinfo is not None:
            raise InvalidParameterError(
                "the books keep wall-clock times, so the run time must not have a time zone"
            )
        vars(self).update(
            run_time=run_time,
            period=period or Period.of_months(shift_month(run_time, -1)),
            threshold=exact_threshold(threshold),
            leave_type=leave_type,
            run_id=validate_folder_name(run_id or format_compact_timestamp(run_time)),
        )

    @classmethod
    def closing(cls, month: date, threshold: Decimal = DEFAULT_THRESHOLD) -> Run:
        """Create the scheduled monthly close run for `month`."""
        next_month = shift_month(month, 1)
        return cls(
            datetime(next_month.year, next_month.month, CLOSING_DAY),
            threshold=threshold,
        )


DEFAULT_RUN = Run(datetime(2026, 3, 10))
# Default period for trends, replays and backfills.
DEFAULT_MONTHS = Period.parse("2025-01..2026-02")
# Default company and date range for listings.
DEFAULT_COMPANY_ID = 58
DEFAULT_LISTING_PERIOD = Period.parse("2026-01-01..2026-01-30")
