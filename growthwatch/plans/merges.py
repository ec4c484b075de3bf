"""Incremental updates of monthly totals from newly booked rows."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError, RunConflictError
from growthwatch.functions.dates import is_in_period, month_start, wall_clock
from growthwatch.functions.money import MONEY, money_sum
from growthwatch.operators.checksums import Checksum, checksum, tally
from growthwatch.operators.totals import monthly_totals
from growthwatch.plans.office import DataContext
from growthwatch.settings import LoadMode, format_compact_timestamp
from growthwatch.sources.books import Source
from growthwatch.storage.tables import KeyedTable

MERGED_TOTALS_SCHEMA = {
    "company_id": "bigint",
    "month_start": "date",
    "total": MONEY,
    "total_before": MONEY,
    "increment": "string",
}
DEFAULT_BOOKED_FROM = datetime(2026, 2, 1)

_LABEL_PATTERN = re.compile(r"(.+)_to_([^_]+)(?:_(open|added)_(\d+)(?:_(-?\d+))?)?")


class _MergeInterval(NamedTuple):
    """The booking-time range of a merge. Without an explicit end, it ends just after its latest row and stores a row count and checksum.

    In that case `kind` is `open` if the interval can be reprocessed, or `added` for an incremental load.
    """

    start: datetime
    end: datetime
    kind: str | None = None
    tally: Checksum | None = None

    @classmethod
    def of_rows(cls, df: DataFrame, start: datetime, kind: str) -> _MergeInterval:
        row_count, checksum_value, max_booked_at = df.agg(
            F.count("*"), checksum(*df.columns), F.max("booked_at")
        ).first()
        end = max(start, max_booked_at + timedelta.resolution) if row_count else start
        return cls(start, end, kind, Checksum(row_count, int(checksum_value or 0)))

    @classmethod
    def parse(cls, label: str) -> _MergeInterval:
        start, end, kind, row_count, checksum_value = _LABEL_PATTERN.match(
            label
        ).groups()
        return cls(
            *map(datetime.fromisoformat, (start, end)),
            kind,
            kind and Checksum(int(row_count), int(checksum_value or 0)),
        )

    @property
    def label(self) -> str:
        time_range = f"{format_compact_timestamp(self.start)}_to_{format_compact_timestamp(self.end)}"
        return (
            f"{time_range}_{self.kind}_{self.tally.rows}_{self.tally.checksum}"
            if self.kind
            else time_range
        )

    @property
    def increment(self) -> str:
        """The id written to the totals this merge changed. Intervals with the same start share it and overwrite each other, unless `added`."""
        return (
            self.label if self.kind == "added" else format_compact_timestamp(self.start)
        )


def _filter_by_booking_time(
    documents: DataFrame, start: datetime = datetime.min, end: datetime | None = None
) -> DataFrame:
    filtered = documents.filter(
        F.col("amount").isNotNull() & (F.col("booked_at") >= wall_clock(start))
    )
    return filtered.filter(F.col("booked_at") < wall_clock(end)) if end else filtered


def _resolve_interval(
    documents: DataFrame, start: datetime, end: datetime | None
) -> _MergeInterval:
    return (
        _MergeInterval(start, end)
        if end
        else _MergeInterval.of_rows(
            _filter_by_booking_time(documents, start), start, "open"
        )
    )


def _spans(table: KeyedTable) -> list[_MergeInterval]:
    return [_MergeInterval.parse(label) for label in table.labels() if "_to_" in label]


def _unique_label(interval: _MergeInterval) -> str:
    return f"{interval.label}_as{uuid.uuid4().hex[:8]}"


def _read_totals_before_and_after(
    table: KeyedTable, interval: _MergeInterval
) -> DataFrame:
    """Read each stored `total` with its value before the interval was merged (`total_before`) and a `has_changed` flag."""
    has_changed = F.col("increment").eqNullSafe(interval.increment)
    total_before = F.when(has_changed, F.col("total_before")).otherwise(F.col("total"))
    return table.read().select(
        *table.keys,
        total_before.alias("total_before"),
        "total",
        has_changed.alias("has_changed"),
    )


def _merge_monthly_totals(
    table: KeyedTable, documents: DataFrame, interval: _MergeInterval
) -> _MergeInterval:
    """Add an interval's documents to the stored monthly totals, upserting only the months that change.

    The contribution of an earlier merge with the same start is replaced to avoid double counting.
    """
    if _spans(table)[-1:] == [interval]:
        return interval
    merged_total = F.when(F.col("has_changed"), F.col("total")).alias("merged_total")
    # A month whose rows now all fall after the interval's end reverts to its previous total.
    has_interval_rows = F.col("total").isNotNull()
    updated_columns = {
        "total": F.coalesce(
            F.col("total") + F.col("total_before"), "total", "total_before"
        ),
        "increment": F.when(has_interval_rows, interval.increment),
    }
    changes = (
        monthly_totals(documents)
        .join(
            _read_totals_before_and_after(table, interval).select(
                *table.keys, "total_before", merged_total
            ),
            table.keys,
            "full",
        )
        .filter(
            ~F.col("total").eqNullSafe(
                F.col("merged_total") - F.coalesce("total_before", F.lit(0))
            )
        )
        .withColumns(updated_columns)
    )
    table.upsert(changes, _unique_label(interval), withdraw=F.isnull("total"))
    return interval


def _merge_interval(
    table: KeyedTable, documents: DataFrame, start: datetime, end: datetime | None
) -> _MergeInterval:
    interval = _resolve_interval(documents, start, end)
    return _merge_monthly_totals(
        table,
        _filter_by_booking_time(documents, interval.start, interval.end),
        interval,
    )


def _find_resume_time(
    table: KeyedTable, documents: DataFrame, last_interval: _MergeInterval
) -> datetime:
    """Return the booking time to resume from. An open interval is reprocessed for late-arriving rows if the source still covers it.

    That requires identical rows in the interval, or more rows in it plus all previously merged data.
    """
    if (
        last_interval.kind != "open"
        or not last_interval.tally.rows
        or _filter_by_booking_time(documents, end=last_interval.end).isEmpty()
    ):
        return last_interval.end
    source_checksum = tally(
        _filter_by_booking_time(documents, last_interval.start, last_interval.end)
    )
    if source_checksum == last_interval.tally:
        return last_interval.start
    if source_checksum.rows > last_interval.tally.rows:
        prior_checksum = tally(
            _read_totals_before_and_after(table, last_interval)
            .select(*table.keys, "total_before")
            .dropna(subset="total_before")
        )
        if prior_checksum.rows and prior_checksum == tally(
            monthly_totals(_filter_by_booking_time(documents, end=last_interval.start))
        ):
            return last_interval.start
    raise RunConflictError(
        f"the source may have only some of the rows merged from {last_interval.start} on; "
        "say whether this delivery is whole or an increment"
    )


def _merge_next_interval(
    table: KeyedTable, documents: DataFrame, booked_from: datetime, end: datetime | None
) -> _MergeInterval:
    """Merge the rows booked in the interval following the last merged one."""
    if not table.exists():
        _merge_interval(table, documents, datetime.min, booked_from)
    intervals, start = _spans(table), booked_from
    if _MergeInterval(start, end) in intervals:
        return _MergeInterval(start, end)
    resume_time = _find_resume_time(table, documents, intervals[-1])
    is_open_ended = intervals[-1].kind is not None
    if is_open_ended and start > resume_time:
        resume_time = _merge_interval(table, documents, resume_time, start).end
    elif intervals[-1].kind == "open" and any(
        interval.start == start and interval.kind == "open" for interval in intervals
    ):
        start = resume_time
    if start != resume_time or (end and end <= start):
        raise RunConflictError(
            f"a span from {booked_from} does not continue the last one merged, which ends at {intervals[-1].end}; "
            "begin there, or say whether this delivery is whole or an increment"
        )
    return _merge_interval(table, documents, start, end)


def _merge_increment(table: KeyedTable, documents: DataFrame) -> _MergeInterval:
    """Merge all rows regardless of booking time, unless an identical batch has already been merged."""
    intervals = _spans(table)
    batch = _filter_by_booking_time(documents)
    interval = _MergeInterval.of_rows(
        batch, intervals[-1].end if intervals else datetime.min, "added"
    )
    return next(
        (existing for existing in intervals if existing.tally == interval.tally), None
    ) or _merge_monthly_totals(table, batch, interval)


def _rebuild_totals(
    table: KeyedTable, documents: DataFrame, start: datetime, end: datetime | None
) -> _MergeInterval:
    """Recompute all totals with the interval as the latest increment, and overwrite the table unless it already matches."""
    interval = _resolve_interval(documents, start, end)
    is_new = F.col("booked_at") >= wall_clock(start)
    totals = (
        _filter_by_booking_time(documents, end=interval.end)
        .filter(is_in_period(None))
        .groupBy("company_id", month_start("doc_date").alias("month_start"))
        .agg(
            money_sum(F.when(~is_new, F.col("amount"))).alias("total_before"),
            money_sum("amount").alias("total"),
            F.bool_or(is_new).alias("has_changed"),
        )
    )
    if _spans(table)[-1:] != [interval] or tally(totals) != tally(
        _read_totals_before_and_after(table, interval)
    ):
        table.replace(
            totals.withColumn(
                "increment", F.when(F.col("has_changed"), interval.increment)
            ),
            _unique_label(interval),
        )
    return interval


def monthly_totals_merge(
    spark: SparkSession,
    source: Source,
    *,
    booked_from: datetime = DEFAULT_BOOKED_FROM,
    booked_before: datetime | None = None,
    delivery: LoadMode | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Merge newly booked sales into the stored monthly totals, whichever month they belong to.

    New rows are selected by booking-time interval, and a new table is backfilled with all earlier rows.
    Intervals must be contiguous so that no row is double counted or missed. An interval without an end
    stays open: rerunning it picks up rows booked since. If checksums cannot confirm that the source
    still contains the interval's rows, the caller must set `delivery`:

    - `increment`: the source has only new rows. All are added exactly once, regardless of booking time.
    - `whole`: the source has every row. The totals are recomputed, which also picks up corrections.

    Returns the stored totals with their previous values and change types.
    """
    if booked_before and booked_before <= booked_from:
        raise InvalidParameterError("a span must end after it begins")
    context = DataContext(spark, source, workspace)
    table = KeyedTable(
        context.workspace.table("monthly_sales_totals"),
        MERGED_TOTALS_SCHEMA,
        ["company_id", "month_start"],
    )
    sales = context.books["sales_docs"]
    match delivery and LoadMode(delivery):
        case LoadMode.INCREMENT:
            interval = _merge_increment(table, sales)
        case LoadMode.WHOLE:
            interval = _rebuild_totals(table, sales, booked_from, booked_before)
        case _:
            interval = _merge_next_interval(table, sales, booked_from, booked_before)
    upsert_type = F.when(F.isnull("total_before"), "inserted").otherwise("updated")
    change_type = F.when(F.col("has_changed"), upsert_type).otherwise("unchanged")
    return (
        _read_totals_before_and_after(table, interval)
        .withColumn("change_type", change_type)
        .drop("has_changed")
    )
