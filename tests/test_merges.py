from __future__ import annotations

from datetime import date, datetime

import pytest

from growthwatch.errors import RunConflictError
from growthwatch.plans.merges import monthly_totals_merge
from growthwatch.plans.merges_sql import MONTHLY_TOTALS_MERGE
from growthwatch.settings import LoadMode
from growthwatch.sources.books import SourceTables
from tests.builders import make_document
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.stored_files import fingerprint

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def merged(spark, make_books, workspace):
    """Provide a helper that merges (amount, booked_at) pairs for one company and month and returns the totals."""

    def merge(*bookings, **options):
        sales = [
            make_document(1, amount, booked_at=booked_at)
            for amount, booked_at in bookings
        ]
        merged_df = monthly_totals_merge(
            spark, make_books(sales_docs=sales), workspace=workspace, **options
        )
        return collect_sorted_rows(merged_df, "total_before", "total")

    return merge


def test_incremental_merge_needs_only_stored_totals_and_is_idempotent(
    spark, make_books, workspace
):
    def merge(sales, **booking_range):
        merged_df = monthly_totals_merge(
            spark, make_books(sales_docs=sales), workspace=workspace, **booking_range
        )
        return collect_sorted_rows(
            merged_df, "month_start", "total_before", "total", "change_type"
        )

    march = datetime(2026, 3, 1)
    first_result = merge(
        [make_document(1, 10, JANUARY), make_document(1, 4)], booked_before=march
    )
    assert first_result == [
        (JANUARY, 10, 10, "unchanged"),
        (FEBRUARY, None, 4, "inserted"),
    ]
    late_arrivals = [make_document(1, 5, JANUARY, booked_at=march)]
    second_result = merge(late_arrivals, booked_from=march)
    assert second_result == [
        (JANUARY, 10, 15, "updated"),
        (FEBRUARY, 4, 4, "unchanged"),
    ]
    fingerprint_before_rerun = fingerprint(workspace)
    assert merge(late_arrivals, booked_from=march) == second_result
    assert fingerprint(workspace) == fingerprint_before_rerun
    with pytest.raises(RunConflictError, match="does not continue"):
        merge(late_arrivals, booked_from=datetime(2026, 2, 15))


def test_open_ended_range_merges_new_rows_and_allows_subsequent_ranges(
    spark, make_books, workspace
):
    sales = [
        make_document(1, 13, JANUARY),
        make_document(1, 7, JANUARY, booked_at="2026-02-20"),
    ]

    def append_and_merge(amount, booked_at, **booking_range):
        sales.append(make_document(1, amount, JANUARY, booked_at=booked_at))
        merged_df = monthly_totals_merge(
            spark, make_books(sales_docs=sales), workspace=workspace, **booking_range
        )
        return collect_sorted_rows(merged_df, "total_before", "total")

    assert append_and_merge(0, "2026-02-01") == [(13, 20)]
    assert append_and_merge(7, "2026-03-05") == [(13, 27)]
    assert append_and_merge(1, "2026-03-05") == [(13, 28)]
    assert append_and_merge(2, "2026-02-02", booked_from=datetime(2026, 3, 1)) == [
        (22, 30)
    ]
    assert append_and_merge(
        5,
        "2026-04-01",
        booked_from=datetime(2026, 3, 1),
        booked_before=datetime(2026, 3, 2),
    ) == [(22, 22)]
    assert append_and_merge(5, "2026-04-01", booked_from=datetime(2026, 3, 2)) == [
        (22, 40)
    ]


def test_open_ended_range_resumes_from_source_with_only_new_rows(merged):
    assert merged((10, "2026-02-10"), (10, "2026-02-11")) == [(None, 20)]
    with pytest.raises(RunConflictError, match="only some of the rows"):
        merged((10, "2026-02-11"), (7, "2026-03-05"))
    assert merged((7, "2026-03-05")) == merged((7, "2026-03-05")) == [(20, 27)]
    assert merged(
        (1, "2026-03-31"), (2, "2026-04-01"), booked_from=datetime(2026, 4, 1)
    ) == [(28, 30)]


def test_new_rows_in_merged_time_range_are_not_treated_as_already_merged(
    merged, workspace
):
    assert merged((10, "2026-01-31"), (20, "2026-02-10")) == [(10, 30)]
    new_rows = [(7, "2026-02-10"), (1, "2026-02-11")]
    for ambiguous_batch in (
        new_rows,
        [(7, "2026-02-09"), (7, "2026-02-10")],
        [(7, "2026-01-05")],
    ):
        with pytest.raises(RunConflictError, match="whole or an increment"):
            merged(*ambiguous_batch)
    assert merged(*new_rows, delivery=LoadMode.INCREMENT) == [(30, 38)]
    fingerprint_before_rerun = fingerprint(workspace)
    assert (
        merged(*new_rows[::-1], delivery=LoadMode.INCREMENT) == [(30, 38)]
        and fingerprint(workspace) == fingerprint_before_rerun
    )
    assert merged((2, "2025-06-01"), delivery=LoadMode.INCREMENT) == [(38, 40)]
    assert merged(*new_rows, delivery=LoadMode.INCREMENT) == [(40, 40)]
    with pytest.raises(RunConflictError, match="does not continue"):
        merged(*new_rows)


def test_full_load_applies_corrections_and_allows_subsequent_merges(merged, workspace):
    original_rows = [(10, "2026-01-31"), (20, "2026-02-10")]
    corrected_rows = [(11, "2026-01-31"), (20, "2026-02-10")]
    merged(*original_rows)
    merged((5, "2026-02-01"), delivery="increment")
    for bookings, expected_totals in [
        (corrected_rows, (11, 31)),
        (original_rows, (10, 30)),
    ]:
        assert merged(*bookings, delivery="whole") == [expected_totals]
    fingerprint_before_rerun = fingerprint(workspace)
    assert (
        merged(*original_rows, delivery="whole") == merged(*original_rows) == [(10, 30)]
        and fingerprint(workspace) == fingerprint_before_rerun
    )
    assert merged(*original_rows, (3, "2026-02-02")) == [(10, 33)]


def test_out_of_order_increments_and_full_load_match_recomputed_totals(
    spark, awkward_books, workspace
):
    sales_df = SourceTables(spark, awkward_books)["sales_docs"]
    for batch_id in (2, 0, 2, 1):
        increment = {
            "sales_docs": sales_df.filter(f"pmod(hash(doc_id, amount), 3) = {batch_id}")
        }
        incremental_df = monthly_totals_merge(
            spark, increment, delivery=LoadMode.INCREMENT, workspace=workspace
        )
    expected_sql = (
        f"SELECT company_id, month_start, total FROM ({MONTHLY_TOTALS_MERGE})"
    )
    assert_matches_sql(
        incremental_df.select("company_id", "month_start", "total"),
        awkward_books,
        expected_sql,
    )
    full_load_df = monthly_totals_merge(
        spark, awkward_books, delivery=LoadMode.WHOLE, workspace=workspace
    )
    assert_matches_sql(full_load_df, awkward_books, MONTHLY_TOTALS_MERGE)
