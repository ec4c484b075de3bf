"""Test each job on small inputs, with expected results calculated by hand from its intended behavior."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from growthwatch.settings import shift_month
from tests.builders import (
    make_client,
    make_company,
    make_document,
    leave,
    make_snapshot,
    staff,
)
from tests.comparison import JOBS, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_small_partitions")

COMPANIES = [make_company(company_id, f"T{company_id}") for company_id in range(1, 7)]
REGIONS = {
    "municipalities": [{"municipality_id": 1, "state_id": 1}],
    "states": [{"state_id": 1, "state_code": "AA"}],
}


def month(month_number: int) -> date:
    """Return the first day of the given month, where month 1 is January 2025."""
    return shift_month(date(2025, 1, 1), month_number - 1)


def make_monthly_documents(company_id: int, *totals: object) -> list[dict]:
    """Build one document per month starting in January 2025. A total of None gives a document with a null amount."""
    return [
        make_document(company_id, total, month(month_number))
        for month_number, total in enumerate(totals, 1)
    ]


@pytest.fixture
def result(spark, make_books):
    def run_job(job_name, *columns, **tables):
        return collect_sorted_rows(
            JOBS[job_name](spark, make_books(**{"companies": COMPANIES, **tables})),
            *columns,
        )

    return run_job


def test_trend_fit_skips_null_months_and_requires_six_months(result):
    sales = [
        *make_monthly_documents(1, 10, 20, None, 40, 50, 60, 70),
        *make_monthly_documents(2, 1, 0, 0, 0, 0, 1),
        *make_monthly_documents(3, 1, 2, 3, 4, 5),
    ]
    linear_fit, flat_fit = result("sales_trend_fit", sales_docs=sales)
    assert linear_fit == pytest.approx(
        (1, 6, 250 / 6, 10, 1)
    ) and flat_fit == pytest.approx((2, 6, 1 / 3, 0, 0))


def test_constant_series_with_fractional_amounts_have_zero_slope_and_null_r_squared(
    result,
):
    companies = [make_company(company_id, None) for company_id in range(300)]
    sales = [
        row
        for company_id in range(300)
        for row in make_monthly_documents(
            company_id, *[1000 + Decimal("1.37") * company_id] * 14
        )
    ]
    assert (
        result(
            "sales_trend_fit",
            "slope",
            "r_squared",
            companies=companies,
            sales_docs=sales,
        )
        == [(0, None)] * 300
    )


def test_follow_through_requires_sales_to_sustain_alert_level(result):
    sales = [
        *make_monthly_documents(1, 0, 500),
        *make_monthly_documents(2, 100, 1000, 120, 120, 120),
        *make_monthly_documents(3, 0, 0),
    ]
    sales += [
        *make_monthly_documents(4, 100, 200, 180, 180, 180),
        *make_monthly_documents(5, 100, 200, 180, 180, "179.99"),
    ]
    follow_through = result(
        "alert_follow_through", "company_id", "lasted", sales_docs=sales
    )
    assert follow_through == [(1, False), (2, False), (3, False), (4, True), (5, False)]


def test_spans_closing_considers_only_matched_cancellation_pairs(result):
    bookings = {
        1: [(5, "01-05"), (-5, "01-06"), (5, "03-01")],
        2: [(5, "02-09 23:59"), (-5, "02-10")],
        3: [(5, "01-05"), (-5, "01-06"), (5, "03-01"), (-5, "03-02")],
        4: [(5, "01-05"), (5, "01-06"), (-5, "01-07")],
        5: [(5, "01-05"), (-6, "03-01")],
    }
    sales = [
        make_document(1, amount, "2026-01-05", doc_id=doc_id, booked_at=f"2026-{day}")
        for doc_id, rows in bookings.items()
        for amount, day in rows
    ]
    cancellations = result(
        "cancelled_sales_rows", "doc_id", "pairs", "spans_closing", sales_docs=sales
    )
    assert cancellations == [(1, 1, False), (2, 1, True), (3, 2, False), (4, 1, False)]


def test_mistyped_year_is_inferred_from_booking_date(result):
    doc_dates = ["2015-12-30", "2025-01-01", "2025-01-02", "2036-01-02", None]
    sales = [
        make_document(1, 5, doc_date, booked_at="2026-01-02") for doc_date in doc_dates
    ]
    corrections = result(
        "mistyped_document_dates", "doc_date", "likely_date", sales_docs=sales
    )
    assert [tuple(map(str, row)) for row in corrections] == [
        ("2015-12-30", "2025-12-30"),
        ("2025-01-01", "2026-01-01"),
        ("2036-01-02", "2026-01-02"),
    ]


def test_completeness_counts_days_from_month_end(result):
    booking_times = ["2025-01-31 23:59", "2025-02-04 23:59", "2025-02-05", "2025-12-01"]
    sales = [
        make_document(1, 5, "2025-01-10", booked_at=booked_at)
        for booked_at in booking_times
    ]
    shares = dict(
        result("booking_completeness", "days_waited", "share", sales_docs=sales)
    )
    assert shares == {0: 0.25, 4: 0.5, 9: 0.75, 14: 0.75, 30: 0.75, 60: 0.75, 90: 0.75}


def test_duplicate_detection_ignores_only_booking_time(result):
    duplicates = [
        make_document(9, -4, doc_id=1, booked_at=f"2026-02-{day}")
        for day in (10, 10, 20)
    ]
    sales = [
        *duplicates,
        make_document(9, 4, doc_id=1),
        make_document(9, 4),
        make_document(9, 4),
    ]
    assert result("repeated_sales_rows", sales_docs=sales) == [
        (
            9,
            1,
            date(2026, 2, 10),
            -4,
            3,
            -8,
            datetime(2026, 2, 10),
            datetime(2026, 2, 20),
        )
    ]


def test_tax_id_audit_normalizes_formats(result):
    normalized_id = "01234567000189"
    raw_tax_ids = [
        normalized_id,
        normalized_id,
        "01.234.567/0001-89",
        normalized_id[1:],
        f"{normalized_id}0",
        "000",
        "none",
        None,
    ]
    companies = [
        make_company(company_id, tax_id)
        for company_id, tax_id in enumerate(raw_tax_ids)
    ]
    assert [
        row[1:]
        for row in result(
            "tax_id_audit",
            companies=companies,
            client_registry=[make_client(normalized_id)],
        )
    ] == [
        ("plain", normalized_id, 4, 3, True),
        ("plain", normalized_id, 4, 3, True),
        ("formatted", normalized_id, 4, 3, False),
        ("short", normalized_id, 4, 3, False),
        *[
            (id_format, None, None, None, False)
            for id_format in ("long", "placeholder", "missing", "missing")
        ],
    ]


def test_outliers_exceed_five_times_mad_even_when_mad_is_zero(result):
    sales = [
        *make_monthly_documents(1, 7, 7, 7, 7, 7, "7.01"),
        *make_monthly_documents(2, 5, 9, 10, 10, 10, 11, 16),
        *make_monthly_documents(3, 1, 1, 1, 1, 99),
    ]
    outliers = result("sales_month_outliers", sales_docs=sales)
    assert outliers == [(1, month(6), Decimal("7.01"), 7, 0), (2, month(7), 16, 10, 1)]


def test_headcount_excludes_employee_with_exit_before_hire_date(result):
    employees = [
        {**employee, "hired_on": day}
        for employee, day in zip(staff(1, 3), [None, "2025-03-31", "2025-01-31"])
    ]
    leaves = [
        leave(1, n, leave_date=day)
        for n, day in [(2, "2025-02-01"), (3, "2025-04-30"), (3, "2025-06-01")]
    ]
    timeline = result("headcount_timeline", employees=employees, employee_leaves=leaves)
    assert [row[2:] for row in timeline] == [
        (2, 1, 0),
        (2, 0, 1),
        (2, 1, 0),
        (1, 0, 1),
        *[(1, 0, 0)] * 10,
    ]


def test_running_balance_resets_each_year(result):
    purchases = make_monthly_documents(1, 5, 8)
    sales = make_monthly_documents(1, 20, *[None] * 11, 3)
    assert result(
        "purchase_sales_balance", purchase_docs=purchases, sales_docs=sales
    ) == [
        (1, month(1), 5, 20, 15, 15, 0.25),
        (1, month(2), 8, 0, -8, 7, None),
        (1, month(13), 0, 3, 3, 3, 0),
    ]


def test_empty_months_do_not_extend_rolling_quarter_window(result):
    quarters = result(
        "rolling_quarter_purchases",
        purchase_docs=make_monthly_documents(1, 60, 40, None, None, None, 120),
    )
    assert [row[1:] for row in quarters] == [
        (month(6), 120, 100, 0.2, True),
        (month(7), 120, 40, 2, True),
        (month(8), 120, None, None, False),
    ]


def test_increase_matching_prior_year_is_flagged_seasonal(result):
    sales = [
        *make_monthly_documents(1, 200, *[None] * 10, 100, 200),
        *make_monthly_documents(2, 100, *[None] * 10, 100, 120),
    ]
    assert result("sales_year_over_year", sales_docs=sales) == [
        (1, month(13), 200, 200, 0, 1, True),
        (2, month(13), 120, 100, 0.2, 0.2, False),
    ]


def test_missing_month_ends_growth_streak(result):
    sales = make_monthly_documents(1, 100, 120, 144, None, 200, 300, 301, 400, 500, 600)
    assert result("sales_growth_streaks", sales_docs=sales) == [
        (1, month(2), month(3), 2, 100, 144),
        (1, month(8), month(10), 3, 301, 600),
    ]


def test_late_arriving_rows_in_current_or_previous_month_change_alert(result):
    sales = [
        *make_monthly_documents(1, 100, 110),
        *make_monthly_documents(2, 100, 120),
        *make_monthly_documents(3, 100, 110),
    ]
    sales += [
        make_document(1, 10, month(2), booked_at="2025-03-10"),
        make_document(2, 1, month(1), booked_at="2025-03-10"),
    ]
    sales += [make_document(3, 10, month(2), booked_at="2025-03-09 23:59")]
    changes = result("late_alert_changes", sales_docs=sales)
    assert changes == [
        (1, month(2), 110, 120, "missed"),
        (2, month(2), 120, 120, "withdrawn"),
    ]


def test_replay_uses_latest_snapshot_as_of_month_end(result):
    snapshots = [
        make_snapshot("T1", *args)
        for args in [(50, "2025-02-01"), (100, "2025-02-01"), (None, "2025-04-30 23")]
    ]
    tables = {
        "purchase_docs": make_monthly_documents(1, 500, 110, 120, 500),
        "purchase_snapshots": snapshots,
    }
    replayed = result(
        "purchase_asof_replay", "month_start", "previous_total", "outcome", **tables
    )
    assert [row[1:] for row in replayed] == [
        (None, "no_history"),
        (100, "ok"),
        (100, "alert"),
        (None, "ok"),
    ]


def test_document_is_decisive_if_removing_it_clears_alert(result):
    rows = [(7, 6), (7, 5), (3, 10), (2, 10), (4, 10), (None, 89)]
    sales = [
        *(make_document(1, amount, doc_id=doc_id) for doc_id, amount in rows),
        make_document(2, 119, doc_id=1),
    ]
    snapshots = [make_snapshot("T1", 100), make_snapshot("T2", 100)]
    top_documents = result(
        "alert_driver_documents", sales_docs=sales, sales_snapshots=snapshots
    )
    assert top_documents == [
        (1, 1, 7, 11, 130, True),
        (1, 2, 2, 10, 130, False),
        (1, 3, 3, 10, 130, False),
    ]


def test_top_ten_ranking_breaks_ties_by_lowest_company_id(result):
    top_growers = result(
        "top_growers_by_state",
        "company_id",
        "state_code",
        "place",
        companies=[
            make_company(company_id, "T1", municipality_id=1 if company_id < 13 else 2)
            for company_id in range(1, 14)
        ],
        sales_docs=[
            make_document(company_id, 30 if company_id == 12 else 20)
            for company_id in range(1, 14)
        ],
        sales_snapshots=[make_snapshot("T1", 10)],
        **REGIONS,
    )
    assert top_growers == [
        *[(company_id, "AA", company_id + 1) for company_id in range(1, 10)],
        (12, "AA", 1),
        (13, None, 1),
    ]


def test_shared_tax_id_alert_is_rechecked_against_company_previous_month(result):
    rechecked = result(
        "shared_tax_id_alerts",
        companies=[
            *(make_company(company_id, "T1") for company_id in range(1, 5)),
            make_company(5, "T5"),
        ],
        sales_docs=[
            *(make_document(n, 120) for n in (1, 2, 3, 5)),
            *(make_document(n, 99 + n, month(13)) for n in (1, 2)),
        ],
        sales_snapshots=[make_snapshot("T1", 10), make_snapshot("T5", 10)],
    )
    assert rechecked == [
        (1, "T1", 4, 10, 100, 120, True),
        (2, "T1", 4, 10, 101, 120, False),
        (3, "T1", 4, 10, None, 120, False),
    ]


def test_rollup_distinguishes_null_locations_from_subtotals(result):
    rollup = result(
        "regional_alert_rollup",
        companies=[
            make_company(1, "T1", municipality_id=1, city="X"),
            make_company(2, "T2", municipality_id=1),
            COMPANIES[2],
        ],
        purchase_docs=[
            make_document(1, 12),
            make_document(2, 5),
            make_document(3, None),
        ],
        purchase_snapshots=[make_snapshot("T1", 10)],
        **REGIONS,
    )
    assert rollup == [
        ("all", None, None, 3, 1, 17),
        ("city", "AA", "X", 1, 1, 12),
        ("city", "AA", None, 1, 0, 5),
        ("city", None, None, 1, 0, 0),
        ("state", "AA", None, 2, 1, 17),
        ("state", None, None, 1, 0, 0),
    ]


def test_sweep_counts_alerts_per_rule_and_threshold(result):
    snapshots = [
        make_snapshot("T1", 60, "2025-02-10"),
        make_snapshot("T1", 100),
        make_snapshot("T2", None),
    ]
    sweep = result(
        "threshold_sweep",
        sales_docs=[make_document(n, 120) for n in (1, 2, 3)],
        sales_snapshots=snapshots,
    )
    assert [row[3:] for row in sweep] == [(0, 0)] * 24 + [(1, 1)] * 6 + [(1, 1)] * 3 + [
        (1, 0)
    ] * 3


def test_scorecard_combines_metrics_into_one_row_per_company(result):
    scorecards = result(
        "company_scorecard",
        employees=staff(1, 6),
        headcount_snapshots=[make_snapshot("T1", 5)],
        purchase_docs=[make_document(1, 50), make_document(2, 1)],
        purchase_snapshots=[make_snapshot("T1", 100)],
        sales_docs=[make_document(1, 0)],
        sales_snapshots=[make_snapshot("T1", 0)],
    )
    assert scorecards == [
        (1, "Shop 1", 0.2, -0.5, 1, 2),
        (2, "Shop 2", None, None, None, 0),
    ]


def test_unregistered_totals_include_reason(result):
    company_rows = [
        (1, "T1", "A"),
        (2, "T1 ", "A"),
        (3, "T1 ", "I"),
        (4, "T4", "a"),
        (5, None, "A"),
    ]
    tables = {
        "companies": [
            make_company(company_id, tax_id, status=status)
            for company_id, tax_id, status in company_rows
        ],
        "client_registry": [make_client("T1")],
        "sales_docs": [make_document(company_id, 9) for company_id in (1, 3, 4, 5)],
    }
    reasons = dict(result("unregistered_totals", "company_id", "reason", **tables))
    assert reasons == {3: "awaiting_sync", 4: "not_active", 5: "no_tax_id"}


def test_silent_companies_have_positive_baseline_and_no_current_rows(result):
    silent_companies = result(
        "silent_companies",
        "metric",
        "company_id",
        employees=staff(1, 1),
        employee_leaves=[leave(1, 1)],
        headcount_snapshots=[make_snapshot("T1", 1)],
        sales_docs=[make_document(2, None), make_document(3, 9, "2026-01-31")],
        sales_snapshots=[
            make_snapshot("T2", 5),
            make_snapshot("T3", 5),
            make_snapshot("T4", 0),
        ],
    )
    assert silent_companies == [("headcount", 1), ("sales", 3)]


def test_digest_paginates_at_fifty_alerts(result):
    first_page, second_page = result(
        "sales_alert_digest_pages",
        companies=[
            make_company(company_id, "T1", short_name="A & <B>")
            for company_id in range(1, 52)
        ],
        sales_docs=[make_document(company_id, 41) for company_id in range(1, 52)],
        sales_snapshots=[make_snapshot("T1", 32)],
    )
    expected_cells = "<td>51</td><td>T1</td><td>A &amp; &lt;B&gt;</td><td>32.00</td><td>41.00</td><td>28.12%</td>"
    assert first_page[:2] == (1, 50) and second_page == (
        2,
        1,
        f"<tr>{expected_cells}</tr>",
    )
