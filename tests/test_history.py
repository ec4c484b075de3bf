from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from growthwatch.operators.sticky_baselines import with_sticky_baseline
from growthwatch.operators.totals import monthly_series
from growthwatch.plans.replays import (
    alerted_baseline_replay,
    sales_backfill,
    smoothed_baseline_alerts,
)
from growthwatch.plans.replays_sql import ALERTED_BASELINE_REPLAY
from growthwatch.settings import DEFAULT_MONTHS, DEFAULT_THRESHOLD, Period
from growthwatch.sources.books import SourceTables
from tests.builders import make_company, make_document
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.stored_files import fingerprint


def test_cumulative_growth_triggers_alert(spark, make_books):
    sales = [
        make_document(1, total, month)
        for month, total in zip(DEFAULT_MONTHS.months(), [100, 110, 120, 130, 144])
    ]
    replay_df = alerted_baseline_replay(
        spark, make_books(companies=[make_company(1, "T1")], sales_docs=sales)
    )
    actual = [row[3:] for row in collect_sorted_rows(replay_df)]
    assert actual == [
        (None, "seeded"),
        (100, "ok"),
        (100, "alert"),
        (120, "ok"),
        (120, "alert"),
    ]


def test_monthly_fallback_for_skewed_tax_ids_matches_sql_baselines(
    spark, awkward_books
):
    sales_df, companies_df = SourceTables(spark, awkward_books).open(
        "sales_docs", "companies"
    )
    totals_df = monthly_series(
        sales_df, companies_df.dropna(subset="tax_id"), DEFAULT_MONTHS, "tax_id"
    )
    baselines_df = with_sticky_baseline(
        totals_df, companies_df, DEFAULT_MONTHS, DEFAULT_THRESHOLD, max_holders=1
    )
    query = f"SELECT company_id, month_start, baseline FROM ({ALERTED_BASELINE_REPLAY})"
    assert_matches_sql(
        baselines_df.select("company_id", "month_start", "baseline"),
        awkward_books,
        query,
    )


def test_smoothing_is_sensitive_to_one_cent_difference_after_twenty_years(
    spark, make_books
):
    period = Period.parse("2006-01..2025-12")
    first_month, *middle_months, last_month = period.months()
    purchases = []
    for company_id, initial_total in {
        1: "1000000000000000.00",
        2: "1000000000000000.01",
    }.items():
        totals = {
            first_month: initial_total,
            **dict.fromkeys(middle_months, 10**15),
            last_month: 12 * 10**14,
        }
        purchases += [
            make_document(company_id, total, month) for month, total in totals.items()
        ]
    source = make_books(
        companies=[make_company(1, "T1"), make_company(2, "T2")],
        purchase_docs=purchases,
    )
    alerts_df = smoothed_baseline_alerts(spark, source, months=period).filter(
        "is_alert"
    )
    assert collect_sorted_rows(alerts_df, "company_id", "month_start") == [
        (1, last_month)
    ]


@pytest.mark.parametrize("threshold", ["0.20", "0", "-1", "-2.5", "1.0001"])
def test_smoothing_over_sixty_months_matches_exact_arithmetic(
    spark, make_books, threshold
):
    period = Period.parse("2021-01..2025-12")
    rng = random.Random(1)
    boundary_cases = [
        [500] * 59 + [600],
        [-500] * 59 + [-600],
        [-499, *[-500] * 58, -600],
        [7, -7, *[0] * 58],
        [1, *[0] * 59],
    ]
    all_series = boundary_cases + [rng.choices(range(-3, 7), k=60) for _ in range(20)]
    purchases, expected = [], []
    for company_id, series in enumerate(all_series):
        baseline = None
        for month, cents in zip(period.months(), series):
            purchases.append(make_document(company_id, Decimal(cents) / 100, month))
            is_alert = baseline is not None and (
                (cents - baseline) / baseline if baseline else 1
            ) >= Fraction(threshold)
            expected.append(
                (baseline and pytest.approx(float(baseline / 100)), is_alert)
            )
            baseline = Fraction(cents) if baseline is None else (baseline + cents) / 2
    source = make_books(
        companies=[make_company(i, None) for i in range(len(all_series))],
        purchase_docs=purchases,
    )
    actual = collect_sorted_rows(
        smoothed_baseline_alerts(
            spark, source, months=period, threshold=Decimal(threshold)
        )
    )
    assert [row[3:] for row in actual] == expected
