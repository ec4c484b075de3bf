"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from growthwatch.plans.estimates import (
    approx_amount_profile,
    approx_document_counts,
    approx_growth_quantiles,
)
from growthwatch.plans.shared_sql import (
    DOC_MONTH,
    FOURTEEN_MONTHS_FILTER,
    COMPANY_LOCATION_CTE,
    series,
)
from tests.builders import make_company, make_document
from tests.comparison import collect_sorted_rows, fetch_sql_rows

RANK_TOLERANCE = 0.005


@pytest.fixture(params=["sample_books", "awkward_books"])
def books(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_documents(spark):
    """Return documents for one company, with more distinct IDs and amounts than any sketch can retain."""
    return spark.range(300_000, numPartitions=7).selectExpr(
        "1L AS company_id",
        "id AS doc_id",
        "date_add(DATE '2026-01-01', CAST(id % 59 AS INT)) AS doc_date",
        "CAST(id * 7919 % 300000 AS DECIMAL(18,2)) AS amount",
        "TIMESTAMP_NTZ '2026-03-01' AS booked_at",
    )


def assert_within_rank_tolerance(estimates, quantiles, sorted_values):
    size = len(sorted_values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        low = sorted_values[max(math.floor((quantile - RANK_TOLERANCE) * size), 1) - 1]
        high = sorted_values[
            min(math.ceil((quantile + RANK_TOLERANCE) * size), size - 1)
        ]
        assert float(low) - 1e-9 <= float(estimate) <= float(high) + 1e-9


def test_amount_profiles(spark, books):
    query = "SELECT company_id, list(amount ORDER BY amount) FROM purchase_docs JOIN companies USING (company_id)"
    exact_rows = fetch_sql_rows(
        books, f"{query} WHERE amount IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    for row, (company_id, amounts) in zip(
        collect_sorted_rows(approx_amount_profile(spark, books)),
        exact_rows,
        strict=True,
    ):
        assert row[:3] == (company_id, len(amounts), amounts[-1])
        assert_within_rank_tolerance(row[3:], [0.5, 0.9, 0.99], amounts)


def test_growth_quantiles(spark, books):
    exact_rows = fetch_sql_rows(
        books,
        f"""WITH {series("sales_docs", FOURTEEN_MONTHS_FILTER)}
        SELECT s.month_start, list_sort(list((s.total - e.total)::DOUBLE / e.total::DOUBLE))
        FROM series s JOIN series e ON e.company_id = s.company_id AND e.month_start + INTERVAL 1 MONTH = s.month_start
        WHERE e.total > 0 GROUP BY 1 ORDER BY 1""",
    )
    for row, (month, growth_rates) in zip(
        collect_sorted_rows(approx_growth_quantiles(spark, books)),
        exact_rows,
        strict=True,
    ):
        assert row[:2] == (month, len(growth_rates))
        assert_within_rank_tolerance(row[2:], [0.1, 0.5, 0.9, 0.99], growth_rates)


def test_document_counts(spark, books):
    exact_rows = fetch_sql_rows(
        books,
        f"""WITH {COMPANY_LOCATION_CTE}
        SELECT state_code, {DOC_MONTH} AS month_start, count(*), count(DISTINCT (company_id, doc_id)),
               count(DISTINCT company_id)
        FROM sales_docs JOIN located USING (company_id) WHERE doc_id IS NOT NULL AND doc_date IS NOT NULL
        GROUP BY GROUPING SETS ((state_code, month_start), (state_code)) ORDER BY 1, 2""",
    )
    for row, expected in zip(
        collect_sorted_rows(approx_document_counts(spark, books)),
        exact_rows,
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.03)


def test_large_groups_stay_accurate_and_distinct_counts_ignore_duplicates(
    spark, make_books, many_documents
):
    source = make_books(companies=[make_company(1, "T1")])
    (profile,) = collect_sorted_rows(
        approx_amount_profile(spark, [{"purchase_docs": many_documents}, source])
    )
    assert_within_rank_tolerance(profile[3:], [0.5, 0.9, 0.99], range(300_000))
    duplicated_df = many_documents.union(
        many_documents.filter(F.col("doc_id") < 99_999)
    ).repartition(5)
    counts, counts_with_duplicates = (
        collect_sorted_rows(
            approx_document_counts(spark, [{"sales_docs": df}, source]),
            "month_start",
            "doc_count",
        )
        for df in (many_documents, duplicated_df)
    )
    assert counts == counts_with_duplicates
    assert counts[-1] == (None, pytest.approx(300_000, rel=0.03))


def test_preserves_amounts_beyond_double_precision(spark, make_books):
    large_amounts = [
        Decimal(amount)
        for amount in ("99999999999999.99", "1234567890123456.78", "-9999999999999.99")
    ]
    adjacent_amounts = [
        -large_amounts[1] + Decimal(cents) / 100 for cents in range(100)
    ]
    purchases = [
        *(make_document(*row) for row in enumerate(large_amounts)),
        *(make_document(3, amount) for amount in adjacent_amounts * 2),
    ]
    source = make_books(
        companies=[make_company(company_id, None) for company_id in range(4)],
        purchase_docs=purchases,
    )
    assert collect_sorted_rows(approx_amount_profile(spark, source)) == [
        *[
            (company_id, 1, *[amount] * 4)
            for company_id, amount in enumerate(large_amounts)
        ],
        (3, 200, *[adjacent_amounts[i] for i in (99, 49, 89, 98)]),
    ]
