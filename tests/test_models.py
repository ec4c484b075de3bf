"""Tests for the ML reports: holdout accuracy, future data leakage and sparse data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthwatch.plans import peers
from growthwatch.plans.evaluation_sql import GROWTH_EVALUATION
from growthwatch.plans.forecasts import alert_likelihood, sales_forecast
from growthwatch.plans.peers import growth_segments, unusual_growth_scores
from growthwatch.plans.shared_sql import FOURTEEN_MONTHS_FILTER, grew, series
from growthwatch.settings import DEFAULT_MONTHS
from growthwatch.sources.books import SourceTables
from tests.builders import make_company, make_document, make_snapshot, staff
from tests.comparison import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    fetch_sql_rows,
)

HELD_OUT_MONTH_SQL = f"""
WITH {series("sales_docs", FOURTEEN_MONTHS_FILTER)}
SELECT company_id, max(total) FILTER (month_start = DATE '2026-01-01') AS january_total,
       max(total) FILTER (month_start = DATE '2026-02-01') AS february_total
FROM series GROUP BY company_id HAVING january_total > 0
"""


@pytest.fixture
def noisy_books(make_books):
    """Generate noisy sales around a per-company trend, including missing months and invalid rows."""
    rng, sales = random.Random(11), []
    for company_id in range(320):
        log_size = rng.uniform(5, 12)
        trend = rng.gauss(0, 0.03)
        for month_index, month in enumerate(DEFAULT_MONTHS.months()):
            total = round(np.exp(log_size + trend * month_index + rng.gauss(0, 0.25)))
            if rng.random() < 0.95:
                sales.append(
                    make_document(
                        company_id, total * rng.choice([1] * 97 + [100, 0, -1]), month
                    )
                )
        sales += [
            make_document(company_id, None),
            make_document(company_id, 10**6, None),
            make_document(company_id, 10**6, "2036-01-05"),
        ]
    return make_books(
        companies=[make_company(company_id, None) for company_id in range(310)],
        sales_docs=sales,
    )


@pytest.fixture(params=["sample_books", "noisy_books"])
def books(request):
    return request.getfixturevalue(request.param)


def test_forecast_beats_naive_last_month_baseline(spark, books):
    result_df = sales_forecast(spark, books)
    assert_matches_sql(result_df.drop("forecast"), books, HELD_OUT_MONTH_SQL)
    january, february, forecast = np.log1p(
        np.array(collect_sorted_rows(result_df.filter("february_total > 0")), float)[
            :, 1:
        ]
    ).T
    assert len(february) > 200
    assert np.abs(forecast - february).mean() < 0.85 * np.abs(january - february).mean()


def test_alert_likelihood_meets_auc_and_mean_calibration_thresholds(spark, books):
    result_df = alert_likelihood(spark, books)
    expected_sql = f"SELECT *, {grew('february_total', 'january_total')} AS grew FROM ({HELD_OUT_MONTH_SQL})"
    assert_matches_sql(result_df.drop("score"), books, expected_sql)
    labels, scores = np.array(collect_sorted_rows(result_df, "grew", "score")).T
    assert (scores[labels == 1][:, None] > scores[labels == 0]).mean() > 0.75
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.07)


@pytest.mark.parametrize(
    ("job", "prediction"), [(sales_forecast, "forecast"), (alert_likelihood, "score")]
)
def test_predictions_are_independent_of_future_rows_and_partitioning(
    spark, awkward_books, job, prediction
):
    source_tables = SourceTables(spark, awkward_books)
    table_names = ("sales_docs", "purchase_docs")
    historical_tables = {
        name: source_tables[name].filter("doc_date < '2026-02-01'").repartition(3)
        for name in table_names
    }
    with_future, without_future = (
        dict(collect_sorted_rows(job(spark, source), "company_id", prediction))
        for source in (awkward_books, [historical_tables, awkward_books])
    )
    assert with_future == pytest.approx(without_future, rel=1e-7)
    assert with_future and all(0 <= value < np.inf for value in with_future.values())


def test_models_predict_from_single_month_of_history(spark, make_books):
    books = make_books(
        companies=[make_company(1, None)],
        sales_docs=[make_document(1, 500, "2026-01-15")],
    )
    assert collect_sorted_rows(sales_forecast(spark, books)) == [
        (1, 500, None, pytest.approx(500))
    ]
    assert collect_sorted_rows(alert_likelihood(spark, books)) == [
        (1, 500, None, False, 0.5)
    ]


def test_segments_are_compact_and_centroids_are_persisted(
    spark, sample_books, workspace
):
    rows = collect_sorted_rows(
        growth_segments(spark, sample_books, workspace=workspace)
    )
    complete_series = fetch_sql_rows(
        sample_books,
        f"WITH {series('sales_docs', FOURTEEN_MONTHS_FILTER)} "
        "SELECT company_id, sum(total), list(ln(total) ORDER BY month_start) "
        "FROM series WHERE total > 0 GROUP BY 1 HAVING count(*) = 14 ORDER BY 1",
    )
    assert [row[:2] for row in rows] == [row[:2] for row in complete_series]
    labels = np.array([row[2] for row in rows])
    log_totals = np.array([row[2] for row in complete_series])
    features = log_totals - log_totals.mean(axis=1, keepdims=True)
    segment_ids, sizes, centroids = zip(
        *collect_sorted_rows(spark.read.parquet(f"{workspace}/tables/growth_segments"))
    )
    assert (
        segment_ids == (0, 1, 2, 3, 4) and list(sizes) == np.bincount(labels).tolist()
    )
    assert np.allclose(
        centroids,
        [features[labels == segment_id].mean(axis=0) for segment_id in segment_ids],
    )
    squared_distances = ((features[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(rows)), labels].sum()
        <= 0.85 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_segments_cluster_by_growth_pattern_regardless_of_scale(spark, make_books):
    sizes_and_rates = {1: (10, 1), 2: (10_000, 1), 3: (10, 2), 4: (10_000, 2)}
    sales = [
        make_document(company_id, size * rate**month_index, month)
        for company_id, (size, rate) in sizes_and_rates.items()
        for month_index, month in enumerate(DEFAULT_MONTHS.months())
    ]
    books = make_books(
        companies=[make_company(company_id, None) for company_id in sizes_and_rates],
        sales_docs=sales,
    )
    segment_by_company = dict(
        collect_sorted_rows(
            growth_segments(spark, books, segments=2), "company_id", "segment"
        )
    )
    assert (
        segment_by_company[1]
        == segment_by_company[2]
        != segment_by_company[3]
        == segment_by_company[4]
    )
    assert (
        growth_segments(spark, books, segments=5)
        .filter("segment BETWEEN 0 AND 4")
        .count()
        == 4
    )


def test_all_segments_are_populated_despite_extreme_outliers(spark, make_books):
    spikes = {0: 10**14, 1: 1_200_000, 2: 1_002_000} | {
        company_id: 1_000_000 + company_id for company_id in range(3, 20)
    }
    first_month, *later_months = DEFAULT_MONTHS.months()
    sales = [
        make_document(company_id, spike, first_month)
        for company_id, spike in spikes.items()
    ]
    sales += [
        make_document(company_id, 1_000_000, month)
        for company_id in spikes
        for month in later_months
    ]
    books = make_books(
        companies=[make_company(company_id, None) for company_id in spikes],
        sales_docs=sales,
    )
    assert growth_segments(spark, books).select("segment").distinct().count() == 5


def test_anomaly_score_is_higher_when_correlated_metrics_diverge(spark, make_books):
    rng = random.Random(5)
    sales_log_growth = {company_id: rng.gauss(0, 0.2) for company_id in range(10, 200)}
    log_growth = {
        company_id: (growth + rng.gauss(0, 0.05), growth)
        for company_id, growth in sales_log_growth.items()
    }
    log_growth |= {1: (-0.6, 0.7), 2: (0.6, 0.7), 3: (0, 0)}
    books = make_books(
        companies=[
            make_company(company_id, f"T{company_id}")
            for company_id in [*log_growth, 4]
        ],
        employees=[
            *staff(4, 12),
            *(row for company_id in log_growth for row in staff(company_id, 12)),
        ],
        purchase_docs=[
            make_document(company_id, round(1000 * np.exp(growth)))
            for company_id, (growth, _) in log_growth.items()
        ],
        sales_docs=[
            make_document(company_id, round(1000 * np.exp(growth)))
            for company_id, (_, growth) in log_growth.items()
        ],
        purchase_snapshots=[
            make_snapshot(f"T{company_id}", 1000) for company_id in log_growth
        ],
        sales_snapshots=[
            make_snapshot(f"T{company_id}", 1000) for company_id in log_growth
        ],
    )
    ranked_rows = unusual_growth_scores(spark, books).orderBy(F.desc("score")).collect()
    scores = {row.company_id: row.score for row in ranked_rows}
    top_row = ranked_rows[0]
    assert (
        top_row.company_id,
        top_row.peer_group,
        top_row.main_metric,
        top_row.alert_count,
    ) == (1, "small", "sales", 1)
    assert top_row.headcount_z is None
    assert scores[1] > 2 * scores[2] and scores[2] > 2 > 0.5 > scores[3]
    assert set(scores) == set(log_growth)


def test_anomaly_scores_match_numpy_reference(spark, awkward_books):
    with connect_duckdb(awkward_books) as connection:
        evaluation = (
            connection.sql(GROWTH_EVALUATION).df().set_index(["company_id", "metric"])
        )
    current = evaluation.current_total.unstack()
    previous = evaluation.previous_total.unstack()
    growth = (np.arcsinh(current) - np.arcsinh(previous)).dropna(how="all")
    headcount = previous.headcount.fillna(current.headcount).fillna(0)[growth.index]

    def standardise(values):
        q1, median, q3 = np.quantile(
            values.dropna(), [0.25, 0.5, 0.75], method="inverted_cdf"
        )
        return (values - median) / max((q3 - q1) / peers.NORMAL_IQR, peers.MIN_SPREAD)

    peer_groups = growth.groupby(
        np.digitize(headcount, sorted(peers.SIZE_CLASSES.values()))
    )
    z_scores = peer_groups.transform(
        lambda values: standardise(values) if values.notna().any() else values
    )
    shrinkage = peers.CORRELATION_SHRINKAGE
    correlation = shrinkage * np.tanh(z_scores.fillna(0) / 3).corr() + (
        1 - shrinkage
    ) * np.eye(3)

    def compute_mahalanobis_score(row):
        observed = row.dropna()
        return np.sqrt(
            observed
            @ np.linalg.solve(correlation.loc[observed.index, observed.index], observed)
            / len(observed)
        )

    scores = dict(
        collect_sorted_rows(
            unusual_growth_scores(spark, awkward_books), "company_id", "score"
        )
    )
    assert z_scores.isna().any(axis=None) and (current <= 0).any(axis=None)
    assert scores == pytest.approx(
        z_scores.apply(compute_mahalanobis_score, axis=1).to_dict(), rel=1e-6
    )
