"""Check that every job with an equivalent SQL statement returns exactly the same result as DuckDB.

The selected cases run concurrently because the jobs mostly wait on small Spark stages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from growthwatch.plans.alerts import alert_outbox
from growthwatch.plans.alerts_sql import OUTBOX_ENVELOPES
from tests.comparison import JOBS, SQL_STATEMENTS, assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS, lower_slicing_threshold

SETTINGS = {
    "sample_books": {},
    "awkward_books": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Santiago",
    },
}
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_and_compare(spark, settings, folder, name):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = JOBS[name](session, folder)
    assert assert_matches_sql(result_df, folder, SQL_STATEMENTS[name]) > 0
    return result_df


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(spark, request):
    """Submit each selected job's SQL comparison on one dataset and yield the futures by job name."""
    dataset_name = request.param
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == dataset_name]
    folder = request.getfixturevalue(dataset_name)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if dataset_name == "awkward_books":
            lower_slicing_threshold(patch)
        yield {
            name: pool.submit(
                run_and_compare, spark, SETTINGS[dataset_name], folder, name
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_and_avoids_non_scalable_operators(comparisons, name, capsys):
    comparisons[name].result().explain()
    plan = capsys.readouterr().out
    assert [operator for operator in NON_SCALABLE_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("books", SETTINGS)
def test_outbox_envelopes_match_sql(spark, books, request):
    folder = request.getfixturevalue(books)
    assert (
        assert_matches_sql(
            alert_outbox(spark, folder).drop("body_ref"), folder, OUTBOX_ENVELOPES
        )
        == 3
    )
