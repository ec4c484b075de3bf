from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from growthwatch.errors import InvalidParameterError, MissingInputError
from growthwatch.metrics import HEADCOUNT
from growthwatch.plans.office import DataContext
from growthwatch.plans.payroll import payroll_cycle, payroll_load
from growthwatch.plans.reports import active_headcount
from growthwatch.plans.trends import headcount_timeline
from growthwatch.plans.trends_sql import HEADCOUNT_TIMELINE
from growthwatch.settings import DEFAULT_RUN, LoadMode, Run
from growthwatch.sources.books import SourceTables
from growthwatch.storage.workspace import Workspace
from tests.builders import make_company, leave, staff
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.object_store import killed_after
from tests.physical_plans import ExecutedPlan
from tests.stored_files import fingerprint


@pytest.fixture
def workspace(tmp_path):
    return str(tmp_path / "the office's 100% own")


@pytest.fixture
def books(make_books):
    return make_books(
        companies=[make_company(1, "T1"), make_company(2, "T2")],
        employees=[*staff(1, 400), *staff(2, 2)],
        employee_leaves=[*[leave(1, 1)] * 300, leave(1, 2, None), leave(2, 9)],
    )


@pytest.fixture
def increment(make_books):
    return make_books(
        employees=[*staff(2, 3), *staff(3, 1)],
        employee_leaves=[leave(1, 2, None), leave(1, 2)],
    )


def test_bucketed_anti_join_avoids_shuffle_after_incremental_load(
    spark, books, increment, workspace, like_a_cluster
):
    payroll_load(spark, books, buckets=5, workspace=workspace)
    payroll_load(spark, increment, delivery=LoadMode.INCREMENT, workspace=workspace)
    unbucketed_plan, bucketed_plan = (
        ExecutedPlan(DataContext(spark, source).evaluation([HEADCOUNT], DEFAULT_RUN))
        for source in (books, [f"workspace:{workspace}", books])
    )
    assert sorted(
        (row.company_id, row.current_total) for row in bucketed_plan.rows
    ) == [(1, 398), (2, 3)]
    for table in ("/employees", "/employee_leaves"):
        assert "Exchange" in unbucketed_plan.steps_before_join(table)
        assert not [
            step
            for step in bucketed_plan.steps_before_join(table)
            if "Exchange" in step
        ]
    assert spark.catalog.listTables("default") == []


def test_load_spreads_large_company_across_buckets_and_deduplicates_leaves(
    spark, books, workspace
):
    assert collect_sorted_rows(
        payroll_load(spark, books, buckets=4, workspace=workspace)
    ) == [(1, 400, 2, 399), (2, 2, 0, 2)]

    def count_rows_by_bucket(table):
        files = Path(workspace).glob(f"tables/payroll/*/{table}/*.parquet")
        return sorted(
            (re.search(r"_(\d+)\.", file.name)[1], pq.read_metadata(file).num_rows)
            for file in files
        )

    bucket_ids, row_counts = zip(*count_rows_by_bucket("employees"))
    assert list(map(int, bucket_ids)) == [0, 1, 2, 3] and max(row_counts) < 130
    assert (
        sum(row_count for _, row_count in count_rows_by_bucket("employee_leaves")) == 3
    )


def test_incremental_load_appends_only_new_rows_atomically_across_tables(
    spark, books, increment, workspace
):
    payroll_load(spark, books, workspace=workspace)
    initial_fingerprint = fingerprint(workspace)
    with killed_after(0, "create .*/employee_leaves/"):
        payroll_load(spark, increment, delivery="increment", workspace=workspace)
    assert collect_sorted_rows(
        active_headcount(spark, [f"workspace:{workspace}", books]), "headcount"
    ) == [(2,), (399,)]
    expected = [(1, 400, 3, 398), (2, 3, 0, 3), (3, 1, 0, 1)]
    assert (
        collect_sorted_rows(
            payroll_load(spark, increment, delivery="increment", workspace=workspace)
        )
        == expected
    )
    fingerprint_before_rerun = fingerprint(workspace)
    assert (
        collect_sorted_rows(
            payroll_load(spark, increment, delivery="increment", workspace=workspace)
        )
        == expected
    )
    assert (
        initial_fingerprint.items()
        < fingerprint_before_rerun.items()
        == fingerprint(workspace).items()
    )
    assert collect_sorted_rows(
        payroll_load(spark, increment, workspace=workspace), "company_id"
    ) == [(2,), (3,)]


def test_new_row_detection_does_not_shuffle_stored_rows(
    spark, books, increment, workspace, configure
):
    payroll_load(spark, books, workspace=workspace)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.requireAllClusterKeysForCoPartition": "false",
        }
    )
    for table in HEADCOUNT.measured_tables:
        plan = ExecutedPlan(
            Workspace(spark, workspace).payroll.lacking(
                table, SourceTables(spark, increment)[table]
            )
        )
        assert "Exchange" not in plan.steps_before_join("/tables/payroll/")


def test_cycle_reloads_payroll_only_when_older_than_run(
    spark, books, make_books, workspace
):
    payroll_load(spark, books, workspace=workspace)
    books_without_payroll = make_books(
        companies=[make_company(2, "T2")], employees=None, employee_leaves=None
    )
    assert collect_sorted_rows(
        payroll_cycle(spark, books_without_payroll, workspace=workspace),
        "current_total",
    ) == [(2,)]
    updated_books = make_books(companies=[make_company(2, "T2")], employees=staff(2, 5))
    later_run = Run(datetime.now())
    assert collect_sorted_rows(
        payroll_cycle(spark, updated_books, run=later_run, workspace=workspace),
        "current_total",
    ) == [(5,)]


def test_stored_payroll_matches_source_results_in_new_session(
    spark, awkward_books, workspace
):
    payroll_load(spark, awkward_books, workspace=workspace)
    timeline_df = headcount_timeline(
        spark.newSession(), [f"workspace:{workspace}", awkward_books]
    )
    assert_matches_sql(timeline_df, awkward_books, HEADCOUNT_TIMELINE)


def test_rejects_missing_workspace_and_zero_buckets(spark, books, workspace):
    with pytest.raises(MissingInputError, match="does not exist"):
        active_headcount(spark, [f"workspace:{workspace}", books])
    with pytest.raises(InvalidParameterError):
        payroll_load(spark, books, buckets=0)
