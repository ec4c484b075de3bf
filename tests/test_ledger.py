from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from growthwatch.errors import MissingInputError, RunConflictError
from growthwatch.functions.dates import month_pushdown_filter
from growthwatch.metrics import SALES
from growthwatch.plans.ledger import ledger_cycle, ledger_load, ledger_refresh
from growthwatch.plans.office import DataContext
from growthwatch.plans.quality import source_validation
from growthwatch.plans.reports import monthly_sales_totals
from growthwatch.settings import DEFAULT_RUN, Period
from growthwatch.sources.books import SourceTables
from growthwatch.sources.schemas import SCHEMAS
from growthwatch.storage.folders import Folder
from growthwatch.storage.ledger import Ledger
from growthwatch.storage.workspace import Workspace
from tests.builders import make_company, make_document
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.object_store import killed_after
from tests.physical_plans import ExecutedPlan
from tests.stored_files import fingerprint

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
COMPANIES = [make_company(1, "T1")]
SALES_ROWS = [
    make_document(1, 5, JANUARY),
    make_document(1, 7),
    make_document(1, None),
    make_document(9, None, None),
]


def test_load_is_idempotent_and_can_overwrite_a_single_month(
    spark, make_books, workspace
):
    books = make_books(
        companies=COMPANIES, purchase_docs=[make_document(1, 3)], sales_docs=SALES_ROWS
    )
    unchanged_rows = [
        ("purchases", "loaded", FEBRUARY, 1, 3),
        ("sales", "loaded", JANUARY, 1, 5),
        ("sales", "unknown_company", None, 1, None),
    ]
    february_sales = [
        ("sales", "loaded", FEBRUARY, 1, 7),
        ("sales", "null_amount", FEBRUARY, 1, None),
    ]
    for _ in range(2):
        assert set(
            collect_sorted_rows(ledger_load(spark, books, workspace=workspace))
        ) == {*unchanged_rows, *february_sales}
    january_df = spark.read.parquet(
        f"{workspace}/tables/ledger/metric=sales/month_start={JANUARY}"
    )
    assert collect_sorted_rows(january_df, "amount") == [(5,)]

    corrected_books = make_books(
        companies=COMPANIES,
        sales_docs=[make_document(1, 8), make_document(1, 999, JANUARY)],
    )
    summary_df = ledger_load(
        spark,
        corrected_books,
        metrics=[SALES],
        months=Period.parse("2026-02"),
        workspace=workspace,
    )
    assert set(collect_sorted_rows(summary_df)) == {
        *unchanged_rows,
        ("sales", "loaded", FEBRUARY, 1, 8),
    }
    assert collect_sorted_rows(Workspace(spark, workspace).ledger.read(), "amount") == [
        (3,),
        (5,),
        (8,),
    ]


def test_partition_survives_crash_between_overwrite_renames(
    spark, make_books, workspace
):
    books = make_books(companies=COMPANIES, sales_docs=SALES_ROWS)
    ledger_load(spark, books, workspace=workspace)
    with killed_after(0, "copy .*/tables/ledger/metric=sales/month_start="):
        ledger_load(
            spark,
            books,
            metrics=[SALES],
            months=Period.parse("2026-02"),
            workspace=workspace,
        )
    assert not Path(
        workspace, f"tables/ledger/metric=sales/month_start={FEBRUARY}"
    ).exists()
    assert collect_sorted_rows(Workspace(spark, workspace).ledger.read(), "amount") == [
        (5,),
        (7,),
    ]


@pytest.fixture(scope="module")
def from_ledger(spark, awkward_books, tmp_path_factory):
    """Return `awkward_books` as a source whose document tables are available only from a ledger."""
    workspace_path = str(tmp_path_factory.mktemp("loaded"))
    table_names = [name for name in SCHEMAS if not name.endswith("_docs")]
    ledger_load(spark, awkward_books, workspace=workspace_path)
    return [
        f"workspace:{workspace_path}",
        dict(zip(table_names, SourceTables(spark, awkward_books).open(*table_names))),
    ]


def test_evaluation_prunes_partitions_to_the_evaluated_month(
    spark, awkward_books, from_ledger
):
    plan = ExecutedPlan(
        DataContext(spark, from_ledger).evaluation([SALES], DEFAULT_RUN)
    )
    for scan in plan.scans("/ledger/"):
        assert "month_start" in scan.partitionFilters().toString()
    assert plan.measured("/ledger/", "numPartitions") == [1, 1]
    february_rows = fetch_sql_rows(
        awkward_books,
        "FROM sales_docs WHERE date_trunc('month', doc_date) = '2026-02-01'",
    )
    assert sum(plan.measured("/ledger/", "numOutputRows")) == len(february_rows)


def test_unloaded_months_are_not_treated_as_empty(spark, make_books, workspace):
    books = make_books(companies=COMPANIES, sales_docs=SALES_ROWS)
    assert collect_sorted_rows(
        ledger_cycle(spark, books, workspace=workspace), "current_total"
    ) == [(7,)]
    ledger_load(spark, books, months=Period.parse("2026-03"), workspace=workspace)
    ledger_source = [
        f"workspace:{workspace}",
        make_books(companies=COMPANIES, sales_docs=None),
    ]
    assert collect_sorted_rows(
        monthly_sales_totals(
            spark, ledger_source, period=Period.parse("2026-02..2026-03")
        ),
        "total",
    ) == [(7,)]
    for period in (Period.parse("2026-01..2026-02"), None):
        with pytest.raises(MissingInputError, match="sales_docs"):
            monthly_sales_totals(spark, ledger_source, period=period)
        assert collect_sorted_rows(
            monthly_sales_totals(spark, [*ledger_source, books], period=period), "total"
        ) == [(5,), (7,)]


def test_month_loaded_before_month_end_is_unavailable_until_refreshed(
    spark, make_books, workspace
):
    books = make_books(companies=COMPANIES, sales_docs=SALES_ROWS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "growthwatch.storage.ledger.datetime",
            SimpleNamespace(now=lambda: datetime(2026, 2, 28, 23)),
        )
        ledger_load(spark, books, workspace=workspace)
    ledger = Workspace(spark, workspace).ledger
    assert ledger.documents(SALES, Period.of_months(JANUARY)).count() == 1
    assert ledger.documents(SALES, Period.of_months(FEBRUARY)) is None
    ledger_refresh(spark, books, workspace=workspace)
    books_without_sales = make_books(companies=COMPANIES, sales_docs=None)
    assert collect_sorted_rows(
        ledger_cycle(spark, books_without_sales, workspace=workspace), "current_total"
    ) == [(7,)]


def test_refresh_rewrites_only_changed_months_and_matches_full_load(
    spark, make_books, workspace, tmp_path
):
    months = Period.parse("2025-01..2025-05").months()
    rows = [
        *(make_document(1, 5, month) for month in months[:3]),
        make_document(2, 5, months[3]),
        make_document(1, 5, None),
    ]
    ledger_load(
        spark, make_books(companies=COMPANIES, sales_docs=rows), workspace=workspace
    )
    january_fingerprint = fingerprint(
        f"{workspace}/tables/ledger/metric=sales/month_start={months[0]}"
    )

    # Correct February, delete March, add April's missing company, and insert a May row and a null-date row.
    rows = [
        rows[0],
        make_document(1, 6, months[1]),
        *rows[3:],
        make_document(1, 5, months[4]),
        rows[4],
    ]
    books = make_books(companies=[*COMPANIES, make_company(2, "T2")], sales_docs=rows)
    report_df = ledger_refresh(spark, books, workspace=workspace)
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        (1, 1, "kept"),
        *[
            (old_count, new_count, "loaded")
            for old_count, new_count in [(1, 1), (1, 0), (1, 1), (0, 1), (1, 2)]
        ],
    ]
    ledger_load(spark, books, workspace=str(tmp_path / "anew"))
    refreshed_df, full_load_df = (
        Workspace(spark, path).ledger.entries()
        for path in (workspace, tmp_path / "anew")
    )
    refreshed_fingerprint = fingerprint(workspace)
    assert (
        collect_sorted_rows(refreshed_df) == collect_sorted_rows(full_load_df)
        and january_fingerprint.items() <= refreshed_fingerprint.items()
    )
    assert set(
        collect_sorted_rows(ledger_refresh(spark, books, workspace=workspace), "action")
    ) == {("kept",)}
    assert {
        path.parts[-3]
        for path, _ in fingerprint(workspace).items() ^ refreshed_fingerprint.items()
    } == {"_confirmed"}


def test_refresh_reads_each_stored_month_once_per_load(
    spark, make_books, workspace, monkeypatch
):
    books = make_books(companies=COMPANIES, sales_docs=SALES_ROWS[:3])
    months_read, original_read = set(), Folder.read

    def read_spy(folder, schema, children=None):
        months_read.update(date.fromisoformat(child[-10:]) for child in children or [])
        return original_read(folder, schema, children)

    def refresh_and_track_months():
        months_read.clear()
        report_df = ledger_refresh(spark, books, metrics=[SALES], workspace=workspace)
        return months_read, {
            row.month_start for row in report_df.collect() if row.action == "loaded"
        }

    monkeypatch.setattr(Folder, "read", read_spy)
    ledger_load(spark, books, workspace=workspace)
    assert refresh_and_track_months() == ({JANUARY, FEBRUARY}, set())
    assert refresh_and_track_months() == (set(), set())
    other_books = make_books(
        companies=COMPANIES, sales_docs=[make_document(1, 8), make_document(1, None)]
    )
    ledger_load(
        spark, other_books, months=Period.of_months(FEBRUARY), workspace=workspace
    )
    assert refresh_and_track_months() == ({FEBRUARY}, {FEBRUARY})
    assert refresh_and_track_months() == ({FEBRUARY}, set())
    # Simulate a confirmation file truncated by a crash.
    Path(
        workspace,
        "tables/ledger/_confirmed/sales",
        f"{datetime.now():%Y%m%dT%H%M%S.%f}",
    ).write_text('[["sal')
    assert refresh_and_track_months() == ({JANUARY, FEBRUARY}, set())


def test_refresh_pushes_changed_month_filter_down_to_source_scan(
    spark, make_books, workspace, monkeypatch
):
    ledger_load(
        spark,
        make_books(companies=COMPANIES, sales_docs=SALES_ROWS[1:]),
        workspace=workspace,
    )
    plans = []
    monkeypatch.setattr(
        Ledger,
        "replace",
        lambda ledger, entries, months: plans.append(ExecutedPlan(entries)),
    )
    ledger_refresh(
        spark,
        make_books(companies=COMPANIES, sales_docs=SALES_ROWS),
        workspace=workspace,
    )
    ((scan,),) = (plan.scans("_docs") for plan in plans)
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert (
        "GreaterThanOrEqual(doc_date,2026-01-01)" in pushed_filters
        and "LessThanOrEqual(doc_date,2026-01-31)" in pushed_filters
    )


def test_pushdown_filter_merges_closest_ranges_when_over_range_limit(spark):
    days = [
        "2016-01-31",
        "2020-06-01",
        "2026-01-01",
        "2026-02-14",
        "2026-03-31",
        "9999-12-31",
        None,
    ]
    dates_df = spark.createDataFrame([(day,) for day in days], "day string").selectExpr(
        "day", "date(day) AS doc_date"
    )
    months = [date(2026, 3, 1), date(9999, 12, 1), date(2016, 1, 1), JANUARY]

    def get_excluded_days(*args):
        return set(days) - {
            row.day for row in dates_df.filter(month_pushdown_filter(*args)).collect()
        }

    assert get_excluded_days(months) == {"2020-06-01", "2026-02-14", None}
    assert get_excluded_days([None, *months], 3) == {"2020-06-01"}
    assert get_excluded_days([None]) == set(days[:-1])


def test_partially_overwritten_month_is_unreadable_until_refreshed(
    spark, make_books, workspace
):
    books = make_books(companies=COMPANIES, sales_docs=SALES_ROWS)
    ledger_load(spark, books, workspace=workspace)
    with killed_after(1, "copy .*/tables/ledger/metric=sales/month_start="):
        ledger_load(
            spark,
            books,
            metrics=[SALES],
            months=Period.parse("2026-02"),
            workspace=workspace,
        )
    with pytest.raises(RunConflictError, match="was stopped"):
        monthly_sales_totals(spark, [f"workspace:{workspace}", books])
    report_df = ledger_refresh(spark, books, workspace=workspace)
    assert collect_sorted_rows(
        report_df.filter("action = 'loaded'"), "month_start"
    ) == [(FEBRUARY,)]
    assert collect_sorted_rows(
        ledger_cycle(spark, books, workspace=workspace), "current_total"
    ) == [(7,)]


def test_validation_quarantines_row_once_per_failed_check(spark, make_books, workspace):
    report_df = source_validation(
        spark,
        make_books(companies=COMPANIES, sales_docs=SALES_ROWS),
        workspace=workspace,
    )
    assert report_df.count() == 17
    assert collect_sorted_rows(
        spark.read.parquet(f"{workspace}/tables/source_validation")
    ) == collect_sorted_rows(report_df)
    quarantined_df = spark.read.parquet(
        f"{workspace}/quarantine/source_validation/table_name=sales_docs"
    )
    expected_failures = [
        (1, "null_amount"),
        (9, "null_amount"),
        (9, "null_date"),
        (9, "unknown_company"),
    ]
    assert (
        collect_sorted_rows(quarantined_df, "company_id", "check_name")
        == expected_failures
    )
