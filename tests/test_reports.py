from __future__ import annotations

from datetime import date
from pathlib import Path

import duckdb

from growthwatch.plans import reports
from growthwatch.settings import Period
from tests.awkward_books import NAMES
from tests.builders import make_company, make_document, leave, staff
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.stored_files import read_exported_rows, fingerprint, list_part_files


def test_headcount_excludes_terminated_employees(spark, make_books):
    books = make_books(
        companies=[
            make_company(1, "T1"),
            make_company(2, "T1", status="I"),
            make_company(3, "T3"),
            make_company(4, None),
        ],
        employees=[
            *staff(1, 3),
            *staff(2, 1),
            *staff(3, 1),
            *staff(4, 2),
            *staff(99, 9),
        ],
        employee_leaves=[
            leave(1, 1),
            leave(1, 1),
            leave(1, 2, 3),
            leave(1, 3, None),
            leave(3, 1),
        ],
    )
    columns = ["company_id", "headcount", "size_rank"]
    assert collect_sorted_rows(reports.active_headcount(spark, books), *columns) == [
        (1, 2, 1),
        (2, 1, 3),
        (4, 2, 1),
    ]
    assert (3, 1, 3) in collect_sorted_rows(
        reports.active_headcount(spark, books, leave_type=3), *columns
    )


def test_headcount_is_sorted_descending_and_ties_share_rank(spark, make_books):
    headcounts = dict(enumerate([9, 1000, 10, 1, 99, 10, 9]))
    books = make_books(
        companies=[make_company(company_id, None) for company_id in headcounts],
        employees=[
            row
            for company_id, headcount in headcounts.items()
            for row in staff(company_id, headcount)
        ],
    )
    ranks = [
        (row.headcount, row.size_rank)
        for row in reports.active_headcount(spark, books).collect()
    ]
    assert ranks == [(1000, 1), (99, 2), (10, 3), (10, 3), (9, 5), (9, 5), (1, 7)]


def test_period_is_inclusive_and_empty_report_preserves_previous_export(
    spark, make_books, workspace
):
    amounts_by_day = {
        "2026-01-31": 1,
        "2026-02-01": 10,
        "2026-02-28": 20,
        "2026-03-01": 2,
    }
    books = make_books(
        companies=[make_company(1, "T1")],
        purchase_docs=[
            make_document(1, amount, day) for day, amount in amounts_by_day.items()
        ],
    )

    def export_monthly_totals(period):
        report_df = reports.monthly_purchase_report(
            spark, books, period=Period.parse(period), workspace=workspace
        )
        return collect_sorted_rows(report_df, "doc_month", "total")

    assert export_monthly_totals("2026-01-31..2026-03-01") == [(1, 1), (2, 30), (3, 2)]
    assert [
        row["total"] for row in read_exported_rows(workspace, "monthly_purchase_report")
    ] == ["1.00", "30.00", "2.00"]
    assert export_monthly_totals("2026-02") == [(2, 30)]
    assert [
        row["total"] for row in read_exported_rows(workspace, "monthly_purchase_report")
    ] == ["30.00"]
    before = fingerprint(workspace)
    assert export_monthly_totals("2026-03-01..2026-01-31") == []
    assert fingerprint(workspace) == before


def test_sales_reports_count_distinct_documents_but_sum_and_list_all_rows(
    spark, make_books
):
    rows = [(7, 1, 5), (7, 1, 5), (7, 2, 7), (7, None, None), (8, 1, 1)]
    books = make_books(
        companies=[make_company(7, "T7"), make_company(8, "T8")],
        sales_docs=[
            make_document(company_id, amount, "2026-01-05", doc_id=doc_id)
            for company_id, doc_id, amount in rows
        ],
    )
    assert collect_sorted_rows(
        reports.daily_sales_summary(spark, books, company_id=7)
    ) == [(date(2026, 1, 5), 7, "Shop 7", 2, 17)]
    assert reports.sales_listing(spark, books, company_id=7).count() == 4
    assert reports.sales_listing(spark, books, company_id=404).count() == 0


def test_csv_export_round_trips_special_characters(spark, make_books, workspace):
    names = [*NAMES, "only\rreturn", "#hash", '"', "tab\t", "\\"]
    books = make_books(
        companies=[
            make_company(n, f"T{n:02d}", legal_name=name)
            for n, name in enumerate(names)
        ]
    )
    reports.active_company_directory(spark, books, workspace=workspace)
    exported_rows = read_exported_rows(workspace, "active_company_directory")
    assert [row["legal_name"] for row in exported_rows] == [
        name or "" for name in names
    ]
    csv_glob = str(Path(workspace, "exports", "active_company_directory", "*.csv"))
    duckdb_result = duckdb.sql(
        f"SELECT legal_name FROM read_csv('{csv_glob}', header = true, delim = ',', quote = '\"', escape = '\"', "
        "new_line = '\\n', allow_quoted_nulls = false)"
    )
    assert [name for (name,) in duckdb_result.fetchall()] == names


def test_company_directory_is_sorted_across_part_files(
    spark, awkward_books, like_a_cluster, workspace
):
    reports.active_company_directory(spark, awkward_books, workspace=workspace)
    expected = fetch_sql_rows(
        awkward_books,
        "SELECT coalesce(legal_name, ''), coalesce(tax_id, '') FROM companies WHERE status = 'A' "
        "ORDER BY tax_id NULLS FIRST, city NULLS FIRST, short_name NULLS FIRST, company_id",
    )
    assert (
        len(list_part_files(Path(workspace, "exports", "active_company_directory"))) > 1
    )
    exported_rows = read_exported_rows(workspace, "active_company_directory")
    assert [(row["legal_name"], row["tax_id"]) for row in exported_rows] == expected


def test_sales_listings_are_sorted_across_part_files(
    spark, awkward_books, like_a_cluster, workspace
):
    single_company_df = reports.sales_listing(spark, awkward_books, workspace=workspace)
    sort_keys = [
        (row["doc_date"], int(row["doc_id"] or 0))
        for row in read_exported_rows(workspace, "sales_listing")
    ]
    assert (
        sort_keys == sorted(sort_keys) and len(sort_keys) == single_company_df.count()
    )
    all_companies_df = reports.sales_listing_all_companies(
        spark, awkward_books, workspace=workspace
    )
    exported_rows = read_exported_rows(workspace, "sales_listing_all_companies")
    line_keys = [(int(row["company_id"]), int(row["line_no"])) for row in exported_rows]
    assert line_keys == collect_sorted_rows(all_companies_df, "company_id", "line_no")
