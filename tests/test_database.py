"""JDBC tests against the in-memory Derby database that ships with Spark. No server is required."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError, SchemaMismatchError
from growthwatch.plans.read_ranges import read_range_plan
from growthwatch.plans.registry_sql import REGISTRY_SYNC, REGISTRY_SYNC_KEEP_PHONE
from growthwatch.plans.reports import monthly_purchase_report
from growthwatch.plans.reports_sql import MONTHLY_PURCHASE_REPORT
from growthwatch.settings import DEFAULT_RUN, Period
from growthwatch.sources.books import SourceTables
from growthwatch.sources.database import Database
from tests.builders import (
    make_client,
    make_company,
    make_document,
    make_snapshot,
    staff,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.stored_files import fingerprint

COLUMNS = {
    "purchase_docs": "company_id BIGINT, doc_date DATE, amount DECIMAL(18,2), booked_at TIMESTAMP",
    "client_registry": "tax_id VARCHAR(40) NOT NULL, client_name CLOB, state_code CLOB, city CLOB, phone VARCHAR(40)",
    "employees": "company_id BIGINT, employee_id BIGINT, hired_on DATE",
    "sales_snapshots": (
        "snapshot_id BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH 1000000), "
        "tax_id VARCHAR(40), total DECIMAL(18,2), snapshot_ts TIMESTAMP"
    ),
}


@pytest.fixture
def database_with(spark):
    """Return a factory that loads tables from a source folder into a new database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )

    def create_database(source, *tables):
        database = Database(
            f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", connections=3
        )
        for table in tables:
            database.execute(spark, f"CREATE TABLE {table} ({COLUMNS[table]})")
            database.append(SourceTables(spark, source)[table], table)
        return database

    return create_database


def list_table_names(spark, database):
    catalog_df = spark.read.jdbc(
        database.url,
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names",
    )
    return [name.lower() for (name,) in catalog_df.collect()]


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def jvm_zone(spark, request):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_timezone)


def test_partitioned_read_pushes_down_period_filter(
    spark, awkward_books, database_with, capsys
):
    database = database_with(awkward_books, "purchase_docs")
    df = database.read(spark, "purchase_docs", Period.parse("2025-01..2025-12"))
    df.explain("formatted")
    assert (
        "*GreaterThanOrEqual(DOC_DATE,2025-01-01), *LessThanOrEqual(DOC_DATE,2025-12-31)"
        in capsys.readouterr().out
    )
    assert df.select(F.spark_partition_id()).distinct().count() == 3


def test_job_reads_database_with_mapped_table_and_column_names(
    spark, awkward_books, make_books, database_with
):
    database = database_with(awkward_books, "purchase_docs")
    database.execute(
        spark,
        "RENAME TABLE purchase_docs TO inbound",
        "RENAME COLUMN inbound.amount TO book_value",
    )
    other_sources = [
        {"companies": SourceTables(spark, awkward_books)["companies"]},
        make_books(),
    ]
    with pytest.raises(SchemaMismatchError, match="purchase_docs.amount"):
        monthly_purchase_report(
            spark,
            [replace(database, tables={"purchase_docs": "inbound"}), *other_sources],
        )
    subquery = "(SELECT company_id, doc_date, book_value AS amount, booked_at FROM inbound) renamed"
    report_df = monthly_purchase_report(
        spark, [replace(database, tables={"purchase_docs": subquery}), *other_sources]
    )
    assert_matches_sql(report_df, awkward_books, MONTHLY_PURCHASE_REPORT)


def test_skewed_company_is_spread_across_all_partitions(
    spark, make_books, database_with
):
    days = [
        *(f"2026-02-{day:02}" for day in range(1, 28)),
        "2016-01-01",
        "2036-01-01",
        None,
    ]
    purchases = [
        make_document(company_id, 1, day)
        for day in days
        for company_id in (57, 57, 58, 2**62 + 1)
    ]
    source = make_books(purchase_docs=purchases)
    database = database_with(source, "purchase_docs")

    def count_rows_by_partition(**split_by):
        df = replace(database, split_by=split_by).read(spark, "purchase_docs")
        assert_matches_sql(df, source, "FROM purchase_docs")
        return collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.count_if(F.col("company_id") == 57)
            )
        )

    assert count_rows_by_partition() == [(0, 40, 20), (1, 40, 20), (2, 40, 20)]
    assert count_rows_by_partition(purchase_docs="company_id") == [
        (0, 60, 60),
        (1, 30, 0),
        (2, 30, 0),
    ]
    with pytest.raises(InvalidParameterError, match="amount"):
        count_rows_by_partition(purchase_docs="amount")


def get_partition_sizes(df):
    return [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]


def test_zero_padded_sparse_and_composite_keys_use_balanced_index_range_scans(
    spark, make_books, database_with
):
    source = make_books(
        client_registry=[make_client(f"{i:012d}'{' ' * (i % 2)}") for i in range(900)],
        sales_snapshots=[
            {**make_snapshot("T1", 1), "snapshot_id": 3 * i**6} for i in range(900)
        ],
        employees=[
            *staff(58, 700),
            *(employee for i in range(-20, 20) for employee in staff(i * 2**40, 5)),
        ],
    )
    keys = {
        "client_registry": "tax_id",
        "sales_snapshots": "snapshot_id",
        "employees": "company_id, employee_id",
    }
    database = database_with(source, *keys)
    cursor = spark._jvm.java.sql.DriverManager.getConnection(
        database.url
    ).createStatement()
    cursor.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
    for table, key in keys.items():
        database.execute(spark, f"CREATE INDEX {table}_key ON {table} ({key})")
        assert_matches_sql(database.read(spark, table), source, f"FROM {table}")
        assert get_partition_sizes(database.read(spark, table)) == [300] * 3
        cursor.executeQuery(
            f"SELECT COUNT(*) FROM {table} WHERE {database.key_ranges(spark, table)[1]}"
        ).next()
        statistics = cursor.executeQuery(
            "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
        )
        statistics.next()
        assert re.search(
            r"Index Scan.*start position:\s+>.*stop position:\s+>",
            statistics.getString(1),
            re.DOTALL,
        )


def test_planned_ranges_are_balanced_skip_boundary_search_and_cover_new_rows(
    spark, make_books, database_with, workspace, monkeypatch
):
    source = make_books(
        client_registry=[make_client(f"{i:014d}") for i in range(90)],
        employees=[*staff(58, 70), *staff(2**40, 20)],
        purchase_docs=[
            make_document(company_id, 1, day)
            for day in ("2026-01-05", "2026-02-05")
            for company_id in range(45)
        ],
    )
    tables = ["client_registry", "employees", "purchase_docs"]
    database = replace(
        database_with(source, *tables), split_by={"purchase_docs": "company_id"}
    )
    read_range_plan(
        spark, source, tables=tables, ranges=9, database=database, workspace=workspace
    )
    planned_db = replace(database, range_plan=f"{workspace}/tables/read_ranges")
    date_partitioned_db = replace(planned_db, split_by={})
    assert (
        get_partition_sizes(
            date_partitioned_db.read(spark, "purchase_docs", DEFAULT_RUN.period)
        )
        == [15] * 3
    )
    monkeypatch.delattr("growthwatch.sources.key_ranges.KeyRanges.conditions")
    for table in tables:
        assert get_partition_sizes(planned_db.read(spark, table)) == [30] * 3
    assert (
        get_partition_sizes(planned_db.read(spark, "purchase_docs", DEFAULT_RUN.period))
        == [15] * 3
    )
    database.execute(
        spark,
        "INSERT INTO employees VALUES (NULL, 1, NULL), (58, NULL, NULL), (9999999999999, 1, NULL)",
    )
    assert sorted(get_partition_sizes(planned_db.read(spark, "employees"))) == [
        30,
        31,
        32,
    ]


def test_monthly_read_is_balanced_when_all_rows_share_one_date(
    spark, make_books, database_with
):
    days = [*(f"2025-{month:02}-01" for month in range(1, 13)), "2026-02-28"]
    purchases = [
        make_document(company_id, 1, day) for day in days for company_id in range(30)
    ]
    source_tables = SourceTables(
        spark, database_with(make_books(purchase_docs=purchases), "purchase_docs")
    )
    assert (
        get_partition_sizes(
            source_tables.documents("purchase_docs", DEFAULT_RUN.period)
        )
        == [10] * 3
    )


@pytest.fixture
def publishing(spark, make_books, database_with):
    """Return a source folder and a database whose registry is missing one of the source's clients."""
    source = make_books(
        companies=[
            make_company(1, "T1"),
            make_company(2, "T1"),
            make_company(3, "T3"),
            make_company(4, "T1 "),
        ],
        client_registry=[make_client("T1"), make_client("T3")],
        sales_docs=[
            make_document(1, None),
            make_document(2, 30),
            make_document(3, 5),
            make_document(4, 5),
        ],
        sales_snapshots=[make_snapshot("T1", 10)],
    )
    database = database_with(source, "sales_snapshots", "client_registry")
    database.execute(spark, "DELETE FROM client_registry WHERE tax_id = 'T3'")
    return source, database


def test_repr_does_not_expose_credentials():
    # The URL and password are dummy values.
    database = Database(
        "jdbc:postgresql://db.invalid/books?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)
