"""Test stream restarts and out-of-order input. Final results are checked against SQL elsewhere."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from growthwatch.errors import RunConflictError
from growthwatch.operators import crossings
from growthwatch.sources.books import SourceTables
from growthwatch.storage.scratch import materialize
from growthwatch.storage.workspace import Workspace
from growthwatch.streaming import alerts, records, totals
from growthwatch.streaming.live import STATE_STORE_SETTINGS, StreamingJob, Pace
from growthwatch.streaming.tables import daily_sales
from tests.awkward_books import generate_edge_case_tables
from tests.builders import (
    make_company,
    make_document,
    leave,
    make_snapshot,
    staff,
    write_table,
)
from tests.comparison import (
    JOBS,
    SQL_STATEMENTS,
    assert_matches_sql,
    collect_sorted_rows,
)
from tests.object_store import killed_after

STREAM_SOURCE_TABLES = {
    "stream_monthly_purchases": ["purchase_docs"],
    "stream_daily_sales": ["sales_docs"],
    "stream_active_headcount": ["employees", "employee_leaves"],
    "stream_registry_sync": ["companies"],
    "stream_snapshot_baselines": ["sales_snapshots"],
    "stream_sales_alerts": ["sales_docs"],
    "stream_threshold_crossing": ["sales_docs"],
    "stream_late_purchases": ["purchase_docs"],
}


def append_file_atomically(books, table, rows):
    """Add a file to a table's folder atomically, so a running stream never reads a partial file."""
    folder = Path(books, f"{table}.parquet")
    write_table(folder / "_incoming", table, rows)
    (folder / "_incoming").rename(folder / f"{len(list(folder.glob('*')))}.parquet")


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, make_books, workspace, configure, monkeypatch, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    tables = generate_edge_case_tables(seed=2)
    books = make_books(**{**tables, **dict.fromkeys(STREAM_SOURCE_TABLES[name])})
    for table in STREAM_SOURCE_TABLES[name]:
        random.Random(7).shuffle(tables[table])
        for start in range(3):
            append_file_atomically(books, table, tables[table][start::3])
    original_run = StreamingJob.run
    applied_batch_ids = []

    def run_with_transient_failure(job, stream, apply):
        def apply_and_fail_once(batch_df, label):
            apply(batch_df, label)
            applied_batch_ids.append(label[-1])
            if applied_batch_ids == ["0", "1"]:
                raise OSError("made-up outage")

        original_run(job, stream, apply_and_fail_once)

    monkeypatch.setattr(StreamingJob, "run", run_with_transient_failure)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        JOBS[name](spark, books, workspace=workspace)
    assert (
        assert_matches_sql(
            JOBS[name](spark, books, workspace=workspace), books, SQL_STATEMENTS[name]
        )
        > 0
    )
    assert applied_batch_ids == ["0", "1", "1", "2"]


@pytest.fixture
def sales_books(make_books, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return make_books(
        companies=[make_company(1, "T1")],
        sales_snapshots=[make_snapshot("T1", 100)],
        sales_docs=None,
    )


def test_sales_return_retracts_active_alert(spark, sales_books, workspace):
    def ingest_sale(amount):
        append_file_atomically(sales_books, "sales_docs", [make_document(1, amount)])
        return collect_sorted_rows(
            alerts.stream_sales_alerts(spark, sales_books, workspace=workspace),
            "current_total",
        )

    assert [ingest_sale(120), ingest_sale(-1), ingest_sale(11)] == [
        [(120,)],
        [],
        [(130,)],
    ]


def test_late_rows_update_or_retract_threshold_crossing(spark, sales_books, workspace):
    def ingest_bookings(*bookings):
        append_file_atomically(
            sales_books,
            "sales_docs",
            [
                make_document(1, amount, booked_at=datetime(2026, 2, day))
                for day, amount in bookings
            ],
        )
        crossing_rows = alerts.stream_threshold_crossing(
            spark, sales_books, workspace=workspace
        ).collect()
        return [
            (row.crossed_at.day, row.crossing_total, row.final_total)
            for row in crossing_rows
        ]

    assert ingest_bookings((10, 100), (20, 30), (25, -50)) == [(20, 130, 80)]
    assert ingest_bookings((5, 20)) == [(10, 120, 100)]
    assert ingest_bookings((26, 50), (27, -50)) == [(10, 120, 100)]
    assert ingest_bookings((1, -100), (15, 500), (15, -500)) == []


def test_crossings_match_sql_with_slightly_out_of_order_rows(spark, make_books):
    tables = generate_edge_case_tables(seed=3)
    rng = random.Random(3)
    for row in tables["sales_docs"]:
        row["booked_at"] = datetime(
            2026, 2, rng.randint(1, 3), rng.randint(0, 3), rng.choice([0, 30, 59])
        )
    tables["sales_docs"].sort(
        key=lambda row: row["booked_at"] + timedelta(minutes=rng.randint(0, 90))
    )
    books = make_books(**tables)
    name = "stream_threshold_crossing"
    assert (
        assert_matches_sql(
            JOBS[name](spark, books, pace=Pace(batches=5)), books, SQL_STATEMENTS[name]
        )
        > 0
    )


def test_redelivered_rows_are_deduplicated_after_restart(spark, sales_books, workspace):
    rows = [
        make_document(1, 5, doc_id=1),
        make_document(1, None),
        make_document(1, 5, doc_id=1, booked_at="2026-03-01"),
    ]
    for _ in range(2):
        append_file_atomically(sales_books, "sales_docs", rows)
        daily_sales_df = totals.stream_daily_sales(
            spark, sales_books, workspace=workspace
        )
        assert collect_sorted_rows(
            daily_sales_df, "row_count", "doc_count", "total"
        ) == [(3, 1, 10)]


def test_file_with_old_modification_time_is_ingested(spark, sales_books, workspace):
    append_file_atomically(sales_books, "sales_docs", [make_document(1, 100)])
    alerts.stream_sales_alerts(spark, sales_books, workspace=workspace)
    append_file_atomically(sales_books, "sales_docs", [make_document(1, 50)])
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        max(Path(sales_books, "sales_docs.parquet").iterdir()), (last_year, last_year)
    )
    assert collect_sorted_rows(
        alerts.stream_sales_alerts(spark, sales_books, workspace=workspace),
        "current_total",
    ) == [(150,)]


def test_headcount_handles_out_of_order_leaves_and_drops_empty_companies(
    spark, make_books, workspace
):
    books = make_books(
        companies=[make_company(1, "T1")], employees=None, employee_leaves=None
    )
    first_employee, second_employee = staff(1, 2)

    def ingest_employee_events(hires, leaves):
        append_file_atomically(books, "employees", hires)
        append_file_atomically(books, "employee_leaves", leaves)
        return collect_sorted_rows(
            totals.stream_active_headcount(spark, books, workspace=workspace)
        )

    assert ingest_employee_events([first_employee], [leave(1, 2)]) == [(1, 1, 0)]
    assert ingest_employee_events([second_employee], [leave(1, 2)]) == [(1, 1, 1)]
    assert ingest_employee_events([], [leave(1, 1)]) == []
    with pytest.raises(RunConflictError):
        totals.stream_active_headcount(spark, books, leave_type=3, workspace=workspace)


def test_polling_stream_output_is_readable_while_running(spark, sales_books, workspace):
    Path(sales_books, "sales_docs.parquet").mkdir()
    polling_options = Pace(poll_seconds=1)
    output_table = daily_sales(Workspace(spark, workspace))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.stream_daily_sales,
            spark,
            sales_books,
            pace=polling_options,
            workspace=workspace,
        )
        wait_until(lambda: spark.streams.active)
        (query,) = spark.streams.active
        try:
            for row_count, amount in enumerate((5, 7), 1):
                append_file_atomically(
                    sales_books, "sales_docs", [make_document(1, amount)]
                )
                wait_until(
                    lambda expected=row_count: collect_sorted_rows(
                        output_table.read(), "row_count"
                    )
                    == [(expected,)]
                )
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "row_count", "total") == [(2, 12)]


def test_single_file_source_ingests_new_rows_and_must_be_append_only(
    spark, sales_books, workspace
):
    def overwrite_and_ingest(*amounts):
        write_table(
            Path(sales_books, "sales_docs.parquet"),
            "sales_docs",
            [make_document(1, amount) for amount in amounts],
        )
        return collect_sorted_rows(
            alerts.stream_sales_alerts(spark, sales_books, workspace=workspace),
            "current_total",
        )

    assert overwrite_and_ingest(100, 30) == overwrite_and_ingest(30, 100) == [(130,)]
    assert overwrite_and_ingest(30, 100, 30, None, 7) == [(167,)]
    with pytest.raises(RunConflictError, match="changed or gone"):
        overwrite_and_ingest(30, 100, 31, None, 7)


def test_polling_stream_ingests_rows_added_to_single_file(
    spark, sales_books, workspace
):
    def overwrite_source(*amounts):
        write_table(
            Path(sales_books, "next"),
            "sales_docs",
            [make_document(1, amount) for amount in amounts],
        )
        Path(sales_books, "next").replace(Path(sales_books, "sales_docs.parquet"))

    sources = SourceTables(spark, sales_books)
    ingested_rows = []
    original_reopen = SourceTables.reopen

    def add_row_and_reopen(table):
        overwrite_source(5, 7)
        return original_reopen(sources, table)

    overwrite_source(5)
    sources.reopen = add_row_and_reopen
    job = StreamingJob(
        sources, Workspace(spark, workspace).stream("test"), Pace(poll_seconds=1)
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.run,
            job.feed("sales_docs"),
            lambda batch_df, _: ingested_rows.extend(
                collect_sorted_rows(batch_df, "amount")
            ),
        )
        try:
            wait_until(lambda: len(ingested_rows) == 2 or future.done())
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert sorted(ingested_rows) == [(5,), (7,)]


def test_late_row_recomputes_only_affected_company(
    spark, make_books, workspace, monkeypatch
):
    companies = [make_company(n, "T1") for n in (1, 2, 3)]
    days = [datetime(2026, 2, day) for day in range(2, 22)]
    books = make_books(
        companies=companies, sales_snapshots=[make_snapshot("T1", 10)], sales_docs=None
    )
    append_file_atomically(
        books,
        "sales_docs",
        [make_document(n, 1, booked_at=day) for n in (1, 2, 3) for day in days],
    )
    alerts.stream_threshold_crossing(spark, books, workspace=workspace)
    append_file_atomically(
        books,
        "sales_docs",
        [
            make_document(1, 5, booked_at="2026-02-01"),
            make_document(2, 5, booked_at="2026-02-28"),
        ],
    )
    materialized_dfs = []
    monkeypatch.setattr(
        crossings,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    crossings_df = alerts.stream_threshold_crossing(spark, books, workspace=workspace)
    assert [
        crossed_at.day
        for _, crossed_at in collect_sorted_rows(
            crossings_df, "company_id", "crossed_at"
        )
    ] == [8, 13, 13]
    assert collect_sorted_rows(materialized_dfs[0].groupBy("company_id").count()) == [
        (1, 21),
        (2, 1),
    ]


def test_single_file_is_split_into_configured_number_of_batches(
    spark, sample_books, workspace
):
    records.stream_snapshot_baselines(
        spark, sample_books, pace=Pace(batches=4), workspace=workspace
    )
    stream_path = Path(workspace, "streams", "sales_baselines")
    assert len(list(stream_path.glob("baselines/*-changes-*"))) == 4
    assert list(stream_path.glob("checkpoint/state/**/*.changelog"))
    assert [spark.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None] * len(
        STATE_STORE_SETTINGS
    )
    assert spark.streams.active == []


def test_partial_feed_copy_is_completed_on_restart(spark, awkward_books, workspace):
    with killed_after(3, "copy .*/feeds/"):
        totals.stream_monthly_purchases(spark, awkward_books, workspace=workspace)
    resumed_df = totals.stream_monthly_purchases(
        spark, awkward_books, workspace=workspace
    )
    assert_matches_sql(
        resumed_df, awkward_books, SQL_STATEMENTS["stream_monthly_purchases"]
    )
