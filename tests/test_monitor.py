"""Tests for the alert and snapshot jobs: persisted output and safe interruption, retry and resumption."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from growthwatch.errors import SchemaMismatchError
from growthwatch.operators.evaluation import BaselineRule
from growthwatch.plans import alerts
from growthwatch.plans.registry import registry_sync
from growthwatch.settings import DEFAULT_RUN, Run
from growthwatch.storage.workspace import Workspace
from tests.builders import (
    make_client,
    make_company,
    make_document,
    make_snapshot,
    staff,
)
from tests.comparison import collect_sorted_rows
from tests.stored_files import fingerprint, read_part_files_text, list_part_files

RUN_ID = DEFAULT_RUN.run_id
APRIL_RUN = Run(datetime(2026, 4, 10))

# Company 1 grows, 2 is flat, 3 is new, 4 is new and unregistered, and 5 has no tax id.
TABLES = {
    "companies": [
        make_company(1, "T1", short_name="A & <B>"),
        make_company(2, "T2"),
        make_company(3, "T3"),
        make_company(4, "T4"),
        make_company(5, None),
    ],
    "client_registry": [make_client("T1"), make_client("T2"), make_client("T3")],
    "employees": [*staff(1, 6), *staff(2, 5), *staff(3, 1), *staff(4, 1), *staff(5, 1)],
    "headcount_snapshots": [
        make_snapshot("T1", 5),
        make_snapshot("T2", 4, "2026-01-10"),
        make_snapshot("T2", 5),
        make_snapshot(None, 0),
    ],
    "purchase_docs": [
        *(
            make_document(company_id, amount)
            for company_id, amount in {1: 120, 2: 100, 3: 10, 4: 10, 5: 10}.items()
        ),
        *(make_document(company_id, 125, "2026-03-15") for company_id in (1, 2, 3, 4)),
    ],
    "purchase_snapshots": [
        make_snapshot("T1", 50, "2026-01-10"),
        make_snapshot("T1", 100),
        make_snapshot("T2", 100),
    ],
}


@pytest.fixture
def books(make_books):
    return make_books(**TABLES)


@pytest.fixture
def stored(spark, workspace):
    return Workspace(spark, workspace)


def test_alert_job_logs_all_companies_queues_one_message_and_writes_no_history(
    spark, books, workspace, stored
):
    assert collect_sorted_rows(
        alerts.purchase_alerts(spark, books, workspace=workspace)
    ) == [(1, "T1", "A & <B>", 100, 120, 0.2)]
    audit_lines = dict(
        collect_sorted_rows(
            stored.audit_log.read_metric("purchases"), "company_id", "line"
        )
    )
    assert len(audit_lines) == 5
    assert audit_lines[1] == (
        "T1 | 1 | A & <B> | primeiro=50.00 | anterior=100.00 | atual=120.00"
        " | crescimento_primeiro=140.00% | crescimento_anterior=20.00%"
    )
    assert audit_lines[5] == " | 5 | Shop 5 | atual=10.00"
    (message,) = stored.outbox.read_metric("purchases").collect()
    assert (message.run_id, message.subject, message.alert_count) == (
        RUN_ID,
        "purchases went up",
        1,
    )
    assert message.recipients == ["desk@example.invalid", "lead@example.invalid"]
    html = read_part_files_text(message.body_ref)
    assert "<h1>100% &lt;purchases&gt; &amp; more</h1>" in html
    assert (
        "<td>1</td><td>T1</td><td>A &amp; &lt;B&gt;</td><td>100.00</td><td>120.00</td><td>20.00%</td>"
        in html
    )
    assert not stored.history.folder.exists()


def test_digest_part_files_form_one_ordered_document(
    spark, sample_books, like_a_cluster, workspace, stored
):
    rows = collect_sorted_rows(
        alerts.headcount_alert_digest(spark, sample_books, workspace=workspace)
    )
    digest_path = stored.digest("headcount", RUN_ID).path
    header, body, footer = re.split("</?tbody>\n", read_part_files_text(digest_path))
    assert len(list_part_files(digest_path)) > 1
    assert header.startswith("<!DOCTYPE html>") and footer.endswith("</html>\n")
    assert body == "".join(f"{row_html}\n" for _, _, row_html in rows)
    assert not stored.outbox.folder.exists()


def test_multi_rule_digest_labels_each_row_with_its_rule(
    spark, make_books, workspace, stored
):
    history = [
        make_snapshot("T1", 2, "2025-02-10"),
        make_snapshot("T1", 8),
        make_snapshot("T2", 1),
    ]
    companies = [make_company(1, "T1"), make_company(2, "T2")]
    employees = [*staff(1, 4), *staff(2, 2)]
    books = make_books(
        companies=companies, employees=employees, headcount_snapshots=history
    )
    rows = collect_sorted_rows(
        alerts.rule_labelled_digest(spark, books, workspace=workspace)
    )
    assert [row[:3] for row in rows] == [
        (1, 1, "first"),
        (2, 2, "first"),
        (3, 2, "previous"),
    ]
    assert re.findall("<td>(.*?)</td>", rows[0][3]) == [
        "first",
        "1",
        "T1",
        "Shop 1",
        "8",
        "4",
        "-50.00%",
    ]
    header, body, _ = re.split(
        "</?tbody>\n", read_part_files_text(stored.digest("headcount", RUN_ID).path)
    )
    assert "<tr><th>Rule</th>" in header and body == "".join(
        f"{row[3]}\n" for row in rows
    )


def test_alerts_without_route_log_warning_and_are_not_queued(
    spark, make_books, workspace, stored, caplog
):
    assert (
        alerts.purchase_alerts(
            spark, make_books(**TABLES, alert_routes=[]), workspace=workspace
        ).count()
        == 1
    )
    assert not stored.outbox.folder.exists()
    assert "purchases has 1 alerts but no route" in caplog.text


@pytest.mark.parametrize("job", [alerts.alert_outbox])
def test_schema_mismatch_fails_run_before_any_write(spark, books, workspace, job):
    with pytest.raises(SchemaMismatchError, match="alert_routes.sender"):
        job(spark, [{"alert_routes": spark.range(1)}, books], workspace=workspace)
    assert not Path(workspace).exists()
