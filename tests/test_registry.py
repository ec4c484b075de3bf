from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from growthwatch.errors import InvalidParameterError
from growthwatch.operators.registry import to_registry_rows
from growthwatch.plans.registry import (
    registry_change_preview,
    registry_sync,
    registry_sync_changes,
    registry_sync_keep_phone,
)
from growthwatch.sources.books import SourceTables
from growthwatch.storage.tables import KeyedTable
from growthwatch.storage.workspace import Workspace
from tests.builders import make_client, make_company
from tests.comparison import collect_sorted_rows
from tests.physical_plans import ExecutedPlan
from tests.stored_files import fingerprint


@pytest.fixture
def books(make_books):
    return make_books(
        companies=[
            make_company(1, "T1", city="B"),
            make_company(2, "T1", city="A"),
            make_company(3, "T3"),
            make_company(4, "T2", status="I"),
            make_company(5, None),
        ],
        client_registry=[
            make_client("T1", client_name="Old", state_code="ZZ", phone="555-01"),
            make_client("T2", client_name="Former", phone="555-02"),
        ],
    )


def test_sync_upserts_without_deleting(spark, books, workspace):
    assert collect_sorted_rows(registry_sync(spark, books, workspace=workspace)) == [
        ("T1", "Shop 1 Ltd", None, "B", ""),
        ("T2", "Former", None, None, "555-02"),
        ("T3", "Shop 3 Ltd", None, None, ""),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{workspace}/quarantine/companies_without_tax_id"),
        "company_id",
    ) == [(5,)]


def test_sync_overwrites_only_selected_columns(spark, books):
    assert collect_sorted_rows(registry_sync_keep_phone(spark, books))[0] == (
        "T1",
        "Shop 1 Ltd",
        None,
        "B",
        "555-01",
    )
    assert collect_sorted_rows(registry_sync(spark, books, overwrite=[]))[0] == (
        "T1",
        "Old",
        "ZZ",
        None,
        "555-01",
    )
    with pytest.raises(InvalidParameterError, match="tax_id"):
        registry_sync(spark, books, overwrite=["tax_id"])


def test_sync_is_idempotent(spark, awkward_books, workspace):
    first_result = collect_sorted_rows(
        registry_sync(spark, awkward_books, workspace=workspace)
    )
    changes = collect_sorted_rows(
        registry_change_preview(spark, awkward_books, workspace=workspace),
        "change_type",
    )
    assert set(changes) == {("absent",), ("unchanged",)}
    assert (
        collect_sorted_rows(registry_sync(spark, awkward_books, workspace=workspace))
        == first_result
    )


def test_sync_creates_then_extends_stored_registry(spark, make_books, workspace):
    for tax_id in ("T1", "T2"):
        books = make_books(companies=[make_company(1, tax_id)], client_registry=None)
        registry_df = registry_sync(spark, books, workspace=workspace)
    assert collect_sorted_rows(registry_df, "tax_id") == [("T1",), ("T2",)]


def test_sync_writes_only_changed_rows(spark, make_books, workspace):
    companies = [
        make_company(company_id, f"T{company_id}") for company_id in range(500)
    ]
    registry_sync(spark, make_books(companies=companies), workspace=workspace)
    updated_books = make_books(
        companies=[make_company(0, "T0", city="Vila"), *companies[1:]]
    )

    def run_and_count_written_rows(job):
        before = fingerprint(f"{workspace}/registry")
        result = collect_sorted_rows(job(spark, updated_books, workspace=workspace))
        after = fingerprint(f"{workspace}/registry")
        assert before.items() <= after.items()
        new_files = [
            file for file in after.keys() - before if file.suffix == ".parquet"
        ]
        return result, sum(pq.read_metadata(file).num_rows for file in new_files)

    assert run_and_count_written_rows(registry_sync_changes) == (
        [("T0", "Shop 0 Ltd", None, "Vila", "", "update", "city")],
        1,
    )
    registry_rows, written_count = run_and_count_written_rows(registry_sync)
    assert (len(registry_rows), registry_rows[0][3], written_count) == (500, "Vila", 0)


def test_updated_registry_avoids_shuffle_and_prunes_buckets(
    spark, books, workspace, like_a_cluster
):
    registry_sync_changes(spark, books, workspace=workspace)
    preview_plan = ExecutedPlan(
        registry_change_preview(spark, books, workspace=workspace)
    )
    assert len(preview_plan.rows) == 3 and "Exchange" not in preview_plan.steps_after(
        "/registry/"
    )
    lookup_plan = ExecutedPlan(
        Workspace(spark, workspace).registry.read().filter("tax_id = 'T1'")
    )
    assert [row.client_name for row in lookup_plan.rows] == ["Shop 1 Ltd"]
    assert (
        lookup_plan.scans("/registry/")[0].optionalBucketSet().get().cardinality() == 1
    )


def test_sync_supports_existing_unbucketed_registry(spark, books, workspace):
    registry = Workspace(spark, workspace).registry
    KeyedTable(registry.folder, registry.schema, registry.keys).replace(
        SourceTables(spark, books)["client_registry"]
    )
    assert collect_sorted_rows(
        registry_sync(spark, books, workspace=workspace)
    ) == collect_sorted_rows(registry_sync(spark, books))


def test_preview_writes_nothing(spark, books, workspace):
    assert collect_sorted_rows(
        registry_change_preview(spark, books, workspace=workspace)
    ) == [
        ("T1", "update", "client_name,state_code,city,phone"),
        ("T2", "absent", ""),
        ("T3", "insert", ""),
    ]
    assert not Path(workspace).exists()


def test_missing_values_become_null_and_phone_defaults_to_empty(spark):
    df = spark.sql(
        "SELECT 'T1' AS tax_id, 'NaN' AS legal_name, double('NaN') AS state_code, NULL AS city"
    )
    assert collect_sorted_rows(to_registry_rows(df)) == [("T1", "NaN", None, None, "")]
