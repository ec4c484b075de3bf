"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from growthwatch.operators import ordering
from growthwatch.operators.joins import lookup
from growthwatch.plans.alert_review import alert_driver_documents, top_growers_by_state
from growthwatch.plans.evaluation import growth_evaluation, unregistered_totals
from growthwatch.plans.reports import active_headcount, sales_listing_all_companies
from growthwatch.storage.scratch import materialize
from tests.builders import make_company, make_document, make_snapshot

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def final_plan(configure, capsys):
    """Provide a helper that executes a DataFrame and returns its final plan after adaptive query execution (AQE)."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_evaluation_scans_each_table_once_with_predicate_pushdown_and_column_pruning(
    spark, sample_books, final_plan
):
    plan = final_plan(growth_evaluation(spark, sample_books))
    (sales_scan,), (leaves_scan,), (snapshots_scan,), (companies_scan,) = (
        find_table_scans(plan, table)
        for table in ("sales_docs", "employee_leaves", "sales_snapshots", "companies")
    )
    assert (
        "GreaterThanOrEqual(doc_date,2026-02-01), LessThanOrEqual(doc_date,2026-02-28)"
        in sales_scan
    )
    assert "struct<company_id:bigint,doc_date:date,amount:decimal(18,2)>" in sales_scan
    assert "EqualTo(leave_type,8)" in leaves_scan
    assert "LessThan(snapshot_ts,2026-03-10T00:00)" in snapshots_scan
    assert "struct<company_id:bigint,tax_id:string>" in companies_scan
    assert (
        "partial_sum(amount" in plan and "partial_max(" in plan and "Window" not in plan
    )


def test_evaluation_does_not_force_broadcast(
    spark, sample_books, configure, final_plan
):
    configure(NO_BROADCAST_SETTINGS)
    assert "Broadcast" not in final_plan(growth_evaluation(spark, sample_books))


def test_lookup_enables_skew_join_where_plain_join_does_not(
    spark, configure, final_plan
):
    configure(SKEW_JOIN_SETTINGS)
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in final_plan(skewed_df.join(key_counts_df, "key", "left"))
    assert "skew=true" in final_plan(lookup(skewed_df, key_counts_df, ["key"]))


def test_evaluation_uses_skew_join_for_hot_tax_id(
    spark, make_books, configure, final_plan
):
    configure(
        {**SKEW_JOIN_SETTINGS, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    books = make_books(
        companies=[
            make_company(company_id, str(company_id) if company_id % 2 else "shared")
            for company_id in range(8000)
        ],
        sales_docs=[
            make_document(company_id, company_id) for company_id in range(8000)
        ],
        sales_snapshots=[make_snapshot("shared", 10), make_snapshot("1", 10)],
    )
    assert "skew=true" in final_plan(growth_evaluation(spark, books))


def test_full_sales_listing_materializes_rows_once(spark, sample_books, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    lines = (
        sales_listing_all_companies(spark, sample_books)
        .select("company_id", "line_no")
        .collect()
    )
    assert (
        lines == sorted(lines)
        and sum("amount" in columns for columns in materialized_columns) == 1
    )


@pytest.mark.parametrize("job", [top_growers_by_state, alert_driver_documents])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_books, final_plan, job
):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(job(spark, sample_books))
    )


def test_size_ranking_reuses_headcount_without_rescanning_employees(
    spark, sample_books, configure, final_plan
):
    configure(NO_BROADCAST_SETTINGS)
    assert (
        len(
            find_table_scans(
                final_plan(active_headcount(spark, sample_books)), "employees"
            )
        )
        == 1
    )
