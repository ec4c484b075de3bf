from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from growthwatch.errors import MissingInputError, SchemaMismatchError
from growthwatch.sources.books import SourceTables
from growthwatch.sources.schemas import SCHEMAS
from tests.builders import make_client, make_company
from tests.comparison import collect_sorted_rows


def test_sample_tables_match_declared_schemas(spark, sample_books):
    assert [
        dict(df.dtypes) for df in SourceTables(spark, sample_books).open(*SCHEMAS)
    ] == list(SCHEMAS.values())


def test_schema_mismatch_reports_table_and_all_invalid_columns(spark, sample_books):
    sales_df = (
        SourceTables(spark, sample_books)["sales_docs"]
        .drop("doc_id")
        .withColumn("amount", F.col("amount").cast("double"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match=r"sales_docs.doc_id .* missing; sales_docs.amount .* double",
    ):
        SourceTables(spark, [{"sales_docs": sales_df}, sample_books]).open(
            "companies", "sales_docs"
        )


def test_extra_columns_are_ignored(spark, sample_books):
    states_df = SourceTables(spark, sample_books)["states"].select(
        F.lit(1).alias("extra"), "state_code", "state_id"
    )
    assert SourceTables(spark, {"states": states_df})["states"].columns == [
        "state_id",
        "state_code",
    ]


def test_only_registry_and_snapshots_are_optional(spark, make_books):
    sources = SourceTables(
        spark, make_books(client_registry=None, sales_snapshots=None, sales_docs=None)
    )
    assert [
        df.count() for df in sources.open("client_registry", "sales_snapshots")
    ] == [0, 0]
    with pytest.raises(MissingInputError, match="sales_docs"):
        sources.open("sales_docs")


def test_empty_folder_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "sales_docs.parquet").mkdir()
    sales_df = SourceTables(spark, tmp_path)["sales_docs"]
    assert dict(sales_df.dtypes) == SCHEMAS["sales_docs"] and sales_df.isEmpty()


def test_missing_source_folder_raises_even_for_optional_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        SourceTables(spark, tmp_path / "nowhere").open("sales_snapshots")


def test_reads_tables_from_catalog(spark, make_books):
    SourceTables(spark, make_books(companies=[make_company(1, "T1")]))[
        "companies"
    ].createGlobalTempView("companies")
    try:
        companies_df, registry_df = SourceTables(spark, "catalog:global_temp").open(
            "companies", "client_registry"
        )
        assert (
            collect_sorted_rows(companies_df, "tax_id") == [("T1",)]
            and registry_df.isEmpty()
        )
    finally:
        spark.catalog.dropGlobalTempView("companies")


def test_reads_table_from_first_matching_location(spark, make_books):
    primary_source = make_books(companies=[make_company(1, "T1")], client_registry=None)
    fallback_source = make_books(
        companies=[make_company(2, "T2")], client_registry=[make_client("T3")]
    )
    dfs = SourceTables(spark, [primary_source, fallback_source]).open(
        "companies", "client_registry"
    )
    assert [collect_sorted_rows(df, "tax_id") for df in dfs] == [[("T1",)], [("T3",)]]
