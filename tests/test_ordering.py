"""Tests that sliced windows match native Spark windows without processing a skewed group in a single task."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from growthwatch.operators import ordering
from growthwatch.operators.ordering import (
    with_row_number,
    sort_and_number_rows,
    with_preceding_sum,
    with_first_and_previous,
)
from growthwatch.storage.scratch import materialize
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows share a hot key, a quarter have a null key, and the rest form groups of two."""
    return spark.range(800).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN CAST(id DIV 8 AS STRING) END AS key",
        "nullif(pmod(hash(id), 7), 0) AS value",
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_row_number_matches_native_window(rows, by):
    order = [F.desc("value"), F.asc("id")]
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert collect_sorted_rows(
        with_row_number(rows, "n", by=by, order=order)
    ) == collect_sorted_rows(expected_df)


def test_tied_rows_get_consecutive_row_numbers(rows):
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted_rows(
        with_row_number(rows, "n", by=["key"], order=["value"]).drop("id")
    ) == collect_sorted_rows(expected_df.drop("id"))


def test_preceding_sum_matches_native_window(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "sum", F.coalesce(F.sum("value").over(preceding_window), F.lit(0))
    )
    assert collect_sorted_rows(
        with_preceding_sum(rows, "sum", "value", by=["key"], order=[F.desc("id")])
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("unsliced_rows", [400, 200, 1])
def test_first_and_previous_match_native_window_at_any_slicing_threshold(
    rows, monkeypatch, unsliced_rows
):
    monkeypatch.setattr(ordering, "MAX_UNSLICED_ROWS", unsliced_rows)
    window = Window.partitionBy("key").orderBy("id")
    record = F.struct("id", "value")
    first_record = F.when(F.row_number().over(window) > 1, F.first(record).over(window))
    expected_df = rows.withColumns(
        {"first": first_record, "previous": F.lag(record).over(window)}
    )
    assert collect_sorted_rows(
        with_first_and_previous(rows, [F.col("id"), F.col("value")], by=["key"])
    ) == collect_sorted_rows(expected_df)


def test_only_skewed_groups_are_sliced_and_slices_are_balanced(rows, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    with_row_number(rows, "n", by=["key"], order=["id"])
    slice_counts = materialized_dfs[-1].groupBy("key", "_slice").count().collect()
    assert {row.key for row in slice_counts} == {"hot", None}
    assert max(row["count"] for row in slice_counts) < 100


def test_all_skewed_groups_are_sliced_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_GROUPS", 10)
    materialized_dfs = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    numbered_df = with_row_number(
        spark.range(12_000).selectExpr("id", "id DIV 4 AS key"),
        "n",
        by=["key"],
        order=["id"],
    )
    assert materialized_dfs[-1].select("key").distinct().count() == 3000
    assert numbered_df.filter("n = id % 4 + 1").count() == 12_000


def test_sort_and_number_rows_preserves_sort_order(rows):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(rows.orderBy("value", "id").collect(), 1)
    ]
    assert sort_and_number_rows(rows, "n", ["value", "id"]).collect() == expected


def test_row_number_handles_empty_input(rows):
    assert with_row_number(rows.filter("id < 0"), "n", order=["id"]).count() == 0
