"""Tests for key range partitioning on DuckDB tables. `test_database` repeats the main cases over JDBC."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthwatch.sources.key_ranges import KeyRanges, build_planned_predicates

KEY_SCHEMA = {"name": "string", "number": "bigint"}
# Synthetic strings that expose incorrect SQL quoting.
NAMES = st.sampled_from(
    [
        None,
        "",
        "a",
        "A",
        "a ",
        "é",
        "o'; DROP TABLE t; --",
        "back\\",
        "line\nbreak",
        "{d}",
    ]
)
NUMBERS = st.one_of(
    st.none(), st.integers(-3, 3), st.sampled_from([-(2**63), 2**63 - 1])
)
DATABASE = duckdb.connect()


def partition_by_key_range(
    rows, num_partitions, key_schema=KEY_SCHEMA, collation="binary", scope=(), plan=None
):
    """Return the indices of the rows in each key range."""
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate([pa.string(), pa.int64()])
    ]
    DATABASE.register(
        "given",
        pa.table(
            [*columns, pa.array(range(len(rows)), pa.int64())], [*KEY_SCHEMA, "place"]
        ),
    )
    DATABASE.execute(
        f'CREATE OR REPLACE TABLE t (name VARCHAR COLLATE "{collation}", number BIGINT, place BIGINT)'
    )
    DATABASE.execute("INSERT INTO t FROM given")

    def run_query(query):
        return (str(value) for (value,) in DATABASE.sql(query).fetchall())

    range_predicates = (
        build_planned_predicates(key_schema, plan, num_partitions, scope)
        if plan
        else KeyRanges(run_query, "t", key_schema).conditions(num_partitions, scope)
    )
    predicates = range_predicates or [" AND ".join(scope) or "true"]
    return [
        list(map(int, run_query(f"SELECT place FROM t WHERE {predicate}")))
        for predicate in predicates
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(NAMES, NUMBERS), max_size=40),
    st.integers(1, 9),
    st.sampled_from(["binary", "nocase"]),
)
def test_every_row_is_in_exactly_one_range(rows, num_partitions, collation):
    ranges = partition_by_key_range(rows, num_partitions, collation=collation)
    assert sorted(sum(ranges, [])) == list(range(len(rows)))
    assert len(ranges) <= num_partitions and (all(ranges) or not rows)


@pytest.mark.parametrize("column", KEY_SCHEMA)
def test_zero_padded_and_sparse_ids_are_partitioned_evenly(column):
    rows = [(f"{i:014d}", 8 * i**5) for i in range(800)]
    assert (
        list(map(len, partition_by_key_range(rows, 8, {column: KEY_SCHEMA[column]})))
        == [100] * 8
    )


@pytest.mark.parametrize("common", ["00000000000000", "5", None])
def test_skewed_value_is_split_on_next_key_column(common):
    rows = [(str(i) + "x" if i % 3 else common, i) for i in range(1200)]
    assert list(map(len, partition_by_key_range(rows, 8))) == [150] * 8
    assert (
        sorted(map(len, partition_by_key_range(rows, 8, {"name": "string"})))[-2] <= 200
    )


def test_partitions_only_rows_matching_scope_filter():
    ranges = partition_by_key_range(
        [("a", i) for i in range(100)], 4, {"number": "bigint"}, scope=["number >= 92"]
    )
    assert ranges == [[92, 93], [94, 95], [96, 97], [98, 99]]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(NAMES, NUMBERS), max_size=40),
    st.lists(
        st.fixed_dictionaries({"name": NAMES, "number": NUMBERS, "place": NUMBERS}),
        min_size=1,
        max_size=20,
    ),
    st.sampled_from(
        [
            KEY_SCHEMA,
            {"number": "bigint", "name": "string"},
            {"number": "bigint", "place": "bigint"},
        ]
    ),
    st.integers(1, 9),
    st.sampled_from(["binary", "nocase", "noaccent"]),
)
def test_stale_plan_assigns_every_row_to_exactly_one_range(
    rows, plan_rows, key_schema, num_partitions, collation
):
    keys = {tuple(row[column] for column in key_schema) for row in plan_rows}
    sorted_keys = sorted(
        keys, key=lambda values: [(value is not None, value) for value in values]
    )
    plan = [
        ([None if value is None else str(value) for value in values], 1)
        for values in sorted_keys
    ]
    ranges = partition_by_key_range(
        rows, num_partitions, key_schema, collation, plan=plan
    )
    assert (
        sorted(sum(ranges, [])) == list(range(len(rows)))
        and len(ranges) <= num_partitions
    )


def test_planned_ranges_do_not_overlap_under_different_collation():
    rows = [(name, 0) for name in "AbCdEf"]
    plan = [([name], 1) for name in "ACEbdf"]
    ranges = partition_by_key_range(rows, 6, {"name": "string"}, "nocase", plan=plan)
    assert sorted(sum(ranges, [])) == list(range(6))
