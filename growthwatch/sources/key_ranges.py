"""Partition a database table into key ranges with roughly equal row counts.

Boundaries are quantiles computed by the database in its own sort order, so id gaps, leading zeros
and collation cannot skew or overlap the ranges. Each search resumes from the previous boundary and
fetches a few values, so if the key is indexed, all searches together scan the index about twice.
Each range predicate is a plain comparison on the key and can use the same index.

A skewed value, including null, is split further on the next key column.

Boundaries can also be precomputed from a copy of the table, which avoids querying the database.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

# Fraction of a range by which a boundary may miss its target before the next key column is used.
TOLERANCE = 0.05
# Number of values to fetch from the target offset, in case the first cannot be quoted.
_SPARE_VALUES = 100

# Runs a query and returns its only column as strings.
QueryExecutor = Callable[[str], Iterator[str]]


class _RangeBoundary(NamedTuple):
    """A split point in key order (nulls first): before a value, after it, or `within` its rows."""

    column: str
    literal: str | None
    is_after: bool = False
    within: _RangeBoundary | None = None

    def rows_before(self, *, with_nulls: bool = True) -> str:
        column, literal, _, within = self
        if literal is None:
            return (
                f"{column} IS NULL AND {within.rows_before()}"
                if within
                else f"{column} IS NULL"
            )
        if within:
            predicate = f"{column} <= {literal} AND ({column} < {literal} OR {within.rows_before()})"
        else:
            predicate = f"{column} {'<=' if self.is_after else '<'} {literal}"
        return f"({column} IS NULL OR {predicate})" if with_nulls else predicate

    def rows_after(self) -> str:
        column, literal, _, within = self
        if literal is None:
            return (
                f"({column} IS NOT NULL OR {within.rows_after()})"
                if within
                else f"{column} IS NOT NULL"
            )
        if within:
            return f"{column} >= {literal} AND ({column} > {literal} OR {within.rows_after()})"
        return f"{column} {'>' if self.is_after else '>='} {literal}"


def sql_literal(value: str, data_type: str) -> str | None:
    """Format a value as a SQL literal, or return None for a string that cannot be quoted portably."""
    if data_type == "string":
        return (
            "'{}'".format(value.replace("'", "''"))
            if value.isprintable() and "\\" not in value
            else None
        )
    return f"{{d '{value[:10]}'}}" if data_type == "date" else str(int(value))


def _boundary_before(
    key: Mapping[str, str], values: Sequence[str | None]
) -> _RangeBoundary | None:
    """Return the boundary before a key, or before its longest quotable prefix. None means before all rows."""
    boundary = None
    for (column, data_type), value in reversed(list(zip(key.items(), values))):
        if value is None:
            boundary = boundary and _RangeBoundary(column, None, within=boundary)
        else:
            literal = sql_literal(value, data_type)
            boundary = (
                _RangeBoundary(column, literal, within=boundary) if literal else None
            )
    return boundary


def build_planned_predicates(
    key: Mapping[str, str],
    ranges: Sequence[tuple[Sequence[str | None], int]],
    num_partitions: int,
    filters: Sequence[str] = (),
) -> list[str]:
    """Build up to `num_partitions` predicates from the ordered (first key, row count) pairs of planned ranges.

    Every row matching `filters` satisfies exactly one predicate, even if the table has changed since planning.
    """
    total_rows = sum(row_count for _, row_count in ranges)
    offset = 0
    first_keys = {}
    for first_key, row_count in ranges:
        first_keys.setdefault(offset * num_partitions // total_rows, first_key)
        offset += row_count
    boundaries = dict.fromkeys(
        filter(
            None,
            (
                _boundary_before(key, values)
                for index, values in first_keys.items()
                if index
            ),
        )
    )
    predicates = []
    remaining_filters = list(filters)
    may_be_null = True
    for boundary in boundaries:
        predicates.append(
            " AND ".join(
                [*remaining_filters, boundary.rows_before(with_nulls=may_be_null)]
            )
        )
        # The database may collate strings differently from Spark, so a later bound need not imply an earlier one.
        remaining_filters = [
            *(remaining_filters if "string" in key.values() else filters),
            boundary.rows_after(),
        ]
        may_be_null = boundary.literal is None
    return [*predicates, " AND ".join(remaining_filters)] if predicates else []


class KeyRanges:
    """Computes a table's key ranges, given a query executor and the key columns with their Spark types."""

    def __init__(self, ask: QueryExecutor, table: str, key: Mapping[str, str]) -> None:
        self._ask = ask
        self._table = table
        self._key = key

    def conditions(self, num_partitions: int, filters: Sequence[str] = ()) -> list[str]:
        """Return up to `num_partitions` predicates, or an empty list if splitting is not worthwhile.

        Every row matching `filters` satisfies exactly one predicate.
        """
        remaining_rows = self._count(*filters) if num_partitions > 1 else 0
        predicates = []
        remaining_filters = list(filters)
        may_be_null = True
        for partitions_left in range(min(num_partitions, remaining_rows), 1, -1):
            target_rows = max(1, remaining_rows // partitions_left)
            boundary, row_count = self._cut(
                list(self._key), remaining_filters, target_rows, TOLERANCE * target_rows
            )
            if boundary is None or row_count >= remaining_rows:
                break
            predicates.append(
                " AND ".join(
                    [*remaining_filters, boundary.rows_before(with_nulls=may_be_null)]
                )
            )
            remaining_filters = [*filters, boundary.rows_after()]
            remaining_rows = remaining_rows - row_count
            may_be_null = boundary.literal is None and boundary.within is not None
        return [*predicates, " AND ".join(remaining_filters)] if predicates else []

    def _rows(self, predicates: Sequence[str]) -> str:
        return (
            f"FROM {self._table} WHERE {' AND '.join(predicates)}"
            if predicates
            else f"FROM {self._table}"
        )

    def _count(self, *predicates: str) -> int:
        return int(next(self._ask(f"SELECT COUNT(*) {self._rows(predicates)}")))

    def _cut(
        self, columns: list[str], filters: list[str], offset: int, tolerance: float
    ) -> tuple[_RangeBoundary | None, int]:
        """Return the boundary nearest to `offset` in the filtered rows, and the row count (at least one) before it."""
        column, *next_columns = columns
        literal = None
        value_predicate = f"{column} IS NULL"
        start = 0
        end = self._count(*filters, value_predicate)
        if offset >= end:
            values = self._ask(
                f"SELECT {column} {self._rows([*filters, f'{column} IS NOT NULL'])} "
                f"ORDER BY {column} OFFSET {offset - end} ROWS FETCH FIRST {_SPARE_VALUES} ROWS ONLY"
            )
            if not (
                literal := next(
                    filter(
                        None,
                        (sql_literal(value, self._key[column]) for value in values),
                    ),
                    None,
                )
            ):
                return None, 0
            value_predicate = f"{column} = {literal}"
            start = end + self._count(*filters, f"{column} < {literal}")
            end = start + self._count(*filters, value_predicate)
        nearest = start if start and offset - start <= end - offset else end
        if next_columns and start < offset and abs(nearest - offset) > tolerance:
            within, row_count = self._cut(
                next_columns, [*filters, value_predicate], offset - start, tolerance
            )
            if within and abs(start + row_count - offset) < abs(nearest - offset):
                return _RangeBoundary(column, literal, within=within), start + row_count
        return _RangeBoundary(column, literal, is_after=nearest == end), nearest
