"""Skew-tolerant window functions for groups that may be too large for one task.

A regular window sends each group to a single task. Here, skewed groups are first range-partitioned
into equal-sized slices by sort order. The window runs within each slice, and its result is combined
with a small aggregate of the group's preceding slices. All other groups use a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from growthwatch.operators.joins import lookup, union_all
from growthwatch.storage.scratch import materialize

# A group up to this size is never worth slicing.
MAX_UNSLICED_ROWS = 5_000
# Maximum number of skewed group hashes to broadcast. Above this limit, a shuffle join is used.
MAX_BROADCAST_GROUPS = 500_000

# A partial aggregate over one slice of a group, and the function that merges it across slices.
_Carry = tuple[Column, Callable[[str], Column]]


def _find_skewed_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the key hash (`_group`) and row `count` of each skewed group."""
    return (
        rows.groupBy(F.xxhash64(*by).alias("_group"))
        .count()
        .filter(F.col("count") > MAX_UNSLICED_ROWS)
    )


def _split_skewed_rows(
    rows: DataFrame, skewed_groups: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows in skewed groups, the remaining rows, and the number of slices for the skewed rows."""
    skewed_groups = materialize(skewed_groups)
    hashed = rows.withColumn("_group", F.xxhash64(*by))
    num_groups, num_skewed_rows = skewed_groups.agg(
        F.count("*"), F.sum("count")
    ).first()
    skewed_keys = (
        F.broadcast(skewed_groups)
        if num_groups <= MAX_BROADCAST_GROUPS
        else skewed_groups
    )
    splits = (
        lookup(hashed, skewed_keys, ["_group"], how).drop("_group")
        for how in ("left_semi", "left_anti")
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return *splits, min(
        math.ceil(num_skewed_rows / MAX_UNSLICED_ROWS), shuffle_partitions
    )


def _aggregate_preceding_slices(
    sliced: DataFrame, by: Sequence[str], slice_aggs: Mapping[str, _Carry]
) -> DataFrame:
    """Compute `slice_aggs` over all preceding slices, for each slice of a group except its first.

    Only the first group in a slice can continue from an earlier slice, so the result has at most one
    row per shuffle partition regardless of data size.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(*by, "_slice")
        .agg(
            *[partial_agg.alias(name) for name, (partial_agg, _) in slice_aggs.items()]
        )
        .select(
            F.struct(*by, "_slice").alias("_piece"),
            F.count("*").over(preceding).alias("_earlier_slices"),
            *[
                combine(name).over(preceding).alias(name)
                for name, (_, combine) in slice_aggs.items()
            ],
        )
        .filter(F.col("_earlier_slices") > 0)
    )


def _apply_sliced_windows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    slice_aggs: Mapping[str, _Carry],
) -> DataFrame:
    """Add the per-slice window columns, and `slice_aggs` over preceding slices (null in a group's first slice)."""
    if by:
        if (skewed_groups := _find_skewed_groups(rows, by)).isEmpty():
            group_window = Window.partitionBy(*by).orderBy(*order)
            return rows.withColumns(
                {
                    **build_columns(group_window),
                    **dict.fromkeys(slice_aggs, F.lit(None)),
                }
            )
        skewed_rows, non_skewed_rows, num_slices = _split_skewed_rows(
            rows, skewed_groups, by
        )
        range_partitioned = skewed_rows.repartitionByRange(num_slices, *by, *order)
    else:
        by, non_skewed_rows = ["_all"], rows.limit(0)
        range_partitioned = rows.withColumn("_all", F.lit(0)).repartitionByRange(*order)

    # Spark picks range boundaries by sampling. Materialize the slices so both uses see the same boundaries.
    sliced = materialize(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    windowed = union_all([sliced, non_skewed_rows]).withColumns(
        build_columns(slice_window)
    )
    # Comparing structs makes the join null-safe, matching how a window groups null keys.
    join_condition = F.struct(*by, "_slice") == F.col("_piece")
    return windowed.join(
        F.broadcast(_aggregate_preceding_slices(sliced, by, slice_aggs)),
        join_condition,
        "left",
    )


def sort_and_number_rows(
    rows: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize the rows, then number them from 1 without another shuffle. Order is preserved on write."""
    ordered = materialize(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    # The id holds the partition id in its upper bits and the row index within the partition in the lower 33.
    ordered = ordered.withColumn("_slice", F.shiftright("_id", 33))
    preceding_count = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    # Safe to broadcast: there is one row per shuffle partition regardless of data size.
    offsets = F.broadcast(
        ordered.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_earlier"))
    )
    row_number = F.col("_earlier") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(offsets, "_slice").select(*rows.columns, row_number.alias(name))


def with_row_number(
    rows: DataFrame, name: str, *, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each group, or across all rows if `by` is empty.

    Rows that tie on `order` stay in the same slice, so choose sort keys that avoid large ties.
    """
    numbered = _apply_sliced_windows(
        rows,
        by,
        order,
        lambda window: {"_place": F.row_number().over(window)},
        {"_offset": (F.count("*"), F.sum)},
    )
    return numbered.select(
        *rows.columns,
        (F.col("_place") + F.coalesce("_offset", F.lit(0))).cast("bigint").alias(name),
    )


def with_preceding_sum(
    rows: DataFrame,
    name: str,
    value: str,
    *,
    order: Sequence[Column | str],
    by: Sequence[str],
) -> DataFrame:
    """Add the running sum of `value` within each group, excluding the current row. The first row gets 0."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_in_slice": F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        }

    summed = _apply_sliced_windows(
        rows, by, order, build_columns, {"_carried": (F.sum(value), F.sum)}
    )
    total = F.coalesce("_in_slice", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return summed.select(*rows.columns, total.alias(name))


def with_first_and_previous(
    rows: DataFrame, record_fields: Sequence[Column], *, by: Sequence[str]
) -> DataFrame:
    """Add the `first` and `previous` records in each row's group as structs; both are null on the first row.

    The leading columns of `record_fields` must define a strict ordering within each group.
    """
    record = F.struct(*record_fields)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            "_first": F.first(record).over(preceding),
            "_previous": F.lag(record).over(window),
        }

    slice_aggs = {
        "_carried_first": (F.min(record), F.min),
        "_carried_last": (F.max(record), F.max),
    }
    return _apply_sliced_windows(
        rows, by, record_fields, build_columns, slice_aggs
    ).select(
        *rows.columns,
        F.coalesce("_carried_first", "_first").alias("first"),
        F.coalesce("_previous", "_carried_last").alias("previous"),
    )
