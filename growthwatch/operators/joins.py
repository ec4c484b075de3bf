"""Skew-tolerant join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per join key.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions. However,
    skew join optimisation requires the join to have its own shuffles, and a join adjacent to an
    aggregation on the same keys reuses that aggregation's shuffle. Adding the key hash to the join
    keys prevents this reuse without changing the result. Null keys never match.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    return (
        rows.select("*", key_hash)
        .join(table.select("*", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def flag_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `table`, which must have one row per key."""
    flagged_keys = table.select(*keys, F.lit(True).alias(flag_column))
    return lookup(rows, flagged_keys, keys).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
