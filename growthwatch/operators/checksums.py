"""Checksums for comparing datasets regardless of row order or file layout."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Checksum(NamedTuple):
    """A row count and a sum of row hashes. Both are additive across partitions."""

    rows: int
    checksum: int


def checksum(*columns: str) -> Column:
    """Return an aggregate expression that sums the row hashes."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)"))


def tally(df: DataFrame) -> Checksum:
    row_count, hash_sum = df.agg(F.count("*"), checksum(*df.columns)).first()
    return Checksum(row_count, int(hash_sum or 0))
