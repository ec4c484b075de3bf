"""Plan key ranges for parallel database reads, using a copy of the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.concurrency import run_concurrently
from growthwatch.errors import InvalidParameterError
from growthwatch.operators.joins import union_all
from growthwatch.operators.ordering import with_preceding_sum
from growthwatch.sources.books import SourceTables, Source
from growthwatch.sources.database import SPLIT_KEYS, Database, get_split_key_schema
from growthwatch.sources.schemas import SCHEMAS
from growthwatch.storage.scratch import stored
from growthwatch.storage.workspace import Workspace

DEFAULT_TABLES = (*SPLIT_KEYS, "client_registry")
DEFAULT_RANGES = 64
# Capped because each read fetches all of its table's ranges.
MAX_RANGES = 10_000


def _compute_key_ranges(
    table: str, rows: DataFrame, key: Sequence[str], ranges: int
) -> DataFrame:
    """Split the table at exact key quantiles. Rows are counted per key first, so a hot key becomes a single row."""
    key_counts = stored(rows.groupBy(*key).count())
    (total_rows,) = key_counts.agg(F.sum("count")).first()
    first_key = F.min(F.struct(*key))
    return (
        with_preceding_sum(key_counts, "earlier", "count", order=key, by=[])
        .groupBy(
            F.lit(table).alias("table_name"),
            F.lit(", ".join(key)).alias("key_columns"),
            F.expr(f"earlier * {ranges} div {total_rows or 1} + 1").alias(
                "range_number"
            ),
        )
        .agg(
            F.to_json(
                F.array(*[first_key[column].cast("string") for column in key])
            ).alias("first_key"),
            F.sum("count").alias("row_count"),
            F.max("count").alias("largest_key_rows"),
        )
    )


def read_range_plan(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = DEFAULT_TABLES,
    ranges: int = DEFAULT_RANGES,
    database: Database | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Split tables into evenly sized key ranges, so that database reads need not query for partition boundaries.

    The source is a copy of the database's tables, such as the latest extract; `database` only supplies
    the split keys. The plan is written to the workspace table `read_ranges`, which a database's
    `range_plan` can reference. A stale plan causes skew, but no row is missed or read twice.

    `first_key` is a JSON array of strings, and nulls sort first. Rows with the same key stay in one range,
    so a large `largest_key_rows` leaves a gap in the range numbers and means the key needs another column.
    """
    if not tables or not set(tables) <= set(SCHEMAS) or not 1 <= ranges <= MAX_RANGES:
        raise InvalidParameterError(
            f"name 1 to {MAX_RANGES} ranges, and tables among {', '.join(SCHEMAS)}"
        )
    keys = {
        table: list(get_split_key_schema(table, database.split_by if database else {}))
        for table in tables
    }
    table_dfs = zip(keys, SourceTables(spark, source).open(*keys))
    plans = run_concurrently(
        spark,
        [
            partial(_compute_key_ranges, table, df, keys[table], ranges)
            for table, df in table_dfs
        ],
    )
    return Workspace(spark, workspace).table("read_ranges").replace(union_all(plans))
