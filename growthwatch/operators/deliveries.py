"""Skew-tolerant deduplication for streams with heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. The query must run in update mode.

    `dropDuplicates` would send every copy of a row to the same task. An aggregation combines duplicates
    before the shuffle, and a row is new if all its occurrences are in one batch. Batches are identified
    by their start timestamp, which Spark logs and reuses on replay; the timestamps need not be monotonic.
    """
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
