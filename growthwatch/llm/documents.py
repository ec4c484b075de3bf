"""Helpers for reading and updating document tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.llm.tasks import CHUNK_BYTES, as_bytes, shard_count
from growthwatch.storage.folders import Folder

# Above this many chunks per core, a table has enough row groups for Spark to split it without a repartition.
MAX_REPARTITION_CHUNKS = 16


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table `name` from `source`, a directory with one Parquet file or subdirectory per table."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def _repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a small table with few input files, which would otherwise leave most cores idle."""
    spark = documents.sparkSession
    files = documents.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) > num_cores:
        return documents
    num_chunks = shard_count(
        sum(Folder(spark, unquote(file)).size() for file in files), CHUNK_BYTES
    )
    should_repartition = (
        2 * len(files) <= num_chunks <= MAX_REPARTITION_CHUNKS * num_cores
    )
    return (
        documents.repartition(min(num_chunks, num_cores), "doc_id")
        if files and should_repartition
        else documents
    )


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, repartitioning small inputs for parallelism."""
    return _repartition_if_small(documents.filter(F.col("doc_id").isNotNull()))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with `text` as non-null binary."""
    return drop_null_ids(documents).select(
        F.col("doc_id").cast("bigint"), as_bytes("text").alias("text")
    )


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace `text` where the new value is not null, and update `n_chars` if that column exists."""
    updates = {"text": F.coalesce(text, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(
            F.length(text).cast(documents.schema["n_chars"].dataType), "n_chars"
        )
    return documents.withColumns(updates)
