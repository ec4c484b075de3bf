"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes full texts
without truncation, drops rows with a null `doc_id`, and returns an empty result for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from growthwatch.llm.credentials import mask_credentials, redact_credentials
from growthwatch.llm.documents import read_table
from growthwatch.llm.packing import pack_documents
from growthwatch.llm.quality import drop_low_quality
from growthwatch.llm.queries import BYTE_TOKENIZER
from growthwatch.llm.repeats import remove_repeats
from growthwatch.llm.simhash import drop_near_duplicates
from growthwatch.llm.tokenizing import read_vocabulary
from growthwatch.storage.folders import Folder
from growthwatch.storage.runs import write_once
from growthwatch.storage.scratch import scratch_tables, stored

# Minimum contiguous non-duplicate bytes a document needs to be kept after passages are removed from it.
MIN_OWN_BYTES = 100


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the input, including null and empty texts.

    A score equal to the threshold passes. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of duplicate rows, exact duplicates and near-duplicates.

    All null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 200 bytes or more, keeping the first occurrence by id.

    Documents left with only short fragments are dropped. Credentials in affected texts are masked
    first, because removing a passage can delete the context needed to detect them. Null texts stay
    null, and duplicate rows get the same result.
    """
    return remove_repeats(
        docs,
        keep_first=True,
        min_own_bytes=MIN_OWN_BYTES,
        before_cutting=mask_credentials,
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, including duplicates, and null texts stay null."""
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including null, empty and duplicate ones, and return chunks with their sequence positions."""
    return pack_documents(docs, read_vocabulary(spark, BYTE_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeats),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def _run_with_checkpoints(docs: DataFrame, sf_dir: str, folder: Folder) -> DataFrame:
    spark = docs.sparkSession
    for name, stage in STAGES:
        write_once(
            folder / name,
            {"source": sf_dir},
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet((folder / name).path)
    return docs


def _run_with_scratch_tables(docs: DataFrame, sf_dir: str) -> DataFrame:
    spark, (*cleaning_stages, (_, last_stage)) = docs.sparkSession, STAGES
    with ExitStack() as previous_stack:
        for _, stage in cleaning_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(scratch_tables(spark))(
                    stage(spark, docs, sf_dir)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return stored(last_stage(spark, docs, sf_dir))


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    If `folder` is given, outputs are checkpointed there by stage name and a rerun skips completed
    stages. Otherwise each intermediate table is released as soon as the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    return (
        _run_with_checkpoints(docs, sf_dir, Folder(spark, folder))
        if folder
        else _run_with_scratch_tables(docs, sf_dir)
    )
