from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthwatch.llm.__main__ import main
from growthwatch.llm.arrays import bounded_slices, fast_argsort
from growthwatch.llm.documents import read_table, select_texts
from growthwatch.llm.words import split_at_word_ends, split_words

ANY_BYTES = st.lists(
    st.one_of(st.binary(max_size=20), st.text("aB., \n\t\x1c\xa0").map(str.encode)),
    max_size=8,
)


@given(st.lists(st.one_of(st.integers(0, 2**64 - 1), st.integers(0, 5))))
def test_fast_argsort_matches_stable_sort(keys):
    assert fast_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@given(st.lists(st.integers(0, 15)))
def test_slices_cover_all_rows_and_only_single_row_slices_exceed_limit(sizes):
    chunks = [
        sizes[row_slice] for row_slice in bounded_slices(np.array(sizes, int), 10)
    ]
    assert sum(chunks, []) == sizes and all(
        len(chunk) == 1 or sum(chunk) <= 10 for chunk in chunks
    )


@settings(deadline=None)
@given(ANY_BYTES)
def test_word_splitting_handles_arbitrary_bytes_in_sliced_batch(texts):
    batch = pa.array([b"skipped ", *texts], pa.binary())[1:]
    words = split_words(batch, lower=True)
    segments = split_at_word_ends(batch)
    assert words.distinct.take(words.index).to_pylist() == [
        word for text in texts for word in text.lower().split()
    ]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert segments.replaced_by(segments.distinct).to_pylist() == texts


def test_single_large_file_is_split_across_partitions(spark, tmp_path):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    df.write.parquet(str(tmp_path / "one file" / "documents.parquet"))
    texts = select_texts(read_table(spark, str(tmp_path / "one file"), "documents"))
    partition_sizes = [
        size for _, size in texts.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and len(partition_sizes) == min(
        4, spark.sparkContext.defaultParallelism
    )


def test_cli_writes_report(spark, sample_books, sample_texts, tmp_path):
    main(
        [
            "credential_spans",
            "--source",
            sample_books,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(sample_texts)
