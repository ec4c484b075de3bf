from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.sql import functions as F

from growthwatch.llm import queries
from growthwatch.llm.token_store import ROW_GROUP_SIZE, TokenStore
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def build_expected_rows(tokenizer, doc_ids, texts):
    encoded = encode_with_reference_tokenizer(tokenizer, texts)
    return list(
        zip(doc_ids, [0, *accumulate(map(len, encoded))], map(len, encoded), encoded)
    )


def count_scanned_rows(df):
    """Execute the query and return the number of rows output by the token file scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_edge_case_long_and_duplicate_rows_round_trip_in_order(
    spark, word_tokenizer, tmp_path, like_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000, 1), "again", "again", "other"]
    doc_ids = [-(2**40), *range(len(texts) - 4), 2**40, 2**40, 2**40]
    store = TokenStore(spark, tmp_path / "store").write(
        make_documents_df(spark, texts[::-1], doc_ids[::-1]), word_tokenizer
    )
    expected = build_expected_rows(word_tokenizer, doc_ids, texts)
    assert collect_sorted_rows(store.documents()) == expected
    files = sorted((tmp_path / "store/tokens").glob("*.orc"))
    assert len(files) == store.shards().count() > 1
    stored_rows = [
        (row["doc_id"], row["token_ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert stored_rows == [(row[0], row[3]) for row in expected]


def test_lookup_skips_stripes_and_row_groups(
    spark, word_tokenizer, tmp_path, configure
):
    documents_df = spark.range(0, 60_000, 2, 1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    configure({"spark.sql.shuffle.partitions": "1"})
    store = TokenStore(spark, tmp_path / "store").write(
        documents_df, word_tokenizer, stripe_bytes=1 << 18
    )
    (file,) = (tmp_path / "store/tokens").glob("*.orc")
    assert (
        orc.ORCFile(file).nstripes > 3
        and orc.ORCFile(file).row_index_stride == ROW_GROUP_SIZE
    )

    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "256k",
        }
    )
    assert store.documents().select(F.spark_partition_id()).distinct().count() > 3
    assert collect_sorted_rows(store.find([30_500]), "doc_id") == [(30_500,)]
    assert count_scanned_rows(store.find([30_500])) <= ROW_GROUP_SIZE
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(store.find([30_501])) == 0


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, word_tokenizer, tmp_path
):
    store = TokenStore(spark, tmp_path / "store").write(
        make_documents_df(spark, []), word_tokenizer
    )
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, ["new"]), word_tokenizer)
    assert store.documents().count() == 0


def test_stored_token_ids_query_on_sample_data(
    spark, sample_books, sample_texts, word_tokenizer
):
    rows = build_expected_rows(word_tokenizer, *zip(*sorted(sample_texts.items())))
    expected = [
        (*row, zlib.crc32(np.array(token_ids, "<u4"))) for *row, token_ids in rows
    ]
    assert (
        collect_sorted_rows(queries.stored_token_ids(spark, sample_books)) == expected
    )
