from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from growthwatch.errors import RunConflictError
from growthwatch.llm.documents import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.llm.test_packing import group_pieces, concat_token_ids
from tests.object_store import killed_after


def decode_documents(pieces_df, tokenizer):
    decode = Tokenizer.from_buffer(tokenizer).decode
    return {
        doc_id: decode(concat_token_ids(doc_pieces)[:-1])
        for doc_id, doc_pieces in group_pieces(
            pieces_df.collect(), "doc_id", "start"
        ).items()
    }


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(texts):
        make_documents_df(spark, texts).write.parquet(
            str(tmp_path / "corpus" / "documents.parquet")
        )
        return str(tmp_path / "corpus")

    return write_corpus


def test_pipeline_cleans_injected_cases_and_preserves_clean_documents(
    spark, sample_books, byte_tokenizer, tmp_path
):
    # The access key is a fake test credential.
    access_key = "AKIA" + "MADEUPFORTESTS00"
    shared_passage = generate_prose(70, 0)
    long_text = generate_prose(5000, 1)
    injected_cases = {
        -1: (generate_prose(200, 2), generate_prose(200, 2)),
        -2: (long_text.replace("mi", "me", 1), None),
        -3: (long_text, None),
        -4: (long_text, long_text),
        -5: (
            f"{generate_prose(90, 3)}x{shared_passage}x",
            f"{generate_prose(90, 3)}xx",
        ),
        -6: (
            f"y{shared_passage}y{generate_prose(90, 4)}",
            f"y{shared_passage}y{generate_prose(90, 4)}",
        ),
        -7: (
            f"{generate_prose(90, 5)} {access_key}",
            f"{generate_prose(90, 5)} [REDACTED]",
        ),
        -8: ("click here " * 100, None),
        -9: (None, None),
        -10: (generate_prose(200_000, 6), generate_prose(200_000, 6)),
    }
    injected_df = spark.createDataFrame(
        [(doc_id, text) for doc_id, (text, _) in injected_cases.items()],
        "doc_id long, text string",
    )
    documents_df = read_table(spark, sample_books, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    texts = decode_documents(corpus_pipeline.run(spark, str(tmp_path)), byte_tokenizer)
    actual = {doc_id: text for doc_id, text in texts.items() if doc_id < 0}
    assert actual == {
        doc_id: text for doc_id, (_, text) in injected_cases.items() if text
    }
    assert len(texts) > 0.7 * documents_df.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, stage):
    documents_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, np.tile(np.arange(len(EDGE_CASE_TEXTS)), 2).tolist()
    )
    result_df = stage(spark, documents_df, "")
    assert result_df.dtypes == documents_df.dtypes
    assert {"one"} == {
        row.text for row in result_df.collect() if row.doc_id in (3, None)
    }


def test_packing_stage_packs_every_edge_case_row(spark):
    documents_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, np.tile(np.arange(len(EDGE_CASE_TEXTS)), 2).tolist()
    )
    first_pieces_df = corpus_pipeline.pack(spark, documents_df, "").filter("start = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == collect_sorted_rows(
        documents_df.dropna(subset="doc_id"), "doc_id"
    )


def test_secrets_do_not_leak_when_surrounding_template_is_deduplicated(
    spark, corpus_of, byte_tokenizer
):
    # The passwords and keys are fake test credentials.
    passwords = ["Zq8vTn3wXk", "Yb7uRm2pWj"]
    keys = ["x9Tq/Zr4LmB7+wKp2VnHs8YgJd5U", "k3Wd/Pf6NcV1+hMs9BxQz4TjLe7R"]
    secret_prefixes = [f"{generate_prose(70, 1)}\npassword = "] * 2 + [
        f"{generate_prose(70, 2)}\nAKIA{n}MADEUPFORTESTS0\n" for n in (1, 2)
    ]
    texts = [
        f"{generate_prose(90, 10 + n)} {secret_prefixes[n]}{secret} {generate_prose(90, 20 + n)}"
        for n, secret in enumerate(passwords + keys)
    ]
    actual = decode_documents(
        corpus_pipeline.run(spark, corpus_of(texts)), byte_tokenizer
    )
    for doc_id, secret in enumerate(passwords + keys):
        assert actual[doc_id].endswith(generate_prose(90, 20 + doc_id))
        assert secret[3:] not in actual[doc_id] and "MADEUP" not in actual[doc_id]
    assert [
        len(actual[doc_id]) < len(text) - 200 for doc_id, text in enumerate(texts)
    ] == [False, True] * 2


def test_keeps_only_one_intact_document_per_near_duplicate_pair(
    spark, corpus_of, byte_tokenizer
):
    originals = [generate_prose(300, seed) for seed in range(50)]
    word_lists = [text.split(" ") for text in originals]
    near_duplicates = [
        " ".join([*words[:100], "changed", *words[101:200], "other", *words[201:]])
        for words in word_lists
    ]
    actual = decode_documents(
        corpus_pipeline.run(spark, corpus_of(originals + near_duplicates)),
        byte_tokenizer,
    )
    assert actual == dict(enumerate(originals))


@pytest.fixture
def stages_begun(monkeypatch):
    """Replace each stage with a pass-through stub that records its name and how many intermediate tables still exist."""
    stage_calls, input_paths = [], []

    def make_stub_stage(name):
        def stage(spark, documents_df, sf_dir):
            input_paths.append(Path(documents_df.inputFiles()[0].removeprefix("file:")))
            stage_calls.append((name, sum(path.exists() for path in input_paths[1:])))
            return documents_df

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stub_stage(name) for name, _ in corpus_pipeline.STAGES],
    )
    return stage_calls


def test_interrupted_run_with_checkpoint_dir_resumes_from_last_completed_stage(
    spark, corpus_of, tmp_path, stages_begun
):
    source_dir = corpus_of(["one"])
    checkpoint_dir = str(tmp_path / "stages")
    with killed_after(0, "delete .*secret_scans"):
        corpus_pipeline.run(spark, source_dir, checkpoint_dir)
    stages_begun.clear()
    assert corpus_pipeline.run(spark, source_dir, checkpoint_dir).count() == 2
    assert [name for name, _ in stages_begun] == ["secret_scans", "packing"]
    with pytest.raises(RunConflictError):
        corpus_pipeline.run(spark, f"{source_dir}/../corpus", checkpoint_dir)


def test_run_without_checkpoint_dir_deletes_each_table_after_writing_the_next(
    spark, corpus_of, stages_begun
):
    assert corpus_pipeline.run(spark, corpus_of(["one"])).count() == 2
    assert [table_count for _, table_count in stages_begun] == [0, 1, 1, 1, 1]


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    make_documents_df(spark, []).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
