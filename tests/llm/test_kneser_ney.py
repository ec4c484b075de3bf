from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from growthwatch.errors import MissingInputError
from growthwatch.llm import ngram_counts, parcels, queries
from growthwatch.llm.documents import select_texts
from growthwatch.llm.hash_arrays import lookup_counts, map_arrays, write_counts
from growthwatch.llm.kneser_ney import LanguageModel
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import KneserNey
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(150, seed % 36) for seed in range(40)),
    "of the " * 500,
]
EVALUATION_TEXTS = [
    *TRAINING_TEXTS[:15],
    generate_prose(200, 99),
    "wholly unheard utterances",
    generate_prose(30_000, 100),
]


def assert_scores_match_reference(scores_df, texts, reference_model):
    actual = np.array(
        collect_sorted_rows(
            scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
        )
    )
    assert actual == pytest.approx(
        np.array(
            [
                (doc_id, *reference_model.score(text))
                for doc_id, text in enumerate(texts)
            ]
        ),
        rel=1e-10,
    )


@pytest.mark.parametrize(
    "context",
    [("of", "the"), ("never", "the"), ("never", "seen"), (KneserNey.START,) * 2],
)
def test_reference_model_probabilities_sum_to_one(context):
    reference_model = KneserNey(TRAINING_TEXTS, 3)
    assert sum(
        reference_model.probability((*context, word))
        for word in [*reference_model.words, "unknown"]
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_memory_mapped_and_shuffle_lookups_match_reference_scores(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(ngram_counts, "SHARD_ROWS", 2000)
    LanguageModel.train(
        make_documents_df(spark, TRAINING_TEXTS), tmp_path / "a model", order=order
    )
    model = LanguageModel.load(spark, tmp_path / "a model")
    reference_model = KneserNey(TRAINING_TEXTS, order)
    assert_scores_match_reference(
        model.score(make_documents_df(spark, EVALUATION_TEXTS)),
        EVALUATION_TEXTS,
        reference_model,
    )
    assert_scores_match_reference(
        model.score(make_documents_df(spark, EVALUATION_TEXTS), max_mapped_bytes=0),
        EVALUATION_TEXTS,
        reference_model,
    )


def test_multi_stage_shuffle_matches_reference_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_counts, "SHARD_ROWS", 600)
    monkeypatch.setattr(parcels, "MAX_PARCELS", 3)
    model = LanguageModel.train(
        make_documents_df(spark, TRAINING_TEXTS), tmp_path / "model"
    )
    assert model.shards[-1] > 3 * 3
    assert_scores_match_reference(
        model.score(make_documents_df(spark, EVALUATION_TEXTS)),
        EVALUATION_TEXTS,
        KneserNey(TRAINING_TEXTS, 3),
    )
    assert_scores_match_reference(
        model.score(make_documents_df(spark, EVALUATION_TEXTS), max_mapped_bytes=0),
        EVALUATION_TEXTS,
        KneserNey(TRAINING_TEXTS, 3),
    )


def test_task_reads_each_remote_shard_file_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_counts, "SHARD_ROWS", 160)
    # A path without a URI scheme is treated as remote, so its files are not memory-mapped.
    model_dir = str(tmp_path)
    model = LanguageModel(
        model_dir,
        *ngram_counts.count_ngrams(
            select_texts(make_documents_df(spark, TRAINING_TEXTS)), model_dir, 3
        ),
    )
    assert model.shards[0] > ngram_counts.MAX_LOADED_FILES
    assert_scores_match_reference(
        model.score(make_documents_df(spark, EVALUATION_TEXTS)),
        EVALUATION_TEXTS,
        KneserNey(TRAINING_TEXTS, 3),
    )

    read_uris = []
    shard_ids = np.arange(model.shards[0])
    monkeypatch.setattr(
        ngram_counts, "map_arrays", lambda uri: read_uris.append(uri) or map_arrays(uri)
    )
    monkeypatch.setattr(parcels, "ROWS_AT_A_TIME", 7)
    requests = pa.Table.from_batches(
        [
            parcels.to_shuffle_blocks([shard_ids, *[shard_ids + chunk] * 4], 1)
            for chunk in range(10)
        ]
    )
    tables = ngram_counts.remote_count_tables(model.uri, model.shards)
    responses = parcels.read_shuffle_blocks(
        tables.answers(requests.sort_by("address").to_batches(), 1)
    )
    assert sum(len(columns[0]) for columns in responses) == 10 * len(shard_ids)
    assert len(read_uris) == len(set(read_uris)) == len(shard_ids)


def test_lookup_returns_stored_counts_and_zero_for_missing_hashes(tmp_path):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    counts = [rng.zipf(1.3, 10_000), rng.integers(0, 3, 10_000)]
    write_counts(f"file:{tmp_path}/shard", hashes[:10_000], counts)
    arrays = map_arrays(f"file:{tmp_path}/shard")
    actual = lookup_counts(
        arrays, np.append(hashes, np.array([0, 2**64 - 1], np.uint64)), 2
    )
    assert (
        np.array_equal(actual[:10_000], np.column_stack(counts))
        and not actual[10_000:].any()
    )
    assert not arrays["entries"].flags.owndata


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, tmp_path):
    rng = random.Random(1)
    phrases = [generate_prose(6, seed) for seed in range(50)]
    *training, held_out = (" ".join(rng.choices(phrases, k=30)) for _ in range(41))
    model = LanguageModel.train(make_documents_df(spark, training), tmp_path / "model")
    shuffled = " ".join(rng.sample(held_out.split(), 180))
    held_out_row, duplicate_row, shuffled_row = collect_sorted_rows(
        model.score(make_documents_df(spark, [held_out, held_out, shuffled], [0, 0, 1]))
    )
    assert held_out_row == duplicate_row and 10 * held_out_row[-1] < shuffled_row[-1]


def test_handles_empty_input_and_rejects_invalid_model_paths(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    model = LanguageModel.train(empty_df, tmp_path / "model")
    assert collect_sorted_rows(model.score(make_documents_df(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert (
        model.score(empty_df).collect()
        == model.score(empty_df, max_mapped_bytes=0).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        LanguageModel.train(empty_df, tmp_path / "model")
    with pytest.raises(MissingInputError):
        LanguageModel.load(spark, tmp_path)


def test_language_model_scores_query_on_sample_data(spark, sample_books, sample_texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts
    }
    reference_model = KneserNey(
        [text for doc_id, text in sample_texts.items() if not is_held_out[doc_id]], 3
    )
    train_tokens = reference_model.words.total()
    expected = [
        (doc_id, is_held_out[doc_id], train_tokens, *reference_model.score(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, sample_books), *columns
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-10)
