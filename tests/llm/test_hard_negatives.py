from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm import hard_negatives, queries, queries_sql, threshold_join
from growthwatch.llm.hard_negatives import MiningConfig, mine_hard_negatives
from growthwatch.llm.threshold_join import BANDS, NormBoundedIndex
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force

VECTOR_COMPONENTS = st.one_of(st.integers(-3, 3), st.integers(-(2**28), 2**28))


def make_labelled_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    ).coalesce(3)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("vector", "shard", "row", "lows", "parts", "score")
        }
    )


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(0, 20))
def test_join_returns_exactly_the_pairs_at_or_above_threshold(data, dim):
    vectors, query_vectors = (
        data.draw(arrays(np.int64, (rows, dim), elements=VECTOR_COMPONENTS))
        for rows in (12, 3)
    )
    scores = vectors @ query_vectors.T
    thresholds = scores[data.draw(st.integers(0, 11))] + data.draw(st.integers(0, 1))
    actual = zip(*NormBoundedIndex(vectors).join(query_vectors, thresholds))
    assert sorted(actual) == [
        (row, query, scores[row, query])
        for row, query in np.argwhere(scores >= thresholds)
    ]


def test_high_threshold_prunes_most_bands_and_candidate_pairs():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    vectors = (256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    index = NormBoundedIndex(vectors)
    assert (
        index.indexed_bands(0.8 * 256).mean()
        < BANDS / 2
        < index.indexed_bands(0.4 * 256).mean()
        < BANDS
    )
    rows, _ = index.candidates(vectors[:50], np.full(50, int(0.5 * 256**2)))
    assert 50 <= len(rows) < 0.01 * 50 * 2000


def test_queries_over_candidate_limit_are_split_without_losing_rows(monkeypatch):
    vectors = np.random.default_rng(3).integers(-9, 10, (1500, 8))
    vectors[::3] = vectors[0]
    rows = pa.table(
        {
            "vec_id": np.arange(1500),
            "label": np.arange(1500) % 7,
            "vector": vectors.tolist(),
        }
    )
    query_rows = (
        rows[:40]
        .append_column("lows", [[[0]] * 40])
        .append_column("highs", [[[10**6]] * 40])
    )
    monkeypatch.setattr(threshold_join, "PAIRS_AT_A_TIME", 300)
    hits = threshold_join._fill_windows_in_shard(
        rows, query_rows, same_label=False, size=3
    )
    scores = vectors @ vectors.T
    top_k = [
        sorted((-scores[query, row], row) for row in range(1500) if (row - query) % 7)[
            :3
        ]
        for query in range(40)
    ]
    actual = zip(*hits.select(["query_id", "vec_id"]).to_pydict().values())
    assert sorted(actual) == sorted(
        (query, row) for query, matches in enumerate(top_k) for _, row in matches
    )


def test_matches_brute_force_with_many_shards_label_skew_and_duplicate_vectors(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 12 * 70)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 12)) * rng.choice([0, 0.02, 1, 3], (600, 12))
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(600) < 0.4, 1, rng.integers(2, 90, 600))
    rows = list(zip(range(-300, 300), vectors.tolist(), labels.tolist()))
    triples = mine_hard_negatives(
        make_labelled_embeddings_df(spark, rows),
        make_labelled_embeddings_df(spark, rows[::4]),
    )
    assert (
        collect_sorted_rows(triples)
        == brute_force.hard_negatives(rows, rows[::4])
        != []
    )


def test_score_bounds_are_inclusive_and_ties_break_by_smallest_id(spark):
    scores = {2: 100, 3: 96, 4: 95, 6: 50, 5: 50, 7: 50, 8: 49}
    rows = [
        (1, [1.0], 0),
        *(
            (vec_id, [float(score)], int(vec_id > 2))
            for vec_id, score in scores.items()
        ),
    ]
    triples = mine_hard_negatives(
        make_labelled_embeddings_df(spark, rows),
        make_labelled_embeddings_df(spark, rows[:1]),
        MiningConfig(scale=1),
    )
    assert collect_sorted_rows(triples) == [
        (1, 2, 1, 4, 100, 95),
        (1, 2, 2, 5, 100, 50),
        (1, 2, 3, 6, 100, 50),
    ]


def test_handles_edge_case_and_duplicate_rows(spark):
    vectors = [
        [1.0, 1.0],
        [0.9, 1.0, 5.0],
        [0.0, 0.0],
        [],
        [0.7],
        [-1.0, -1.0],
        [0.001, 0.001],
        [0.5] * 5000,
    ]
    vectors += [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (vec_id, vector, vec_id // len(vectors))
        for vec_id, vector in enumerate(vectors * 2)
    ]
    rows += [(None, [1.0, 0.5], 1), (90, [1.0, 0.5], None), (91, [0.6, 0.6], 7)]
    duplicated_df = make_labelled_embeddings_df(spark, rows * 2)
    triples = mine_hard_negatives(
        duplicated_df,
        duplicated_df,
        MiningConfig(positives=9, negatives=2, min_percent=10, max_percent=120),
    )
    assert (
        collect_sorted_rows(triples)
        == brute_force.hard_negatives(rows, rows, 9, 2, (10, 120))
        != []
    )


def test_handles_empty_input_and_rejects_score_overflow_and_invalid_config(spark):
    empty_df = make_labelled_embeddings_df(spark, [])
    overflow_df = make_labelled_embeddings_df(spark, [(1, [1e30], 1)])
    assert (
        mine_hard_negatives(
            empty_df, make_labelled_embeddings_df(spark, [(1, [1.0], 1)])
        ).collect()
        == []
    )
    with pytest.raises(InvalidParameterError, match="smaller scale"):
        mine_hard_negatives(overflow_df, empty_df)
    with pytest.raises(InvalidParameterError):
        MiningConfig(min_percent=96)


def test_training_triples_match_sql_on_sample_data(spark, sample_books):
    triples = queries.training_triples(spark, sample_books)
    assert assert_matches_sql(triples, sample_books, queries_sql.TRAINING_TRIPLES) > 0


def test_later_rounds_break_ties_and_low_norm_shards_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 2 * 10)
    query_ids_per_call = []
    fill_windows = hard_negatives.fill_windows

    def fill_windows_spy(rows, probes, **kwargs):
        query_ids_per_call.append(
            {vec_id for (vec_id,) in collect_sorted_rows(probes, "vec_id")}
        )
        return fill_windows(rows, probes, **kwargs)

    monkeypatch.setattr(hard_negatives, "fill_windows", fill_windows_spy)
    # Sixty negatives tie on score, and those with the smallest IDs have the smallest norms.
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [100.0, 0.0], 0),
        *((n, [90.0, float(n - 10)], 1) for n in range(10, 70)),
    ]
    rows += [(n, [60.0, 1.0], 1) for n in range(100, 240)]
    triples = mine_hard_negatives(
        make_labelled_embeddings_df(spark, rows),
        make_labelled_embeddings_df(spark, rows[:1]),
        MiningConfig(scale=1),
    )
    assert collect_sorted_rows(triples, "rank", "negative_id") == [
        (1, 10),
        (2, 11),
        (3, 12),
    ]
    _, *query_ids_per_round = query_ids_per_call
    assert query_ids_per_round == [{1}, {1}, set()]
