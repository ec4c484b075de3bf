from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from growthwatch.llm import hamming_search, permutation_index, queries
from growthwatch.llm.hamming_search import (
    Layout,
    find_nearest_codes,
    compute_sign_codes,
)
from growthwatch.llm.permutation_index import InvertedFiles, PermutationIndex
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_embeddings_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
]


@pytest.fixture(scope="module")
def sample_vectors(sample_books):
    table = pq.read_table(Path(sample_books, "embeddings.parquet"))
    return dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))


def hamming(a, b):
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def brute_force_knn(items, query_ids, distance_fn, k=10):
    results = []
    for query_id in sorted(query_ids):
        candidate_ids = [
            item_id
            for item_id in items
            if item_id != query_id and len(items[item_id]) == len(items[query_id])
        ]
        nearest = sorted(
            (distance_fn(items[query_id], items[item_id]), item_id)
            for item_id in candidate_ids
        )[:k]
        results += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        ]
    return results


def compute_recall(actual, exact):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


@pytest.mark.parametrize("shard_rows", [150, 100_000])
def test_hamming_search_handles_mixed_widths_ties_and_hot_key(
    spark, monkeypatch, shard_rows
):
    monkeypatch.setattr(hamming_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hamming_search, "BLOCK_ROWS", shard_rows // 3)
    rng = np.random.default_rng(0)
    codes = [rng.bytes(width) for width in (1, 3, 8, 16) for _ in range(150)] + [
        bytes(8)
    ] * 300
    codes = {
        **dict(zip(rng.permutation(900).tolist(), codes)),
        990: bytes(2),
        991: b"\xff\xff",
        1001: bytes(5),
    }
    edge_case_rows = [(None, b"a"), (2002, None), (2013, b""), (0, codes[0])]
    codes_df = spark.createDataFrame(
        [*codes.items(), *edge_case_rows], "vec_id long, code binary"
    )
    result_df = find_nearest_codes(codes_df, codes_df.filter("vec_id % 11 = 0"))
    assert collect_sorted_rows(result_df) == brute_force_knn(
        codes, [vec_id for vec_id in codes if vec_id % 11 == 0], hamming
    )


def test_radius_expansion_preserves_all_neighbours_and_ties(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(hamming_search, "SHARD_ROWS", 10)
    rng = np.random.default_rng(1)
    codes = {
        vec_id: bytes(2) if rng.random() < 1 / 3 else rng.bytes(2)
        for vec_id in range(-300, 300)
    }
    codes_df = spark.createDataFrame(list(codes.items()), "vec_id long, code binary")
    result_df = find_nearest_codes(codes_df, codes_df.filter("vec_id % 4 = 0"), k=5)
    assert collect_sorted_rows(result_df) == brute_force_knn(
        codes, range(-300, 300, 4), hamming, k=5
    )


def test_hamming_search_handles_skewed_cell_and_unknown_query_width(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_ROWS", 20)
    rng = np.random.default_rng(2)
    codes = {vec_id: bytes(3) + rng.bytes(2) for vec_id in range(300)}
    codes_df = spark.createDataFrame(
        [*codes.items(), (300, b"ab")], "vec_id long, code binary"
    )
    result_df = find_nearest_codes(
        codes_df.filter("vec_id < 300"), codes_df.filter("vec_id % 10 = 0")
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        codes, range(0, 300, 10), hamming
    )


def test_segments_widen_with_row_count_and_queries_probe_only_cells_within_radius():
    assert [
        Layout.of(8, row_count).segments for row_count in (2**10, 2**16, 2**24, 2**32)
    ] == [6, 4, 3, 2]
    layout = Layout.of(8, 2**32)

    def count_probed_cells(kth_distance, radii):
        query = pa.record_batch(
            {"code": [b"any code"], "width": [8], "kth_distance": [kth_distance]}
        )
        return sum(map(len, hamming_search._route_queries([query], {8: layout}, radii)))

    assert layout.segments << layout.cell_bits == 32_768
    assert [
        count_probed_cells(64, range(2)),
        count_probed_cells(4, range(2, 3)),
        count_probed_cells(3, range(2, 3)),
    ] == [30, 106, 0]


def test_sign_codes_exclude_invalid_vectors(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0], [1.0] * 9, *INVALID_VECTORS]
    assert collect_sorted_rows(
        compute_sign_codes(make_embeddings_df(spark, vectors))
    ) == [(0, b"\x90"), (1, b"\xff\x80")]


def test_nearest_sign_codes_query_on_sample_data(spark, sample_books, sample_vectors):
    codes = {
        vec_id: np.packbits(np.array(vector) > 0).tobytes()
        for vec_id, vector in sample_vectors.items()
    }
    expected = brute_force_knn(
        codes, [vec_id for vec_id in codes if vec_id % 20 == 0], hamming
    )
    assert (
        collect_sorted_rows(queries.nearest_sign_codes(spark, sample_books)) == expected
    )


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(50)])
    pivot_ranks = np.array(
        [[[*prefix, pivot].index(pivot) for pivot in range(12)] for prefix in prefixes]
    )
    assert np.array_equal(
        InvertedFiles(prefixes, 12).footrule(prefixes[0]),
        abs(pivot_ranks - pivot_ranks[0]).sum(axis=1),
    )


@pytest.mark.parametrize("shard_rows", [2000, 100_000])
def test_recall_with_dense_cluster_and_duplicate_vectors(
    spark, monkeypatch, shard_rows
):
    monkeypatch.setattr(permutation_index, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    vectors[:2000] = vectors[0] + 0.05 * vectors[:2000]
    vectors[2000:2500] = vectors[2000]
    vectors = rng.permutation(vectors).astype(np.float32).tolist()
    embeddings_df = make_embeddings_df(spark, vectors)
    actual = collect_sorted_rows(
        PermutationIndex.build(embeddings_df, sample_rows=2000).search(
            embeddings_df.filter("vec_id % 100 = 0")
        )
    )
    assert (
        compute_recall(
            actual,
            brute_force_knn(dict(enumerate(vectors)), range(0, 6000, 100), math.dist),
        )
        >= 0.95
    )
    assert all(
        distance == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, distance in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))


@pytest.fixture(scope="module")
def clusters(spark):
    """Build a 30-shard index over 40 clusters, with a third of all rows sharing the same vector."""
    rng = np.random.default_rng(0)
    vectors = 6 * rng.normal(size=(40, 32)).repeat(150, axis=0) + rng.normal(
        size=(6000, 32)
    )
    vectors[::3] = vectors[0]
    vectors = rng.permutation(vectors).astype(np.float32).tolist()
    embeddings_df = make_embeddings_df(spark, vectors)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(permutation_index, "SHARD_ROWS", 200)
        return (
            vectors,
            embeddings_df,
            PermutationIndex.build(embeddings_df, pivots=256, prefix=32),
        )


def test_skewed_cell_is_split_across_shards(clusters):
    *_, index = clusters
    shard_sizes = [
        size
        for _, size in collect_sorted_rows(
            index.cells[32].rows.groupBy("shard").count()
        )
    ]
    assert (
        index.cells[32].sizes.max() >= 2000
        and sum(shard_sizes) == 6000
        and max(shard_sizes) < 260
    )


def test_clustered_queries_probe_few_shards_with_high_recall(clusters):
    vectors, embeddings_df, index = clusters
    cells = index.cells[32]
    queries_df = cells.rows.filter("vec_id % 50 = 0").select("vec_id", "embedding")
    probes = collect_sorted_rows(
        cells.visits(queries_df, cells.probes_needed(queries_df, 10, 0.995), 11),
        "vec_id",
        "shard",
    )
    assert len(set(probes)) == len(probes) < 120 * 30 / 4
    actual = collect_sorted_rows(index.search(embeddings_df.filter("vec_id % 15 = 0")))
    assert (
        compute_recall(
            actual,
            brute_force_knn(dict(enumerate(vectors)), range(0, 6000, 15), math.dist),
        )
        >= 0.98
    )


def test_query_probes_more_cells_until_it_has_enough_candidates(clusters):
    _, embeddings_df, index = clusters
    result_df = index.search(embeddings_df.filter("vec_id < 20"), k=700, coverage=0.01)
    assert collect_sorted_rows(result_df.groupBy("query_id").count()) == [
        (query_id, 700) for query_id in range(20)
    ]


def test_full_coverage_search_is_exact_with_mixed_dimensions_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = [
        rng.integers(1, 4, 6 if vec_id % 5 else 9).astype(float).tolist()
        for vec_id in range(1500)
    ]
    embeddings_df = make_embeddings_df(spark, vectors)
    result_df = PermutationIndex.build(embeddings_df, pivots=8, prefix=1).search(
        embeddings_df.filter("vec_id % 21 = 0"), coverage=1
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        dict(enumerate(vectors)), range(0, 1500, 21), math.dist
    )


def test_search_handles_few_candidates_ties_duplicate_rows_and_invalid_vectors(spark):
    valid_vectors = [[1.0, 0.0], [1.0, 3.0], [1.0, -3.0], [1.0, 0.0]]
    vectors = [
        *valid_vectors,
        *INVALID_VECTORS,
        [1.0, 2.0, 3.0],
        valid_vectors[1],
        valid_vectors[1],
    ]
    embeddings_df = make_embeddings_df(
        spark, vectors, [*range(len(vectors) - 2), 1, None]
    )
    actual = collect_sorted_rows(
        PermutationIndex.build(embeddings_df).search(embeddings_df)
    )
    assert actual == brute_force_knn(
        dict(enumerate(valid_vectors)), range(4), math.dist
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0]]])
def test_searches_return_no_rows_when_no_neighbours_exist(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    assert PermutationIndex.build(embeddings_df).search(embeddings_df).collect() == []
    assert (
        find_nearest_codes(
            compute_sign_codes(embeddings_df), compute_sign_codes(embeddings_df)
        ).collect()
        == []
    )


def test_nearest_vectors_query_on_sample_data(spark, sample_books, sample_vectors):
    exact = brute_force_knn(
        sample_vectors,
        [vec_id for vec_id in sample_vectors if vec_id % 100 == 0],
        math.dist,
    )
    actual = collect_sorted_rows(queries.nearest_vectors(spark, sample_books))
    assert len(actual) == len(exact) and compute_recall(actual, exact) >= 0.9
