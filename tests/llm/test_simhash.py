from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthwatch.errors import InvalidParameterError
from growthwatch.llm import hamming_trie, queries
from growthwatch.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from growthwatch.operators.components import connected_components
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return sorted(set(fingerprints))


@settings(deadline=None, max_examples=40)
@given(seed=st.integers(), count=st.integers(2, 150), budget=st.integers(0, 6))
def test_trie_components_match_brute_force(seed, count, budget):
    keys = generate_clustered_fingerprints(seed, count)
    groups = hamming_trie.link_leaves(
        np.array(keys, np.uint64), np.arange(len(keys)) == 0, budget
    )
    assert groups.tolist() == brute_force.find_connected_components(keys, budget)


def test_dense_cluster_does_not_take_quadratic_time():
    keys = np.arange(1 << 16, dtype=np.uint64)
    assert not hamming_trie.link_leaves(keys, keys == 0, 4).any()


@given(
    count=st.sampled_from([1, 10**7, 10**10, 10**13]),
    bits=st.sets(st.integers(0, 63), max_size=4),
)
def test_near_duplicate_fingerprints_share_a_root_at_any_corpus_size(count, bits):
    assert any(
        not mask & sum(1 << bit for bit in bits)
        for mask in hamming_trie.root_masks(count, 4)
    )


def test_splitting_oversized_subtrie_preserves_components(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(hamming_trie, "MAX_LEAVES", 10)
    keys = generate_clustered_fingerprints(1, 400)
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    edges_df = hamming_trie.find_spanning_edges(
        spark.createDataFrame(zip(signed_keys), "fingerprint bigint"), 4
    )
    component_by_key = dict(collect_sorted_rows(connected_components(edges_df)))
    component_ids = [component_by_key.get(key, key) for key in signed_keys]
    assert [
        component_ids.index(component_id) for component_id in component_ids
    ] == brute_force.find_connected_components(keys, 4)


def test_groups_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_prose(70_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace("mi", "me", 9),
        "ONE",
        "two words",
        generate_prose(200, 2),
        generate_prose(200, 2),
    ]
    doc_ids = [*range(len(texts) - 1), len(texts) - 2]
    fingerprints = list(map(brute_force.fingerprint, texts))
    actual = collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts, doc_ids))
    )
    expected = zip(
        doc_ids, fingerprints, brute_force.find_connected_components(fingerprints, 4)
    )
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == list(expected)
    assert actual[len(EDGE_CASE_TEXTS) + 1][2] == len(EDGE_CASE_TEXTS)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    texts = [
        generate_prose(99, 1),
        generate_prose(99, 1),
        generate_prose(99, 2),
        generate_prose(99, 2),
        None,
        "",
    ]
    documents_df = make_documents_df(spark, texts, [7, 3, 5, 5, 9, 8])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents_df.filter("doc_id IN (3, 5, 8)").distinct()
    )


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
    for parameters in ({"max_distance": 64}, {"shingle_words": 0}):
        with pytest.raises(InvalidParameterError):
            find_near_duplicate_groups(make_documents_df(spark, []), **parameters)


def test_simhash_groups_query_on_sample_data(spark, sample_books, sample_texts):
    doc_ids = sorted(sample_texts)
    fingerprints = [brute_force.fingerprint(sample_texts[doc_id]) for doc_id in doc_ids]
    groups = brute_force.find_connected_components(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[group])
        for doc_id, fingerprint, group in zip(doc_ids, fingerprints, groups)
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_books)) == expected
