from __future__ import annotations

import random
import zlib
from collections import defaultdict
from dataclasses import astuple
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from growthwatch.errors import InvalidParameterError
from growthwatch.llm import packing, queries
from growthwatch.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_bins,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from tests.llm.brute_force import (
    pack_bins_by_dot_product,
    encode_with_reference_tokenizer,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def group_pieces(pieces, group_key, order):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        groups[piece[group_key]].append(piece)
    return groups


def concat_token_ids(pieces):
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


def assert_contiguous(pieces, position_col):
    assert [piece[position_col] for piece in pieces] == [
        0,
        *accumulate(piece.length for piece in pieces),
    ][:-1]


def assert_within_limits(pieces, limits):
    for sequence_pieces in group_pieces(pieces, "sequence_id", "offset").values():
        assert_contiguous(sequence_pieces, "offset")
        assert sum(piece.length for piece in sequence_pieces) <= limits.tokens
        assert len(sequence_pieces) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence_pieces) <= limits.loss_tokens


def make_examples_df(spark, masks):
    rows = [
        (example_id, np.arange(len(mask), dtype="<u4").tobytes(), bytes(mask))
        for example_id, mask in enumerate(masks)
    ]
    rows += [(None, b"abcd", None), (-1, None, None), (-2, b"", b"")]
    return spark.createDataFrame(
        rows, "example_id bigint, token_ids binary, mask binary"
    ).coalesce(1)


def test_fill_bins_pairs_items_with_complementary_demands():
    # Two items of the same kind also fit in a bin, but leave no room for a third item.
    demands = np.array([[4] * 4 + [1] * 4, [1] * 4 + [4] * 4])
    assert list(fill_bins(demands, np.array([10, 10]))) == [[0, 4, 1, 5], [2, 6, 3, 7]]


@given(
    st.lists(
        st.tuples(st.integers(1, 64), st.just(1), st.integers(0, 16)),
        min_size=32,
        max_size=32,
    )
)
def test_fill_bins_matches_exact_arithmetic_reference(items):
    limits = [64, 4, 16]
    assert list(
        fill_bins(np.array(items).T, np.array(limits))
    ) == pack_bins_by_dot_product(items, limits)


@pytest.mark.parametrize("words", [[700], [1100], range(5, 21)])
def test_similar_length_documents_pack_with_little_padding(
    spark, byte_tokenizer, words
):
    rng = random.Random(1)
    lengths = [rng.choice(words) for _ in range(4000)]
    documents_df = make_documents_df(
        spark, [" the" * length for length in lengths]
    ).coalesce(1)
    pieces = pack_documents(documents_df, byte_tokenizer).drop("token_ids").collect()
    *sizes, _ = (
        sum(piece.length for piece in sequence_pieces)
        for sequence_pieces in group_pieces(
            pieces, "sequence_id", "sequence_id"
        ).values()
    )
    assert 0.99 * 2048 < min(sizes) <= max(sizes) <= 2048
    for doc_id, doc_pieces in group_pieces(pieces, "doc_id", "start").items():
        assert_contiguous(doc_pieces, "start")
        assert (
            {sum(piece.length for piece in doc_pieces)}
            == {piece.doc_tokens for piece in doc_pieces}
            == {lengths[doc_id] + 1}
        )


def test_partial_sequence_carries_over_to_next_pool(monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 3)
    batches = packing._pack_partition(
        [(n, 0, bytes(4 * 7), None) for n in range(100)],
        SequenceLimits(50),
        cut_to_fill=True,
    )
    sizes = (
        pa.Table.from_batches(batches)
        .group_by("sequence_id")
        .aggregate([("length", "sum")])
    )
    assert sizes["length_sum"].to_pylist() == [50] * 14


@pytest.mark.parametrize("cut_to_fill", [False, True])
@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(64, 64, 64), SequenceLimits(64, 2, 64), SequenceLimits(64, 8, 12)],
)
def test_packing_respects_limits_with_near_optimal_sequence_count(
    spark, limits, cut_to_fill
):
    rng = random.Random(1)
    masks = [
        [rng.random() < 0.4 for _ in range(rng.randint(1, 40))] for _ in range(400)
    ] + [[1, 0] * 100]
    pieces = pack_examples(
        make_examples_df(spark, masks),
        limits,
        loss_mask="mask",
        cut_to_fill=cut_to_fill,
    ).collect()
    assert_within_limits(pieces, limits)
    examples = group_pieces(pieces, "example_id", "start")
    assert {
        n: concat_token_ids(example_pieces) for n, example_pieces in examples.items()
    } == {n: list(range(len(mask))) for n, mask in enumerate(masks)}
    assert all(
        piece.loss_tokens == sum(masks[piece.example_id][piece.start :][: piece.length])
        for piece in pieces
    )
    lower_bounds = np.divide(
        [sum(map(len, masks)), len(masks), sum(map(sum, masks))], astuple(limits)
    )
    assert len({piece.sequence_id for piece in pieces}) <= 1.08 * max(lower_bounds)


def test_packs_edge_case_long_and_duplicate_documents(spark, byte_tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000, 1)]
    documents_df = make_documents_df(
        spark, [*texts, "twice", "twice"], [*range(len(texts)), 99, 99]
    )
    pieces = pack_documents(documents_df, byte_tokenizer).collect()
    assert_within_limits(pieces, SequenceLimits())
    *expected, duplicate_token_ids = encode_with_reference_tokenizer(
        byte_tokenizer, [*texts, "twice"]
    )
    actual = {
        doc_id: concat_token_ids(doc_pieces)
        for doc_id, doc_pieces in group_pieces(pieces, "doc_id", "start").items()
    }
    assert actual == {**dict(enumerate(expected)), 99: duplicate_token_ids * 2}


def test_loss_mask_includes_only_assistant_turns(spark, byte_tokenizer, like_a_cluster):
    # The conversation turns are synthetic test data.
    turns = [
        (1, 0, "user", "Hello?"),
        (1, 1, "assistant", "Good day."),
        (2, None, None, None),
        (2, 1, "assistant", ""),
    ]
    turns += [
        (3, turn, ["user", "assistant"][turn % 2], generate_prose(15, turn))
        for turn in [*range(30), 29]
    ]
    rows = [*turns[::-1], (None, 0, "user", "lost")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    limits = SequenceLimits(100, 4, 60)
    pieces = pack_conversations(turns_df, byte_tokenizer, limits).collect()
    assert_within_limits(pieces, limits)
    expected = defaultdict(list)
    for (conv_id, _, role, _), token_ids in zip(
        turns,
        encode_with_reference_tokenizer(byte_tokenizer, [turn[3] for turn in turns]),
    ):
        expected[conv_id] += [(token, role == "assistant") for token in token_ids]
    conversations = group_pieces(pieces, "example_id", "start")
    assert len(conversations[1]) == 1 and conversations.keys() == expected.keys()
    for conv_id, conv_pieces in conversations.items():
        assert_contiguous(conv_pieces, "start")
        assert (
            list(
                zip(
                    concat_token_ids(conv_pieces),
                    b"".join(piece.loss_mask for piece in conv_pieces),
                )
            )
            == expected[conv_id]
        )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    limits = SequenceLimits(8, 2, 8)
    pieces_df = pack_examples(
        make_examples_df(spark, [[0, 1, 1, 1, 1], [1, 0], [1] * 4]),
        limits,
        loss_mask="mask",
    )
    rows = (
        assemble_sequences(pieces_df, limits, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [
        (concat_token_ids([row]), list(row.loss_mask), row.segment_lengths)
        for row in rows
    ] == [
        ([0, 1, 2, 3, 4, 0, 1, 9], [0, 1, 1, 1, 1, 1, 0, 0], [5, 2]),
        ([0, 1, 2, 3], [1, 1, 1, 1], [4]),
    ]


def test_handles_empty_input_and_rejects_invalid_limits(spark, byte_tokenizer):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), byte_tokenizer)
        ).count()
        == 0
    )
    with pytest.raises(InvalidParameterError):
        SequenceLimits(segments=0)


def test_packed_pieces_query_on_sample_data(
    spark, sample_books, sample_texts, byte_tokenizer
):
    pieces = queries.packed_pieces(spark, sample_books).collect()
    documents = group_pieces(pieces, "doc_id", "start")
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for doc_id, token_ids in zip(
        sample_texts,
        encode_with_reference_tokenizer(byte_tokenizer, list(sample_texts.values())),
    ):
        assert_contiguous(documents[doc_id], "start")
        assert sum(piece.length for piece in documents[doc_id]) == len(token_ids)
        for piece in documents[doc_id]:
            piece_token_ids = np.array(
                token_ids[piece.start : piece.start + piece.length], "<u4"
            )
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(piece_token_ids),
                len(token_ids),
            )
    for sequence_pieces in sequences.values():
        assert_contiguous(sequence_pieces, "offset")
        assert sum(piece.length for piece in sequence_pieces) <= 2048
    assert sum(piece.length for piece in pieces) >= 0.99 * 2048 * len(sequences)


def test_each_limit_is_binding_for_some_sequence_in_packed_conversations_query(
    spark, sample_books
):
    pieces = queries.packed_conversations(spark, sample_books).collect()
    limits = queries.CONVERSATION_LIMITS
    assert_within_limits(pieces, limits)
    for conv_pieces in group_pieces(pieces, "conv_id", "start").values():
        assert_contiguous(conv_pieces, "start")
    sequence_ids = np.array([piece.sequence_id for piece in pieces])
    binding_limits = set()
    demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pieces])
    for sequence_id in set(sequence_ids):
        exceeds_capacity = demands[sequence_ids > sequence_id] > astuple(
            limits
        ) - demands[sequence_ids == sequence_id].sum(axis=0)
        binding_limits.update(
            exceeds_capacity[exceeds_capacity.sum(axis=1) == 1].argmax(axis=1)
        )
    assert binding_limits == {0, 1, 2}
