"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file.

A regex pre-tokenizes the text into pieces. Each piece starts as single bytes, and its leftmost
lowest-rank pair is merged repeatedly until no pair is in the vocabulary. To vectorise this, the distinct
pieces in a text chunk are bucketed by length into padded matrices, and each iteration applies one merge per row.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_binary_array,
    concat_by_offsets,
    list_array,
    lengths_to_offsets,
    ranges,
)
from growthwatch.llm.tasks import apply_to_texts, list_chunks, ship_library
from growthwatch.llm.words import split_at_word_ends

# Pre-tokenization pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matrix merging is quadratic in row length, so pieces longer than the largest width fall back to a heap.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
CHUNK_BYTES = 4 << 20

_MAX_CELLS_PER_BATCH = 1 << 17
# Sentinel used for row padding and as the rank of out-of-vocabulary pairs.
_NO_TOKEN = np.iinfo(np.int32).max


class _MergeTable:
    """Linear-probing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._bits = len(merged).bit_length() + 2
        self._keys, self._merged = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, _NO_TOKEN, np.int32
        )
        keys = left.astype(np.int64) << 32 | right
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            is_inserted = self._keys[slots] == keys
            self._merged[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._merged[slots].reshape(left.shape)


class _Vocabulary:
    """Vocabulary parsed from a rank file. Each line holds a base64 token and its rank, which is also its id."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidParameterError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.pairs = _MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )


@lru_cache(maxsize=2)
def _load_vocabulary(rank_file: bytes) -> _Vocabulary:
    return _Vocabulary(rank_file)


def _merge_rows(tokens: np.ndarray, merge_table: _MergeTable) -> np.ndarray:
    """Apply all possible BPE merges to each row of a padded token id matrix. The result is also padded."""
    merged = np.full_like(tokens, _NO_TOKEN)
    output_rows = np.arange(len(tokens))
    # Add a padding column so that every token has a right neighbour.
    tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=_NO_TOKEN)
    ranks = merge_table.merge(tokens, np.roll(tokens, -1, axis=1))
    while len(output_rows):
        rows = np.arange(len(output_rows))
        cols = ranks.argmin(axis=1)
        min_ranks = ranks[rows, cols]
        active = min_ranks != _NO_TOKEN
        merged[output_rows[~active], : tokens.shape[1] - 1] = tokens[~active, :-1]
        # Compact the matrices: drop finished rows and the right token of each merged pair.
        keep_mask = np.repeat(active[:, None], tokens.shape[1], axis=1)
        keep_mask[rows, cols + 1] = False
        tokens, ranks = (
            matrix[keep_mask].reshape(-1, matrix.shape[1] - 1)
            for matrix in (tokens, ranks)
        )
        output_rows = output_rows[active]
        cols = cols[active]
        min_ranks = min_ranks[active]
        rows = rows[: len(tokens)]
        tokens[rows, cols] = min_ranks
        ranks[rows, cols] = merge_table.merge(min_ranks, tokens[rows, cols + 1])
        ranks[rows, cols - 1] = merge_table.merge(tokens[rows, cols - 1], min_ranks)
    return merged


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in the same order as `_merge_rows`, using a min-heap of pairs packed as `rank << 32 | start`."""
    ends = array("i", range(1, len(piece) + 1))
    prev_starts = array("i", range(-1, len(piece)))

    def get_pair_key(start: int) -> int | None:
        if start < 0 or not 0 < ends[start] < len(piece):
            return None
        rank = ranks.get(piece[start : ends[ends[start]]])
        return None if rank is None else rank << 32 | start

    heap = sorted(
        pair_key
        for pair_key in map(get_pair_key, range(len(piece)))
        if pair_key is not None
    )
    while heap:
        min_key = heapq.heappop(heap)
        # A heap entry is stale if either of its tokens has been merged since it was pushed.
        if get_pair_key(start := min_key & 0xFFFFFFFF) == min_key:
            right_start, end = ends[start], ends[ends[start]]
            ends[start], ends[right_start], prev_starts[end] = end, 0, start
            for pair_key in (get_pair_key(start), get_pair_key(prev_starts[start])):
                if pair_key is not None:
                    heapq.heappush(heap, pair_key)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _encode_pieces(pieces: list[bytes], vocabulary: _Vocabulary) -> pa.Array:
    """Encode each piece as a binary value of int32 token ids. Pieces already in the vocabulary skip merging."""
    data, offsets = flatten_binary_array(pa.array(pieces, pa.binary()))
    starts, lengths = offsets[:-1], np.diff(offsets)
    # Each piece's token ids start at its byte offset and are padded to its byte length.
    ids = np.full(len(data), _NO_TOKEN, np.int32)
    ids[starts] = np.fromiter(
        map(vocabulary.ranks.get, pieces, repeat(_NO_TOKEN)), np.int32
    )
    buckets = np.where(
        ids[starts] == _NO_TOKEN, np.searchsorted(MATRIX_WIDTHS, lengths), -1
    )
    for bucket, width in enumerate(MATRIX_WIDTHS):
        bucket_rows = np.flatnonzero(buckets == bucket)
        for batch_slice in bounded_slices(lengths[bucket_rows], _MAX_CELLS_PER_BATCH):
            rows = bucket_rows[batch_slice]
            byte_indices = ranges(starts[rows], lengths[rows])
            valid_mask = np.arange(width) < lengths[rows, None]
            tokens = np.full(valid_mask.shape, _NO_TOKEN, np.int32)
            tokens[valid_mask] = vocabulary.byte_ids[data[byte_indices]]
            ids[byte_indices] = _merge_rows(tokens, vocabulary.pairs)[valid_mask]
    for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
        merged = _merge_long_piece(pieces[row], vocabulary.ranks)
        ids[starts[row] : starts[row] + len(merged)] = merged
    return binary_array(
        ids[ids != _NO_TOKEN].view(np.uint8),
        lengths_to_offsets(ids != _NO_TOKEN)[offsets] * ids.itemsize,
    )


def _encode_texts(texts: pa.Array, vocabulary: _Vocabulary) -> pa.Array:
    words = split_at_word_ends(texts)
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    matches = [
        pretokenize(word.decode(errors="replace"))
        for word in words.distinct.to_numpy(zero_copy_only=False)
    ]
    piece_token_ids = _encode_pieces(
        list(map(str.encode, chain.from_iterable(matches))), vocabulary
    )
    word_token_ids = concat_by_offsets(
        piece_token_ids, lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
    )
    data, offsets = flatten_binary_array(words.replaced_by(word_token_ids))
    ids = data.view(np.int32)
    return list_array(ids, offsets // ids.itemsize)


def _decode_lists(id_lists: pa.Array, vocabulary: _Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens)))
    tokens = vocabulary.tokens.take(pc.if_else(in_range, ids, None))
    oov_counts = np.diff(
        lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[offsets]
    )
    return pc.if_else(
        pc.and_(id_lists.is_valid(), oov_counts == 0),
        concat_by_offsets(tokens.fill_null(b""), offsets),
        None,
    )


def bpe_encode(text: Column | str, rank_file: bytes) -> Column:
    """Encode text as an array of token ids, without special tokens. Null or empty text yields an empty array.

    Rank ties are broken by merging the leftmost pair first. Invalid UTF-8 bytes are replaced with
    U+FFFD. Rows are encoded independently, so duplicate rows get the same ids.
    """
    return apply_to_texts(
        lambda texts: _encode_texts(texts, _load_vocabulary(rank_file)),
        text,
        "array<int>",
        CHUNK_BYTES,
    )


def bpe_decode(ids: Column | str, rank_file: bytes) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or has a null or out-of-vocabulary id."""
    ship_library(SparkSession.active())

    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = list_chunks([pa.record_batch({"ids": id_lists})], "ids")
        return pa.concat_arrays(
            [
                _decode_lists(chunk["ids"], _load_vocabulary(rank_file))
                for chunk in chunks
            ]
        )

    return F.arrow_udf(decode, "binary")(ids)
