"""Pack examples into training sequences under three simultaneous limits.

A sequence limits its number of tokens, segments and loss tokens (those included in the loss). This is
vector bin packing, solved with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011):
the open sequence always takes the piece whose demands best match its remaining capacity. If splitting
is enabled and no whole piece fits, the best match is split to fill that capacity.

Each partition is packed locally, one pool of pieces at a time, so no tokens are shuffled. A pool's
last sequence is carried over into the next pool. Partitions are sorted by id first, which breaks ties
and makes task retries deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import accumulate, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.documents import select_texts
from growthwatch.llm.tasks import map_batches, text_chunks
from growthwatch.llm.tokenizing import END_ID, ID_TYPE, encoder_for, token_ids
from growthwatch.operators.ordering import with_preceding_sum
from growthwatch.storage.scratch import stored

POOL_PIECES = 4096
# Pieces are not split to fill gaps up to this fraction of a sequence: such short fragments have no training value.
PADDING_SHARE = 1 / 128
# The pool and the tokenizer share a worker, so the tokenizer gets a smaller memory budget than elsewhere.
CHUNK_BYTES, REMEMBERED_BYTES = 3 << 20, 40 << 20

_ID_BYTES = ID_TYPE.itemsize
_PLACED_SCHEMA = (
    "sequence_id bigint, offset bigint, example_id bigint, start bigint, length bigint, loss_tokens bigint, "
    "example_tokens bigint, token_ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise InvalidParameterError("every limit must be at least 1")


# A piece has at least one token, so this segment limit never restricts packing, even for the shortest documents.
DOCUMENT_LIMITS = SequenceLimits(segments=SequenceLimits.tokens)


class _Piece(NamedTuple):
    example_id: int
    start: int
    length: int
    loss_tokens: int
    example_tokens: int
    token_ids: bytes
    loss_mask: bytes | None

    @property
    def demands(self) -> tuple[int, int, int]:
        return self.length, 1, self.loss_tokens

    def split(self, capacity: SequenceLimits) -> tuple[_Piece, _Piece]:
        """Split the piece into the longest prefix that fits `capacity` and the remainder."""
        head = next(
            _cut(self.example_id, self.start, self.token_ids, self.loss_mask, capacity)
        )
        remainder = self._replace(
            start=self.start + head.length,
            length=self.length - head.length,
            loss_tokens=self.loss_tokens - head.loss_tokens,
            token_ids=self.token_ids[len(head.token_ids) :],
            loss_mask=self.loss_mask and self.loss_mask[head.length :],
        )
        return head._replace(example_tokens=self.example_tokens), remainder


def fill_bins(
    demands: np.ndarray,
    limits: np.ndarray,
    split_item: Callable[[int, np.ndarray], tuple | None] | None = None,
) -> Iterator[list[int]]:
    """Yield each bin's item indices in placement order. `demands` has one row per limit and one column per item.

    Demands are normalized by their limit, and each limit is weighted by its mean demand. Ties go to the
    first item. When no item fits, `split_item` is called with the best match and the remaining capacity.
    If it returns a remainder's demands, the item is placed last in this bin and stays pending with those demands.
    """
    weights = (demands / limits[:, None]).mean(axis=1) / limits / limits
    demands, weighted = demands.copy(), demands * weights[:, None]
    pending = np.ones(demands.shape[1], bool)
    while pending.any():
        capacity = limits.copy()
        placed = []
        fits = pending
        while fits.any():
            best = int(((capacity @ weighted) * fits).argmax())
            placed.append(best)
            pending[best] = False
            capacity -= demands[:, best]
            fits = pending & (demands <= capacity[:, None]).all(axis=0)
        if split_item and capacity.all() and pending.any():
            best = int(((capacity @ weighted) * pending).argmax())
            if remainder := split_item(best, capacity):
                placed.append(best)
                demands[:, best], weighted[:, best] = remainder, remainder * weights
        yield placed


def _cut(
    example_id: int, first: int, ids: bytes, mask: bytes | None, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Split an example into as few pieces as the limits allow."""
    num_tokens, start = len(ids) // _ID_BYTES, 0
    mask = None if mask is None else mask.ljust(num_tokens, b"\0")
    while start < num_tokens:
        end = min(num_tokens, start + limits.tokens)
        loss_indices = (
            range(end - start)
            if mask is None
            else np.flatnonzero(np.frombuffer(mask[start:end], np.uint8))
        )
        if len(loss_indices) > limits.loss_tokens:
            end = start + int(loss_indices[limits.loss_tokens])
        piece_ids = ids[start * _ID_BYTES : end * _ID_BYTES]
        piece_mask = mask and mask[start:end]
        loss_tokens = min(len(loss_indices), limits.loss_tokens)
        yield _Piece(
            example_id,
            first + start,
            end - start,
            loss_tokens,
            num_tokens,
            piece_ids,
            piece_mask,
        )
        start = end


def _build_sequences(
    pool: list[_Piece], limits: SequenceLimits, cut_to_fill: bool
) -> Iterator[list[_Piece]]:
    heads: dict[int, _Piece] = {}

    def split_piece(index: int, capacity: np.ndarray) -> tuple | None:
        if (
            capacity[0] <= PADDING_SHARE * limits.tokens
            or capacity[2] <= PADDING_SHARE * limits.loss_tokens
        ):
            return None
        heads[index], pool[index] = pool[index].split(
            SequenceLimits(*capacity.tolist())
        )
        return pool[index].demands

    demands = np.ascontiguousarray(
        np.array([piece.demands for piece in pool], np.int32).T
    )
    for indices in fill_bins(
        demands,
        np.array(astuple(limits), np.int32),
        split_piece if cut_to_fill else None,
    ):
        yield [heads.pop(i, pool[i]) for i in indices]


def _pack_partition(
    examples: Iterable[tuple], limits: SequenceLimits, cut_to_fill: bool
) -> Iterator[pa.RecordBatch]:
    """Split (id, start, ids, mask) examples into pieces and pack them into sequences numbered from 0."""
    pieces = (piece for example in examples for piece in _cut(*example, limits))
    sequence_ids = count()
    names = ["sequence_id", "offset", *_Piece._fields]
    schema = pa.schema(
        {
            name: pa.binary() if name in ("token_ids", "loss_mask") else pa.int64()
            for name in names
        }
    )
    carryover = list(islice(pieces, 1))
    while carryover:
        sequences = list(
            _build_sequences(
                [*carryover, *islice(pieces, POOL_PIECES)], limits, cut_to_fill
            )
        )
        if carryover := list(islice(pieces, 1)):
            carryover = sequences.pop() + carryover
        rows = []
        for sequence, sequence_id in zip(sequences, sequence_ids):
            offsets = accumulate((piece.length for piece in sequence), initial=0)
            rows += [
                (sequence_id, offset, *piece)
                for piece, offset in zip(sequence, offsets)
            ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)


def _with_unique_sequence_ids(packed: DataFrame) -> DataFrame:
    partition_offset = F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
    return packed.withColumn("sequence_id", partition_offset + F.col("sequence_id"))


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    loss_mask: str | None = None,
    start: str | None = None,
    cut_to_fill: bool = False,
) -> DataFrame:
    """Pack examples (`example_id`, binary `token_ids`) into sequences and return one row per piece.

    `loss_mask` names a binary column with one byte per token, nonzero for loss tokens. If it is null or
    not given, every token is a loss token. `start` names a column with the position of the row's first
    token, for examples that span several rows.

    An example is split if it exceeds a limit on its own, and with `cut_to_fill` also to fill a sequence.
    Each piece has its `sequence_id` and `offset` in that sequence (pieces are contiguous); its `example_id`,
    `start`, `length` and `loss_tokens`; the token count of its input row (`example_tokens`); and its own
    `token_ids` and `loss_mask`. Rows with a null id or no tokens are dropped. Rows are not deduplicated.
    """
    rows = examples.filter(
        F.col("example_id").isNotNull() & F.col("token_ids").isNotNull()
    ).select(
        F.col("example_id").cast("bigint"),
        (F.coalesce(start, F.lit(0)) if start else F.lit(0)).alias("start"),
        "token_ids",
        (F.col(loss_mask) if loss_mask else F.lit(None))
        .cast("binary")
        .alias("loss_mask"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        return _pack_partition(input_rows, limits, cut_to_fill)

    return _with_unique_sequence_ids(
        map_batches(rows.sortWithinPartitions(rows.columns), pack, _PLACED_SCHEMA)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: bytes,
    limits: SequenceLimits = DOCUMENT_LIMITS,
    *,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and pack them like `pack_examples` in a single pass; pieces have `doc_id` and `doc_tokens`.

    Documents are split to fill sequences, so for any length distribution only the last sequence of each
    partition has more than `PADDING_SHARE` padding. Every token is a loss token. `end_id` is appended to
    each document, and is the only token of a null or empty one.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            encoded = encoder_for(tokenizer, REMEMBERED_BYTES).encode(
                chunk["text"], end_id
            )
            yield from (
                (doc_id, 0, ids.as_py(), None)
                for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded)
            )

    rows = select_texts(documents).sortWithinPartitions("doc_id", "text")
    packed = map_batches(
        rows,
        lambda batches: _pack_partition(tokenize(batches), limits, True),
        _PLACED_SCHEMA,
    )
    renames = {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    return _with_unique_sequence_ids(packed).withColumnsRenamed(renames)


def _concat_binary(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))


def _pad_binary(data: Column, length: Column, padding: Column | bytes) -> Column:
    return F.call_function("rpad", data, length.cast("int"), F.lit(padding))


def pack_conversations(
    turns: DataFrame,
    tokenizer: bytes,
    limits: SequenceLimits = SequenceLimits(),
    *,
    end_id: int = END_ID,
    loss_role: str = "assistant",
) -> DataFrame:
    """Pack instruction data (`conv_id`, `turn`, `role`, `text`), including only `loss_role` turns in the loss.

    Turns are ordered by `turn`, nulls first, with ties broken by role and token ids. `end_id` is appended
    to each turn. A conversation within the limits stays in one piece. A longer one is aggregated in parts
    of about one sequence each, so no conversation has to fit in a single task.
    """
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", "role", token_ids("text", tokenizer, end_id).alias("ids")
    )
    num_tokens = (F.length("ids") / _ID_BYTES).cast("bigint")
    rows = stored(
        rows.withColumns(
            {"tokens": num_tokens, "copy": F.monotonically_increasing_id()}
        )
    )
    rows = with_preceding_sum(
        rows, "start", "tokens", by=["conv_id"], order=["turn", "role", "ids", "copy"]
    )
    mask = _pad_binary(
        F.lit(b""),
        F.col("tokens"),
        F.when(F.col("role") == loss_role, b"\1").otherwise(b"\0"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("start", "ids", mask.alias("mask")))
    )
    parts = rows.groupBy(
        F.col("conv_id").alias("example_id"), F.expr(f"start div {limits.tokens}")
    ).agg(
        F.min("start").alias("start"),
        _concat_binary(sorted_turns["ids"]).alias("token_ids"),
        _concat_binary(sorted_turns["mask"]).alias("loss_mask"),
    )
    return pack_examples(parts, limits, loss_mask="loss_mask", start="start")


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), *, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence, with its `token_ids`, `loss_mask` and `segment_lengths`.

    A sequence is padded to the token limit unless its length is a power of two. Padding is masked out of the loss.
    """
    mask = F.coalesce(
        "loss_mask", _pad_binary(F.lit(b""), F.col("length"), b"\1")
    ).alias("mask")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids", mask))
    )
    padded_length = F.when(
        F.bit_count(F.sum("length")) == 1, F.sum("length")
    ).otherwise(limits.tokens)
    padding = np.array(pad_id, ID_TYPE).tobytes()
    return pieces.groupBy("sequence_id").agg(
        _pad_binary(
            _concat_binary(sorted_pieces["token_ids"]),
            padded_length * _ID_BYTES,
            padding,
        ).alias("token_ids"),
        _pad_binary(_concat_binary(sorted_pieces["mask"]), padded_length, b"\0").alias(
            "loss_mask"
        ),
        sorted_pieces["length"].alias("segment_lengths"),
    )
