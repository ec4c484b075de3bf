"""Count the words and n-grams in a corpus and store them as sorted hash arrays.

Words are counted first and assigned ids. The highest-order n-grams are counted next, and each lower
order is derived from the one above: an n-gram adds 1 to the continuation count of its suffix, and its
own count to the statistics of its context. Every order is sharded by the hash of the whole n-gram
and pre-aggregated before the shuffle, so frequent words and phrases do not cause skew.
No counts are pruned.

N-grams are shuffled in compressed blocks (see `parcels`) and re-aggregated whenever blocks are merged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    ranges,
    iter_runs,
    fast_argsort,
    run_start_mask,
)
from growthwatch.llm.hash_arrays import (
    lookup_by_shard,
    lookup_counts,
    supports_mmap,
    map_arrays,
    downcast_counts,
    hashes_to_shards,
    write_arrays,
    write_counts,
)
from growthwatch.llm.parcels import (
    Columns,
    compress_columns,
    strides,
    decompress_columns,
)
from growthwatch.llm.remote_lookups import (
    CHUNK_SCHEMA,
    ArraysByTable,
    Chunk,
    RemoteTables,
    deserialize_chunk,
    as_row,
)
from growthwatch.llm.tasks import map_batches, map_shards, shard_count, text_chunks
from growthwatch.llm.words import split_words
from growthwatch.storage.scratch import scratch_tables

SHARD_ROWS = 1 << 20
CHUNK_BYTES = 6 << 20
# Maximum open files per task. Memory-mapped files use none of the task's private memory.
MAX_MAPPED_FILES, MAX_LOADED_FILES = 1 << 15, 32

UNKNOWN, START = 0, 1
# The end-of-text token is counted as a word with this hash.
END_HASH = np.uint64(0)
# Statistics stored per n-gram: its count and, as a context, the total count of its extensions, the
# subtotal for extensions with a count above 1, and the number of extensions with counts of 2 and 3+.
# Highest-order n-grams store only the count.
COLUMNS = ("count", "total", "repeated", "twice", "more")

_PARCELS = pa.schema(
    {"shard": pa.int64(), "parcel": pa.binary(), "summary": pa.list_(pa.int64())}
)
_PARCELS_DDL = "shard bigint, parcel binary, summary array<bigint>"


def ngram_hashes(words: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram, given one column of word ids per position."""
    hashes = np.zeros(len(words[0]), np.uint64)
    for column in words:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def _max_open_files(uri: str) -> int:
    return MAX_MAPPED_FILES if supports_mmap(uri) else MAX_LOADED_FILES


class CountFiles:
    """Per-task reader for a folder of count files. `shards` lists the shard count for words, then for each order."""

    def __init__(self, uri: str, shards: Sequence[int]) -> None:
        self.uri = uri
        self.shards = shards
        self.order = len(shards) - 1
        file_cache = lru_cache(_max_open_files(uri))
        self._arrays = file_cache(
            lambda order, shard: map_arrays(shard_file_uri(uri, order, shard))
        )

    def find(self, order: int, shard: int, hashes: np.ndarray) -> np.ndarray:
        """Look up each word's id and count, or each n-gram's `COLUMNS`, in one shard. Missing hashes return zeros."""
        arrays = self._arrays(order, shard)
        if order:
            return lookup_counts(
                arrays, hashes, 1 if order == self.order else len(COLUMNS)
            )
        rows = np.searchsorted(arrays["hashes"], hashes)
        candidates = np.column_stack(
            [arrays["ids"][rows], arrays["counts"][rows]]
        ).astype(np.int64)
        return candidates * (arrays["hashes"][rows] == hashes)[:, None]

    def find_all(self, queries: ArraysByTable) -> ArraysByTable:
        """Look up hashes across all shards. `queries` is keyed by n-gram order, with 0 for words."""
        return {
            n: lookup_by_shard(hashes, self.shards[n], partial(self.find, n))
            for n, hashes in queries.items()
        }


def remote_count_tables(uri: str, shards: Sequence[int]) -> RemoteTables:
    """Expose a folder of count files as tables for shuffle-based lookups."""
    return RemoteTables(shards, lambda: CountFiles(uri, shards).find, len(COLUMNS))


def _tokenize_chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Chunk]:
    """Tokenize texts into chunks of `doc_ids`, word `counts` and each word's `index` into the distinct `hashes`."""
    for texts in text_chunks(batches, limit):
        words = split_words(texts["text"], lower=True)
        yield {
            "doc_ids": texts["doc_id"].to_numpy(),
            "counts": words.counts,
            "index": downcast_counts(words.index),
            "hashes": np.append(words.distinct_hashes(), END_HASH),
        }


def _distinct_word_hashes(chunk: Chunk) -> ArraysByTable:
    return {0: chunk["hashes"]}


def _resolve_word_ids(chunk: Chunk, lookup_results: ArraysByTable) -> Chunk:
    """Return the chunk with `hashes` replaced by each distinct word's id (`ids`) and training count (`seen`)."""
    ids, train_counts, *_ = lookup_results[0].T
    fields = {name: values for name, values in chunk.items() if name != "hashes"}
    return {
        **fields,
        "ids": downcast_counts(np.append(ids, START)),
        "seen": downcast_counts(np.append(train_counts, 0)),
    }


def recognised_in_place(
    batches: Iterator[pa.RecordBatch], files: CountFiles, limit: int
) -> Iterator[Chunk]:
    """Tokenize texts into chunks and resolve their word ids within the task, without a shuffle."""
    return (
        _resolve_word_ids(chunk, files.find_all(_distinct_word_hashes(chunk)))
        for chunk in _tokenize_chunks(batches, limit)
    )


def resolve_word_ids_by_shuffle(
    texts: DataFrame, tables: RemoteTables, limit: int
) -> DataFrame:
    """Tokenize texts into `CHUNK_SCHEMA` rows, resolving word ids by shuffle so no task needs the full vocabulary."""
    chunks = map_batches(
        texts,
        lambda batches: map(as_row, _tokenize_chunks(batches, limit)),
        CHUNK_SCHEMA,
    )
    return tables.look_up(
        chunks,
        _distinct_word_hashes,
        lambda chunk, results: as_row(_resolve_word_ids(chunk, results)),
        CHUNK_SCHEMA,
    )


def build_token_sequences(
    chunk: Chunk, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids, training counts and per-text offsets for a chunk with resolved word ids.

    Each text consists of `order - 1` start tokens, its words and an end token, so any n-gram that does
    not end in a start token lies within a single text.
    """
    offsets = lengths_to_offsets(chunk["counts"] + order)
    start_token_index = len(chunk["ids"]) - 1
    indices = np.full(offsets[-1], start_token_index, np.int32)
    indices[ranges(offsets[:-1] + order - 1, chunk["counts"])] = chunk["index"]
    indices[offsets[1:] - 1] = start_token_index - 1
    return chunk["ids"][indices], chunk["seen"][indices], offsets


def shard_file_uri(uri: str, order: int, shard: int) -> str:
    return f"{uri}/{f'{order}-grams' if order else 'words'}/{shard:06}.arrow"


def _sum_by_ngram(columns: Columns, order: int) -> Columns:
    """Group by n-gram (the first `order` columns) and sum the remaining columns."""
    hashes = ngram_hashes(columns[:order])
    sort_indices = fast_argsort(hashes)
    starts = np.flatnonzero(run_start_mask(hashes[sort_indices]))
    first_rows = sort_indices[starts]
    boundaries = np.append(starts, len(hashes))
    sums = (
        downcast_counts(np.diff(lengths_to_offsets(column[sort_indices])[boundaries]))
        for column in columns[order:]
    )
    return [*(column[first_rows] for column in columns[:order]), *sums]


def _build_shuffle_blocks(
    columns: Columns, order: int, shards: int, stride: int
) -> Iterator[dict]:
    """Yield one block of aggregated rows per range of `stride` shards, routed to an arbitrary shard in that range."""
    range_ids = hashes_to_shards(ngram_hashes(columns[:order]), shards) // np.uint64(
        stride
    )
    sort_indices = fast_argsort(
        range_ids * np.uint64(int(columns[0].max(initial=0)) + 1) + columns[0]
    )
    for range_id, rows in iter_runs(range_ids[sort_indices]):
        block = compress_columns([column[sort_indices[rows]] for column in columns])
        yield {"shard": range_id * stride + zlib.crc32(block) % stride, "parcel": block}


def _opened(rows: pa.Table, order: int, are_longest: bool) -> Columns:
    """Decompress blocks and sum them by n-gram, zero-filling missing columns. Sums incrementally to bound memory."""
    num_columns = order + (1 if are_longest else len(COLUMNS))
    parts, buffered_rows = [[np.empty(0, np.uint8)] * num_columns], 0
    for block in rows["parcel"].drop_null():
        columns = decompress_columns(block.as_py())
        parts.append(
            columns
            + [np.zeros(len(columns[0]), np.uint8)] * (num_columns - len(columns))
        )
        buffered_rows += len(columns[0])
        if buffered_rows > 2 * SHARD_ROWS:
            parts, buffered_rows = [
                _sum_by_ngram([np.concatenate(column) for column in zip(*parts)], order)
            ], 0
    return _sum_by_ngram([np.concatenate(column) for column in zip(*parts)], order)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        words = split_words(chunk["text"], lower=True)
        hashes = np.append(words.distinct_hashes(), END_HASH).view(np.int64)
        yield pa.record_batch(
            {"hash": hashes, "count": np.append(np.bincount(words.index), len(chunk))}
        )


def _write_word_shard(rows: pa.Table, uri: str, shards: int) -> pa.Table:
    """Write one vocabulary shard. Frequent words get small ids, which compress well."""
    shard = rows["shard"][0].as_py()
    rows = rows.drop_null()
    hashes = rows["hash"].to_numpy().view(np.uint64)
    counts = rows["count"].to_numpy()
    ids = np.empty(len(rows), np.int64)
    ids[np.lexsort([hashes, -counts])] = (
        START + 1 + shard + shards * np.arange(len(rows))
    )
    sort_indices = hashes.argsort()
    # Append a max-value sentinel so that every binary search stays in bounds.
    write_arrays(
        shard_file_uri(uri, 0, shard),
        hashes=np.append(hashes[sort_indices], ~np.uint64(0)),
        ids=downcast_counts(np.append(ids[sort_indices], UNKNOWN)),
        counts=downcast_counts(np.append(counts[sort_indices], 0)),
    )
    return pa.table({"shard": [shard]})


def _highest_order_blocks(
    chunks: Iterator[Chunk], shards: Sequence[int], stride: int
) -> Iterator[pa.RecordBatch]:
    order = len(shards) - 1
    for chunk in chunks:
        ids, _, _ = build_token_sequences(chunk, order)
        ends = np.flatnonzero(ids != START)
        columns = [
            *(ids[ends - lag] for lag in reversed(range(order))),
            np.ones(len(ends), np.uint8),
        ]
        yield pa.RecordBatch.from_pylist(
            list(
                _build_shuffle_blocks(
                    _sum_by_ngram(columns, order), order, shards[-1], stride
                )
            ),
            _PARCELS,
        )


def _count_highest_order(
    texts: DataFrame, uri: str, shards: Sequence[int], stride: int
) -> DataFrame:
    """Count highest-order n-grams into blocks. Word lookups are local if a task can keep all word shards open."""
    build_blocks = partial(_highest_order_blocks, shards=shards, stride=stride)
    if shards[0] <= _max_open_files(uri):
        resolve_ids = partial(recognised_in_place, limit=CHUNK_BYTES)
        return map_batches(
            texts,
            lambda batches: build_blocks(resolve_ids(batches, CountFiles(uri, shards))),
            _PARCELS_DDL,
        )
    rows = resolve_word_ids_by_shuffle(
        texts, remote_count_tables(uri, shards), CHUNK_BYTES
    )
    return map_batches(
        rows,
        lambda batches: build_blocks(
            deserialize_chunk(row) for batch in batches for row in batch[0]
        ),
        _PARCELS_DDL,
    )


def _reaggregate_blocks(
    rows: pa.Table, shards: Sequence[int], order: int, stride: int
) -> pa.Table:
    columns = _opened(rows, order, are_longest=order == len(shards) - 1)
    return pa.Table.from_pylist(
        list(_build_shuffle_blocks(columns, order, shards[order], stride)), _PARCELS
    )


def _lower_order_contributions(
    words: Columns, counts: np.ndarray, are_longest: bool
) -> list[Columns]:
    """Compute what each n-gram contributes to the `COLUMNS` of its suffix and of its context."""
    suffixes = [*words[1:], np.ones(len(counts), np.uint8)]
    totals = counts
    if are_longest:
        # A word sequence occurs as often as a context as it does as a suffix, so suffix rows can carry the totals.
        # Most n-grams occur only once, and those then need no context row.
        suffixes = [*suffixes, counts]
        totals = counts * (words[-2] == START)
    contexts = [
        *words[:-1],
        np.zeros(len(counts), np.uint8),
        totals,
        counts * (counts > 1),
        counts == 2,
        counts > 2,
    ]
    nonzero_rows = np.flatnonzero((totals > 0) | (counts > 1))
    return [suffixes, [column[nonzero_rows] for column in contexts]]


def _write_ngram_shard(
    rows: pa.Table, uri: str, shards: Sequence[int], order: int, stride: int
) -> pa.Table:
    """Write one n-gram shard. Return the shuffle blocks for the next lower order and a summary of the counts."""
    shard = rows["shard"][0].as_py()
    are_longest = order == len(shards) - 1
    columns = _opened(rows, order, are_longest)
    write_counts(
        shard_file_uri(uri, order, shard),
        ngram_hashes(columns[:order]),
        columns[order:],
    )
    *words, counts = (column[columns[order] > 0] for column in columns[: order + 1])
    results = [
        {
            "summary": [
                int(counts.sum()),
                len(counts),
                *(np.count_nonzero(counts == n) for n in (1, 2, 3, 4)),
            ]
        }
    ]
    if order > 1:
        for lower_order in _lower_order_contributions(words, counts, are_longest):
            results += _build_shuffle_blocks(
                _sum_by_ngram(lower_order, order - 1),
                order - 1,
                shards[order - 1],
                stride,
            )
    return pa.Table.from_pylist(results, _PARCELS)


def _with_every_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Add a placeholder row per shard so that empty shards also get a file."""
    return rows.unionByName(
        rows.sparkSession.range(shards, numPartitions=1).toDF("shard"),
        allowMissingColumns=True,
    )


def count_ngrams(
    texts: DataFrame, uri: str, order: int
) -> tuple[list[int], list[list[int]]]:
    """Write the count files for `texts`. Return the shard counts and summaries, for words and then for each order.

    A summary holds the total count and the number of entries. N-gram summaries also hold the number of
    entries with counts of 1, 2, 3 and 4.
    """
    with scratch_tables(texts.sparkSession) as materialize:
        partial_counts = map_batches(
            texts.select("text"), _count_words, "hash bigint, count bigint"
        )
        words = materialize(
            partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        num_tokens, vocab_size = words.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        # The token count bounds the n-gram count. Unigrams are far fewer, but their blocks also grow with the corpus.
        word_shards = shard_count(vocab_size, SHARD_ROWS // 4)
        ngram_shards = shard_count(num_tokens, SHARD_ROWS)
        shards = [
            word_shards,
            max(word_shards, ngram_shards // 8),
            *[ngram_shards] * (order - 1),
        ]
        shard = F.col("hash").bitwiseAND(0xFFFFFFFF) % shards[0]
        words = _with_every_shard(words.withColumn("shard", shard), shards[0])
        materialize(
            map_shards(
                words,
                partial(_write_word_shard, uri=uri, shards=shards[0]),
                "shard bigint",
            )
        )

    summaries = []
    strides_by_order = list(map(strides, shards))
    with scratch_tables(texts.sparkSession) as materialize:
        results = _count_highest_order(texts, uri, shards, strides_by_order[order][0])
        for n in range(order, 0, -1):
            blocks = results.filter(F.col("parcel").isNotNull())
            for stride in strides_by_order[n][1:]:
                # Materialize the blocks first, because a retried task might route them differently.
                reaggregate = partial(
                    _reaggregate_blocks, shards=shards, order=n, stride=stride
                )
                blocks = map_shards(materialize(blocks), reaggregate, _PARCELS_DDL)
            write_shard = partial(
                _write_ngram_shard,
                uri=uri,
                shards=shards,
                order=n,
                stride=strides_by_order[n - 1][0],
            )
            results = materialize(
                map_shards(
                    _with_every_shard(blocks, shards[n]), write_shard, _PARCELS_DDL
                )
            )
            summaries.insert(
                0,
                list(
                    results.agg(*[F.sum(F.col("summary")[i]) for i in range(6)]).first()
                ),
            )
    return shards, [[num_tokens, vocab_size], *summaries]
