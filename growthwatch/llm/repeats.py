"""Exact substring deduplication across a corpus (Lee et al., ACL 2022).

A *window* is a substring of `min_bytes` bytes. Suffix arrays find repeated windows within a shard, so
equal windows must be co-located in one shard without replicating the corpus many times:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so equal windows have
   equal anchors. Adjacent windows usually share an anchor, and together form a *fragment*.
2. The first shuffle carries only anchors and digests. A fragment with a unique anchor can only contain
   a repeat if it is periodic. The remaining fragments are deduplicated, so each is fetched once and
   weighted by its number of copies.
3. Fragments are sharded by anchor. Equal windows are adjacent in a shard's suffix array, and count as
   repeats if their weights sum to at least two.
4. An anchor is skewed if its distinct fragments do not fit in one shard, e.g. when it falls in a line
   of boilerplate on every page. Its fragments are processed recursively with a longer anchor. Few of
   the longer anchors are still shared, and the final fallback is to hash the whole window.

A fragment's key is the location of its first occurrence, so a shard can also determine which of several
equal windows comes first in the corpus, and keep it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.arrays import (
    binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    positions_in_runs,
    ranges,
    run_start_mask,
)
from growthwatch.llm.documents import drop_null_ids, select_texts, with_text
from growthwatch.llm.suffix_arrays import permuted_lcp_array, suffix_array
from growthwatch.llm.tasks import (
    as_bytes,
    map_batches,
    map_shards,
    shard_count,
    shard_by_hash,
    text_chunks,
)
from growthwatch.operators.joins import lookup
from growthwatch.storage.scratch import scratch_tables, stored

MIN_BYTES = 200
SHARD_BYTES = 2 << 20
# Small enough for a batch's hashes to fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF

_Materializer = Callable[[DataFrame], DataFrame]


def _rolling_reduce(
    values: np.ndarray,
    span: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `span` values by combining two overlapping windows of about half the length."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * np.uint64(0x9E3779B97F4A7C15)
    combined += right
    combined ^= combined >> np.uint64(29)
    combined *= np.uint64(0xBF58476D1CE4E5B9)
    return combined


def _split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[list[np.ndarray]]:
    """Yield fragment anchors, start offsets and end offsets. Each window of each text is in exactly one fragment."""
    hashes_per_window = window - anchor_bytes + 1
    for begin in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        hashes = data[begin : begin + WINDOWS_PER_BATCH + window - 1].astype(np.uint64)
        anchors = _rolling_reduce(
            _rolling_reduce(hashes, anchor_bytes, _hash_pair),
            hashes_per_window,
            np.minimum,
        )
        low, high = np.searchsorted(offsets, [begin + 1, begin + len(anchors)])
        text_offsets = offsets[low - 1 : high + 1]
        first = np.maximum(text_offsets[:-1] - begin, 0)
        end = np.minimum(text_offsets[1:] - begin - window + 1, len(anchors))
        windows = ranges(first, np.maximum(end - first, 0))
        is_start = run_start_mask(
            anchors[windows], lengths_to_row_indices(np.maximum(end - first, 0))
        )
        # Cap the fragment length, since periodic text can keep the same anchor indefinitely.
        starts = np.flatnonzero(positions_in_runs(is_start) % hashes_per_window == 0)
        positions = begin + windows[starts]
        ends = positions + np.diff(starts, append=len(windows)) + window - 1
        yield [anchors[windows[starts]].view(np.int64), positions, ends]


def _describe_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(
        batches, WINDOWS_PER_BATCH * min(64, window - anchor_bytes + 1)
    ):
        data, offsets = flatten_binary_array(chunk["text"])
        anchors, starts, ends = map(
            np.concatenate,
            zip(*_split_into_fragments(data, offsets, window, anchor_bytes)),
        )
        content = data.tobytes()
        fragments = [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        digests = b"".join(map(xxhash.xxh3_128_digest, fragments))
        # If a fragment has two equal windows, the overlap of all its windows also occurs earlier in the fragment.
        first_overlap_offsets = np.array(
            [fragment.find(fragment[-window:window]) for fragment in fragments]
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows),
                "copies": chunk["copies"].take(rows),
                "anchor": anchors,
                "digest": binary_array(
                    np.frombuffer(digests, np.uint8), 16 * np.arange(len(rows) + 1)
                ),
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "periodic": first_overlap_offsets < ends - starts - window,
            }
        )


def _candidates(
    texts: DataFrame, window: int, anchor_bytes: int, materialize: _Materializer
) -> DataFrame:
    """Return the locations of fragments whose anchor occurs more than once."""
    schema = "key binary, copies bigint, anchor bigint, digest binary, start int, length int, periodic boolean"
    describe = partial(_describe_fragments, window=window, anchor_bytes=anchor_bytes)
    with scratch_tables(texts.sparkSession) as materialize_temp:
        fragments = materialize_temp(map_batches(texts, describe, schema))
        is_repeated = (F.sum("copies") > 1) | F.bool_or("periodic")
        repeated_anchors = (
            fragments.groupBy("anchor")
            .agg(is_repeated.alias("recurs"))
            .filter("recurs")
        )
        return materialize(
            lookup(fragments, repeated_anchors, ["anchor"], "inner").drop(
                "periodic", "recurs"
            )
        )


def _to_sortable_bytes(value: Column, size: int) -> Column:
    """Encode an integer as `size` big-endian bytes, which sort in unsigned numeric order."""
    return F.unhex(F.lpad(F.hex(value), 2 * size, "0"))


def _location_key(key_col: str, start_col: str) -> Column:
    return F.concat(key_col, _to_sortable_bytes(F.col(start_col), 4))


def _evaluate_once(data: Column, use: Callable[[Column], Column]) -> Column:
    """Apply `use` to a binary value bound to a lambda variable. Spark would copy a plain column on every read."""
    return F.transform(F.array(data), lambda bound: use(bound))[0]


def _deduplicate_fragments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct fragment's `text`, read from its first occurrence, and its number of `copies`."""
    location = F.struct("key", "start", "length", "anchor")
    distinct = candidates.groupBy("digest").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    # Group to one row per text so that the join does not duplicate a long text for each of its fragments.
    fragments_by_text = distinct.groupBy("place.key").agg(
        F.collect_list(F.struct("digest", "copies", "place")).alias("wanted")
    )

    def extract_fragments(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda f: f.withField(
                "text", data.substr(f.place.start + 1, f.place.length)
            ),
        )

    extracted = (
        texts.dropDuplicates(["key"])
        .join(fragments_by_text, "key")
        .select(F.inline(_evaluate_once(F.col("text"), extract_fragments)))
    )
    key = _location_key("place.key", "place.start").alias("key")
    return extracted.select(
        key, "digest", "copies", "text", "place.anchor", "place.length"
    )


def _find_repeats_in_shard(shard: pa.Table, window: int, keep_first: bool) -> pa.Table:
    """Find the runs of repeated windows in each fragment. With `keep_first`, they apply to its first occurrence."""
    if keep_first:
        shard = shard.take(pc.sort_indices(shard["key"]))
    data, offsets = flatten_binary_array(shard["text"].combine_chunks())
    data = np.insert(data, offsets[1:], _SEPARATOR)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + 1)[:-1]
    weights = np.zeros(len(data), np.uint8)
    weights[ranges(starts, lengths - window + 1)] = np.minimum(
        shard["copies"], 2
    ).repeat(lengths - window + 1)

    suffixes = suffix_array(data)
    is_group_start = (permuted_lcp_array(data, suffixes) < window)[suffixes]
    is_shared = ~(is_group_start & np.append(is_group_start[1:], True))
    suffixes = suffixes[is_shared]
    group_starts = np.flatnonzero(is_group_start[is_shared])
    if keep_first:
        is_repeat = np.zeros(len(data), bool)
        is_repeat[suffixes] = True
        is_repeat[np.minimum.reduceat(suffixes, group_starts)] = False
    else:
        is_repeat = weights > 1
        is_repeated_group = (
            np.add.reduceat(weights[suffixes], group_starts, dtype=np.int32) > 1
        )
        is_repeat[suffixes] = is_repeated_group.repeat(
            np.diff(group_starts, append=len(suffixes))
        )

    first, end = (
        np.flatnonzero(np.diff(is_repeat & (weights > 0), prepend=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(starts, first, "right") - 1
    first = (first - starts[rows]).astype(np.int32)
    end = (end - starts[rows]).astype(np.int32)
    return pa.table(
        {
            "key": shard["key"].take(rows),
            "digest": shard["digest"].take(rows),
            "first": first,
            "end": end,
        }
    )


def _next_anchor_length(anchor_bytes: int, window: int) -> int:
    """Return the midpoint of the anchor and window lengths, or the window length once the anchor reaches 80% of it."""
    return (
        window if 5 * anchor_bytes >= 4 * window else (anchor_bytes + window + 1) // 2
    )


def _find_runs_in_fragments(
    fragments: DataFrame,
    window: int,
    anchor_bytes: int,
    keep_first: bool,
    materialize: _Materializer,
) -> DataFrame:
    """Return one row per run of repeated windows: the fragment's `key` and `digest`, and the run's `first` and `end`."""
    is_skewed = (F.col("size") > SHARD_BYTES) & F.lit(anchor_bytes < window)
    anchor_sizes = fragments.groupBy("anchor").agg(F.sum("length").alias("size"))
    # Aggregate all non-skewed anchors into a single row with a null anchor.
    skewed_anchor = F.when(is_skewed, F.col("anchor")).alias("anchor")
    sizes = materialize(
        anchor_sizes.groupBy(skewed_anchor).agg(F.sum("size").alias("size"))
    )
    non_skewed_bytes, num_skewed = sizes.agg(
        F.sum(F.when(F.isnull("anchor"), F.col("size"))), F.count("anchor")
    ).first()
    non_skewed = (
        lookup(fragments, sizes, ["anchor"], "left_anti") if num_skewed else fragments
    )
    shards = non_skewed.withColumn(
        "shard", shard_by_hash(shard_count(non_skewed_bytes, SHARD_BYTES), "anchor")
    ).drop("anchor", "length")
    search = partial(_find_repeats_in_shard, window=window, keep_first=keep_first)
    runs = materialize(
        map_shards(shards, search, "key binary, digest binary, first int, end int")
    )
    if not num_skewed:
        return runs
    skewed = materialize(
        lookup(fragments, sizes, ["anchor"], "left_semi").select(
            "key", "digest", "copies", "text"
        )
    )
    skewed_runs = _find_repeated_windows(
        skewed.drop("digest"),
        window,
        _next_anchor_length(anchor_bytes, window),
        keep_first,
        materialize,
    )
    runs_with_digest = materialize(
        skewed_runs.join(skewed.select("key", "digest"), "key")
    )
    return runs.union(
        runs_with_digest.select(
            "key", "digest", F.inline(F.arrays_zip("firsts", "ends"))
        )
    )


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    keep_first: bool,
    materialize: _Materializer,
) -> DataFrame:
    """Return the sorted `firsts` and `ends` of the maximal runs of repeated windows for each `key` that has repeats.

    Each text is weighted by `copies` and must be at least one window long. With `keep_first`, the
    first occurrence of a window, ordered by key and position, does not count as a repeat.
    """
    candidates = _candidates(texts, window, anchor_bytes, materialize)
    fragments = materialize(_deduplicate_fragments(candidates, texts))
    runs = _find_runs_in_fragments(
        fragments, window, anchor_bytes, keep_first, materialize
    )
    if keep_first:
        # These runs apply to a fragment's first occurrence. In later occurrences, every window is a repeat.
        full_runs = fragments.filter("copies > 1").selectExpr(
            "key", "digest", "0", f"length - {window - 1}", "false"
        )
        runs = (
            runs.withColumn("at_first", F.lit(True))
            .union(full_runs)
            .withColumnRenamed("key", "first_place")
        )
        is_first = _location_key("key", "start") == F.col("first_place")
        occurrence_runs = candidates.join(runs, "digest").filter(
            is_first == F.col("at_first")
        )
    else:
        occurrence_runs = candidates.join(runs.drop("key"), "digest")
    firsts, ends = (
        F.collect_set(F.col("start") + F.col(boundary)) for boundary in ("first", "end")
    )
    # Runs from different fragments never overlap, so adjacent runs are merged by dropping their shared boundary.
    return occurrence_runs.groupBy("key").agg(
        F.sort_array(F.array_except(firsts, ends)).alias("firsts"),
        F.sort_array(F.array_except(ends, firsts)).alias("ends"),
    )


def _runs_to_byte_spans(firsts: Column, ends: Column, window: int) -> Column:
    """Convert runs of windows to byte spans, merging spans that overlap or are adjacent."""
    starts = F.filter(
        firsts,
        lambda first, i: F.coalesce(first >= F.get(ends, i - 1) + window, F.lit(True)),
    )
    stops = F.filter(
        ends,
        lambda end, i: F.coalesce(F.get(firsts, i + 1) >= end + window, F.lit(True)),
    )
    return F.zip_with(
        starts,
        stops,
        lambda a, b: F.struct(a.alias("start"), (b + window - 1).alias("end")),
    )


def _with_spans(documents: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Return each document as a `row` struct alongside its repeated `spans`."""
    if min_bytes < 1:
        raise InvalidParameterError("a repeat needs at least one byte")
    unsigned_id = F.col("doc_id").cast("bigint").bitwiseXOR(-(1 << 63))
    # Include the text hash to distinguish different texts that share an id.
    key = F.concat(
        _to_sortable_bytes(unsigned_id, 8),
        _to_sortable_bytes(F.hash(as_bytes("text")), 4),
    ).alias("key")
    texts = select_texts(documents).filter(F.length("text") >= min_bytes)
    texts = texts.select(key, F.lit(1).cast("bigint").alias("copies"), "text")
    with scratch_tables(documents.sparkSession) as materialize:
        runs = _find_repeated_windows(
            texts, min_bytes, max(1, min(64, min_bytes // 3)), keep_first, materialize
        )
        spans = stored(
            runs.select(
                "key",
                _runs_to_byte_spans(F.col("firsts"), F.col("ends"), min_bytes).alias(
                    "spans"
                ),
            )
        )
    rows = drop_null_ids(documents).select(key, F.struct("*").alias("row"))
    return rows.join(spans, "key", "left").select(
        "row", F.coalesce("spans", F.array()).alias("spans")
    )


def _align_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in the direction of `step`."""
    offsets = [position + step * distance for distance in range(4)]
    boundaries = [
        F.when(~F.substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset)
        for offset in offsets
    ]
    return F.coalesce(*boundaries, position)


def _map_span_gaps(data: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(begin, end)` to each byte range before, between and after the row's `spans`."""
    return F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length(data)),
        func,
    )


def _remove_spans(data: Column, *, whole_characters: bool = False) -> Column:
    """Return the bytes outside the row's `spans`."""

    def extract_gap(begin: Column, end: Column) -> Column:
        if whole_characters:
            begin = _align_to_char_boundary(data, begin, 1)
            end = _align_to_char_boundary(data, end, -1)
        # The cast preserves the raw bytes, even for a partial UTF-8 character.
        return F.substring(data, begin + 1, end - begin).cast("string")

    return F.array_join(_map_span_gaps(data, extract_gap), "").cast("binary")


def find_repeats(
    documents: DataFrame, *, min_bytes: int = MIN_BYTES, keep_first: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, repeated UTF-8 byte `spans` (`start`, `end`) and remaining bytes (`kept`).

    A byte is repeated if it is part of a substring of `min_bytes` bytes that also occurs at another
    position in any document. Occurrences may overlap but never cross a document boundary. Every
    occurrence is marked, so no tie-breaking is needed. Duplicate rows count as separate occurrences.
    Texts that are null or shorter than `min_bytes` have no spans.

    With `keep_first`, the substring must also occur earlier, ordered by id and then position, so one
    occurrence of every passage is kept. Duplicate rows then do not count as preceding each other.
    """
    data = as_bytes("row.text")
    return _with_spans(select_texts(documents), min_bytes, keep_first).select(
        "row.doc_id",
        F.length(data).cast("bigint").alias("n_bytes"),
        "spans",
        _evaluate_once(data, _remove_spans).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = False,
    min_own_bytes: int = 1,
    before_cutting: Callable[[Column], Column] = as_bytes,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from the documents, including any partially covered characters.

    Documents without spans are unchanged. Others are dropped if only whitespace remains, or if every
    remaining segment is shorter than `min_own_bytes`. The `before_cutting` hook may overwrite bytes in
    the affected texts before the spans are removed, while the full context is still available.
    """
    has_spans = F.size("spans") > 0
    data = as_bytes("row.text")
    max_gap_bytes = F.array_max(_map_span_gaps(data, lambda begin, end: end - begin))
    rows = _with_spans(documents, min_bytes, keep_first).filter(
        ~has_spans | (max_gap_bytes >= min_own_bytes)
    )
    deduplicated_text = _evaluate_once(
        F.col("data"), partial(_remove_spans, whole_characters=True)
    ).cast("string")
    temp_col = f"cut_{uuid.uuid4().hex}"
    # The generator blocks predicate pushdown of the filter on the new text, which would evaluate the removal twice.
    new_text = F.explode(F.array(F.when(has_spans, deduplicated_text))).alias(temp_col)
    rows = (
        rows.withColumn("data", before_cutting(F.when(has_spans, data)))
        .select("row", new_text)
        .select("row.*", temp_col)
    )
    return with_text(
        rows.filter(F.isnull(temp_col) | F.col(temp_col).rlike(r"\S")), F.col(temp_col)
    ).drop(temp_col)
