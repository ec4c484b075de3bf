"""Exact k-NN search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into `m` segments, each with its own hash table. Step `s` probes the buckets of table
`s % m` at Hamming distance exactly `s // m` from the query's segment. Any code not found by step `s`
differs in more than `s` bits, so a query is complete as soon as its k-th best verified distance is at
most `s`.

Segments are about log2(number of codes) bits long, which keeps buckets small. Each table is partitioned
into *cells* by the leading bits of its segment, and a query is routed only to cells whose prefix is
within the search radius of its own. The radius grows each round. Only incomplete queries continue, each
with its current k-th best as a threshold, and tasks emit only codes that beat that threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_binary_array,
    flatten_list_array,
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
    iter_runs,
    fast_argsort,
    run_start_mask,
)
from growthwatch.llm.tasks import map_batches, shard_count
from growthwatch.llm.vector_search import (
    top_k_per_query,
    cogroup_in_blocks,
    deduplicate_by_id,
    validate_k,
    filter_valid_vectors,
)
from growthwatch.operators.joins import lookup
from growthwatch.storage.scratch import stored

# Upper bounds on the average number of codes per cell and the number of queries per block.
SHARD_ROWS, BLOCK_ROWS = 1 << 18, 1 << 16
PROBES_AT_A_TIME = 1 << 18

# Neighbours are packed as `distance << 32 | row`, so they sort by distance and then by row.
_NO_ROW = (1 << 32) - 1
_NO_ID = (1 << 63) - 1
_CELL = ["width", "cell"]
_POSTINGS = "width int, cell bigint, vec_id bigint, ids array<bigint>, codes binary"
_FOUND = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


@dataclass(frozen=True)
class Layout:
    """Index layout: the code length in `bits`, the number of `segments`, and the prefix length that identifies a cell."""

    bits: int
    segments: int
    cell_bits: int

    @classmethod
    def of(cls, width: int, rows: int) -> Layout:
        segments = shard_count(8 * width, max(8, rows.bit_length() + 1))
        cell_bits = max(1, (shard_count(rows, SHARD_ROWS) - 1).bit_length())
        return cls(8 * width, segments, min(cell_bits, 8 * width // segments))

    def bucket_bits(self, segment: int) -> int:
        """Return the number of segment bits after the cell prefix, which select a bucket within the cell."""
        return self._edge(segment + 1) - self._edge(segment) - self.cell_bits

    def _edge(self, segment: int) -> int:
        return segment * self.bits // self.segments

    def values(self, codes: np.ndarray, segment: int) -> np.ndarray:
        """Extract one segment of each code as an integer. `codes` has one row of bytes per code."""
        start = self._edge(segment)
        end = self._edge(segment + 1)
        values = np.zeros(len(codes), np.int64)
        for column in codes.T[start // 8 : (end + 7) // 8]:
            values = values << 8 | column
        return values >> (-end % 8) & (1 << end - start) - 1

    def cells(self, codes: np.ndarray, segment: int) -> np.ndarray:
        """Return each code's cell id in the segment's table. Cell ids are unique across tables."""
        return segment << self.cell_bits | self.values(
            codes, segment
        ) >> self.bucket_bits(segment)

    def first_steps(self, xor_codes: np.ndarray) -> np.ndarray:
        """Return the first search step that finds each code, given its XOR with the query."""
        distances = [
            np.bitwise_count(self.values(xor_codes, segment))
            for segment in range(self.segments)
        ]
        return (
            np.array(distances, np.int64).T * self.segments + np.arange(self.segments)
        ).min(axis=1)


@cache
def _bit_flip_masks(bits: int, count: int) -> np.ndarray:
    """Return all masks of width `bits` with exactly `count` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == count)


def _codes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_binary_array(pa.chunked_array(rows["code"]).combine_chunks())[
        0
    ].reshape(len(rows), -1)


def _words(codes: np.ndarray) -> np.ndarray:
    """Pack codes into 64-bit words, one row per word position, for fast distance verification."""
    return (
        np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))))
        .view(np.uint64)
        .T.copy()
    )


class _CellIndex:
    """The codes of a single cell, indexed by bucket."""

    def __init__(self, codes: np.ndarray, layout: Layout, number: int) -> None:
        self._codes = codes
        self._words = _words(codes)
        self._layout = layout
        self._number = number
        self._segment = number >> layout.cell_bits
        self._bits = layout.bucket_bits(self._segment)
        buckets = self._buckets(codes)
        self._rows, self._bounds = fast_argsort(buckets), lengths_to_offsets(
            np.bincount(buckets, minlength=1 << self._bits)
        )

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return self._layout.values(codes, self._segment) & (1 << self._bits) - 1

    def _candidates(
        self, query_buckets: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe each query bucket XOR each mask, yielding (query indices, candidate rows) in bounded batches."""
        for query_slice in bounded_slices(
            np.full(len(query_buckets), len(masks)), PROBES_AT_A_TIME
        ):
            buckets = (query_buckets[query_slice, None] ^ masks).ravel()
            starts = self._bounds[buckets]
            sizes = self._bounds[buckets + 1] - self._bounds[buckets]
            for chunk in bounded_slices(sizes, PROBES_AT_A_TIME):
                query_idx = query_slice.start + np.arange(
                    chunk.start, chunk.stop
                ) // len(masks)
                yield np.repeat(query_idx, sizes[chunk]), self._rows[
                    ranges(starts[chunk], sizes[chunk])
                ]

    def nearest(
        self, queries: np.ndarray, k: int, max_distances: np.ndarray, radii: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distance and row index matrices for each query's nearest codes within its maximum distance.

        Only codes first found in this cell, at one of `radii`, are included. The matrices have at most
        `k` columns, and missing neighbours have the row index `_NO_ROW`.
        """
        layout = self._layout
        query_buckets = self._buckets(queries)
        query_words = _words(queries)
        # The distance between the query's prefix and this cell's counts against the radius.
        prefix_distances = np.bitwise_count(
            layout.cells(queries, self._segment) ^ self._number
        )
        top_k = np.repeat(
            max_distances[:, None] << 32 | _NO_ROW, min(k, len(self._codes)), axis=1
        )
        for radius in radii:
            step = radius * layout.segments + self._segment
            for num_flips in range(min(radius, self._bits) + 1):
                active = np.flatnonzero(
                    (prefix_distances == radius - num_flips)
                    & (top_k[:, -1] >> 32 >= step)
                )
                for query_idx, rows in self._candidates(
                    query_buckets[active], _bit_flip_masks(self._bits, num_flips)
                ):
                    query_idx = active[query_idx]
                    xor_words = self._words.take(rows, axis=1) ^ query_words.take(
                        query_idx, axis=1
                    )
                    entries = (
                        np.bitwise_count(xor_words).sum(axis=0, dtype=np.int64) << 32
                        | rows
                    )
                    better = np.flatnonzero(entries < top_k[:, -1].take(query_idx))
                    unseen = better[
                        layout.first_steps(
                            self._codes[rows[better]] ^ queries[query_idx[better]]
                        )
                        == step
                    ]
                    _update_top_k(top_k, query_idx[unseen], entries[unseen])
        return top_k >> 32, top_k & _NO_ROW


def _update_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, entries: np.ndarray
) -> None:
    affected, k = np.unique(query_idx), top_k.shape[1]
    query_idx = np.append(query_idx, np.repeat(affected, k))
    entries = np.append(entries, top_k[affected])
    order = np.lexsort([entries, query_idx])
    top_k[affected] = entries[order][
        positions_in_runs(run_start_mask(query_idx[order])) < k
    ].reshape(-1, k)


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    layouts: Mapping[int, Layout],
    radii: range,
    k: int,
) -> pa.Table:
    vec_ids, _ = flatten_list_array(shard["ids"].combine_chunks())
    id_order = vec_ids.argsort()
    codes = flatten_binary_array(shard["codes"].combine_chunks())[0].reshape(
        len(vec_ids), -1
    )
    index = _CellIndex(
        codes[id_order], layouts[shard["width"][0].as_py()], shard["cell"][0].as_py()
    )
    # Deduplicate query codes so that each is searched only once.
    encoded = block["code"].combine_chunks().dictionary_encode()
    queries = _codes(pa.table({"code": encoded.dictionary}))
    inverse_idx = encoded.indices.to_numpy()
    kth_distances = block["kth_distance"].to_numpy()
    kth_ids = block["kth_id"].to_numpy()
    max_distances = np.zeros(len(queries), np.int64)
    np.maximum.at(max_distances, inverse_idx, kth_distances)
    distances, neighbour_rows = (
        matrix[inverse_idx]
        for matrix in index.nearest(queries, k, max_distances, radii)
    )
    query_idx, ranks = np.nonzero(neighbour_rows != _NO_ROW)
    ids = vec_ids[id_order[neighbour_rows[query_idx, ranks]]]
    distances = distances[query_idx, ranks]
    neighbours = pa.table(
        {"query_id": block["vec_id"].take(query_idx), "vec_id": ids, "score": distances}
    )
    return neighbours.filter(
        distances < kth_distances[query_idx] + (ids <= kth_ids[query_idx])
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about `SHARD_ROWS` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= SHARD_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_width(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[int, Layout]
) -> Iterator[tuple]:
    """Yield (rows, codes, layout) grouped by code width, skipping widths that have no layout."""
    for batch in (batch.sort_by("width") for batch in _coalesce_batches(batches)):
        for width, rows in iter_runs(batch["width"].to_numpy()):
            if width in layouts:
                yield batch[rows], _codes(batch[rows]), layouts[width]


def _build_postings(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[int, Layout], most: int
) -> Iterator[pa.RecordBatch]:
    """Assign each code to its cell in every table, packing up to `most` per row to reduce each round's shuffle cost."""
    for rows, codes, layout in _group_by_width(batches, layouts):
        for segment in range(layout.segments):
            order = fast_argsort(cells := layout.cells(codes, segment))
            starts = np.flatnonzero(
                positions_in_runs(run_start_mask(cells[order])) % most == 0
            )
            ids = rows["vec_id"].to_numpy()[order]
            offsets = np.append(starts, len(order))
            key_columns = {
                "width": rows["width"][: len(starts)],
                "cell": cells[order[starts]],
                "vec_id": ids[starts],
            }
            packed = binary_array(codes[order].ravel(), offsets * codes.shape[1])
            yield pa.record_batch(
                {**key_columns, "ids": list_array(ids, offsets), "codes": packed}
            )


def _route_queries(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[int, Layout], radii: range
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every cell that could still contain a better neighbour at one of `radii`."""
    for queries, codes, layout in _group_by_width(batches, layouts):
        max_distances = queries["kth_distance"].to_numpy()
        for segment in range(layout.segments):
            cells = layout.cells(codes, segment)
            max_radii = (max_distances - segment) // layout.segments
            for num_flips in range(
                max(0, radii[0] - layout.bucket_bits(segment)),
                min(radii[-1], layout.cell_bits) + 1,
            ):
                active = np.flatnonzero(max_radii >= max(num_flips, radii[0]))
                masks = _bit_flip_masks(layout.cell_bits, num_flips)
                for chunk in bounded_slices(
                    np.full(len(active), len(masks)), PROBES_AT_A_TIME
                ):
                    target_cells = pa.array(
                        (cells[active[chunk], None] ^ masks).ravel()
                    )
                    yield queries.take(active[chunk].repeat(len(masks))).append_column(
                        "cell", target_cells
                    )


def _with_kth_best(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add the `kth_distance` and `kth_id` thresholds. Queries with fewer than `k` results so far accept any code."""
    kth = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score", "vec_id AS kth_id"
    )
    return queries.join(kth, "vec_id", "left").select(
        *queries.columns,
        F.coalesce("score", 8 * F.col("width")).cast("bigint").alias("kth_distance"),
        F.coalesce("kth_id", F.lit(_NO_ID)).alias("kth_id"),
    )


def _search_in_rounds(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    # Build one layout per code width.
    layouts = {
        width: Layout.of(width, count)
        for width, count in rows.groupBy("width").count().collect()
    }
    postings = stored(
        map_batches(
            rows,
            partial(_build_postings, layouts=layouts, most=shard_count(SHARD_ROWS, 64)),
            _POSTINGS,
        )
    )
    # Split oversized cells into parts to handle skew from clusters of similar codes.
    cells = stored(
        postings.groupBy(*_CELL).agg(
            F.ceil(F.sum(F.size("ids")) / (2 * SHARD_ROWS)).alias("parts")
        )
    )
    shards = lookup(postings, cells, _CELL, "inner").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts")
    )

    top_k = queries.selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score"
    ).filter(F.lit(False))
    # If radius 1 already covers every cell, including radius 2 needs no extra query replication.
    is_small = all(layout.cell_bits == 1 for layout in layouts.values())
    bounded_queries = _with_kth_best(queries, top_k, k)
    radii = range(3 if is_small else 2)
    while radii:
        route = partial(_route_queries, layouts=layouts, radii=radii)
        routed = map_batches(
            bounded_queries, route, f"{bounded_queries.schema.toDDL()}, cell bigint"
        )
        probes = lookup(routed, cells, _CELL, "inner").withColumn(
            "part", F.explode(F.expr("sequence(0L, parts - 1)"))
        )
        # Fetch one extra neighbour, because the results may include the query itself.
        search = partial(_search_shard, layouts=layouts, radii=radii, k=k + 1)
        inputs = shards.drop("parts"), probes.drop("parts")
        candidates = cogroup_in_blocks(
            *inputs, search, _FOUND, by=[*_CELL, "part"], block_rows=BLOCK_ROWS
        )
        top_k = stored(
            top_k_per_query(
                top_k.drop("rank").union(candidates.filter("query_id <> vec_id")), k
            )
        )
        bounded_queries = _with_kth_best(queries, top_k, k)
        max_distances = dict(
            bounded_queries.groupBy("width").agg(F.max("kth_distance")).collect()
        )
        max_radius = max(
            (
                max_distances.get(width, 0) // layout.segments
                for width, layout in layouts.items()
            ),
            default=0,
        )
        radii = range(radii.stop, min(max_radius, 2 * radii[-1]) + 1)
    return top_k


def compute_sign_codes(embeddings: DataFrame) -> DataFrame:
    """Return the `vec_id` and binary `code` of each valid vector, with a bit set for each positive component."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_list_array(batch["embedding"])
            byte_offsets = lengths_to_offsets((np.diff(offsets) + 7) // 8)
            bits = np.zeros(8 * byte_offsets[-1], bool)
            bits[ranges(8 * byte_offsets[:-1], np.diff(offsets))] = values > 0
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "code": binary_array(np.packbits(bits), byte_offsets),
                }
            )

    return map_batches(
        filter_valid_vectors(embeddings), encode, "vec_id bigint, code binary"
    )


def find_nearest_codes(
    codes: DataFrame, queries: DataFrame, *, k: int = 10
) -> DataFrame:
    """Return each query's `k` nearest codes as `query_id`, 1-based `rank`, `vec_id` and Hamming `distance`.

    Both inputs have `vec_id` and a binary `code`. A query's own id is excluded, ties are broken by the
    smaller id, and fewer than `k` rows are returned if there are not enough candidates. Only codes of
    the same length are compared. Null and empty codes are ignored, and rows are deduplicated by id,
    keeping the smallest code.
    """
    validate_k(k)

    def prepare_codes(df: DataFrame) -> DataFrame:
        rows = (
            df.select(F.col("vec_id").cast("bigint"), "code")
            .dropna()
            .filter(F.length("code") > 0)
        )
        return deduplicate_by_id(rows, "code").withColumn("width", F.length("code"))

    # Among rows with the same code, only the k + 1 smallest ids can appear in any result.
    row_number = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    rows = (
        prepare_codes(codes)
        .withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )
    neighbours = _search_in_rounds(stored(rows), stored(prepare_codes(queries)), k)
    return neighbours.select(
        "query_id", "rank", "vec_id", F.col("score").cast("int").alias("distance")
    )
