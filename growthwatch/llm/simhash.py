"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

A document's fingerprint is the bitwise majority of its word shingle hashes, so similar texts have
fingerprints with a small Hamming distance. Fingerprints are deduplicated before comparison, and
`hamming_trie` finds the edges between the distinct ones.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.documents import drop_null_ids, select_texts
from growthwatch.llm.hamming_trie import find_spanning_edges
from growthwatch.llm.tasks import apply_to_texts
from growthwatch.operators.components import connected_components
from growthwatch.operators.joins import lookup
from growthwatch.storage.scratch import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(_fingerprint(text, shingle_words) for text in texts.to_pylist())
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    The text is split on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates, so a tie gives 0. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise InvalidParameterError("a shingle needs at least one word")
    return apply_to_texts(
        partial(_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. All texts without words fall into
    one group. Duplicate input rows are preserved in the output.
    """
    if not 0 <= max_distance < 64:
        raise InvalidParameterError("the distance must be from 0 to 63 bits")
    fingerprints = stored(
        select_texts(documents).select(
            "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    component_ids = (
        components.join(distinct, "fingerprint")
        .groupBy("component")
        .agg(F.min("first_id").alias("linked_id"))
    )
    groups = distinct.join(
        lookup(components, component_ids, ["component"]), "fingerprint", "left"
    )
    return lookup(fingerprints, groups, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        F.coalesce("linked_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, breaking ties by text in ascending order."""
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    aggregations = [
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    ]
    # Materialize this small set of ids so Spark has size statistics and can broadcast it instead of shuffling the text.
    duplicate_ids = stored(
        groups.groupBy("doc_id").agg(*aggregations).filter("NOT stays OR rows > 1")
    )
    rows = drop_null_ids(documents).select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    if not (tied_ids := duplicate_ids.filter("stays")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
        )
        tied_rows = lookup(rows, tied_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.withColumn("place", row_number).filter("place = 1").drop("place")
        )
    return deduplicated.select("row.*")
