"""Reports that run each operator on a full table with standard parameters, in a format that is easy to compare.

`source` is a folder containing the Parquet tables `documents`, `conversations`, `embeddings` and `pages`.
Large outputs such as texts and token ids are reported as digests, so that results can be compared across
runs or implementations.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.llm.arrays import flatten_list_array
from growthwatch.llm.bpe import bpe_decode, bpe_encode
from growthwatch.llm.credentials import scan_credentials
from growthwatch.llm.documents import read_table, select_texts
from growthwatch.llm.hamming_search import find_nearest_codes, compute_sign_codes
from growthwatch.llm.hard_negatives import mine_hard_negatives
from growthwatch.llm.kneser_ney import LanguageModel
from growthwatch.llm.packing import SequenceLimits, pack_conversations, pack_documents
from growthwatch.llm.periodic_runs import find_periodic_runs, summarise_runs
from growthwatch.llm.permutation_index import PermutationIndex
from growthwatch.llm.quality import classify_quality
from growthwatch.llm.repeats import find_repeats
from growthwatch.llm.simhash import find_near_duplicate_groups
from growthwatch.llm.token_store import TokenStore
from growthwatch.llm.tokenizing import read_vocabulary
from growthwatch.llm.warc import index_captures, read_records, write_archives
from growthwatch.storage.scratch import new_temporary_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Any of these limits can be the binding constraint for conversations of about 1,000 mostly assistant tokens.
CONVERSATION_LIMITS = SequenceLimits(tokens=4096, segments=5, loss_tokens=3328)


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality classifier on the corpus and return each document's score and `keep` flag."""
    return classify_quality(read_table(spark, source, "documents"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the sequence and offset of each piece."""
    tokenizer = read_vocabulary(spark, BYTE_TOKENIZER, tokenizer_folder)
    packed_df = pack_documents(read_table(spark, source, "documents"), tokenizer)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack conversations under token, segment and assistant-token limits and return their sequences and offsets."""
    tokenizer = read_vocabulary(spark, BYTE_TOKENIZER, tokenizer_folder)
    packed_df = pack_conversations(
        read_table(spark, source, "conversations"), tokenizer, CONVERSATION_LIMITS
    )
    conv_id = F.col("example_id").alias("conv_id")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        conv_id, "start", "length", "loss_tokens", checksum, "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte count in repeated spans of at least 200 bytes, and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return find_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def credential_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence findings, and all findings as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("parts", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_credentials(read_table(spark, source, "documents")).select(
        "doc_id",
        *map(count_spans, ["assign", "access", "hex"]),
        F.sha2(format_spans(F.filter("parts", lambda span: span.is_strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("parts")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, source: str, model_folder: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on 6/7 of them and persisted to `model_folder` if given."""
    documents = read_table(spark, source, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model_folder = model_folder or (new_temporary_folder(spark) / "model").path
    model = LanguageModel.train(documents.filter(~held_out), model_folder)
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _checksums(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_list_array(lists)
    return pa.array(
        [zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)],
        pa.int64(),
    )


def stored_token_ids(
    spark: SparkSession,
    source: str,
    tokenizer_folder: str | None = None,
    store_folder: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store (temporary unless `store_folder` is given) and report its contents."""
    store = TokenStore(
        spark, store_folder or (new_temporary_folder(spark) / "store").path
    )
    store.write(
        read_table(spark, source, "documents"),
        read_vocabulary(spark, WORD_TOKENIZER, tokenizer_folder),
    )
    checksum = F.arrow_udf(_checksums, "bigint")("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the bytes they decode to."""
    ranks = read_vocabulary(spark, BYTE_RANKS, tokenizer_folder)
    encoded_df = select_texts(read_table(spark, source, "documents")).select(
        "doc_id", bpe_encode("text", ranks).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe_decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def nearest_sign_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact 10 nearest neighbours by sign-bit Hamming distance for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    return find_nearest_codes(
        compute_sign_codes(embeddings),
        compute_sign_codes(embeddings.filter(F.col("vec_id") % 20 == 0)),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Search a permutation index of all vectors for the 10 nearest neighbours of each `vec_id` divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def looping_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's periodic run count, its most repeated run, and digests of its runs and collapsed text."""
    return summarise_runs(find_periodic_runs(read_table(spark, source, "documents")))


def training_triples(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five positives, with three hard negatives each, for each `vec_id` divisible by 50."""
    embeddings = read_table(spark, source, "embeddings")
    return mine_hard_negatives(embeddings, embeddings.filter(F.col("vec_id") % 50 == 0))


def archived_pages(
    spark: SparkSession, source: str, archive_folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files (temporary unless `archive_folder` is given) and report their contents."""
    archive_folder = archive_folder or (new_temporary_folder(spark) / "archives").path
    write_archives(read_table(spark, source, "pages"), archive_folder)
    captures = index_captures(read_records(spark, archive_folder))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
