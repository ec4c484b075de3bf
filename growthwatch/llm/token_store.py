"""ORC storage for a tokenized corpus, sorted by document id.

    tokens/   doc_id, shard, offset, n_tokens, token_ids; one file per shard, range-partitioned by id
    shards/   shard, first_doc_id, last_doc_id, n_documents, n_tokens, start

ORC run-length encodes all integers. Stripes are read in parallel, and id lookups use column
statistics and Bloom filters to skip stripes and row groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthwatch.llm.arrays import flatten_binary_array, list_array
from growthwatch.llm.documents import select_texts
from growthwatch.llm.tasks import map_batches, text_chunks
from growthwatch.llm.tokenizing import CHUNK_BYTES, END_ID, ID_TYPE, encoder_for
from growthwatch.storage.folders import Folder

STRIPE_BYTES = 16 << 20
# Rows covered by each row index entry and Bloom filter. This is the minimum that ORC allows.
ROW_GROUP_SIZE = 1000
MAX_BROADCAST_BYTES = 16 << 20

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, start bigint"


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: bytes, end_id: int
) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for chunk in text_chunks(batches, CHUNK_BYTES):
        data, offsets = flatten_binary_array(
            encoder_for(tokenizer).encode(chunk["text"], end_id)
        )
        offsets //= ID_TYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shard": chunk["shard"],
                "offset": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": list_array(data.view("<i4"), offsets),
            }
        )
        base_offset += offsets[-1]


class TokenStore:
    """A tokenized corpus stored in one folder on any Spark-accessible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def _read(self, folder: Folder, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).orc(folder.path)

    def write(
        self,
        documents: DataFrame,
        tokenizer: bytes,
        *,
        end_id: int = END_ID,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> TokenStore:
        """Create the store atomically. Raise `FileExistsError` if it already exists.

        Each document ends with the EOS token `end_id`; an empty or null document has only that token.
        Rows with duplicate ids are all kept, sorted by text.
        """
        if self.folder.exists():
            raise FileExistsError(self.folder.path)
        # Sort before tokenizing, because range partitioning evaluates its input twice to sample the boundaries.
        sorted_df = (
            select_texts(documents)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        sharded_df = sorted_df.withColumn("shard", F.spark_partition_id())
        encoded_df = map_batches(
            sharded_df,
            lambda batches: _encode_shard(batches, tokenizer, end_id),
            _TOKENS_SCHEMA,
        )
        options = {
            "compression": "zstd",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": ROW_GROUP_SIZE,
            "orc.create.index": True,
            "orc.row.index.stride": ROW_GROUP_SIZE,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }

        def write_tables(staging_dir: Folder) -> None:
            encoded_df.write.options(**options).orc((staging_dir / "tokens").path)
            tokens_df = self._read(staging_dir / "tokens", _TOKENS_SCHEMA)
            shards_df = tokens_df.groupBy("shard").agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            # This unpartitioned window runs in a single task, but over only one row per file, not per document.
            start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
            shards_df.withColumn("start", start).write.orc(
                (staging_dir / "shards").path
            )

        self.folder.publish(write_tables)
        return self

    def shards(self) -> DataFrame:
        """Return each shard's id range, size and global token offset (`start`)."""
        return self._read(self.folder / "shards", _SHARDS_SCHEMA)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global token offset (`start`), `n_tokens` and `token_ids`."""
        offsets_df = self.shards().select("shard", "start")
        if (self.folder / "shards").size() <= MAX_BROADCAST_BYTES:
            offsets_df = F.broadcast(offsets_df)
        joined_df = self._read(self.folder / "tokens", _TOKENS_SCHEMA).join(
            offsets_df, "shard"
        )
        return joined_df.select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )

    def find(self, doc_ids: Sequence[int]) -> DataFrame:
        """Look up rows of `documents` by id. Only row groups that may contain a match are read."""
        return self.documents().filter(F.col("doc_id").isin(list(doc_ids)))
