"""Text tokenization using a Hugging Face `tokenizers` definition file.

Token ids are represented in Spark as binary values of little-endian unsigned 32-bit integers. Spark
transfers each value as a single buffer, and a data loader can read it with `numpy.frombuffer`.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from growthwatch.errors import MissingInputError
from growthwatch.llm.arrays import binary_array, bounded_slices, lengths_to_offsets
from growthwatch.llm.tasks import apply_to_texts
from growthwatch.llm.words import split_at_word_ends
from growthwatch.storage.folders import Folder

ID_TYPE = np.dtype("<u4")
END_ID = 1
# The word cache is scanned once per chunk, so chunks are larger here than elsewhere.
CHUNK_BYTES = 6 << 20
# A worker resets its word cache when it exceeds this size.
MAX_CACHE_BYTES = 96 << 20
_LIBRARY_CALL_BYTES = 1 << 16
_PROBE_TEXT = "It's one  Test, it's 2.50 or 1,000.\n\n  Ünïcode\u00a0 words\u3000 end... \nhere.,\n".encode()


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from a Spark-accessible folder, which defaults to `$TOKENIZER_DIR`.

    The content is a few megabytes regardless of corpus size and is sent to the executors, so they need no local copy.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if folder is None or not (Folder(spark, folder) / name).exists():
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return (Folder(spark, folder) / name).read_bytes()


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the output.

    Caching requires that tokens never cross word boundaries. If a probe text encodes differently
    when split into words, the encoder falls back to tokenizing whole texts. Special token strings
    are treated as ordinary text.
    """

    def __init__(self, definition: bytes, memory: int = MAX_CACHE_BYTES) -> None:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = memory
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        probe = pa.array([_PROBE_TEXT])
        self._goes_by_word = self._word_by_word(probe).equals(self._ask_library(probe))

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for row_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), _LIBRARY_CALL_BYTES
        ):
            strings = [
                text.decode(errors="replace")
                for text in texts[row_slice].to_numpy(zero_copy_only=False)
            ]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            lengths = np.fromiter(map(len, ids), np.int64)
            chunks.append(
                binary_array(
                    flat_ids.view(np.uint8),
                    lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                )
            )
        return pa.concat_arrays(chunks)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_at_word_ends(texts)
        word_indices = pc.index_in(self._remembered["word"], value_set=words.distinct)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words.distinct)), cache_hits)
        new_words = words.distinct.take(cache_misses)
        new_ids = self._ask_library(new_words)
        ids = pa.concat_arrays(
            [*self._remembered["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        ids = ids.take(np.argsort(np.append(cache_hits, cache_misses)))
        self._remembered = pa.concat_tables(
            [self._remembered, pa.table({"word": new_words, "ids": new_ids})]
        )
        if self._remembered.nbytes > self._memory:
            self._remembered = pa.table({"word": words.distinct, "ids": ids})
        return words.replaced_by(ids)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text as token ids followed by the EOS token `end_id`."""
        # Arrow would otherwise retain the peak allocation from earlier chunks.
        pa.default_memory_pool().release_unused()
        ids = (
            self._word_by_word(texts)
            if self._goes_by_word
            else self._ask_library(texts)
        )
        return pc.binary_join_element_wise(
            ids, np.array(end_id, ID_TYPE).tobytes(), b""
        )


@lru_cache(maxsize=1)
def encoder_for(definition: bytes, memory: int = MAX_CACHE_BYTES) -> CachingEncoder:
    """Return this worker process's cached encoder, which is reused across tasks."""
    return CachingEncoder(definition, memory)


def token_ids(text: Column | str, tokenizer: bytes, end_id: int = END_ID) -> Column:
    """Tokenize a text column into binary-packed ids followed by `end_id`. Null or empty text yields only `end_id`."""
    return apply_to_texts(
        lambda texts: encoder_for(tokenizer).encode(texts, end_id),
        text,
        "binary",
        CHUNK_BYTES,
    )
