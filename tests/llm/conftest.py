from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from growthwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from growthwatch.llm.tokenizing import read_vocabulary


@pytest.fixture(scope="session")
def sample_texts(sample_books: str) -> dict[int, str]:
    table = pq.read_table(Path(sample_books, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_tokenizer(spark) -> bytes:
    return read_vocabulary(spark, BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer(spark) -> bytes:
    return read_vocabulary(spark, WORD_TOKENIZER)
