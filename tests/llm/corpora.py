"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    " three little words\n",
    "ÄÖÜ İstanbul ΣΟΦΟΣ straße, naïve\u0301 \u0301cafe.",
    "no\u00a0break \u00a0 and\u3000 wide\u2003\n spaces\u0085 here\x1c \x00nul",
    "日本語のテキスト。 😀😀 👩\u200d👧 \ufffd",
    "It's 2.50, they'll say... <|endoftext|> x.,y a'.'s",
    "a" * 3000,
    "line\r\nline\n\n\n   \n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "shard",
    "place",
    "spans",
    "score",
    "fingerprint",
    "start",
    "copies",
    "count",
    "a.b",
]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences that mix random pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren su ta vel or an is ber ü".split()

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that for with".split())
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            [""] * 12 + [",", ".", ".\n"]
        )

    return " ".join(random_word() for _ in range(num_words))


def make_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence[int | None] | None = None
) -> DataFrame:
    """A table of documents that also has a row without an id, and columns with clashing names."""
    rows = [
        *zip(range(len(texts)) if ids is None else ids, texts),
        (None, "a row without an id"),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_embeddings_df(
    spark: SparkSession, vectors: Sequence, ids: Sequence[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(vectors)) if ids is None else ids, vectors))
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").coalesce(
        3
    )
    return df.withColumns(
        {name: F.lit(name) for name in ("prefix", "width", "shard", "block", "code")}
    )
