from __future__ import annotations

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from growthwatch.llm import repeats
from growthwatch.llm.tasks import map_shards


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeat_search_peak_memory_is_under_50x_shard_size(keep_first):
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (1000, 400), np.uint8
    )
    letters[-1, 100:350] = letters[0, :250]
    letters[-1, 350] = ord("!")
    keys = [b"%03d" % i for i in range(len(letters))]
    shard = pa.table(
        {
            "key": keys,
            "digest": keys,
            "copies": [1] * len(keys),
            "text": list(map(bytes, letters)),
        }
    )
    tracemalloc.start()
    try:
        runs = repeats._find_repeats_in_shard(shard, 200, keep_first)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = (
        [(b"999", 100, 151)] if keep_first else [(b"000", 0, 51), (b"999", 100, 151)]
    )
    assert [
        (run["key"], run["first"], run["end"]) for run in runs.to_pylist()
    ] == expected
    assert peak_bytes < 50 * letters.size


def test_worker_releases_memory_between_shards(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    retained_arrays = []

    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    def process_shard(shard):
        start_rss_mb = get_rss_mb()
        arrays = [np.ones(1 << 16, np.uint8) for _ in range(2048)]
        # Retain a few arrays to fragment the heap so that it cannot shrink automatically.
        retained_arrays.extend(arrays[63::64])
        return pa.table(
            {
                "shard": shard["shard"],
                "at_start": [start_rss_mb],
                "at_peak": [get_rss_mb()],
            }
        )

    shards_df = spark.range(2).select(F.col("id").alias("shard"))
    first, second = sorted(
        map_shards(
            shards_df, process_shard, "shard int, at_start bigint, at_peak bigint"
        ).collect()
    )
    assert second.at_start < first.at_peak - 100
