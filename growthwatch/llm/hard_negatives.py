"""Mine (anchor, positive, hard negative) triplets for contrastive training.

The most informative negatives have a different label but score nearly as high as the positive. Rows
that score as high or higher are more likely mislabelled, so negatives are drawn from a score window
below each positive's score (Moreira et al., NV-Retriever, 2024).

Two passes of `threshold_join` find the exact positives and negatives. Positives are searched only in
the shards that contain the anchor's label; a large label spans many shards. For negatives, rows are
range-partitioned by descending norm and then by id hash, so neither a large label nor many duplicate
vectors can skew a task.

Those shards are searched in waves of increasing size. Once a window is full, its lowest score becomes
the threshold for the next wave, and an anchor is pruned when the remaining norms cannot reach it.
If all norms are equal, every anchor still probes every shard, but only better candidates are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.llm.tasks import shard_count, shard_by_hash
from growthwatch.llm.threshold_join import top_k_per_window, fill_windows
from growthwatch.llm.vector_search import deduplicate_by_id, balanced_partition_size
from growthwatch.operators.joins import lookup
from growthwatch.storage.scratch import stored

# Approximate maximum number of vector components per shard of rows or block of anchors.
SHARD_VALUES = 1 << 22
# Labels are split into parts of this fraction of a shard to keep shards balanced.
LABEL_PART = 0.25
# Number of shards in the first wave, and the factor by which each later wave grows the total searched.
WAVE_GROWTH = 4
_LARGEST_SCORE = 2**63 - 1
# Norms are doubles, so bounds derived from them are widened to cover floating-point error.
_NORM_MARGIN = 1 + 1e-6


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of same-label rows to pair with each anchor.
        negatives: Number of negatives per anchor-positive pair.
        min_percent: Minimum score of a negative, as a percentage of the positive's score.
        max_percent: Maximum score of a negative, as a percentage of the positive's score.
        scale: Quantization factor. Components are multiplied by it and rounded down, so all scores are exact.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or self.scale <= 0
            or self.min_percent > self.max_percent
        ):
            raise InvalidParameterError(
                "counts and scale must be positive, and the percentages must be in rising order"
            )


def _quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id`, `label`, the quantized `vector` and its squared norm (`square`) for valid, deduplicated rows."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    row = F.struct(
        F.col("label").cast("bigint").alias("label"), vector.alias("vector")
    ).alias("row")
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    squared_norm = F.aggregate(
        "row.vector", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    deduplicated = deduplicate_by_id(
        valid_rows.select(F.col("vec_id").cast("bigint"), row), "row"
    )
    return deduplicated.select("vec_id", "row.*", squared_norm.alias("square"))


def _count_and_width(rows: DataFrame, anchors: DataFrame) -> tuple[int, int]:
    """Return the row count and maximum vector dimension. Raise `InvalidParameterError` if scores could overflow."""
    combined = rows.withColumn("is_row", F.lit(True)).unionByName(
        anchors, allowMissingColumns=True
    )
    num_rows, max_dim, max_squared_norm = combined.agg(
        F.count("is_row"), F.max(F.size("vector")), F.max("square")
    ).first()
    if (max_squared_norm or 0) > _LARGEST_SCORE / 2:
        raise InvalidParameterError(
            "the scores of these vectors do not fit 64 bits; use a smaller scale"
        )
    return num_rows, max_dim or 1


def _find_positives(
    rows: DataFrame, anchors: DataFrame, shards: int, shard_rows: int, **kwargs: int
) -> DataFrame:
    """Find each anchor's top-scoring rows with the same label. A label spans consecutive shards, starting at its hash."""
    num_parts = F.least(
        F.ceil(F.count("*") / (LABEL_PART * shard_rows)), F.lit(shards)
    ).alias("parts")
    label_parts = rows.groupBy("label").agg(num_parts)

    def assign_shards(df: DataFrame, part: Column) -> DataFrame:
        shard = (shard_by_hash(shards, "label") + F.col("part")) % shards
        salted = lookup(df, label_parts, ["label"], "inner").withColumn("part", part)
        return salted.select(*df.columns, shard.alias("shard"))

    unbounded_window = {
        "lows": F.array(F.lit(-_LARGEST_SCORE)),
        "highs": F.array(F.lit(_LARGEST_SCORE)),
    }
    probes = assign_shards(
        anchors.withColumns(unbounded_window),
        F.explode(F.expr("sequence(0L, parts - 1)")),
    )
    return fill_windows(
        assign_shards(rows, F.pmod(F.xxhash64("vec_id"), "parts")),
        probes,
        same_label=True,
        **kwargs,
    )


def _window_bounds(percent: int, rounding: str) -> Column:
    """Compute the given percentage of each positive's score, rounded and clamped to a bigint."""
    rounded = f"{rounding}(CAST(positive.score AS DECIMAL(19)) * {int(percent)} * 0.01)"
    clamped = f"bigint(greatest(least({rounded}, {_LARGEST_SCORE}), -{_LARGEST_SCORE}))"
    return F.expr(f"transform(positives, positive -> {clamped})")


def _tighten_lower_bounds(anchors: DataFrame, top_k: DataFrame, size: int) -> DataFrame:
    """Raise each full window's lower bound to its last row's score (inclusive, as a tie may still displace that row)."""
    last_scores = F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias(
        "last_scores"
    )
    full_windows = (
        top_k.filter(F.col("rank") == size)
        .groupBy(F.col("query_id").alias("vec_id"))
        .agg(last_scores)
    )
    lows = F.expr(
        "transform(lows, (low, place) -> coalesce(try_element_at(last_scores, bigint(place)), low))"
    )
    return (
        anchors.join(full_windows, "vec_id", "left")
        .withColumn("lows", lows)
        .drop("last_scores")
    )


def _find_negatives(
    rows: DataFrame, anchors: DataFrame, shards: int, *, size: int, block_rows: int
) -> DataFrame:
    """Find the top-scoring rows with a different label in each of an anchor's score windows."""
    by_norm = rows.repartitionByRange(shards, F.desc("square"), F.xxhash64("vec_id"))
    # Spark samples the data to pick range boundaries, so materialize the shards to keep them stable.
    rows = stored(by_norm.withColumn("shard", F.spark_partition_id().cast("bigint")))

    def search_wave(queries: DataFrame, start: int, end: int) -> DataFrame:
        wave_rows = rows.filter(F.col("shard").between(start, end - 1))
        (max_squared_norm,) = wave_rows.agg(F.max("square")).first()
        max_score = F.sqrt(F.col("square") * (max_squared_norm or 0.0)) * _NORM_MARGIN
        is_feasible = F.zip_with(
            "lows", "highs", lambda low, high: (low <= high) & (low <= max_score)
        )
        shard_ids = F.explode(F.expr(f"sequence({start}L, {min(end, shards) - 1}L)"))
        probes = queries.filter(F.array_contains(is_feasible, True)).withColumn(
            "shard", shard_ids
        )
        return fill_windows(
            wave_rows, probes, same_label=False, size=size, block_rows=block_rows
        )

    top_k = search_wave(anchors, 0, WAVE_GROWTH)
    next_shard = WAVE_GROWTH
    while next_shard < shards:
        top_k = stored(top_k)
        candidates = search_wave(
            _tighten_lower_bounds(anchors, top_k, size),
            next_shard,
            next_shard * WAVE_GROWTH,
        )
        top_k = top_k_per_window(top_k.union(candidates), size)
        next_shard = next_shard * WAVE_GROWTH
    return top_k


def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, rule: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top-scoring negatives for each anchor-positive pair, within the score window set by `rule`.

    Both inputs have `vec_id`, an integer `label` and `embedding`. The result has `anchor_id`,
    `positive_id`, the negative's 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.
    Scores are inner products of the quantized vectors, with missing components treated as 0. Rows are
    ranked by descending score, with ties broken by the smaller id. Pairs with an empty window are omitted.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored.
    Rows are deduplicated by id, keeping the smallest by label and then vector.
    """
    rows, anchors = (
        stored(_quantize_embeddings(df, rule.scale)) for df in (embeddings, anchors)
    )
    num_rows, max_dim = _count_and_width(rows, anchors)
    block_rows = max(1, SHARD_VALUES // max_dim)
    shard_rows = balanced_partition_size(num_rows, block_rows)
    num_shards = shard_count(num_rows, shard_rows)

    positives = _find_positives(
        rows,
        anchors,
        num_shards,
        shard_rows,
        size=rule.positives,
        block_rows=block_rows,
    )
    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    ).alias("positives")
    paired = stored(
        anchors.join(
            positives.groupBy(F.col("query_id").alias("vec_id")).agg(sorted_positives),
            "vec_id",
        )
    )

    windows = {
        "lows": _window_bounds(rule.min_percent, "ceil"),
        "highs": _window_bounds(rule.max_percent, "floor"),
    }
    queries = paired.withColumns(windows).drop("positives")
    negatives = _find_negatives(
        rows, queries, num_shards, size=rule.negatives, block_rows=block_rows
    )
    return negatives.join(
        paired.selectExpr("vec_id AS query_id", "positives"), "query_id"
    ).selectExpr(
        "query_id AS anchor_id",
        "positives[int(window)].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[int(window)].score AS positive_score",
        "score AS negative_score",
    )
