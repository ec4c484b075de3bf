"""Distributed connected components for graphs that are too large for one machine.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). In each iteration, every node merges into the lowest-hash node among itself and
its neighbours. This shrinks the graph by a constant factor regardless of topology, so even a long
chain converges in a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.operators.joins import lookup
from growthwatch.storage.scratch import materialize, scratch_tables


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, ignoring direction."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `component` it merges into in this iteration."""
    ranked = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("rank"), F.col(col).alias("id"))
        for col in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("candidate")
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate.id", "candidate.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component ids, leaving unmapped nodes unchanged."""
    new_labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_new")
    )
    return (
        lookup(df, new_labels, [column])
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`a`, `b`) to another node.

    Each component is identified by one of its node ids.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        mappings: list[DataFrame] = []
        while not (edges := checkpoint(_deduplicate_edges(edges))).isEmpty():
            mappings.append(checkpoint(_assign_components(edges, seed=len(mappings))))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            )
        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "component", components)
        return materialize(components.select("node", "component"))
