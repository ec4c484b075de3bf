"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Nodes are traversed in pairs. The number of bits on which all leaves of one node differ from all leaves
of the other never decreases with depth, so a pair is pruned as soon as it exceeds `budget`, the maximum
Hamming distance.

To distribute the traversal, the 64 bits are split into more than `budget` blocks. By the pigeonhole
principle, linked fingerprints then match exactly on some combination of blocks. Each combination defines
a trie that branches on those blocks first, and the subtries below them are joined independently.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.arrays import iter_runs, run_start_mask
from growthwatch.llm.tasks import map_shards, shard_count, shard_by_hash
from growthwatch.operators.ordering import with_row_number
from growthwatch.storage.scratch import stored

# Larger subtries are split into branches of this many leaves, which are joined in separate tasks.
MAX_LEAVES = 50_000
# Blocks are added until the average subtrie has at most USUAL_LEAVES leaves, up to a limit of MAX_TRIES tries.
USUAL_LEAVES, MAX_TRIES = 64, 128
PAIRS_AT_A_TIME = 1 << 17

_SUBTRIE = ["trie", "root"]
_CELL = [*_SUBTRIE, "first_branch", "second_branch"]


class _TrieForest:
    """Path-compressed tries over runs of sorted, distinct keys.

    Node ids below `len(keys)` are leaves. Node `len(keys) + i` is the lowest common ancestor of keys `i` and `i + 1`.
    """

    def __init__(self, keys: np.ndarray, is_trie_start: np.ndarray) -> None:
        leaves = np.arange(len(keys))
        self.left, self.right, self.first, self.last = (
            np.tile(leaves, 2) for _ in range(4)
        )
        self.set_in_all = np.tile(keys, 2)
        self.set_in_any = np.tile(keys, 2)
        self.height = np.zeros(2 * len(keys), np.int8)
        splits = np.flatnonzero(~is_trie_start[1:])
        heights = np.searchsorted(
            np.uint64(1) << np.arange(64, dtype=np.uint64),
            keys[splits] ^ keys[splits + 1],
            "right",
        )
        height_order = np.argsort(heights)
        root_by_first = leaves.copy()
        root_by_last = leaves.copy()
        for height, rows in iter_runs(heights[height_order]):
            split = splits[height_order[rows]]
            node = len(keys) + split
            left = root_by_last[split]
            right = root_by_first[split + 1]
            self.height[node], self.left[node], self.right[node] = height, left, right
            self.first[node], self.last[node] = self.first[left], self.last[right]
            self.set_in_all[node] = self.set_in_all[left] & self.set_in_all[right]
            self.set_in_any[node] = self.set_in_any[left] | self.set_in_any[right]
            root_by_first[self.first[node]] = root_by_last[self.last[node]] = node
        self.roots = root_by_first[is_trie_start]

    def errors(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Count the bits on which every leaf under `a` differs from every leaf under `b` (a distance lower bound)."""
        return np.bitwise_count(
            self.set_in_all[a] & ~self.set_in_any[b]
            | self.set_in_all[b] & ~self.set_in_any[a]
        )

    def descend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the higher node of each pair, returning child pairs that cover the same leaf pairs."""
        self_paired, a, b = a[a == b], a[a != b], b[a != b]
        higher = np.where(self.height[a] >= self.height[b], a, b)
        other = a + b - higher
        left = self.left[self_paired]
        right = self.right[self_paired]
        return (
            np.concatenate([left, right, left, self.left[higher], self.right[higher]]),
            np.concatenate([left, right, right, other, other]),
        )


def _union_groups(components: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of each pair in place. A component's representative is its smallest member."""
    while (is_disjoint := components[a] != components[b]).any():
        a = components[a[is_disjoint]]
        b = components[b[is_disjoint]]
        np.minimum.at(components, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := components[components], components):
            components[:] = grandparents


def link_leaves(keys: np.ndarray, is_trie_start: np.ndarray, budget: int) -> np.ndarray:
    """Return, for each key, the index of the first key in its connected component within its trie.

    Node pairs whose leaves are all connected already are skipped, which avoids quadratic cost on
    dense clusters.
    """
    forest = _TrieForest(keys, is_trie_start)
    components = np.arange(len(keys))
    is_connected = forest.height == 0
    stack = [(forest.roots, forest.roots)]
    while stack:
        a, b = stack.pop()
        within_budget = forest.errors(a, b) <= budget
        a, b = a[within_budget], b[within_budget]
        is_unresolved = ~(
            is_connected[a]
            & is_connected[b]
            & (components[forest.first[a]] == components[forest.first[b]])
        )
        a, b = a[is_unresolved], b[is_unresolved]
        is_leaf_pair = np.maximum(a, b) < len(keys)
        if is_leaf_pair.any():
            _union_groups(components, a[is_leaf_pair], b[is_leaf_pair])
            run_ids = np.cumsum(run_start_mask(components))
            is_connected = run_ids[forest.first] == run_ids[forest.last]
        a, b = forest.descend(a[~is_leaf_pair], b[~is_leaf_pair])
        for start in reversed(range(0, len(a), PAIRS_AT_A_TIME)):
            stack.append(
                (a[start : start + PAIRS_AT_A_TIME], b[start : start + PAIRS_AT_A_TIME])
            )
    return components


def _link_shard(shard: pa.Table, budget: int) -> pa.Table:
    fingerprints = shard["fingerprint"].to_numpy()
    cell_keys = [shard[name].to_numpy() for name in _CELL]
    order = np.lexsort([fingerprints.view(np.uint64), *cell_keys])
    fingerprints = fingerprints[order]
    components = link_leaves(
        fingerprints.view(np.uint64),
        run_start_mask(*(key[order] for key in cell_keys)),
        budget,
    )
    non_roots = np.flatnonzero(components != np.arange(len(components)))
    return pa.table(
        {"a": fingerprints[non_roots], "b": fingerprints[components[non_roots]]}
    )


def root_masks(num_fingerprints: int, budget: int) -> list[int]:
    """Return a mask per trie of the bits it branches on first. Linked fingerprints match under at least one mask."""
    num_blocks = budget + 1
    while (
        num_fingerprints >> (64 * (num_blocks - budget) // num_blocks) > USUAL_LEAVES
        and math.comb(num_blocks + 1, budget) <= MAX_TRIES
    ):
        num_blocks += 1
    masks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, num_blocks - budget)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _assign_branch_pairs(leaves: DataFrame, budget: int) -> DataFrame:
    """Split subtries into branches and replicate each leaf to the pairs of its branch that are within `budget`."""
    numbered = with_row_number(leaves, "place", by=_SUBTRIE, order=["fingerprint"])
    leaves = stored(
        numbered.select(
            *leaves.columns, F.expr(f"(place - 1) div {MAX_LEAVES}").alias("branch")
        )
    )
    branches = leaves.groupBy(*_SUBTRIE, "branch").agg(
        F.bit_and("fingerprint"), F.bit_or("fingerprint")
    )
    first, second = (
        branches.toDF(*_SUBTRIE, f"{n}_branch", f"{n}_all", f"{n}_any")
        for n in ("first", "second")
    )
    min_distance = F.expr(
        "bit_count((first_all & ~second_any) | (second_all & ~first_any))"
    )
    pairs = first.join(second, _SUBTRIE).filter(
        (F.col("first_branch") <= F.col("second_branch")) & (min_distance <= budget)
    )
    branch = F.explode(F.array_distinct(F.array("first_branch", "second_branch")))
    return stored(
        leaves.join(pairs.select(*_CELL, branch.alias("branch")), [*_SUBTRIE, "branch"])
    )


def find_spanning_edges(fingerprints: DataFrame, budget: int) -> DataFrame:
    """Return spanning edges (`a`, `b`) over distinct `fingerprint` values.

    The edges form the same connected components as the set of all pairs within `budget`. There are
    never more edges than leaves, regardless of how many such pairs exist.
    """
    count = fingerprints.count()
    masks = root_masks(count, budget)
    roots = F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")) for mask in masks]
    )
    leaves = fingerprints.select(F.posexplode(roots).alias(*_SUBTRIE), "fingerprint")
    if (
        count <= MAX_LEAVES
        or leaves.groupBy(*_SUBTRIE)
        .count()
        .filter(F.col("count") > MAX_LEAVES)
        .isEmpty()
    ):
        cells = leaves.withColumns(
            {"first_branch": F.lit(0), "second_branch": F.lit(0)}
        )
        num_rows = count * len(masks)
    else:
        cells = _assign_branch_pairs(leaves, budget)
        num_rows = cells.count()
    sharded = cells.select(
        *_CELL,
        "fingerprint",
        shard_by_hash(shard_count(num_rows, MAX_LEAVES), *_CELL).alias("shard"),
    )
    return map_shards(
        sharded, partial(_link_shard, budget=budget), "a bigint, b bigint"
    )
