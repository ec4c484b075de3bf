"""Build suffix arrays and longest common prefix (LCP) arrays for a single shard of text.

Suffixes are sorted with SA-IS induced sorting (Nong, Zhang and Chan, DCC 2009). The scans are vectorized
with NumPy by processing one block of already filled slots at a time. The permuted LCP array is
computed from its irreducible values (Kärkkäinen, Manzini and Puglisi, CPM 2009).
"""

from __future__ import annotations

import numpy as np

from growthwatch.llm.arrays import lengths_to_offsets, run_start_mask

_EMPTY = -1
_MIN_LOOKAHEAD = 512
# Maximum positions scanned at a time, so that temporary arrays do not grow with the text.
_MAX_BLOCK = 1 << 16


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes (those smaller than the next suffix). The final sentinel is S-type."""
    is_s = np.append(text[:-1] < text[1:], True)
    # Within a run of equal symbols, every suffix has the same type as the last one.
    tied = np.flatnonzero(text[:-1] == text[1:])
    run_ends = tied[np.diff(tied, append=len(text) + 1) > 1] + 1
    is_s[tied] = is_s[run_ends[run_ends.searchsorted(tied)]]
    return is_s


class _InducedSorter:
    """Induces the order of one suffix type (L or S) from sorted seeds, the suffixes that follow each run of that type.

    Each symbol's bucket holds its suffixes of the target type, then its seeds. Buckets are scanned in order,
    and each suffix's predecessor, if it has the target type, goes into the next free slot of its own bucket.
    """

    def __init__(
        self, text: np.ndarray, is_target: np.ndarray, alphabet_size: int
    ) -> None:
        sizes = np.bincount(text.compress(is_target), minlength=alphabet_size)
        seed_sizes = np.bincount(
            text[1:].compress(is_target[:-1] & ~is_target[1:]), minlength=alphabet_size
        )
        self._first_slots = lengths_to_offsets(sizes + seed_sizes)
        self._is_seed = np.repeat(
            np.tile([False, True], alphabet_size),
            np.column_stack([sizes, seed_sizes]).ravel(),
        )
        self._bucket_before = np.full(len(text), _EMPTY, text.dtype)
        self._bucket_before[1:] += (text[:-1] + 1) * is_target[:-1]
        # Suffixes in singleton buckets can be placed up front, which allows longer blocks.
        self._alone = np.flatnonzero((sizes == 1)[text] & is_target)
        self._alone_slots = self._first_slots[text[self._alone]]
        self._bucket_before[self._alone + 1] = _EMPTY
        self.sizes = sizes

    def sort(self, seeds: np.ndarray) -> np.ndarray:
        slots = np.full(len(self._is_seed), _EMPTY, np.int32)
        slots[self._alone_slots], slots[self._is_seed] = self._alone, seeds
        bucket_heads = self._first_slots[:-1].copy()
        steps = np.arange(min(len(slots), _MAX_BLOCK))
        scanned, lookahead = 0, _MIN_LOOKAHEAD
        while scanned < len(slots):
            block = slots[scanned : scanned + min(lookahead, _MAX_BLOCK)]
            if block[gap := block.argmin()] == _EMPTY:
                block = block[:gap]
            scanned = scanned + len(block)
            lookahead = max(_MIN_LOOKAHEAD, 4 * len(block))
            buckets = self._bucket_before.take(block)
            (inducing,) = (buckets != _EMPTY).nonzero()
            buckets = buckets[inducing]
            order = buckets.argsort(kind="stable")
            if len(buckets) > len(bucket_heads):
                counts = np.bincount(buckets, minlength=len(bucket_heads))
                bucket_heads += counts
                targets = (
                    np.repeat(bucket_heads - counts.cumsum(), counts)
                    + steps[: len(buckets)]
                )
            else:
                buckets = buckets[order].astype(np.intp)
                targets = (
                    bucket_heads[buckets]
                    + steps[: len(buckets)]
                    - buckets.searchsorted(buckets)
                )
                # For duplicate indices, NumPy assigns the last value.
                bucket_heads[buckets] = targets + 1
            slots[targets] = block[inducing[order]] - 1
        return slots[~self._is_seed]


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions. Equal substrings share a rank."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1])
    lengths = by_position[sorted_lms]
    # Every LMS substring except the sentinel has at least three symbols.
    is_group_start = run_start_mask(
        lengths, *(text.take(sorted_lms + offset, mode="clip") for offset in range(3))
    )
    unresolved, offset = np.flatnonzero(~is_group_start & (lengths >= 3)), 3
    while len(unresolved):
        differs = (
            text[sorted_lms[unresolved] + offset]
            != text[sorted_lms[unresolved - 1] + offset]
        )
        is_group_start[unresolved[differs]] = True
        unresolved, offset = (
            unresolved[~differs & (lengths[unresolved] > offset)],
            offset + 1,
        )
    by_position[sorted_lms] = np.cumsum(is_group_start) - 1
    return by_position[lms_positions]


def _sort_reduced_string(names: np.ndarray) -> np.ndarray:
    """Return the suffix array of the reduced string of LMS substring names.

    A unique name determines the rank of its suffix and terminates any comparison that reaches it, so
    only repeated names and the unique names directly after them are sorted recursively.
    """
    sizes = np.bincount(names)
    order = np.empty(len(names), np.int32)
    order[lengths_to_offsets(sizes).take(names)] = np.arange(len(names))
    is_repeated = (sizes > 1).take(names)
    if is_repeated.any():
        positions = np.flatnonzero(
            is_repeated | np.roll(is_repeated, 1) | (names == 0)
        ).astype(np.int32)
        is_used = np.bincount(names[positions], minlength=len(sizes)) > 0
        ranks = (np.cumsum(is_used) - 1).astype(
            np.int16 if is_used.sum() < 2**15 else np.int32
        )
        order[np.repeat(is_used, sizes)] = positions.take(
            _sort_suffixes(ranks.take(names[positions]))
        )
    return order


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    alphabet_size = int(text.max()) + 1
    is_s = _is_s_type(text)
    follows_s = np.append(False, is_s[:-1])
    is_lms = is_s & ~np.roll(is_s, 1)
    # S-type suffixes are induced from right to left, which is the same scan over the reversed alphabet.
    l_sorter = _InducedSorter(text, ~is_s, alphabet_size)
    s_sorter = _InducedSorter(
        alphabet_size - 1 - text, is_s & (text > 0), alphabet_size
    )

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sorted_l = l_sorter.sort(seeds)
        descending_s = s_sorter.sort(sorted_l.compress(follows_s.take(sorted_l))[::-1])
        return sorted_l, np.append(np.int32(len(text) - 1), descending_s[::-1])

    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    by_substring = induce(lms_positions[text[lms_positions].argsort(kind="stable")])[1]
    names = _name_lms_substrings(
        text, lms_positions, by_substring.compress(is_lms[by_substring])
    )
    del by_substring
    sorted_l, sorted_s = induce(lms_positions[_sort_reduced_string(names)])
    # Within each bucket, L-type suffixes precede S-type suffixes.
    sizes = np.column_stack([l_sorter.sizes, s_sorter.sizes[::-1]]).ravel()
    is_s_slot = np.append(True, np.repeat(np.tile([False, True], alphabet_size), sizes))
    suffixes = np.empty(len(text), np.int32)
    suffixes[~is_s_slot], suffixes[is_s_slot] = sorted_l, sorted_s
    return suffixes


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def _common_prefix_lengths(
    words: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, given the 8-byte word at every position and at the end."""
    limits = len(words) - 1 - np.maximum(a, b)
    lengths = np.zeros(len(a), np.intp)
    unresolved, offset = np.arange(len(a)), 0
    while len(unresolved):
        difference = words[a[unresolved] + offset] ^ words[b[unresolved] + offset]
        lengths[unresolved] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        )
        unresolved = unresolved[difference == 0]
        offset = offset + 8
        unresolved = unresolved[limits[unresolved] > offset]
    return np.minimum(lengths, limits)


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the preceding suffix in the suffix array.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position.
    Only the remaining (irreducible) values are computed by direct comparison.
    """
    predecessors = np.empty(len(data), np.int32)
    predecessors[suffixes[:1]], predecessors[suffixes[1:]] = len(data), suffixes[:-1]
    is_irreducible = (
        (data[predecessors - 1] != np.roll(data, 1))
        | (predecessors == 0)
        | (predecessors == len(data))
    )
    is_irreducible[:1] = True
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    match_ends = np.zeros(len(data), np.int32)
    for begin in range(0, len(data), _MAX_BLOCK):
        positions = begin + np.flatnonzero(is_irreducible[begin : begin + _MAX_BLOCK])
        match_ends[positions] = positions + _common_prefix_lengths(
            words, positions, predecessors[positions].astype(np.intp)
        )
    np.maximum.accumulate(match_ends, out=match_ends)
    return np.subtract(match_ends, np.arange(len(data), dtype=np.int32), out=match_ends)
