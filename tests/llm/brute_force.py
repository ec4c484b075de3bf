"""Brute-force reference implementations of the operators. They share no code with the library."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import xxhash
from tokenizers import Tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Sequence[int], max_distance: int
) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            labels[a] != labels[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def find_duplicate_spans(
    texts: Sequence[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's duplicate spans and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if hash_counts[hash(data[i : i + window])] > 1:
                mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results


def find_previously_seen_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's spans covered by windows already seen in the same text or an earlier one."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                mask[i : i + window] = b"x" * window
            seen.add(data[i : i + window])
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


def pack_bins_by_dot_product(
    items: Sequence[Sequence[int]], limits: Sequence[int]
) -> list[list[int]]:
    """Return item indices per bin, greedily maximizing the weighted dot product of demand and remaining capacity."""
    weights = [
        Fraction(sum(item[dim] for item in items), len(items) * limit**3)
        for dim, limit in enumerate(limits)
    ]
    pending, bins, remaining = list(range(len(items))), [], [0] * len(limits)
    while pending:
        if candidates := [
            i
            for i in pending
            if all(demand <= free for demand, free in zip(items[i], remaining))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(map(math.prod, zip(weights, items[i], remaining))),
            )
            pending.remove(best)
            bins[-1].append(best)
            remaining = [free - demand for demand, free in zip(items[best], remaining)]
        else:
            bins.append([])
            remaining = limits
    return bins


def encode_with_reference_tokenizer(
    tokenizer_bytes: bytes, texts: Sequence[str | None]
) -> list[list[int]]:
    """Encode each text in one call and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


class KneserNey:
    """Dictionary-based Kneser-Ney model. The boundary tokens contain spaces so they cannot collide with a word."""

    START, END = "< s >", "< /s >"

    def __init__(self, texts: Sequence[str | None], order: int) -> None:
        self.order = order
        self.words = Counter(
            word for text in texts for word in [*split_words(text), self.END]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self._discounts(counts) for n, counts in self.counts.items()
        }
        self.totals = Counter()
        self.reserved = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def _discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [self.START] * (self.order - 1) + split_words(text) + [self.END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.reserved[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary count, and add-one unigram and Kneser-Ney log10 probabilities."""
        ngrams = self.ngrams(text)
        denominator = self.words.total() + len(self.words) + 1
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def periodic_runs(
    words: Sequence[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, sorted by start and then period."""
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        match_mask = "".join("x" if a == b else " " for a, b in zip(words, words[lag:]))
        for match in re.finditer("x+", match_mask):
            if (length := len(match[0]) + lag) >= max(min_words, min_repeats * lag):
                periods.setdefault((match.start(), length), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_periodic_runs(
    words: Sequence[str], runs: Sequence[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def hard_negatives(
    rows: Sequence[tuple],
    anchors: Sequence[tuple],
    positives: int = 5,
    negatives: int = 3,
    percents: tuple = (50, 95),
) -> list[tuple]:
    """Mine training triples for each anchor from `rows`. Both inputs hold (id, vector, label) tuples."""

    def quantize_valid_rows(table: Sequence[tuple]) -> list[tuple]:
        valid = [
            row
            for row in table
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        ]
        return [
            (vec_id, [math.floor(256 * x) for x in vector], label)
            for vec_id, vector, label in valid
        ]

    triples, rows = [], quantize_valid_rows(rows)
    for anchor_id, vector, anchor_label in quantize_valid_rows(anchors):
        scored = [
            (sum(a * b for a, b in zip(vector, candidate)), vec_id, label)
            for vec_id, candidate, label in rows
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][:positives]:
            low, high = (percent * positive_score for percent in percents)
            negative_rows = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negative_rows[:negatives], 1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triples)
