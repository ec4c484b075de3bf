"""Vectorised word splitting. Words are dictionary-encoded so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from growthwatch.llm.arrays import (
    binary_array,
    flatten_binary_array,
    concat_by_offsets,
    lengths_to_offsets,
)

ASCII_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for `members`."""
    return np.isin(np.arange(256), list(members))


_IS_LETTER = byte_set(ASCII_LETTERS)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    `index[offsets[t] : offsets[t + 1]]` holds the words of text `t` as indices into `distinct`.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def replaced_by(self, replacements: pa.Array) -> pa.Array:
        """Rebuild each text by concatenating its words' replacements, given one replacement per distinct word."""
        return concat_by_offsets(replacements.take(self.index), self.offsets)


def split_words(texts: pa.Array, *, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters if `lower` is set."""
    strings = texts.cast(pa.binary()).view(pa.string())
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower else strings
    )
    words = word_lists.flatten().view(pa.binary())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def split_at_word_ends(texts: pa.Array) -> Words:
    """Split texts losslessly at boundaries where common tokenizer patterns always end a match.

    Boundaries fall before a space or line feed that follows non-whitespace, and before a full
    stop or comma that follows an ASCII letter. The segments can be tokenized independently.
    """
    data, offsets = flatten_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return Words.of(binary_array(data, starts), np.searchsorted(starts, offsets))
