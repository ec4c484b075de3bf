"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def positions_in_runs(is_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    positions = np.arange(len(is_start))
    return positions - np.maximum.accumulate(positions * is_start)


def iter_runs(column: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and row slice of each run of consecutive equal values."""
    starts = np.flatnonzero(run_start_mask(column)).tolist()
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield int(column[start]), slice(start, end)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort unsigned keys, several times faster than `argsort`.

    Packs each key's index into its low bits to take advantage of the vectorised `np.sort`.
    """
    index_bits = np.uint64(len(keys).bit_length())
    shifted_keys = keys.astype(np.uint64) << np.uint64(
        64 - int(keys.max(initial=1)).bit_length()
    )
    packed = np.sort(
        shifted_keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = (packed & ((np.uint64(1) << index_bits) - np.uint64(1))).view(np.int64)
    # Keys that differ only in the overwritten low bits may still be out of order.
    ordered_keys = keys[order]
    return (
        order[ordered_keys.argsort(kind="stable")]
        if (ordered_keys[1:] < ordered_keys[:-1]).any()
        else order
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its row offsets. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive offsets."""
    data, byte_offsets = flatten_binary_array(strings)
    return binary_array(data, byte_offsets[offsets])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flat values and row offsets. Null rows are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
