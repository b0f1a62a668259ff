"""NumPy utilities used inside Spark tasks: ragged arrays, hashing and minimisers.

As in Arrow, a ragged array is represented by a flat array of values and an array of row offsets.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator: its increment and the multipliers of its finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FINALISER_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FINALISER_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _FINALISER_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the column order."""
    if len(columns) == 1:
        return columns[0]
    combined = columns[0].copy()
    for column in columns[1:]:
        combined *= GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the combined hash of each sliding window of ``size`` hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    return combine_hashes([hashes[shift : shift + num_ngrams] for shift in range(size)])


def minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``hashes``, several times faster than ``np.argsort``.

    Presorting on the high bits, with the index packed into the low bits, leaves the hashes nearly
    sorted for the final stable sort.
    """
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each value, and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(values)
    representative_indices = np.empty(len(uniques), np.int64)
    representative_indices[codes] = np.arange(len(values))
    return codes, representative_indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to Arrow, reinterpreting uint64 as int64 as Spark requires."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return list_values(column).view(np.uint64)


def list_offsets(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())
