"""NumPy helpers for ragged arrays: flat values with ``offsets`` marking segment boundaries."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# Odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    dtype = np.result_type(values.dtype, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def split_by_weight(weights: ArrayLike, max_weight: int) -> Iterator[slice]:
    """Yield balanced slices, each weighing at most ``max_weight`` excluding its last item."""
    offsets = lengths_to_offsets(weights)
    num_slices = max(1, -(-offsets[-1] // max_weight))
    starts = np.searchsorted(offsets, np.arange(num_slices) * offsets[-1] / num_slices)
    for start, stop in pairwise(np.union1d(starts, len(offsets) - 1).tolist()):
        yield slice(start, stop)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. Faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_start_mask(sorted_values)]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices.

    NumPy's ``sort`` is several times faster than ``argsort``, so each index is packed into the low
    bits of its hash. The few hashes that differ only in those bits are reordered in a second pass.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=np.uint32)
    packed.sort()
    indices = packed.astype(np.int32) & (1 << index_bits) - 1
    sorted_hashes = hashes.take(indices, out=packed, mode="clip")
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        indices = indices[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes.sort(kind="stable")
    return sorted_hashes, indices


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique hashes in ascending order, and each input hash's index into them."""
    sorted_hashes, indices = sort_hashes(hashes.ravel())
    is_run_start = run_start_mask(sorted_hashes)
    inverse = np.empty(hashes.size, np.int32)
    inverse[indices] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_hashes[is_run_start], inverse.reshape(hashes.shape)


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one symbol to each sequence."""
    mixed = hashes * HASH_MULTIPLIERS[0] + symbols
    mixed ^= mixed >> np.uint64(31)
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` symbols, indexed by start position."""
    num_windows = max(len(symbols) - width + 1, 0)
    hashes = np.ones(num_windows, np.uint64)
    for shift in range(width):
        hashes = extend_hash(hashes, symbols[shift : shift + num_windows])
    return hashes


def group_by_segment(
    segment_indices: np.ndarray, num_segments: int, **fields: ArrayLike
) -> pa.ListArray:
    """Group records into one list per segment. Records must be sorted by ``segment_indices``."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_indices, np.arange(num_segments + 1)), records
    )
