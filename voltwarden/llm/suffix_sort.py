"""Suffix array construction using prefix hash comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search over polynomial prefix
hashes, and the next symbol determines their order, so each merge sort comparison takes logarithmic
time. The result is verified against the actual symbols, and the sort is retried with a different
base after a hash collision.
"""

import itertools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MODULUS = 2**31 - 1
END = 0


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, and the LCP length of each suffix with its predecessor.

    The LCP length is -1 for the first suffix in a bucket.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Assign each suffix an equivalence class id by bucket and first `length` symbols."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def sort_suffixes(
    symbols: np.ndarray, buckets: np.ndarray, modulus: int = MODULUS
) -> SuffixArray:
    """Sort suffixes within each bucket. `buckets` must be in ascending order.

    Each row of `symbols` is a suffix: values from 1 to 256, padded with at least one `END`.
    """
    for attempt in itertools.count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _HashedSuffixes(symbols, _prefix_hashes(symbols, base, modulus))
        if (
            suffix_array := _verify_suffix_array(
                symbols, buckets, _merge_sort(suffixes, buckets)
            )
        ) is not None:
            return suffix_array


@dataclass(frozen=True)
class _HashedSuffixes:
    symbols: np.ndarray
    hashes: np.ndarray

    def precede(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether `left` suffixes sort before `right` ones, breaking ties by index."""
        width = self.symbols.shape[1]
        position = left * width
        offset = (right - left) * width
        last_position = position + width - 1
        for bit in reversed(range((width - 1).bit_length())):
            probe = np.minimum(position + (2**bit - 1), last_position)
            position += (
                self.hashes.take(probe) == self.hashes.take(probe + offset)
            ) * 2**bit
        position = np.minimum(position, last_position)
        left_symbols = self.symbols.take(position)
        right_symbols = self.symbols.take(position + offset)
        return (left_symbols < right_symbols) | (
            (left_symbols == right_symbols) & (offset > 0)
        )


def _prefix_hashes(symbols: np.ndarray, base: int, modulus: int) -> np.ndarray:
    powers = np.array(
        [pow(base, exponent, modulus) for exponent in range(symbols.shape[1])],
        np.uint64,
    )
    sums = symbols * powers
    np.cumsum(sums, axis=1, out=sums)
    sums -= sums // np.uint64(modulus) * np.uint64(modulus)
    return sums.astype(np.uint32)


def _merge_sort(suffixes: _HashedSuffixes, buckets: np.ndarray) -> np.ndarray:
    """Merge sort all buckets at once, bottom-up, placing suffixes by rank in the sibling run."""
    starts = np.searchsorted(buckets, buckets)
    ends = np.searchsorted(buckets, buckets, "right")
    positions = np.arange(len(buckets))
    order, run_length = positions.copy(), 1
    while run_length < (ends - starts).max():
        run_index, run_offset = np.divmod(positions - starts, run_length)
        sibling_start = np.minimum(starts + (run_index ^ 1) * run_length, ends)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + run_length, ends)
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            mid_precedes = suffixes.precede(order[mid], order[active])
            low[active[mid_precedes]] = mid[mid_precedes] + 1
            high[active[~mid_precedes]] = mid[~mid_precedes]
            active = active[low[active] < high[active]]
        order[
            starts + (run_index & ~1) * run_length + run_offset + low - sibling_start
        ] = order.copy()
        run_length *= 2
    return order


def _verify_suffix_array(
    symbols: np.ndarray, buckets: np.ndarray, order: np.ndarray
) -> SuffixArray | None:
    """Return the suffix array, or None if the symbols show a hash collision corrupted the sort."""
    if np.bincount(order).max() > 1:
        return None
    sorted_suffixes = symbols[order]
    lcp = (
        (sorted_suffixes[1:] != sorted_suffixes[:-1]) | (sorted_suffixes[1:] == END)
    ).argmax(axis=1)
    indices = np.arange(len(lcp))
    same_bucket = buckets[1:] == buckets[:-1]
    if (
        same_bucket
        & (sorted_suffixes[indices, lcp] > sorted_suffixes[indices + 1, lcp])
    ).any():
        return None
    return SuffixArray(order, np.concatenate([[-1], np.where(same_bucket, lcp, -1)]))
