"""Anchor selection by winnowing (Schleimer et al., 2003): identical windows get the same anchor."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voltwarden.llm.batches import get_bytes_and_offsets
from voltwarden.llm.words import HASH_MULTIPLIER

WINDOWS_PER_BLOCK = 2**15


class AnchoredSegments(NamedTuple):
    """Runs of consecutive windows that share an anchor: row index, byte range, anchor and seed.

    Anchors are offsets from the segment start, and seeds are the hashes of the k-grams there.
    """

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    seeds: np.ndarray

    def seed_uses(self) -> np.ndarray:
        """Count segments per (row, seed) pair. Return a 3 x N array of rows, seeds and counts."""
        pairs = np.stack([self.rows, self.seeds])[
            :, np.lexsort([self.seeds, self.rows])
        ]
        group_starts = np.flatnonzero(np.diff(pairs, prepend=-1).any(axis=0))
        return np.vstack(
            [pairs[:, group_starts], np.diff(group_starts, append=len(self.rows))]
        )


@dataclass
class SegmentFinder:
    """Anchors each `window`-byte window at the minimum seed hash in its first `places` offsets."""

    window: int
    places: int

    def find(self, texts: pa.Array) -> Iterator[AnchoredSegments]:
        """Yield segments in bounded blocks. Every window of each text is in exactly one segment."""
        data, offsets = get_bytes_and_offsets(texts)
        # Runs must also break at the start of a text and where windows first extend past its end.
        boundaries = np.unique(np.concatenate([offsets, offsets - self.window + 1]))
        for block_start in range(0, len(data) - self.window + 1, WINDOWS_PER_BLOCK):
            seeds = self._seeds(
                data[block_start : block_start + WINDOWS_PER_BLOCK + self.window - 1]
            )
            anchors = self._anchors(seeds)
            is_run_start = np.append(True, anchors[1:] != anchors[:-1])
            is_run_start[
                boundaries[
                    (boundaries >= block_start)
                    & (boundaries < block_start + len(anchors))
                ]
                - block_start
            ] = True
            starts = np.flatnonzero(is_run_start)
            stops = np.append(starts[1:], len(anchors)) + self.window - 1
            rows = np.searchsorted(offsets, block_start + starts, "right") - 1
            shift = block_start - offsets[rows]
            run_anchors = anchors[starts]
            runs = [
                rows,
                starts + shift,
                stops + shift,
                run_anchors - starts,
                seeds[run_anchors],
            ]
            yield AnchoredSegments(
                *np.stack(runs)[:, block_start + stops <= offsets[rows + 1]]
            )

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
        size = WINDOWS_PER_BLOCK + self.window
        return np.cumprod(np.full(size, HASH_MULTIPLIER)) * HASH_MULTIPLIER, np.cumprod(
            np.full(size, inverse)
        )

    def _seeds(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of every complete seed (k-gram) in `data`."""
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        seed_length = self.window - self.places + 1
        return (
            (prefix_sums[seed_length:] - prefix_sums[:-seed_length])
            * inverse_powers[: len(prefix_sums) - seed_length]
        ).view(np.int64)

    def _anchors(self, seeds: np.ndarray) -> np.ndarray:
        """Return each window's anchor. Positions replace the low hash bits, so ties go leftmost."""
        position_mask = 2 ** (WINDOWS_PER_BLOCK + self.window).bit_length() - 1
        minima = seeds & ~position_mask | np.arange(len(seeds))
        span = 1
        while span < self.places:
            step = min(span, self.places - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima & position_mask
