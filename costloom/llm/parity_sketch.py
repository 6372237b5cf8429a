"""Word shingle sets, and parity sketches that give a lower bound on the difference between two sets.

A sketch is a bit string in which every shingle flips the bit indexed by its hash. A shingle that two
sets share flips the same bit in both, so the Hamming distance of their sketches is at most the size of
their symmetric difference. The sketch is 2 ** 64 bits wide and is used in two compact forms: partitioned
into segments, each identified by the XOR of its hashes, and XOR-folded to a fixed width.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    mix64,
    sizes_to_run_ids,
    ranges,
)
from costloom.llm.words import tokenize_whitespace

FOLDED_WORDS = 64

# Ratio of a sketch's segment count to the minimum required by the pigeonhole principle.
_SPARE_SEGMENTS = Fraction(5, 4)

_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set t is `hashes[edges[t]:edges[t + 1]]`, the sorted indices of its sketch's set bits."""

    hashes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of `width` words. Shorter text yields one, or none if it has no words."""
        words = tokenize_whitespace(pc.ascii_lower(texts))
        lengths = np.diff(words.edges)
        padding = np.maximum(width - lengths, 0)
        padded = np.insert(words.hashes, np.repeat(words.edges[1:], padding), 0)
        ngram_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            ngram_hashes = (
                ngram_hashes * _MULTIPLIER + padded[shift : shift + len(ngram_hashes)]
            )
        counts = (lengths + padding - width + 1) * (lengths > 0)
        hashes = mix64(
            ngram_hashes[ranges(sizes_to_offsets(lengths + padding)[:-1], counts)]
        )
        offsets = sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_indices = np.flatnonzero(
            run_start_mask(hashes) | run_start_mask(sizes_to_run_ids(counts))
        )
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.edges)

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit digests per set, used together to detect identical sets."""
        return [
            _xor_runs(values, self.edges).view(np.int64)
            for values in (self.hashes, mix64(self.hashes))
        ]

    def folded(self) -> np.ndarray:
        """XOR-fold each sketch into FOLDED_WORDS words and concatenate. Folding never increases Hamming distance."""
        words = np.zeros(len(self.sizes) * FOLDED_WORDS, np.uint64)
        word_indices = sizes_to_run_ids(self.sizes) * FOLDED_WORDS + (
            (self.hashes >> 6) % FOLDED_WORDS
        ).view(np.int64)
        np.bitwise_xor.at(words, word_indices, np.uint64(1) << (self.hashes & 63))
        return words

    def signatures(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and their per-set offsets. Two distinct sets that meet `threshold` share at least one.

        A pair belongs to the power-of-two size band of its smaller set, and all sketches in a band are partitioned
        identically. If two differ in at most k bits, at most k segments differ, so under any common segment order
        their prefixes of length k + 1 overlap. The densest segments come first because they are the most selective.
        """

        def max_distance(size: np.ndarray) -> np.ndarray:
            return (
                size
                * (threshold.denominator - threshold.numerator)
                // threshold.numerator
            )

        max_band = np.frexp(self.sizes)[1].astype(np.int64)
        min_band = np.frexp(
            -(-self.sizes * threshold.numerator // threshold.denominator)
        )[1]
        band_counts = (max_band - min_band + 1) * (max_distance(self.sizes) > 0)
        set_ids = sizes_to_run_ids(band_counts)
        bands = ranges(min_band, band_counts)
        sizes = self.sizes[set_ids]
        max_sizes = (1 << bands) - 1
        segment_counts = -(
            -(max_distance(max_sizes) + 1)
            * _SPARE_SEGMENTS.numerator
            // _SPARE_SEGMENTS.denominator
        )
        offsets = sizes_to_offsets(segment_counts)
        sketch_ids = sizes_to_run_ids(segment_counts)

        hashes = self.hashes[ranges(self.edges[set_ids], sizes)]
        segment_ids = (
            (hashes >> 32).view(np.int64) * np.repeat(segment_counts, sizes) >> 32
        ) + np.repeat(offsets[:-1], sizes)
        segment_sizes = np.bincount(segment_ids, minlength=offsets[-1])
        order = (
            np.sort(
                sketch_ids << 40
                | 255 - np.minimum(segment_sizes, 255) << 32
                | np.arange(len(sketch_ids))
            )
            & 0xFFFFFFFF
        )
        prefix_ids = order[
            ranges(offsets[:-1], max_distance(np.minimum(sizes, max_sizes)) + 1)
        ]
        segment_keys = (
            bands[sketch_ids[prefix_ids]] << 32
            | prefix_ids - offsets[sketch_ids[prefix_ids]]
        )
        values = _xor_runs(hashes, sizes_to_offsets(segment_sizes))[prefix_ids] ^ mix64(
            segment_keys.view(np.uint64)
        )
        return values, np.searchsorted(
            set_ids[sketch_ids[prefix_ids]], np.arange(len(self.edges))
        )


def _xor_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """XOR-reduce each run of `values` between consecutive `offsets`."""
    prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(values))[offsets]
    return prefix_xor[1:] ^ prefix_xor[:-1]
