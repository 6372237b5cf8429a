"""Vectorized word tokenization and hashing for a batch of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    mix64,
    ranges,
    wrap_texts,
    to_utf8_bytes,
)

# UTF-8 prefixes of non-ASCII punctuation (Latin-1 symbols, general punctuation, CJK punctuation),
# mapped to the character's length in bytes.
_PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word offsets and hashes for newline-terminated texts concatenated in `data`.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at byte `text_starts[t]` and contains the words from
    `edges[t]` up to, but excluding, `edges[t + 1]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    hashes: np.ndarray

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's code and the array of distinct words."""
        codes = pd.factorize(self.hashes)[0]
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
        sizes = self.ends[first_indices] - self.starts[first_indices]
        buffers = map(
            pa.py_buffer,
            (
                sizes_to_offsets(sizes),
                self.data[ranges(self.starts[first_indices], sizes)],
            ),
        )
        return codes, pa.LargeStringArray.from_buffers(len(first_indices), *buffers)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, text_starts = to_utf8_bytes(wrap_texts(texts, "", "\n"))
    return _words(
        data, text_starts, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_terms(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and punctuation."""
    data, text_starts = to_utf8_bytes(wrap_texts(pc.utf8_lower(texts), "", "\n"))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    for prefix, width in _PUNCTUATION.items():
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        word_mask[matches[:, None] + np.arange(width)] = False
    return _words(data, text_starts, word_mask)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _words(data: np.ndarray, text_starts: np.ndarray, word_mask: np.ndarray) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        data,
        text_starts,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
        _hashes(data, starts, ends),
    )


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice. Slices are read in 8-byte blocks, so most words need a single read."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    ) + sizes.view(np.uint64)
    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) >> 3
    offsets = ranges(1, tail_counts) << 3
    word_indices = np.repeat(long_words, tail_counts)
    tail = blocks[starts[word_indices] + offsets] & _LOW_BYTE_MASKS.take(
        sizes[word_indices] - offsets, mode="clip"
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(tail) + offsets.view(np.uint64)), sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes
