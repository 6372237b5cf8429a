"""Exact token counts for every prefix of a text, for SentencePiece BPE models.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the pieces that
end a prefix, exactly one can follow the last piece of the remaining shorter prefix, and the token count is
that shorter prefix's count plus one. Dynamic programming fills in the counts without encoding the text.

Counts are not monotonic, since one more character can merge several pieces into one. That is why a
text cannot simply be truncated at a token offset of its full encoding, and why the counts are worth storing.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from costloom.llm.arrays import (
    sizes_to_offsets,
    to_code_points,
    to_list_array,
    wrap_texts,
    to_utf8_bytes,
)
from costloom.llm.frames import make_text_udf, sanitize_text
from costloom.runtime import files

DEFAULT_MODEL = "piece_bpe_32k.model"

PREFIX_TOKENS_COL = "prefix_tokens"

# SentencePiece's whitespace marker.
_SPACE = "▁"

# The highest code points that UTF-8 encodes in one, two and three bytes.
_UTF8_MAX_CODE_POINTS = (0x7F, 0x7FF, 0xFFFF)

# Larger chunks benefit more from word deduplication.
_CHUNK_BYTES = 3 << 20
_CACHE_SLOTS = 2_097_143

# Below this many active segments, a scalar loop beats the fixed overhead of vectorized operations.
_FEW_STRETCHES = 24


def with_prefix_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add PREFIX_TOKENS_COL, an array whose element i is the token count of the first i characters of `text`.

    The model defaults to DEFAULT_MODEL in the TOKENIZER_DIR directory. Counts match SentencePiece without
    BOS and EOS tokens, and a literal "<s>" is treated as plain text. The column can be persisted and
    queried with the functions below, which do not need the tokenizer.

    A null text is treated as empty and yields [0]. Long texts are not truncated. No other column is
    read, so duplicate rows get identical counts. An empty DataFrame yields an empty result.
    """
    path = model_path or "file:" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    counter = PrefixTokenCounter(files.read_bytes(docs.sparkSession, path))
    return docs.withColumn(
        PREFIX_TOKENS_COL,
        make_text_udf(counter.tables, "array<int>", _CHUNK_BYTES)(sanitize_text()),
    )


def token_count(prefix_counts: Column, num_chars: Column | int | None = None) -> Column:
    """Return the token count of the whole text, or of at most its first `num_chars` characters."""
    length = F.size(prefix_counts) - 1
    return F.get(
        prefix_counts,
        length if num_chars is None else F.least(length, F.lit(num_chars)),
    ).cast("bigint")


def max_prefix_length(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most `budget` tokens."""
    pos_from_end = F.array_position(
        F.reverse(F.transform(prefix_counts, lambda count: count <= budget)), True
    )
    return F.size(prefix_counts) - F.when(
        token_count(prefix_counts) <= budget, 1
    ).otherwise(pos_from_end.cast("int"))


def truncate_to_budget(
    text: Column, prefix_counts: Column, budget: Column | int
) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens."""
    return F.left(text, max_prefix_length(prefix_counts, budget))


class PrefixTokenCounter:
    """Counts prefix tokens using a trie of the model's pieces and a bounded cache of piece-pair validity."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._pieces = [
            self._library.id_to_piece(idx).replace(_SPACE, " ")
            for idx in range(len(self._library))
        ]
        encoded = self._encode_inside(self._pieces)
        vocab = {
            piece: idx
            for idx, piece in enumerate(self._pieces)
            if encoded[idx] == [idx]
        }
        self._check(vocab)

        nodes = {"": 0}
        for piece in vocab:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self._edges = pd.Index(
            [
                nodes[prefix[:-1]] << 21 | ord(prefix[-1]) if prefix else -1
                for prefix in nodes
            ]
        )
        self._piece_at = np.array([vocab.get(prefix, -1) for prefix in nodes], np.int32)
        self._length = np.array([*map(len, self._pieces), 1], np.int32)
        suffix_ids = (
            [vocab[piece[i:]] for i in range(1, len(piece)) if piece[i:] in vocab]
            for piece in self._pieces
        )
        self._shorter = np.array(
            [ids[0] if ids else -1 for ids in suffix_ids], np.int32
        )

    def _check(self, vocab: dict[str, int]) -> None:
        probe = " Aﬁ  b\n"
        preserves_text = self._library.normalize(probe) == f" {probe}".replace(
            " ", _SPACE
        )
        has_byte_fallback = self._library.is_byte(self._library.encode(probe)[-1])
        merges_in_words = all(
            " " not in piece.lstrip(" ") and all(map(vocab.__contains__, piece))
            for piece in vocab
        )
        if not (preserves_text and has_byte_fallback and merges_in_words):
            raise ValueError(
                "the model must leave text unchanged, fall back to bytes and merge only within words"
            )

    def _encode_inside(self, texts: list[str]) -> list[list[int]]:
        """Encode each string as if it appeared mid-text, by prepending a newline, which never merges."""
        return [
            ids[2:]
            for ids in self._library.encode(
                [f"\n{text}" for text in texts], num_threads=1
            )
        ]

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix token counts. Pieces never span words, so each distinct word is processed once."""
        padded = wrap_texts(pc.replace_substring(texts, _SPACE, " "), " ", "")
        data, text_starts = to_utf8_bytes(padded)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_starts] = True
        byte_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()

        code_points, char_offsets = to_code_points(words.dictionary)
        buffers = [
            None,
            pa.py_buffer(char_offsets),
            pa.py_buffer(self._steps(code_points, char_offsets)),
        ]
        word_deltas = pa.Array.from_buffers(
            pa.large_binary(), len(char_offsets) - 1, buffers
        )
        deltas = (
            to_utf8_bytes(word_deltas.take(words.indices))[0]
            .view(np.int8)
            .astype(np.int32)
        )

        char_offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        deltas[char_offsets[1:-1]] -= np.add.reduceat(
            deltas, char_offsets[:-1], dtype=np.int32
        )[:-1]
        counts = np.cumsum(deltas, out=deltas)
        # Reuse the slot of the model's dummy leading space for the empty prefix.
        counts[char_offsets[:-1]] = 0
        return to_list_array(counts, char_offsets)

    def _steps(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the change in the word's prefix token count at each character."""
        last_piece = self._longest_pieces(code_points, offsets)
        positions = np.arange(len(last_piece), dtype=np.int32)
        # A segment starts at each boundary that no piece can span, and is independent of the preceding text.
        is_start = (
            np.minimum.accumulate((positions - self._length[last_piece])[::-1])[::-1]
            == positions - 1
        )
        counts = np.ones(len(last_piece), np.int32)
        counts[last_piece < 0] += np.searchsorted(
            _UTF8_MAX_CODE_POINTS, code_points[last_piece < 0]
        )
        self._fill(last_piece, counts, np.append(is_start, True))
        return np.where(is_start, counts, np.diff(counts, prepend=np.int32(0))).astype(
            np.int8
        )

    def _longest_pieces(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest piece ending at each character, or -1 where byte fallback is needed."""
        longest = np.full(len(code_points), -1, np.int32)
        is_word_end = np.zeros(len(code_points), bool)
        is_word_end[offsets[1:] - 1] = True
        positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 21 | code_points[positions])
            piece_ids = self._piece_at[np.maximum(nodes, 0)]
            longest[positions] = np.where(piece_ids < 0, longest[positions], piece_ids)
            active = np.flatnonzero((nodes > 0) & ~is_word_end[positions])
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest

    def _fill(
        self, last_piece: np.ndarray, counts: np.ndarray, is_start: np.ndarray
    ) -> None:
        """Shorten each prefix's `last_piece` until it is valid and update `counts`, vectorized across segments."""
        positions = np.flatnonzero(is_start[:-1] & ~is_start[1:]) + 1
        while len(positions) >= _FEW_STRETCHES:
            pending = positions
            while len(pending):
                prev_pos = pending - self._length[last_piece[pending]]
                in_segment = np.flatnonzero(~is_start[prev_pos + 1])
                pending = pending[in_segment]
                prev_pos = prev_pos[in_segment]
                is_valid = self._follows(last_piece[prev_pos], last_piece[pending])
                counts[pending] += counts[prev_pos] * is_valid
                pending = pending[~is_valid]
                last_piece[pending] = self._shorter[last_piece[pending]]
            positions = positions[~is_start[positions + 1]] + 1
        for pos in positions.tolist():
            self._fill_alone(last_piece, counts, is_start, pos)

    def _fill_alone(
        self, last_piece: np.ndarray, counts: np.ndarray, is_start: np.ndarray, pos: int
    ) -> None:
        """Finish one long segment, such as a run of a single repeated character, with a scalar loop."""
        pair_cache = {}
        while not is_start[pos]:
            prev_pos = pos - self._length.item(last_piece.item(pos))
            if not is_start[prev_pos + 1]:
                pair = last_piece.item(prev_pos), last_piece.item(pos)
                if pair not in pair_cache:
                    pair_cache[pair] = self._follows(
                        last_piece[[prev_pos]], last_piece[[pos]]
                    ).item()
                if not pair_cache[pair]:
                    last_piece[pos] = self._shorter[pair[1]]
                    continue
                counts[pos] += counts[prev_pos]
            pos += 1

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache. Each slot holds its most recent pair key, with the result in the lowest bit."""
        return np.full(_CACHE_SLOTS, -1, np.int64)

    def _follows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is the encoding of its concatenated text."""
        pair_keys = left_ids.astype(np.int64) * len(self._pieces) + right_ids
        entries = self._memo[pair_keys % _CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            id_pairs = np.column_stack(np.divmod(new_keys, len(self._pieces))).tolist()
            encoded = self._encode_inside(
                [self._pieces[a] + self._pieces[b] for a, b in id_pairs]
            )
            new_entries = new_keys << 1 | np.array(
                [actual == expected for actual, expected in zip(encoded, id_pairs)]
            )
            self._memo[new_keys % _CACHE_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)
