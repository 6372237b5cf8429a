"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Each query keeps one cursor per term's posting list. The pivot is the first item whose summed term upper
bounds reach the threshold. It is scored only if its block-max upper bound also reaches the threshold;
otherwise the cursors skip those blocks. The threshold is fixed, so every item that reaches it is found.
Each step is vectorized across thousands of queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from costloom.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_run_ids,
    ranges,
)

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75

BLOCK_POSTINGS = 8

# Weights are quantized to multiples of this fraction of an item's self-score, so sums and bounds are exact.
_SCORE_UNIT = 1 / (1 << 24)

# Skip pointers per posting. Higher values make a seek more likely to land directly on its target.
_SKIPS = 4

_LOW_32_MASK = (1 << 32) - 1


def inverse_document_frequency(doc_freqs: np.ndarray, num_items: int) -> np.ndarray:
    return np.log1p((num_items - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    """A BM25 index with scores normalized by each item's self-score (its score against itself).

    Item ids are assigned in ascending self-score order. Weights then decrease along each posting list, so a
    cursor's maximum remaining weight is a tight upper bound. Postings are numbered in item order so that
    cursors sort as WAND requires, and each posting list ends with a sentinel past the last item.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        idf: pd.Series,
        mean_length: float,
        block: int = BLOCK_POSTINGS,
    ) -> None:
        """Build the index from the items' concatenated `words`. `idf` must contain exactly their distinct terms."""
        self._terms = idf.index
        self._beyond = len(lengths)
        postings = (
            pd.DataFrame(
                {"term": self.term_numbers(words), "item": sizes_to_run_ids(lengths)}
            )
            .value_counts()
            .reset_index()
        )
        length_norm = K1 * (1 - B + B * lengths[postings["item"]] / mean_length)
        weights = (
            idf.to_numpy()[postings["term"]]
            * postings["count"]
            / (postings["count"] + length_norm)
        )
        self_scores = np.bincount(postings["item"], weights)
        self._given_numbers = np.argsort(self_scores, kind="stable")
        postings["weight"] = np.ceil(
            weights / self_scores[postings["item"]] / _SCORE_UNIT
        ).astype(np.int64)
        postings["item"] = np.argsort(self._given_numbers)[postings["item"]]

        sentinels = pd.DataFrame(
            {"term": range(len(idf)), "item": self._beyond, "weight": 0}
        )
        postings = pd.concat([postings[sentinels.columns], sentinels]).sort_values(
            ["item", "term"], ignore_index=True
        )
        self._term, self._item, self._weight = (
            postings[name].to_numpy() for name in sentinels.columns
        )
        self._item_starts = sizes_to_offsets(np.bincount(self._item))
        self._best_ahead = (
            postings[::-1].groupby("term")["weight"].cummax()[::-1].to_numpy(np.int32)
        )
        blocks = postings.groupby(
            ["term", postings.groupby("term").cumcount() // block]
        )
        self._block_max = (
            blocks["weight"]
            .transform("max")
            .where(self._item < self._beyond, 0)
            .to_numpy(np.int32)
        )
        self._block_end = np.minimum(
            blocks["item"].transform("max") + 1, self._beyond
        ).to_numpy(np.int32)
        self._link_postings()

    def _link_postings(self) -> None:
        """Link each posting to the next one for its term, and build per-term skip pointers at evenly spaced items."""
        term_order = np.argsort(self._term, kind="stable")
        self._next = np.empty_like(term_order)
        self._next[term_order] = np.roll(term_order, -1)
        self._skips = _SKIPS * np.bincount(self._term)
        self._skip_starts, term_ids = sizes_to_offsets(self._skips), sizes_to_run_ids(
            self._skips
        )
        target_items = np.minimum(
            -(-ranges(0, self._skips) * (self._beyond + 1) // self._skips[term_ids]),
            self._beyond,
        )
        positions = np.searchsorted(
            (self._term << 32 | self._item)[term_order], term_ids << 32 | target_items
        )
        self._skip_to = term_order[positions].astype(np.int32)

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word, or -1 if it is out of vocabulary."""
        return self._terms.get_indexer(words)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, item, score) that reaches `threshold`, given parallel arrays of query and term ids."""
        min_score = max(int(threshold / _SCORE_UNIT), 1)
        cursors = np.sort(query_ids << 32 | self._skip_to[self._skip_starts[term_ids]])
        cursors = cursors[run_start_mask(cursors)]
        matches = []
        while len(cursors):
            cursors = np.sort(self._step(cursors, min_score, matches))
        return matches

    def _step(self, cursors: np.ndarray, min_score: int, matches: list) -> np.ndarray:
        """Evaluate one pivot per query, append hits to `matches`, and return the cursors of still-active queries."""
        postings = cursors & _LOW_32_MASK
        query_offsets = np.append(
            np.flatnonzero(run_start_mask(cursors >> 32)), len(cursors)
        )
        cumulative_bounds = sizes_to_offsets(self._best_ahead[postings])
        pivot_indices = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[query_offsets[:-1]] + min_score
            )
            - 1
        )
        is_active = pivot_indices < query_offsets[1:]
        starts = query_offsets[:-1][is_active]
        stops = query_offsets[1:][is_active]
        pivot_items = self._item[postings[pivot_indices[is_active]]]
        query_bits = cursors[starts] & ~_LOW_32_MASK

        # Lead cursors are those at or before the pivot. Seek them to the pivot to read its block-max bounds.
        lead_stops = np.searchsorted(
            cursors, query_bits | self._item_starts[pivot_items + 1]
        )
        lead_offsets = sizes_to_offsets(lead_stops - starts)[:-1]
        lead_queries = sizes_to_run_ids(lead_stops - starts)
        lead_postings = self._seek(
            postings[ranges(starts, lead_stops - starts)], pivot_items[lead_queries]
        )
        is_candidate = (
            np.add.reduceat(
                self._block_max[lead_postings], lead_offsets, dtype=np.int64
            )
            >= min_score
        )

        to_score = np.flatnonzero(
            self._item[lead_postings]
            == np.where(is_candidate, pivot_items, -1)[lead_queries]
        )
        scores = np.bincount(
            lead_queries[to_score],
            self._weight[lead_postings[to_score]],
            len(pivot_items),
        )
        hits = np.flatnonzero(scores >= min_score)
        matches.extend(
            zip(
                query_bits[hits] >> 32,
                self._given_numbers[pivot_items[hits]],
                scores[hits] * _SCORE_UNIT,
            )
        )

        # If the block-max bound is too low, no item can match before a block ends or the next cursor's item is reached.
        next_cursor_items = np.where(
            lead_stops < stops,
            self._item[postings[np.minimum(lead_stops, stops - 1)]],
            self._beyond,
        )
        block_ends = np.minimum.reduceat(self._block_end[lead_postings], lead_offsets)
        target_items = np.where(
            is_candidate, pivot_items + 1, np.minimum(next_cursor_items, block_ends)
        )[lead_queries]
        to_advance = np.flatnonzero(self._item[lead_postings] < target_items)
        lead_postings[to_advance] = self._seek(
            lead_postings[to_advance], target_items[to_advance]
        )
        advanced_cursors = (query_bits[lead_queries] | lead_postings)[
            lead_postings < self._item_starts[self._beyond]
        ]
        return np.append(
            advanced_cursors, cursors[ranges(lead_stops, stops - lead_stops)]
        )

    def _seek(self, postings: np.ndarray, target_items: np.ndarray) -> np.ndarray:
        """For each posting, return the first posting of the same term at or after the target item."""
        term_ids = self._term[postings]
        skip_indices = self._skip_starts[term_ids] + target_items * self._skips[
            term_ids
        ] // (self._beyond + 1)
        positions = self._skip_to[skip_indices].astype(np.int64)
        to_advance = np.flatnonzero(self._item[positions] < target_items)
        while len(to_advance):
            positions[to_advance] = next_postings = self._next[positions[to_advance]]
            to_advance = to_advance[
                self._item[next_postings] < target_items[to_advance]
            ]
        return positions
