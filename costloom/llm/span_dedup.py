"""Deduplicate passages using a sliding window of sentences (based on Raffel et al., 2020).

A span starts at every sentence. Its 64-bit hash is joined against the span hashes of the whole corpus, and
every sentence covered by a later occurrence is removed. The join involves only hashes and offsets; a hot key,
such as a span shared by a third of the documents, is aggregated to one row per task before the shuffle.

A passage pasted mid-sentence may contain too few complete sentences to form a span, so a few inner spans
also start within sentences, at positions selected by winnowing (Schleimer et al., 2003). Each is a fingerprint
of the surrounding words, its context, and a previously seen context is removed in full. When a span has several
contexts, as at passage boundaries, their first occurrences are compared at every word offset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.arrays import run_start_mask, mix64, sizes_to_run_ids, ranges
from costloom.llm.frames import (
    ROW_COL,
    doc_key_columns,
    map_texts,
    unpack_docs,
    sanitize_text,
    join_findings,
)
from costloom.llm.words import Words, tokenize_whitespace
from costloom.runtime.scratch import materialize

# Word-final punctuation that ends a sentence, and the closing characters that may follow it.
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")

_SPAN_SCHEMA = "span bigint, context bigint, doc_id bigint, version bigint, start int, stop int, again boolean"
_LOCATION_COLUMNS = ("doc_id", "version", "start", "stop")
_IS_LATER_DOC = "NOT (doc_id <=> first_id)"


@dataclass(frozen=True)
class SpanRule:
    """Length settings for the span that starts at each sentence.

    A span covers `sentences` sentences and is extended until it has `min_words` words, since a few short
    sentences can recur by chance. It ends early once it has `enough_words`, so that a long passage is
    detected even if it is a single sentence.

    If `passage_words` is set, every passage of that length also contains an inner span of 5/8 as many
    words, regardless of sentence boundaries. A match removes the entire surrounding word sequence shared
    with an earlier document. Inner spans are matched only across documents.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 50
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )
        if self.passage_words is not None and self.passage_words < self.min_words:
            raise ValueError("a passage needs at least min_words")

    @property
    def inner_words(self) -> int:
        return -(-5 * self.passage_words // 8)


# Detects every passage longer than 50 words that is duplicated across documents.
DEFAULT_RULE = SpanRule(passage_words=51)


class _SpanBatch(NamedTuple):
    """Per-span arrays for a batch: span hash, context hash, row index, word range to remove, and duplicate flag."""

    span: np.ndarray
    context: np.ndarray
    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    again: np.ndarray


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = DEFAULT_RULE) -> DataFrame:
    """Remove duplicate passages from `text`, preserving every row of `docs`.

    Adds `removed`, the byte ranges (`start`, `stop`) deleted from the original text, and `removed_bytes`.
    Words are split on whitespace and compared exactly. A sentence ends at a word ending in `.`, `!` or
    `?`, or at a line break, and includes its trailing whitespace.

    The first occurrence is the earliest one in the document with the lowest id. Rows with the same id, including
    duplicate rows, are not deduplicated against each other; null ids sort last and tie in the same way.
    Null text and text too short for a span are left unchanged. Empty input returns an empty DataFrame.
    """
    texts = docs.select(*doc_key_columns(), sanitize_text().alias("text"))
    spans = materialize(
        map_texts(texts, partial(_extract_spans, rule=rule), _SPAN_SCHEMA)
    )
    duplicates, unresolved = _locate_repeats(spans.where("NOT again"))
    duplicates = duplicates.unionByName(spans.where("again").select(*_LOCATION_COLUMNS))
    if rule.passage_words:
        candidates = join_findings(
            docs, _merge_ranges_by_doc(unresolved, "contexts")
        ).where("contexts IS NOT NULL")
        candidates = candidates.select(
            "doc_id",
            "version",
            sanitize_text(f"{ROW_COL}.text").alias("text"),
            "contexts",
        )
        ngrams = materialize(
            map_texts(
                candidates,
                partial(_all_inner_spans, width=rule.inner_words),
                _SPAN_SCHEMA,
            )
        )
        duplicates = duplicates.unionByName(
            _find_duplicate_spans(ngrams)
            .where(_IS_LATER_DOC)
            .select(*_LOCATION_COLUMNS)
        )
    joined = join_findings(docs, _merge_ranges_by_doc(duplicates, "removed"))

    has_duplicates = F.col("removed").isNotNull()
    cleaned_text = F.arrow_udf(_remove_ranges, "string")(
        F.when(has_duplicates, sanitize_text(f"{ROW_COL}.text")), "removed"
    )
    removed = F.coalesce("removed", F.array())
    return unpack_docs(
        joined,
        text=F.when(has_duplicates, cleaned_text).otherwise(F.col(ROW_COL)["text"]),
        removed=removed,
        removed_bytes=F.aggregate(
            removed,
            F.lit(0).cast("bigint"),
            lambda acc, interval: acc + interval.stop - interval.start,
        ),
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans that occur more than once, adding `first_id` and `varied` (whether their contexts differ)."""
    contexts_differ = (F.min("context") != F.max("context")).alias("varied")
    span_stats = spans.groupBy("span").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("holders"),
        contexts_differ,
    )
    return spans.join(
        materialize(span_stats.where("holders > 1").drop("holders")).hint(
            "shuffle_hash"
        ),
        "span",
    )


def _locate_repeats(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Locate spans with a previously seen context and, for multi-context spans, each context's first occurrence."""
    matches = materialize(
        _find_duplicate_spans(spans).select(
            *_LOCATION_COLUMNS,
            "varied",
            "first_id",
            F.expr("if(varied, context, 0) context"),
        )
    )
    multi_context = matches.where("varied").drop("first_id")
    first_ids = materialize(
        multi_context.groupBy("context").agg(F.min("doc_id").alias("first_id"))
    )
    multi_context = multi_context.join(first_ids.hint("shuffle_hash"), "context")
    duplicates = (
        matches.where("NOT varied").unionByName(multi_context).where(_IS_LATER_DOC)
    )
    return duplicates.select(*_LOCATION_COLUMNS), multi_context.where(
        ~F.expr(_IS_LATER_DOC)
    ).select(*_LOCATION_COLUMNS)


def _merge_ranges_by_doc(locations: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's byte ranges into a sorted array, merging overlapping and adjacent ranges."""
    distinct_intervals = F.collect_set(F.struct("start", "stop"))
    sorted_intervals = F.arrays_zip(
        *(
            F.sort_array(distinct_intervals[field]).alias(field)
            for field in ("start", "stop")
        )
    )
    intervals_by_doc = locations.groupBy("doc_id", "version").agg(
        sorted_intervals.alias("cuts")
    )
    return intervals_by_doc.select(
        "doc_id", "version", _merge_ranges(F.col("cuts")).alias(output_col)
    )


def _sentence_offsets(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    is_boundary = np.zeros(len(last_byte) + 1, bool)
    is_boundary[1:] = np.isin(last_byte, _SENTENCE_TERMINATORS) | (
        np.isin(last_byte, _CLOSING_PUNCTUATION)
        & np.isin(prev_byte, _SENTENCE_TERMINATORS)
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[0] = True
    return np.flatnonzero(is_boundary)


def _sequence_hashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Combine each consecutive run of `hashes` into a single hash. All run `sizes` must be positive."""
    positions = ranges(0, sizes)
    return np.add.reduceat(
        mix64(hashes + positions.view(np.uint64)), np.flatnonzero(positions == 0)
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two smaller, possibly overlapping windows."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _sentence_spans(words: Words, offsets: np.ndarray, rule: SpanRule) -> _SpanBatch:
    """Build the span starting at each sentence. `again` flags spans seen earlier in the same document."""
    start = np.arange(len(offsets) - 1)
    stop = np.maximum(
        start + rule.sentences, np.searchsorted(offsets, offsets[:-1] + rule.min_words)
    )
    stop = np.minimum(stop, np.searchsorted(offsets, offsets[:-1] + rule.enough_words))
    row = np.searchsorted(words.edges, offsets[:-1], "right") - 1
    in_bounds = stop <= np.searchsorted(offsets, words.edges)[row + 1]
    start = start[in_bounds]
    stop = stop[in_bounds]
    row = row[in_bounds]

    sentence_hashes = _sequence_hashes(words.hashes, np.diff(offsets))
    span_hashes = _sequence_hashes(
        sentence_hashes[ranges(start, stop - start)], stop - start
    )
    is_duplicate = pd.Index(span_hashes + row.view(np.uint64)).duplicated()
    return _SpanBatch(
        span_hashes,
        np.zeros_like(span_hashes),
        row,
        offsets[start],
        offsets[stop],
        is_duplicate,
    )


def _run_hashes(words: Words, width: int) -> np.ndarray:
    return _sliding_reduce(words.hashes, width, lambda left, right: mix64(left) + right)


def _inner_spans(words: Words, rule: SpanRule) -> _SpanBatch:
    """Select the minimum-hash n-gram in each passage (winnowing), so every copy of the passage selects the same one.

    A span's context covers every passage that contains it.
    """
    width = rule.inner_words
    margin = rule.passage_words - rule.inner_words
    hashes = _run_hashes(words, width)
    window_minima = _sliding_reduce(
        hashes << 32 | np.arange(len(hashes), dtype=np.uint64), margin + 1, np.minimum
    )
    passage_starts = ranges(
        words.edges[:-1], np.maximum(np.diff(words.edges) - rule.passage_words + 1, 0)
    )
    selected = window_minima[passage_starts].view(np.int64) & 0xFFFFFFFF
    selected = selected[run_start_mask(selected)]
    span_hashes = hashes[selected]
    row = np.searchsorted(words.edges, selected, "right") - 1
    start = np.maximum(selected - margin, words.edges[row])
    last_start = np.minimum(selected + margin, words.edges[row + 1] - width)
    context_hashes = span_hashes
    for part in (
        hashes[start],
        hashes[last_start],
        (selected - start).view(np.uint64),
        (last_start - selected).view(np.uint64),
    ):
        context_hashes = mix64(context_hashes) + part

    # A long run of one repeated word has the same context at every offset, so merge those spans.
    is_run_start = run_start_mask(context_hashes) | run_start_mask(row)
    start = start[is_run_start]
    stop = last_start[np.roll(is_run_start, -1)] + width
    return _SpanBatch(
        span_hashes[is_run_start],
        context_hashes[is_run_start],
        row[is_run_start],
        start,
        stop,
        np.zeros(len(start), bool),
    )


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> dict:
    """Extract sentence spans and, if enabled, inner spans from a batch of documents."""
    words = tokenize_whitespace(batch["text"])
    span_batches = [_sentence_spans(words, _sentence_offsets(words), rule)]
    if rule.passage_words:
        span_batches.append(_inner_spans(words, rule))
    return _spans_to_columns(
        batch, words, _SpanBatch(*map(np.concatenate, zip(*span_batches)))
    )


def _all_inner_spans(batch: pa.RecordBatch, width: int) -> dict:
    """Extract a span at every word offset in the batch's `contexts`. Each removal range covers only the span itself."""
    words = tokenize_whitespace(batch["text"])
    contexts = batch["contexts"].flatten()
    row = sizes_to_run_ids(batch["contexts"].value_lengths().to_numpy())
    context_start, context_stop = (
        np.searchsorted(words.starts, words.text_starts[row] + bound.to_numpy())
        for bound in contexts.flatten()
    )
    counts = np.maximum(context_stop - context_start - width + 1, 0)
    start = ranges(context_start, counts)
    span_hashes = _run_hashes(words, width)[start]
    is_duplicate = np.zeros(len(start), bool)
    return _spans_to_columns(
        batch,
        words,
        _SpanBatch(
            span_hashes,
            np.zeros_like(span_hashes),
            row.repeat(counts),
            start,
            start + width,
            is_duplicate,
        ),
    )


def _spans_to_columns(batch: pa.RecordBatch, words: Words, spans: _SpanBatch) -> dict:
    """Convert spans to output columns, including each span's document key and the byte range it would remove."""
    span_hashes, context_hashes, row, start, stop, is_duplicate = spans
    offsets = np.append(words.starts, len(words.data))
    return {
        "span": span_hashes.view(np.int64),
        "context": context_hashes.view(np.int64),
        "doc_id": batch["doc_id"].take(row),
        "version": batch["version"].take(row),
        "start": offsets[start] - words.text_starts[row],
        "stop": np.minimum(offsets[stop], words.text_starts[row + 1] - 1)
        - words.text_starts[row],
        "again": is_duplicate,
    }


def _merge_ranges(intervals: Column) -> Column:
    """Merge overlapping or adjacent ranges. Expects starts and stops sorted independently, which preserves coverage."""
    starts = F.filter(
        intervals,
        lambda interval, i: F.coalesce(
            F.get(intervals, i - 1).stop < interval.start, F.lit(True)
        ),
    )
    stops = F.filter(
        intervals,
        lambda interval, i: F.coalesce(
            interval.stop < F.get(intervals, i + 1).start, F.lit(True)
        ),
    )
    return F.zip_with(
        starts,
        stops,
        lambda a, b: F.struct(a.start.alias("start"), b.stop.alias("stop")),
    )


def _remove_ranges(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, intervals: list[dict]) -> bytes:
        starts = [0, *(interval["stop"] for interval in intervals)]
        stops = [*(interval["start"] for interval in intervals), len(text)]
        return b"".join(text[start:stop] for start, stop in zip(starts, stops))

    rows = zip(texts.cast(pa.large_binary()).to_pylist(), removed.to_pylist())
    return pa.array(
        [
            remove_from_text(text, intervals) if intervals else None
            for text, intervals in rows
        ],
        pa.string(),
    )
