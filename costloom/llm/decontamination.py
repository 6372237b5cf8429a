"""Detect test set contamination in training documents.

Test items are indexed with BM25. Each document is split into overlapping passages, twice as long as the
items, so that a quoted item is fully contained in one passage. Each passage is used as a query, and each
retrieved item is then verified: shared words must also appear in the same order as in the item.

A question or answer that is long enough to count as a leak on its own also gets a separate index entry,
so it is retrieved even if it contributes little to the item's score.

The index is shipped to the executors, so searching never shuffles the documents. It is built in shards of
bounded size and similar item length, with one corpus scan per shard. Term statistics cover all items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    sizes_to_run_ids,
    ranges,
)
from costloom.llm.bm25 import Bm25Index, inverse_document_frequency
from costloom.llm.frames import (
    ROW_COL,
    ddl_to_arrow_schema,
    doc_key_columns,
    map_texts,
    pack_docs,
    make_text_udf,
    unpack_docs,
    sanitize_text,
    join_findings,
)
from costloom.llm.words import tokenize_terms
from costloom.runtime.scratch import materialize

# Target number of words per index shard (about 40 MB).
SHARD_WORDS = 500_000

# Items are bucketed by word count. This is the first bucket's upper bound, which grows 4x per bucket.
_MIN_WINDOW_WORDS = 64

_CHUNK_BYTES = 1 << 18

_LEAKS_SCHEMA = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double,first_word:bigint>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a passage leaks a test item.

    The passage must reach `min_score`, a fraction of the item's BM25 score against itself. The overlap of
    a question or answer is the fraction of its words covered by n-grams of length `run_words` that also
    occur in the passage. Both overlaps must reach `min_overlap`. One is sufficient if that part also has
    at least `alone_words` matching words, which rules out boilerplate questions and short answers. For a
    part of that length, it is enough to reach `min_score` relative to the part's own BM25 score.
    """

    min_score: float = 0.5
    min_overlap: float = 0.7
    run_words: int = 3
    alone_words: int = 13


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer` columns.

    The question ends at the last question mark that is followed by more words. If there is none, the item
    is treated as a text completion task, with the last third of its words as the answer.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0)
    tokenized = items.select("item_id", words.alias("words")).withColumn(
        "size", F.size("words")
    )
    question_ends = F.transform(
        "words",
        lambda word, i: F.when(word.endswith("?") & (i + 1 < F.col("size")), i + 1),
    )
    question_length = F.coalesce(
        F.array_max(question_ends), F.expr("size - CAST(size DIV 3 AS int)")
    )
    return tokenized.select(
        "item_id",
        F.array_join(F.slice("words", 1, question_length), " ").alias("question"),
        F.array_join(F.slice("words", question_length + 1, F.col("size")), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Annotate each row of `docs` with the `items` (`item_id`, `question`, `answer`) leaked anywhere in its text.

    Adds the columns `contaminated` and `leaks`. Leaks are sorted by `item_id` and hold the `score`,
    `question_overlap`, `answer_overlap` and `first_word` of the passage with the most matching words
    (the earliest on a tie). The score is the maximum over the item's index entries. Matching ignores
    case, punctuation and whitespace.

    Null and empty texts are never contaminated. A missing question or answer has a null overlap and only
    the other part is checked; an item with no words never matches. Duplicate items count once, and an
    item with a null id is reported with a null id. Duplicate documents get the same result regardless of
    id. If `items` is empty, no document is contaminated. If `docs` is empty, so is the result.
    """
    hashed_items = materialize(_hash_items(items))
    shards = _shard_predicates(hashed_items, shard_words, rule)
    leak_cols = _search_shards(hashed_items, shards, rule)
    no_leaks = F.array().cast(_LEAKS_SCHEMA)
    # The last shard is searched inline in the final projection. Only earlier shards need a join.
    if shard_results := [
        _find_docs_with_leaks(docs, next(leak_cols)) for _ in shards[1:]
    ]:
        merged_leaks = F.flatten(F.collect_list("leaks")).alias("leaks")
        df = join_findings(
            docs,
            reduce(DataFrame.union, shard_results)
            .groupBy("doc_id", "version")
            .agg(merged_leaks),
        )
    else:
        df = pack_docs(docs, no_leaks.alias("leaks"))
    df = df.select(
        ROW_COL,
        F.sort_array(
            F.concat(F.coalesce("leaks", no_leaks), next(leak_cols, no_leaks))
        ).alias("all"),
    )
    return unpack_docs(df, contaminated=F.size("all") > 0, leaks=F.col("all"))


def _hash_items(items: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items into hashed `words`, question length (`asked`) and length bucket (`reach`)."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        tokens = tokenize_terms(batch["text"])
        question_lengths = np.diff(tokenize_terms(batch["question"]).edges)
        return {
            "item_id": batch["item_id"],
            "words": to_list_array(tokens.hashes, tokens.edges),
            "asked": question_lengths,
        }

    question = sanitize_text("question")
    text = F.concat_ws(" ", question, sanitize_text("answer"))
    texts = items.select(
        F.col("item_id").cast("bigint"), question.alias("question"), text.alias("text")
    )
    hashed_items = map_texts(
        texts, hash_batch, "item_id bigint, words array<bigint>, asked int"
    )
    bucket_bounds = F.lit([_MIN_WINDOW_WORDS << 2 * step for step in range(13)])
    length_bucket = F.filter(bucket_bounds, lambda bound: bound >= F.size("words"))[0]
    return (
        hashed_items.distinct()
        .where("size(words) > 0")
        .withColumn("reach", length_bucket)
    )


def _shard_predicates(
    items: DataFrame, shard_words: int, rule: LeakRule
) -> list[Column]:
    """Return one item filter per shard. Shards are sized by the total word count of the items' `_entries`."""
    length = F.size("words")
    part_lengths = F.col("asked"), length - F.col("asked")
    indexed_words = length + sum(
        F.when((n >= rule.alone_words) & (n < length), n).otherwise(0)
        for n in part_lengths
    )
    shard_counts = (
        items.groupBy("reach").agg(F.ceil(F.sum(indexed_words) / shard_words)).collect()
    )
    return [
        (F.col("reach") == length_bucket)
        & (F.pmod(F.xxhash64("item_id", "words"), num_shards) == shard_id)
        for length_bucket, num_shards in sorted(shard_counts)
        for shard_id in range(num_shards)
    ]


def _search_shards(
    items: DataFrame, shard_predicates: Sequence[Column], rule: LeakRule
) -> Iterator[Column]:
    """Yield one column expression per shard that finds the leaks in a packed document."""
    num_items, mean_length = items.agg(F.count("*"), F.avg(F.size("words"))).first()
    for in_shard in shard_predicates:
        shard_items = items.where(in_shard).toArrow().combine_chunks()
        if not shard_items.num_rows:
            yield F.array().cast(_LEAKS_SCHEMA)
            continue
        postings = items.select(
            in_shard.alias("own"), F.explode(F.array_distinct("words")).alias("term")
        )
        stats = postings.groupBy("term").agg(
            F.count("*").alias("holders"), F.bool_or("own").alias("own")
        )
        stats = stats.where("own").toArrow()
        idf = pd.Series(
            inverse_document_frequency(stats["holders"].to_numpy(), num_items),
            stats["term"].to_numpy(),
        )
        searcher = _ShardSearcher(shard_items.to_batches()[0], idf, mean_length, rule)
        yield make_text_udf(searcher.leaks, _LEAKS_SCHEMA, _CHUNK_BYTES)(
            sanitize_text(f"{ROW_COL}.text")
        )


def _find_docs_with_leaks(docs: DataFrame, leaks: Column) -> DataFrame:
    findings = materialize(
        pack_docs(docs, *doc_key_columns()).select(
            "doc_id", "version", leaks.alias("leaks")
        )
    )
    return findings.where("size(leaks) > 0").distinct()


def _entries(
    offsets: np.ndarray, question_lengths: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start offset and length of each index entry.

    There is one entry per item, plus one per question or answer long enough to count as a leak on its own.
    """
    lengths = np.diff(offsets)
    starts = np.array([offsets[:-1], offsets[:-1], offsets[:-1] + question_lengths])
    sizes = np.array([lengths, question_lengths, lengths - question_lengths])
    is_indexed = (sizes >= max(rule.alone_words, 1)) & (sizes < lengths)
    is_indexed[0] = True
    return np.nonzero(is_indexed)[1], starts[is_indexed], sizes[is_indexed]


class _ShardSearcher:
    """Executor-side leak search over one shard of the items."""

    def __init__(
        self, items: pa.RecordBatch, idf: pd.Series, mean_length: float, rule: LeakRule
    ) -> None:
        lengths = items["words"].value_lengths().to_numpy()
        self._words = items["words"].flatten().to_numpy()
        self._edges = sizes_to_offsets(lengths)
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_pylist()
        self._reach = items["reach"][0].as_py()
        self._rule = rule
        self._entry_items, starts, sizes = _entries(
            self._edges, items["asked"].to_numpy(), rule
        )
        self._index = Bm25Index(
            self._words[ranges(starts, sizes)], sizes, idf, mean_length
        )
        self._type = ddl_to_arrow_schema(f"leaks {_LEAKS_SCHEMA}")[0].type

    def leaks(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize_terms(texts)
        words = tokens.hashes.view(np.int64)
        passage_counts = np.maximum((np.diff(tokens.edges) - 1) // self._reach, 1)
        text_ids = sizes_to_run_ids(passage_counts)
        first_word = ranges(0, passage_counts) * self._reach
        starts = tokens.edges[text_ids] + first_word
        stops = np.minimum(starts + 2 * self._reach, tokens.edges[text_ids + 1])

        term_ids = self._index.term_numbers(words)
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        low, high = np.searchsorted(in_vocab_positions, [starts, stops])
        query_terms = term_ids[in_vocab_positions][ranges(low, high - low)]
        candidate_scores = {}
        for passage, entry, score in self._index.search(
            sizes_to_run_ids(high - low), query_terms, self._rule.min_score
        ):
            pair = passage, self._entry_items[entry]
            candidate_scores[pair] = max(score, candidate_scores.get(pair, 0.0))

        best = [{} for _ in texts]
        for (passage, item), score in sorted(candidate_scores.items()):
            matched, overlaps = self._verify(
                item, words[starts[passage] : stops[passage]].tolist()
            )
            if matched > best[text_ids[passage]].get(item, (0,))[0]:
                best[text_ids[passage]][item] = (
                    matched,
                    self._ids[item],
                    min(score, 1.0),
                    *overlaps,
                    first_word[passage],
                )
        return pa.array(
            [[leak[1:] for leak in leaks.values()] for leaks in best], self._type
        )

    def _verify(self, item: int, passage: list[int]) -> tuple[int, list[float | None]]:
        """Return the matched word count (0 if the rule is not met) and the question and answer overlaps."""
        rule = self._rule
        words = self._words[self._edges[item] : self._edges[item + 1]].tolist()
        parts = words[: self._asked[item]], words[self._asked[item] :]
        match_counts = [
            _count_covered_words(part, passage, rule.run_words) for part in parts
        ]
        overlaps = [
            count / len(part) if part else None
            for count, part in zip(match_counts, parts)
        ]
        overlap_ok = [
            overlap is None or overlap >= rule.min_overlap for overlap in overlaps
        ]
        is_leak = all(overlap_ok) or any(
            ok and count >= rule.alone_words
            for ok, count in zip(overlap_ok, match_counts)
        )
        return sum(match_counts) * is_leak, overlaps


def _count_covered_words(part: list[int], passage: list[int], ngram_size: int) -> int:
    """Count the words of `part` covered by n-grams shared with `passage`. A short part is a single n-gram."""
    shifts = range(min(ngram_size, len(part)))
    passage_ngrams = set(zip(*(passage[shift:] for shift in shifts)))
    starts = (
        start
        for start, ngram in enumerate(zip(*(part[shift:] for shift in shifts)))
        if ngram in passage_ngrams
    )
    return len({start + shift for start in starts for shift in shifts})
