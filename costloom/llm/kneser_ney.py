"""Interpolated Kneser-Ney models of the characters within words (Chen and Goodman, 1998).

Spark counts the n-grams of all examples, by class and by fold. A full model is estimated from those
totals and shipped to the tasks as sorted hash arrays. When only some n-grams are needed, Spark computes
just their probabilities. The folds allow a classifier to be calibrated on held-out examples.

A text's log-likelihood is a sum of weights, one for each suffix of its n-grams and one for each suffix's
context. A model too large to broadcast is therefore split: tasks sum some weights, and a join adds the rest.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from costloom.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    to_code_points,
    to_list_array,
    sizes_to_run_ids,
    ranges,
    run_sums,
    wrap_texts,
)
from costloom.llm.frames import ROW_COL, map_texts, materialize_join_side, sanitize_text
from costloom.llm.words import tokenize_terms
from costloom.runtime.scratch import materialize, scratch_scope, temporary_folder

DISCOUNT = 0.75
FOLDS = 4

# Each fold is held out in turn. This sentinel fold is empty, so holding it out trains on all examples.
NO_FOLD = FOLDS

# Maximum number of (n-gram, class, fold) counts whose n-grams are broadcast. The remaining n-grams are joined.
MAX_COUNTS = 2_000_000

# Larger chunks contain more repeated words, each of which is looked up only once.
NGRAM_CHUNK_BYTES = 1 << 20

# The cap on a word's repeats scales with the number of blocks of this many words in the text.
REPEAT_WORDS = 500

_WORD_SEPARATOR = ord(" ")

# Size in bits (a prime) of the Bloom filter that tells tasks which keys may have overflow weights.
_FILTER_BITS = 39_916_801

# The odd multiplier of Fibonacci hashing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramOccurrences:
    """The n-grams of a batch of texts, dictionary-encoded by distinct word.

    Text t has the words `words[text_edges[t]:text_edges[t + 1]]`, and word w has the n-grams
    `distinct[grams[word_edges[w]:word_edges[w + 1]]]`.
    """

    words: np.ndarray
    text_edges: np.ndarray
    grams: np.ndarray
    distinct: np.ndarray
    word_edges: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return run_sums(np.diff(self.word_edges)[self.words], self.text_edges)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct n-gram, over the n-grams of each text."""
        return run_sums(
            run_sums(values[self.grams], self.word_edges)[self.words], self.text_edges
        )


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts an n-gram per letter and word end, with up to `order` - 1 context symbols from the same word.

    Letters are lower-cased, and all other characters separate words. An n-gram is packed into 64 bits, so a
    high order leaves few bits per symbol, and letters outside that range collide. With `max_repeats`, a
    word is counted at most that many times per REPEAT_WORDS words of its text, rounded up.
    """

    order: int
    max_repeats: int | None = None

    def __post_init__(self) -> None:
        if not 2 <= self.order <= 8:
            raise ValueError("the order must be from 2 to 8")

    @property
    def bits(self) -> int:
        return min(64 // self.order, 21)

    def sizes(self, grams: np.ndarray) -> np.ndarray:
        lower_bounds = np.array(
            [1 << self.bits * size for size in range(self.order)], np.uint64
        )
        return np.searchsorted(lower_bounds, grams, "right")

    def contexts(self, grams: np.ndarray) -> np.ndarray:
        return grams >> self.bits

    def shortened(self, grams: np.ndarray) -> np.ndarray:
        """Drop the first symbol of each n-gram."""
        return (
            grams
            & (np.uint64(1) << (self.bits * (self.sizes(grams) - 1)).view(np.uint64))
            - 1
        )

    def keys(
        self, grams: np.ndarray, sizes: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight keys of each n-gram and its proper suffixes of the given `sizes`, with offsets.

        A suffix is its own key. Its context's key replaces the last symbol with 0, which is not a valid symbol.
        """
        masks = np.array(
            [(1 << self.bits * size) - 1 for size in (self.order, *sizes)], np.uint64
        )
        suffixes = grams[:, None] & masks
        is_included = suffixes != grams[:, None]
        is_included[:, 0] = True
        keys = np.column_stack(
            [suffixes[is_included], self.contexts(suffixes[is_included]) << self.bits]
        )
        return keys.ravel(), sizes_to_offsets(2 * is_included.sum(axis=1))

    def of(self, texts: pa.Array) -> NgramOccurrences:
        tokens = tokenize_terms(texts)
        (word_ids, vocabulary), offsets = tokens.distinct(), tokens.edges
        if self.max_repeats:
            keys = np.sort(sizes_to_run_ids(np.diff(offsets)) << 32 | word_ids)
            repeat_limits = self.max_repeats * -(-np.diff(offsets) // REPEAT_WORDS)
            lag_indices = np.arange(len(keys)) - np.repeat(
                repeat_limits, np.diff(offsets)
            )
            keys = keys[
                (lag_indices < 0) | (keys != keys.take(lag_indices, mode="clip"))
            ]
            word_ids = keys & 0xFFFFFFFF
            offsets = np.searchsorted(keys, np.arange(len(offsets)) << 32)
        grams, word_offsets = self._spelled(vocabulary)
        return NgramOccurrences(
            word_ids, offsets, *pd.factorize(grams, size_hint=1 << 15), word_offsets
        )

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, word_starts = to_code_points(wrap_texts(words, "", " "))
        frequencies = np.bincount(code_points)
        present = np.flatnonzero(frequencies)
        alphabet = np.zeros(len(frequencies), np.uint32)
        alphabet[present] = [self._symbol(chr(code_point)) for code_point in present]
        symbols = alphabet[code_points]
        is_letter = symbols != _WORD_SEPARATOR
        symbol_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        symbols = symbols[symbol_indices].astype(np.uint64)
        offsets = np.searchsorted(symbol_indices, word_starts)

        # The last symbol is a separator, so rolling puts one before the first word.
        grams, width = symbols, 1
        while width < self.order:
            grams = grams | np.roll(grams, width) << self.bits * width
            width = 2 * width
        positions = np.arange(len(symbols), dtype=np.int32)
        position_in_word = positions - np.maximum.accumulate(
            positions * np.roll(symbols == _WORD_SEPARATOR, 1)
        )
        masks = np.array(
            [(1 << self.bits * size) - 1 for size in range(2, self.order + 1)],
            np.uint64,
        )
        return grams & masks.take(position_in_word, mode="clip"), offsets

    def _symbol(self, character: str) -> int:
        if unicodedata.category(character)[0] not in "LM":
            return _WORD_SEPARATOR
        code_point = ord(character.lower()[0])
        half_range = 1 << self.bits - 1
        return (
            code_point
            if code_point < half_range
            else half_range + code_point % half_range
        )


class HashArray:
    """A lookup table sorted by key hash and queried by binary search. The hash is collision-free.

    A bitmap of hash prefixes rejects most missing keys without a search.
    """

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, kind: type = np.float32
    ) -> None:
        self._hashes, first_indices = np.unique(keys * _GOLDEN_RATIO, return_index=True)
        self._values = values[first_indices].astype(kind)
        self._shift = 61 - len(first_indices).bit_length()
        self._prefixes = np.zeros(1 << 64 - self._shift, bool)
        self._prefixes[self._hashes >> self._shift] = True

    def get(self, keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        hashes = keys * _GOLDEN_RATIO
        values = np.full(len(keys), default, np.float64)
        candidates = np.flatnonzero(
            self._prefixes[(hashes >> self._shift).view(np.int64)]
        )
        # Search in ascending order for CPU cache locality.
        candidates = candidates[np.argsort(hashes[candidates])]
        positions = np.searchsorted(self._hashes[:-1], hashes[candidates])
        is_match = self._hashes[positions] == hashes[candidates]
        values[candidates[is_match]] = self._values[positions[is_match]]
        return values


def _apply_discount(
    contexts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability and the backoff weight of its context."""
    context_ids = pd.factorize(contexts)[0]
    total = np.bincount(context_ids, counts)[context_ids]
    num_types = np.bincount(context_ids, counts > 0)[context_ids]
    backoff = np.where(total > 0, DISCOUNT * num_types / np.maximum(total, 1), 1.0)
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1), backoff


class KneserNey:
    """A model estimated from the counts of distinct n-grams. With no counts, it is uniform over all symbols."""

    def __init__(
        self, ngrams: NgramExtractor, grams: np.ndarray, counts: np.ndarray
    ) -> None:
        self._ngrams = ngrams
        sizes = ngrams.sizes(grams) * (counts > 0)
        # Lower orders use continuation counts, except for word-initial n-grams, which have no preceding symbol.
        tables, level_grams = [], grams[:0]
        for size in range(ngrams.order, 0, -1):
            suffixes, continuations = np.unique(
                ngrams.shortened(level_grams), return_counts=True
            )
            level_grams = np.append(grams[sizes == size], suffixes)
            tables.append(
                (level_grams, np.append(counts[sizes == size], continuations))
            )
        self._levels: list[tuple[HashArray, HashArray]] = []
        for keys, level_counts in reversed(tables):
            self._add_level(keys, *_apply_discount(ngrams.contexts(keys), level_counts))

    def _add_level(
        self, grams: np.ndarray, discounted_probs: np.ndarray, backoff: np.ndarray
    ) -> None:
        lower_order_probs = np.exp(
            self.log_probabilities(self._ngrams.shortened(grams))
        )
        log_probs = HashArray(
            grams, np.log(discounted_probs + backoff * lower_order_probs)
        )
        self._levels.append(
            (log_probs, HashArray(self._ngrams.contexts(grams), np.log(backoff)))
        )

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each n-gram's last symbol given its context."""
        bits = self._ngrams.bits
        result = np.zeros(len(grams))
        pending_sizes = self._ngrams.sizes(grams)
        for size, (log_probs, backoffs) in reversed(list(enumerate(self._levels, 1))):
            indices = np.flatnonzero(pending_sizes == size)
            suffixes = grams[indices] & np.uint64((1 << bits * size) - 1)
            values = log_probs.get(suffixes, np.nan)
            is_unseen = np.isnan(values)
            values[is_unseen] = backoffs.get(
                self._ngrams.contexts(suffixes[is_unseen]), 0.0
            )
            result[indices] += values
            pending_sizes[indices] = np.where(is_unseen, size - 1, -1)
        return result - (pending_sizes == 0) * bits * np.log(2)


@dataclass(frozen=True)
class PartialModel:
    """The broadcast `weights` of a Kneser-Ney model. `OverflowWeights` holds the rest."""

    ngrams: NgramExtractor
    weights: HashArray

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's partial log-probability, using only the broadcast weights."""
        keys, offsets = self.ngrams.keys(grams, range(1, self.ngrams.order))
        return run_sums(
            self.weights.get(keys, 0.0), offsets
        ) - self.ngrams.bits * np.log(2)


@dataclass(frozen=True)
class OverflowWeights:
    """Model `weights` applied by a join: each occurrence of a `key` adds `weight` to a text's value at index `place`.

    A text uses the weights of its `fold`. Its keys are those of its n-grams and their suffixes of `sizes`,
    and its sums are divided by `divisor`, an expression over its `length`.
    """

    weights: DataFrame
    ngrams: NgramExtractor
    sizes: Sequence[int]
    divisor: Column

    def complete(self, scored: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the overflow weights to each row's `values`, matching on `text_id`. `texts` must have a `fold`."""
        count_keys = partial(
            _uses, ngrams=self.ngrams, sizes=self.sizes, present=self._filter()
        )
        key_counts = map_texts(
            texts,
            count_keys,
            "text_id bigint, fold int, key bigint, count bigint",
            NGRAM_CHUNK_BYTES,
        )
        matched = key_counts.distinct().join(
            self.weights.hint("merge"), ["key", "fold"]
        )
        # Sum as decimals so that the result does not depend on row order.
        total = F.sum((F.col("count") * F.col("weight")).cast("decimal(28,14)")).cast(
            "double"
        )
        sums = matched.groupBy("text_id", "place").agg(total.alias("total"))
        sums = materialize_join_side(
            sums.groupBy("text_id").agg(
                F.collect_list(F.struct("place", "total")).alias("sums")
            )
        )
        joined = scored.join(sums, "text_id", "left").withColumn(
            "sums", F.map_from_entries("sums")
        )

        def add_overflow(value: Column, index: Column) -> Column:
            return (
                value
                + F.coalesce(F.try_element_at("sums", index), F.lit(0.0)) / self.divisor
            )

        return joined.withColumn("values", F.transform("values", add_overflow)).drop(
            "sums"
        )

    def complete_documents(self, scored: DataFrame, docs: DataFrame) -> DataFrame:
        """Apply `complete` to the `pack_docs` rows of `docs`, using the weights trained on all examples."""
        texts = docs.select(sanitize_text().alias("text"), F.lit(NO_FOLD).alias("fold"))
        scored = scored.withColumn(
            "text_id", F.xxhash64(sanitize_text(f"{ROW_COL}.text"))
        )
        return self.complete(scored, texts.withColumn("text_id", F.xxhash64("text")))

    def _filter(self) -> np.ndarray:
        """Build a single-hash Bloom filter of the keys. False positives only add join input; no key is missed."""
        slots = self.weights.select(F.pmod("key", _FILTER_BITS).alias("slot"))
        bitmap_words = (
            slots.groupBy(F.expr("slot DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(_FILTER_BITS // 64 + 1, np.int64)
        bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        return bitmap


class NgramCounts:
    """Counts of each n-gram in `grams`, by class and fold."""

    def __init__(self, table: pa.Table) -> None:
        grams = table["gram"].to_numpy().view(np.uint64)
        sorted_grams = np.sort(grams)
        self.grams = sorted_grams[run_start_mask(sorted_grams)]
        self._numbers = np.searchsorted(self.grams, grams).astype(np.int32)
        self._classes, self._folds = np.divmod(
            table["cell"].to_numpy().astype(np.int16), FOLDS
        )
        self._counts = table["count"].to_numpy()

    def of_class(self, class_id: int, held_out_fold: int = -1) -> np.ndarray:
        mask = (self._classes == class_id) & (self._folds != held_out_fold)
        return np.bincount(self._numbers[mask], self._counts[mask], len(self.grams))


def estimate_models(
    examples: DataFrame, ngrams: NgramExtractor, max_counts: int = MAX_COUNTS
) -> tuple[Callable[[int, int], KneserNey | PartialModel], OverflowWeights | None]:
    """Return a model factory (by class and held-out fold) and any overflow weights for `assign_folds` examples.

    Above `max_counts`, only the weights of the most frequent n-grams are broadcast, and the overflow weights complete
    a text's cross-entropy under each class. The limit controls where a weight is applied; no weight is dropped.
    """
    spark = examples.sparkSession
    batch_counts = partial_counts(examples, ngrams)
    overflow_path = f"{temporary_folder(spark)}/weights"
    with scratch_scope(spark):
        counts = materialize(
            batch_counts.groupBy("gram", "cell").agg(F.sum("count").alias("count"))
        )
        if counts.count() <= max_counts:
            all_counts = NgramCounts(counts.toArrow())
            return (
                lambda class_id, fold: KneserNey(
                    ngrams, all_counts.grams, all_counts.of_class(class_id, fold)
                ),
                None,
            )
        weights = materialize(_compute_weights(counts, ngrams))
        frequent_grams = _most_frequent_counts(counts, max_counts).select("gram")
        keys = F.explode(F.array("ending", context_key("ending", ngrams))).alias("key")
        broadcast_keys = materialize_join_side(
            _explode_suffixes(frequent_grams, ngrams).select(keys).distinct()
        )
        table = weights.join(broadcast_keys, "key", "left_semi").toArrow()
        weights.join(broadcast_keys, "key", "left_anti").write.parquet(overflow_path)

    def build_model(class_id: int, fold: int) -> PartialModel:
        rows = table.filter(
            (table["place"].to_numpy() == class_id) & (table["fold"].to_numpy() == fold)
        )
        return PartialModel(
            ngrams,
            HashArray(
                rows["key"].to_numpy().view(np.uint64), rows["weight"].to_numpy(), float
            ),
        )

    divisor = -F.greatest("length", F.lit(1))
    return build_model, OverflowWeights(
        spark.read.parquet(overflow_path), ngrams, range(1, ngrams.order), divisor
    )


def context_key(gram_col: str, ngrams: NgramExtractor) -> Column:
    """Return the weight key of an n-gram's context, as in `NgramExtractor.keys`."""
    return F.col(gram_col).bitwiseAND(-1 << ngrams.bits)


def stored_log(value: Column) -> Column:
    """Return the logarithm at the float32 precision of `HashArray`, so that Spark and NumPy results agree."""
    return F.log(value).cast("float").cast("double")


def assign_folds(examples: DataFrame, class_id: Column) -> DataFrame:
    """Return the `text`, `class` and `fold` of examples with a non-null `class_id`. Duplicate texts share a fold."""
    labelled = examples.select(
        sanitize_text().alias("text"), class_id.cast("int").alias("class")
    )
    return labelled.where("class IS NOT NULL").withColumn(
        "fold", F.pmod(F.hash("text"), FOLDS)
    )


def partial_counts(examples: DataFrame, ngrams: NgramExtractor) -> DataFrame:
    """Return the per-batch `count` of each `gram` and `cell` (class * FOLDS + fold), for the caller to sum."""
    return map_texts(
        examples,
        partial(_count_batch, ngrams=ngrams),
        "gram bigint, cell int, count bigint",
        NGRAM_CHUNK_BYTES,
    )


def discount_columns(count: Column, context_window: WindowSpec) -> Column:
    """Return a struct of an n-gram's discounted probability (`own`) and its context's `backoff` weight."""
    total = F.sum(count).over(context_window)
    num_types = F.count_if(count > 0).over(context_window)
    discounted_prob = F.when(count > 0, (count - DISCOUNT) / total).otherwise(0.0)
    return F.struct(
        discounted_prob.alias("own"),
        F.when(total > 0, DISCOUNT * num_types / total).otherwise(1.0).alias("backoff"),
    )


def backoff_probabilities(
    observed: DataFrame, requested: DataFrame, ngrams: NgramExtractor
) -> DataFrame:
    """Compute the lower-order probability (`lower`) of each `gram` in `requested`, a subset of `observed`.

    This is the interpolated probability of the n-gram without its first symbol, from the continuation counts
    of all observed n-grams. Each context's window partition has at most one row per symbol.
    """
    sizes = F.explode(F.lit(list(range(1, ngrams.order)))).alias("size")
    suffix = F.expr(f"gram & (shiftleft(1L, size * {ngrams.bits}) - 1)")
    suffix_dfs = (
        df.select("gram", sizes).withColumn("ending", suffix)
        for df in (observed, requested)
    )
    observed, requested = (df.where("ending != gram") for df in suffix_dfs)
    preceding_symbol = F.expr(
        f"shiftrightunsigned(gram, size * {ngrams.bits}) % {1 << ngrams.bits}"
    )
    continuations = observed.groupBy("ending").agg(
        F.count_distinct(preceding_symbol).alias("count")
    )
    context_window = Window.partitionBy(F.shiftrightunsigned("ending", ngrams.bits))
    steps = requested.join(
        continuations.select(
            "ending", discount_columns(F.col("count"), context_window).alias("step")
        ),
        "ending",
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("size", "step")))["step"]
    lower_order_prob = F.aggregate(
        sorted_steps,
        F.lit(0.5**ngrams.bits),
        lambda acc, step: step.own + step.backoff * acc,
    )
    return steps.groupBy("gram").agg(lower_order_prob.alias("lower"))


def held_out_values(
    examples: DataFrame,
    ngrams: NgramExtractor,
    scorers: Sequence[Callable[[NgramOccurrences], np.ndarray]],
    overflow: OverflowWeights | None = None,
) -> DataFrame:
    """Return each example's `class`, its `length` in n-grams, and the `values` from its fold's scorer."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        folds = batch["fold"].to_numpy()
        occurrences_by_fold = {
            fold: ngrams.of(batch["text"].filter(folds == fold))
            for fold in np.unique(folds)
        }
        values = np.concatenate(
            [
                scorers[fold](occurrences)
                for fold, occurrences in occurrences_by_fold.items()
            ]
        )
        return {
            **{
                name: batch[name].take(np.argsort(folds, kind="stable"))
                for name in ("text_id", "class")
            },
            "length": np.concatenate(
                [occurrences.lengths for occurrences in occurrences_by_fold.values()]
            ),
            "values": to_list_array(
                values.ravel(), sizes_to_offsets(np.full(*values.shape))
            ),
        }

    texts = examples.withColumn("text_id", F.xxhash64("text"))
    schema = "text_id bigint, class int, length bigint, values array<double>"
    scored = map_texts(texts, score_batch, schema, FOLDS * NGRAM_CHUNK_BYTES).where(
        "length > 0"
    )
    return (overflow.complete(scored, texts) if overflow else scored).drop("text_id")


def _count_batch(batch: pa.RecordBatch, ngrams: NgramExtractor) -> dict:
    occurrences = ngrams.of(batch["text"])
    cells = np.repeat(
        batch["class"].to_numpy() * FOLDS + batch["fold"].to_numpy(),
        np.diff(occurrences.text_edges),
    )
    word_cell_pairs, word_counts = np.unique(
        occurrences.words << 32 | cells, return_counts=True
    )
    word_ids = word_cell_pairs >> 32
    cells = word_cell_pairs.astype(np.int32)
    sizes = np.diff(occurrences.word_edges)[word_ids]
    key_ids, keys = pd.factorize(
        occurrences.grams[ranges(occurrences.word_edges[word_ids], sizes)] << 32
        | np.repeat(cells, sizes)
    )
    counts = np.bincount(key_ids, np.repeat(word_counts, sizes)).astype(np.int64)
    return {
        "gram": occurrences.distinct[keys >> 32].view(np.int64),
        "cell": keys.astype(np.int32),
        "count": counts,
    }


def _uses(
    batch: pa.RecordBatch,
    ngrams: NgramExtractor,
    sizes: Sequence[int],
    present: np.ndarray,
) -> dict:
    """Count, per text, the occurrences of each key that passes the Bloom filter `present`."""
    occurrences = ngrams.of(batch["text"])
    keys, offsets = ngrams.keys(occurrences.distinct, sizes)
    slots = keys.view(np.int64) % _FILTER_BITS
    passes_filter = (present[slots >> 6] >> (slots & 63) & 1).astype(bool)
    (key_ids, keys), offsets = (
        pd.factorize(keys[passes_filter].view(np.int64)),
        sizes_to_offsets(passes_filter)[offsets],
    )
    for child_ids, parent_offsets in (occurrences.grams, occurrences.word_edges), (
        occurrences.words,
        occurrences.text_edges,
    ):
        lengths = np.diff(offsets)[child_ids]
        key_ids = key_ids[ranges(offsets[child_ids], lengths)]
        offsets = sizes_to_offsets(lengths)[parent_offsets]
    text_key_pairs, counts = np.unique(
        sizes_to_run_ids(np.diff(offsets)) << 32 | key_ids, return_counts=True
    )
    text_columns = {
        name: batch[name].take(text_key_pairs >> 32) for name in ("text_id", "fold")
    }
    return {**text_columns, "key": keys[text_key_pairs & 0xFFFFFFFF], "count": counts}


def _explode_suffixes(df: DataFrame, ngrams: NgramExtractor) -> DataFrame:
    """Emit a row per suffix (`ending`) of each `gram`, itself included, with its `size` and the symbol `before` it, or 0."""
    exploded = df.withColumn("size", F.explode(F.lit(list(range(1, ngrams.order + 1)))))
    shifted_gram = F.expr(f"shiftrightunsigned(gram, (size - 1) * {ngrams.bits})")
    suffix = F.expr(f"gram & shiftrightunsigned(-1L, 64 - size * {ngrams.bits})")
    preceding_symbol = F.shiftrightunsigned(shifted_gram, ngrams.bits) % (
        1 << ngrams.bits
    )
    return exploded.where(shifted_gram != 0).withColumns(
        {"ending": suffix, "before": preceding_symbol}
    )


def _compute_weights(counts: DataFrame, ngrams: NgramExtractor) -> DataFrame:
    """Compute the model weights for each class (`place`) and held-out `fold`.

    A context's weight is its log backoff. An n-gram's weight is its log-probability gain over backing off.
    """
    model_cols = ["fold", "place"]
    train_counts = counts.withColumn(
        "fold", F.explode(F.lit([*range(FOLDS), NO_FOLD]))
    ).where(f"cell % {FOLDS} != fold")
    observed = train_counts.groupBy(
        "fold", F.expr(f"int(cell DIV {FOLDS}) AS place"), "gram"
    ).agg(F.sum("count").alias("count"))
    adjusted_count = F.coalesce(
        F.sum(F.expr("if(before = 0, count, NULL)")), F.count_distinct("before")
    ).alias("count")
    suffix_counts = (
        _explode_suffixes(observed, ngrams)
        .groupBy(*model_cols, "ending")
        .agg(adjusted_count)
    )
    context_window = Window.partitionBy(*model_cols, context_key("ending", ngrams))
    steps = materialize(
        suffix_counts.select(
            *model_cols,
            "ending",
            discount_columns(F.col("count"), context_window).alias("step"),
        )
    )

    def interpolate_log_prob(chain: Column) -> Column:
        uniform = F.lit(-ngrams.bits * float(np.log(2)))
        return F.aggregate(
            chain,
            uniform,
            lambda acc, step: stored_log(step.own + step.backoff * F.exp(acc)),
        )

    suffixes = _explode_suffixes(
        steps.select(*model_cols, F.col("ending").alias("gram")), ngrams
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("size", "step")))["step"].alias(
        "chain"
    )
    chains = (
        suffixes.join(steps.hint("merge"), [*model_cols, "ending"])
        .groupBy(*model_cols, "gram")
        .agg(sorted_steps)
    )
    lower_order_log_prob = interpolate_log_prob(
        F.slice("chain", 1, F.size("chain") - 1)
    )
    gain = (
        interpolate_log_prob(F.col("chain"))
        - lower_order_log_prob
        - stored_log(F.element_at("chain", -1).backoff)
    )
    backoffs = steps.select(
        *model_cols, context_key("ending", ngrams), stored_log(F.col("step.backoff"))
    ).distinct()
    return chains.select(
        *model_cols, F.col("gram").alias("key"), gain.alias("weight")
    ).union(backoffs)


def _most_frequent_counts(counts: DataFrame, limit: int) -> DataFrame:
    """Return all counts of the most frequent n-grams, up to `limit` rows. Classes are weighted equally regardless of size."""
    class_counts = counts.withColumn("class", F.expr(f"cell DIV {FOLDS}"))
    totals = class_counts.groupBy("class").agg(F.sum("count").alias("total"))
    relative_frequency = F.sum(F.col("count") / F.col("total")).over(
        Window.partitionBy("gram")
    )
    rarity = F.floor(-16 * F.log2(relative_frequency)).alias("rarity")
    bucketed = materialize(
        class_counts.join(totals, "class").select(*counts.columns, rarity)
    )
    max_rarity = -np.inf
    for bucket, row_count in sorted(bucketed.groupBy("rarity").count().collect()):
        limit -= row_count
        max_rarity = bucket if limit >= 0 else max_rarity
    return bucketed.where(F.col("rarity") <= max_rarity).drop("rarity")
