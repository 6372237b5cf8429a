"""Language identification with one Kneser-Ney character model per language.

A text is assigned the language whose model gives it the lowest cross-entropy per character. Two things
are calibrated on held-out folds: the softmax temperature that turns cross-entropies into probabilities,
and the outlier thresholds above which a text is rejected as matching none of the languages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import InputError
from costloom.llm.arrays import sizes_to_offsets, to_list_array
from costloom.llm.frames import (
    ROW_COL,
    pack_docs,
    make_text_udf,
    unpack_docs,
    sanitize_text,
)
from costloom.llm.kneser_ney import (
    FOLDS,
    MAX_COUNTS,
    NGRAM_CHUNK_BYTES,
    NO_FOLD,
    KneserNey,
    PartialModel,
    NgramExtractor,
    NgramOccurrences,
    OverflowWeights,
    estimate_models,
    held_out_values,
    assign_folds,
)
from costloom.runtime.scratch import materialize

UNDETERMINED = "und"

NGRAMS = NgramExtractor(order=4)

MAX_LANGUAGES = 1000

# The fraction of a language's own texts that may be rejected as outliers.
FALSE_REJECTION_RATE = 0.005

# Predictions with a probability below this are also rejected.
MIN_SCORE = 0.5

_TEMPERATURES = [2 ** (step / 2) for step in range(-6, 7)]

# Sampling noise in cross-entropy shrinks with text length. Beyond about this length, style variation dominates.
_LENGTH_CAP = 400


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models, mean in-language cross-entropies (`usual`) and outlier thresholds (`ceilings`).

    `remainder` holds the overflow weights of models that are too large to broadcast in full.
    """

    languages: Sequence[str]
    models: Sequence[KneserNey | PartialModel]
    temperature: float
    usual: Sequence[float]
    ceilings: Sequence[float]
    remainder: OverflowWeights | None = None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return every row of `docs` with the predicted language of its full text.

        Adds `lang_pred`, the best-fitting trained language, with ties broken by name; its probability among
        the trained languages as `score`; its `cross_entropy` in nats per character; and a `rejected` flag.

        Texts without letters, including null and empty ones, are UNDETERMINED and rejected, with a score of 0
        and a null cross-entropy. So is every text if no language was trained. No other column is read, so
        duplicate rows get identical results. Empty input produces empty output.
        """
        score_texts = partial(_measure, self.models)
        score_udf = make_text_udf(
            score_texts, "length bigint, values array<double>", NGRAM_CHUNK_BYTES
        )
        scored = pack_docs(docs, score_udf(sanitize_text()).alias("found")).select(
            ROW_COL, "found.*"
        )
        if self.remainder:
            scored = self.remainder.complete_documents(scored, docs)
        best_index = F.when(
            F.col(ROW_COL)["text"].rlike(r"\p{L}") & (F.size("values") > 0),
            _best_language_index(),
        )

        def get_for_best_language(values: Sequence, element_type: str) -> Column:
            return F.get(F.lit(list(values)).cast(f"array<{element_type}>"), best_index)

        score = F.when(
            best_index.isNotNull(),
            F.exp(_log_probability(best_index, F.lit(self.temperature))),
        ).otherwise(0.0)
        is_outlier = _outlier_score(
            get_for_best_language(self.usual, "double")
        ) > get_for_best_language(self.ceilings, "double")
        return unpack_docs(
            scored,
            lang_pred=F.coalesce(
                get_for_best_language(self.languages, "string"), F.lit(UNDETERMINED)
            ),
            score=score,
            cross_entropy=F.get("values", best_index),
            rejected=(score < MIN_SCORE) | is_outlier,
        )


def train_languages(
    examples: DataFrame,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_counts: int = MAX_COUNTS,
) -> LanguageModel:
    """Train on the `text` and `lang` of all examples with a non-null `lang`.

    `max_counts` limits only what is broadcast. Every n-gram contributes to the model regardless of the limit.
    """
    languages = sorted(
        row.lang
        for row in examples.select("lang").dropna().distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"more than {MAX_LANGUAGES} languages")
    labelled = assign_folds(
        examples,
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1,
    )
    build_model, overflow = estimate_models(labelled, NGRAMS, max_counts)

    def build_language_models(
        held_out_fold: int = NO_FOLD,
    ) -> list[KneserNey | PartialModel]:
        return [
            build_model(class_id, held_out_fold) for class_id in range(len(languages))
        ]

    scorers = [
        partial(_cross_entropies, build_language_models(fold)) for fold in range(FOLDS)
    ]
    held_out = materialize(held_out_values(labelled, NGRAMS, scorers, overflow))
    mean_entropies, thresholds = _fit_rejection_thresholds(
        held_out.where(F.col("class") == _best_language_index()),
        len(languages),
        false_rejection_rate,
    )
    return LanguageModel(
        languages,
        build_language_models(),
        _fit_temperature(held_out),
        mean_entropies,
        thresholds,
        overflow,
    )


def _measure(models: Sequence[KneserNey | PartialModel], texts: pa.Array) -> pa.Array:
    occurrences = NGRAMS.of(texts)
    entropies = _cross_entropies(models, occurrences)
    values = to_list_array(
        entropies.ravel(), sizes_to_offsets(np.full(*entropies.shape))
    )
    return pa.StructArray.from_arrays(
        [occurrences.lengths, values], ["length", "values"]
    )


def _cross_entropies(
    models: Sequence[KneserNey | PartialModel], found: NgramOccurrences
) -> np.ndarray:
    entropies = np.empty((len(found.lengths), len(models)))
    for class_id, model in enumerate(models):
        entropies[:, class_id] = -found.totals(
            model.log_probabilities(found.distinct)
        ) / np.maximum(found.lengths, 1)
    return entropies


def _best_language_index() -> Column:
    return (F.array_position("values", F.array_min("values")) - 1).cast("int")


def _log_probability(language_index: Column, temperature: Column) -> Column:
    """Return a language's log-softmax over the negated cross-entropies, which sharpens with text length."""

    def logit(entropy: Column) -> Column:
        return (F.array_min("values") - entropy) * F.sqrt("length") / temperature

    total = F.aggregate(
        "values", F.lit(0.0), lambda acc, entropy: acc + F.exp(logit(entropy))
    )
    return logit(F.get("values", language_index)) - F.log(total)


def _outlier_score(mean_entropy: Column) -> Column:
    return (F.array_min("values") - mean_entropy) * F.sqrt(
        F.least("length", F.lit(_LENGTH_CAP))
    )


def _fit_temperature(held_out: DataFrame) -> float:
    """Select the temperature with the lowest squared error, which unlike log loss tolerates some label noise."""
    candidates = held_out.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
    error = F.exp(_log_probability(_best_language_index(), F.col("temperature"))) - (
        F.col("class") == _best_language_index()
    ).cast("double")
    losses = (
        candidates.groupBy("temperature")
        .agg(F.round(F.avg(error * error), 9).alias("loss"))
        .collect()
    )
    return (
        min(losses, key=lambda row: (row.loss, -row.temperature)).temperature
        if losses
        else 1.0
    )


def _fit_rejection_thresholds(
    correct_predictions: DataFrame, num_languages: int, false_rejection_rate: float
) -> tuple[list[float], list[float]]:
    """Return each language's mean cross-entropy and outlier threshold.

    A language with no correct held-out predictions gets an infinite threshold.
    """
    means = dict(
        correct_predictions.groupBy("class")
        .agg(F.round(F.avg(F.array_min("values")), 6))
        .collect()
    )
    mean_entropies = [means.get(class_id, 0.0) for class_id in range(num_languages)]
    thresholds = [np.inf] * num_languages
    outlier_score = (
        F.ceil(
            _outlier_score(F.get(F.lit(mean_entropies).cast("array<double>"), "class"))
            * 10
        )
        / 10
    )
    histogram = (
        correct_predictions.groupBy("class", outlier_score.alias("misfit"))
        .count()
        .toArrow()
        .to_pandas()
    )
    for class_id, class_histogram in histogram.groupby("class"):
        threshold = np.quantile(
            class_histogram["misfit"],
            1 - false_rejection_rate,
            weights=class_histogram["count"],
            method="inverted_cdf",
        )
        thresholds[class_id] = float(threshold)
    return mean_entropies, thresholds
