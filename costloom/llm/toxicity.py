"""Toxicity scoring with two Kneser-Ney models, one for toxic texts and one for ordinary texts.

Both back off to counts shared by the classes. A class uses its own counts only for n-grams on which the
classes differ significantly, and the shared model for all others, rare or common. Otherwise the sampling
noise from a few toxic examples would overwhelm the few informative words. Spark estimates the models from
all examples. The shared model cancels out of the likelihood ratio, so scoring needs only each class's
adjustments to it: the strongest n-grams are shipped to the tasks, and the rest are applied with a join.

A logistic regression calibrates the per-character log-likelihood difference into a probability.
Both the regression and the significance threshold are fitted on held-out folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.llm.frames import (
    ROW_COL,
    pack_docs,
    materialize_join_side,
    make_text_udf,
    unpack_docs,
    sanitize_text,
)
from costloom.llm.kneser_ney import (
    FOLDS,
    NGRAM_CHUNK_BYTES,
    NO_FOLD,
    HashArray,
    NgramExtractor,
    NgramOccurrences,
    OverflowWeights,
    backoff_probabilities,
    context_key,
    discount_columns,
    held_out_values,
    assign_folds,
    partial_counts,
    stored_log,
)
from costloom.runtime.scratch import materialize, scratch_scope, temporary_folder

THRESHOLD = 0.3

# The order is high enough to cover most word stems. Counting a word at most twice per 500 stops repeated lines
# from dominating, while the evidence still grows with the text length used to normalize it.
NGRAMS = NgramExtractor(order=8, max_repeats=2)

# Maximum number of distinctive n-grams shipped to the tasks, strongest evidence first. The rest are joined.
MAX_DISTINCTIVE = 100_000

# An n-gram is distinctive if its class rates differ by at least this factor and its G statistic reaches
# the threshold that cross-validation selects from these levels.
_MIN_RATE_RATIO = 7.0
_EVIDENCE_LEVELS = (24, 10, 60, 150, 400)

# Smoothing term added to each text's length, so that a single word cannot produce an extreme average.
_EXTRA_LENGTH = 50

# Per-character differences are scaled linearly up to about this magnitude, and logarithmically above it.
_SMALL_DIFFERENCE = 0.005

_CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class ClassModel:
    """A per-class model, stored as log probability ratios against the shared model.

    `own` holds the distinctive n-grams. `backoffs` rescales the other n-grams in their contexts, so that
    each context's probabilities still sum to one.
    """

    own: HashArray
    backoffs: HashArray

    @classmethod
    def of(cls, distinctive: pd.DataFrame, class_name: str) -> ClassModel:
        ngrams = distinctive["gram"].to_numpy().view(np.uint64)
        class_probs = distinctive[class_name].to_numpy()
        shared_probs = distinctive["shared"].to_numpy()
        contexts, inverse = np.unique(NGRAMS.contexts(ngrams), return_inverse=True)
        residual, shared_residual = (
            np.maximum(1 - np.bincount(inverse, p), 1e-6)
            for p in (class_probs, shared_probs)
        )
        return cls(
            HashArray(ngrams, np.log(class_probs / shared_probs)),
            HashArray(contexts, np.log(residual / shared_residual)),
        )

    def log_likelihoods(self, found: NgramOccurrences) -> np.ndarray:
        log_ratios = self.own.get(
            found.distinct, self.backoffs.get(NGRAMS.contexts(found.distinct), 0.0)
        )
        return found.totals(log_ratios) / (found.lengths + _EXTRA_LENGTH)


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: ClassModel
    toxic: ClassModel
    intercept: float
    slope: float
    remainder: OverflowWeights | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic, to every row of `docs`.

        Also adds `toxic_log_likelihood` and `ordinary_log_likelihood`, per character and relative to the
        shared model. All three are 0 for texts without letters, including null and empty ones. No other column
        is read, so duplicate rows get identical scores. An empty DataFrame yields an empty result.
        """
        measure_fn = replace(self, remainder=None)._measure
        measure_udf = make_text_udf(
            measure_fn,
            "length bigint, ordinary double, toxic double",
            NGRAM_CHUNK_BYTES,
        )
        measured_df = pack_docs(
            docs, measure_udf(sanitize_text()).alias("found")
        ).select(ROW_COL, "found.*")
        toxic = F.col("toxic")
        ordinary = F.col("ordinary")
        if self.remainder:
            measured_df = self.remainder.complete_documents(
                measured_df.withColumn("values", F.array(*_CLASSES)), docs
            )
            ordinary = F.col("values")[0]
            toxic = F.col("values")[1]
        logit = self.intercept + self.slope * _asinh_scale(toxic - ordinary)
        score = F.when(F.col("length") > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)
        return unpack_docs(
            measured_df,
            score=score,
            toxic_log_likelihood=toxic,
            ordinary_log_likelihood=ordinary,
        )

    def keep_ordinary(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with only their original columns."""
        return (
            self.score(pack_docs(docs, F.col("text")))
            .where(F.col("score") < threshold)
            .select(f"{ROW_COL}.*")
        )

    def _measure(self, texts: pa.Array) -> pa.Array:
        ngrams = NGRAMS.of(texts)
        columns = [
            ngrams.lengths,
            self.ordinary.log_likelihoods(ngrams),
            self.toxic.log_likelihoods(ngrams),
        ]
        return pa.StructArray.from_arrays(columns, ["length", *_CLASSES])


def train_toxicity(
    examples: DataFrame, max_distinctive: int = MAX_DISTINCTIVE
) -> ToxicityModel:
    """Train a toxicity model on the `text` and `toxic` (0 or 1) columns of all examples.

    `max_distinctive` only limits how many n-grams are shipped to the tasks. Every distinctive n-gram is still used.
    Rows with a null or any other label are ignored. Without toxic examples, every text scores low.
    """
    label = F.col("toxic").cast("int")
    train_df = assign_folds(examples, F.when(label.isin(0, 1), label))
    spark = examples.sparkSession
    distinctive_path = f"{temporary_folder(spark)}/distinctive"
    with scratch_scope(spark):
        _find_distinctive_ngrams(train_df).write.parquet(distinctive_path)
    top_df, overflow_df = _split_top_contexts(
        spark.read.parquet(distinctive_path), max_distinctive
    )
    estimates = top_df.toArrow().to_pandas().sort_values("gram")
    weights_df = (
        None if overflow_df is None else materialize(_compute_weights(overflow_df))
    )

    def select_overflow(condition: str, *select_exprs: str) -> OverflowWeights | None:
        if weights_df is None:
            return None
        selected_df = weights_df.where(condition).selectExpr(
            "fold", "key", *select_exprs
        )
        return OverflowWeights(selected_df, NGRAMS, (), F.col("length") + _EXTRA_LENGTH)

    def build_models(held_out_fold: int, min_evidence: float) -> list[ClassModel]:
        selected = estimates[
            (estimates["without"] == held_out_fold)
            & (estimates["evidence"] >= min_evidence)
        ]
        return [ClassModel.of(selected, name) for name in _CLASSES]

    scorers = [
        partial(
            _score_differences,
            [build_models(fold, level) for level in _EVIDENCE_LEVELS],
        )
        for fold in range(FOLDS)
    ]
    level_overflow = select_overflow(
        f"fold != {NO_FOLD}", "place", "toxic - ordinary AS weight"
    )
    held_out_df = held_out_values(train_df, NGRAMS, scorers, level_overflow)
    held_out_df = held_out_df.select(
        "class", F.posexplode("values").alias("level", "value")
    )
    histogram = held_out_df.groupBy(
        "level", F.round(_asinh_scale(F.col("value")), 2), "class"
    ).count()
    histogram = np.array(sorted(histogram.collect()), float).reshape(-1, 4)
    fits = {
        level: _fit_logistic(*histogram[histogram[:, 0] == i, 1:].T)
        for i, level in enumerate(_EVIDENCE_LEVELS)
    }
    best_level = min(fits, key=lambda level: fits[level][0])
    class_overflow = select_overflow(
        f"fold = {NO_FOLD} AND level = {best_level}",
        "stack(2, 0, ordinary, 1, toxic) AS (place, weight)",
    )
    return ToxicityModel(
        *build_models(NO_FOLD, best_level), *fits[best_level][1:], class_overflow
    )


def _find_distinctive_ngrams(examples: DataFrame) -> DataFrame:
    """Return n-grams with enough `evidence` and their three model probabilities, per held-out fold (`without`)."""
    cell_cols = [f"cell_{cell}" for cell in range(len(_CLASSES) * FOLDS)]
    cell_sums = (
        F.sum(F.expr(f"if(cell = {cell}, count, 0)")).alias(name)
        for cell, name in enumerate(cell_cols)
    )
    counts_df = materialize(
        partial_counts(examples, NGRAMS).groupBy("gram").agg(*cell_sums)
    )
    cell_totals = [
        total or 0 for total in counts_df.agg(*map(F.sum, cell_cols)).first()
    ]

    def count_excluding_fold(held_out: int) -> Column:
        train_cells = [
            [i * FOLDS + fold for fold in range(FOLDS) if fold != held_out]
            for i in range(len(_CLASSES))
        ]
        counts = (
            sum(F.col(cell_cols[cell]) for cell in cells).alias(name)
            for cells, name in zip(train_cells, _CLASSES)
        )
        ordinary, toxic = (
            sum(cell_totals[cell] for cell in cells) + 1 for cells in train_cells
        )
        return F.struct(
            F.lit(held_out).alias("without"),
            F.lit(toxic / (ordinary + toxic)).alias("toxic_share"),
            *counts,
        )

    context = F.shiftrightunsigned("gram", NGRAMS.bits).alias("context")
    folds_df = counts_df.select(
        "gram", context, F.inline(F.array(*map(count_excluding_fold, range(FOLDS + 1))))
    )
    folds_df = folds_df.withColumn("evidence", _g_statistic())
    is_significant = F.col("evidence") >= min(_EVIDENCE_LEVELS)
    selected_df = materialize_join_side(
        folds_df.where(is_significant).select("gram", "context").distinct()
    )
    same_context_df = folds_df.join(selected_df, "context", "left_semi")

    model_counts = {name: F.col(name) for name in _CLASSES} | {
        "shared": sum(map(F.col, _CLASSES))
    }
    context_window = Window.partitionBy("without", "context")
    discount_cols = (
        discount_columns(count, context_window).alias(name)
        for name, count in model_counts.items()
    )
    df = same_context_df.select(
        "without", "gram", "context", "evidence", *discount_cols
    ).where(is_significant)
    df = df.join(backoff_probabilities(counts_df, selected_df, NGRAMS), "gram")
    return df.withColumns(
        {
            name: F.col(name).own + F.col(name).backoff * F.col("lower")
            for name in model_counts
        }
    )


def _split_top_contexts(
    distinctive_df: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into the strongest complete contexts, with at most `limit` n-grams in total, and the rest (or None)."""
    ngrams_df = distinctive_df.groupBy("context", "gram").agg(
        F.max("evidence").alias("evidence")
    )
    if ngrams_df.count() <= limit:
        return distinctive_df, None
    window = Window.partitionBy("context")
    ngrams_df = ngrams_df.withColumns(
        {"evidence": F.max("evidence").over(window), "size": F.count("*").over(window)}
    )
    top_counts_df = (
        ngrams_df.orderBy(F.desc("evidence"), "gram")
        .limit(limit)
        .groupBy("context", "size")
        .count()
    )
    complete_df = materialize_join_side(
        top_counts_df.where("count = size").select("context")
    )
    return distinctive_df.join(
        complete_df, "context", "left_semi"
    ), distinctive_df.join(complete_df, "context", "left_anti")


def _compute_weights(distinctive_df: DataFrame) -> DataFrame:
    """Compute `ClassModel` weights by `key` from complete contexts, per held-out `fold` and evidence `level`."""
    df = distinctive_df.select(
        "*", F.posexplode(F.lit(list(_EVIDENCE_LEVELS))).alias("place", "level")
    )
    df = df.where("evidence >= level").withColumnRenamed("without", "fold")
    model_keys = ["fold", "place", "level"]

    def residual_mass(name: str) -> Column:
        return F.greatest(
            1 - F.sum(name).over(Window.partitionBy(*model_keys, "context")),
            F.lit(1e-6),
        )

    df = df.withColumns(
        {
            f"{name}_backoff": stored_log(residual_mass(name) / residual_mass("shared"))
            for name in _CLASSES
        }
    )
    weights = (
        (stored_log(F.col(name) / F.col("shared")) - F.col(f"{name}_backoff")).alias(
            name
        )
        for name in _CLASSES
    )
    backoffs_df = df.select(
        *model_keys,
        context_key("gram", NGRAMS),
        *(f"{name}_backoff" for name in _CLASSES),
    ).distinct()
    return df.select(*model_keys, F.col("gram").alias("key"), *weights).union(
        backoffs_df
    )


def _g_statistic() -> Column:
    """Return the G-test statistic for equal n-gram rates in both classes, or 0 if the rates are too similar."""
    counts = list(map(F.col, _CLASSES))
    shares = (1 - F.col("toxic_share"), F.col("toxic_share"))
    total = F.greatest(sum(counts), F.lit(1))
    rates = [count / share + 0.5 for count, share in zip(counts, shares)]
    terms = (
        count * F.log(F.greatest(count, F.lit(1)) / (total * share))
        for count, share in zip(counts, shares)
    )
    return F.when(
        F.greatest(*rates) >= _MIN_RATE_RATIO * F.least(*rates), 2 * sum(terms)
    ).otherwise(0.0)


def _score_differences(
    pairs: Sequence[Sequence[ClassModel]], found: NgramOccurrences
) -> np.ndarray:
    differences = [
        toxic.log_likelihoods(found) - ordinary.log_likelihoods(found)
        for ordinary, toxic in pairs
    ]
    return np.column_stack(differences)


def _asinh_scale(difference: Column) -> Column:
    return F.asinh(difference / _SMALL_DIFFERENCE)


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with a small L2 penalty by Newton's method. Return the loss, intercept and slope.

    A few ordinary pseudo-examples with zero evidence act as a prior, so the default score is low.
    """
    values = np.append(values, 0)
    labels = np.append(labels, 0)
    counts = np.append(counts, 5)
    features = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    penalty = 0.1
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (probs - labels)) + penalty * weights
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    logits = features @ weights
    return (
        float(counts @ (np.logaddexp(0, logits) - labels * logits)),
        *weights.tolist(),
    )
