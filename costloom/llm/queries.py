"""Queries that run each operator on a folder's full `documents` table with production settings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm.decontamination import find_leaks
from costloom.llm.exact_dedup import deduplicate
from costloom.llm.jaccard_join import near_duplicate_groups
from costloom.llm.language_id import train_languages
from costloom.llm.licenses import scan_licenses
from costloom.llm.line_dedup import remove_boilerplate
from costloom.llm.mixing import schedule_sources
from costloom.llm.span_dedup import remove_repeated_spans
from costloom.llm.tables import read_documents, read_test_items, read_toxicity_examples
from costloom.llm.token_counts import (
    PREFIX_TOKENS_COL,
    max_prefix_length,
    token_count,
    with_prefix_tokens,
)
from costloom.llm.toxicity import THRESHOLD, train_toxicity
from costloom.operators.skew import lookup_join

CONTEXT_TOKENS = 4096


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical document id, duplicate group size and text digest."""
    index, groups = deduplicate(read_documents(spark, folder))
    digests = index.texts().select(
        "key", "slot", F.sha2("text", 256).alias("text_sha256")
    )
    return lookup_join(groups, digests, ["key", "slot"], "inner").drop("key", "slot")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen earlier in the corpus from each document and report the removed byte ranges."""
    return remove_repeated_spans(_read_texts(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    num_tokens = token_count(F.col(PREFIX_TOKENS_COL))
    return with_prefix_tokens(_read_texts(spark, folder)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        num_tokens.alias("n_tokens"),
        (num_tokens > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(F.col(PREFIX_TOKENS_COL), CONTEXT_TOKENS)
        .cast("bigint")
        .alias("fitting_chars"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with items from the `benchmark` table and list the matching items."""
    return find_leaks(_read_texts(spark, folder), read_test_items(spark, folder)).drop(
        "text"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, folder), width=3, threshold=Fraction(9, 10)
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    is_held_out = _is_held_out(4, 2)
    model = train_toxicity(read_toxicity_examples(spark, folder).filter(~is_held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(_read_texts(spark, folder)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, holding out a fifth of the documents from training."""
    is_held_out = _is_held_out(5, 0)
    model = train_languages(read_documents(spark, folder).filter(~is_held_out))
    return model.identify(_read_texts(spark, folder)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching sentences as evidence."""
    return scan_licenses(_read_texts(spark, folder)).drop("text")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more distinct sources from each document."""
    return remove_boilerplate(_read_texts(spark, folder, "source"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to positions in a mixture that weights each source by the square root of its size."""
    return schedule_sources(_read_texts(spark, folder, "source"))


def _read_texts(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text", *more)


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == holdout_fold
