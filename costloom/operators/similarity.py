"""Exact Jaccard similarity self-join on token sets, using prefix filtering to avoid a cross join.

When tokens are sorted by ascending frequency, two sets with enough overlap must share several prefix
tokens. Candidate pairs are therefore generated by an equi-join on combinations of prefix tokens and then
verified. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), and Wang
et al., "Can We Beat the Prefix Filtering?" (2012). Product titles have a small vocabulary, in which
a single token is not selective enough, so each signature combines three.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.operators.skew import lookup_join
from costloom.runtime.concurrency import target_partition_count
from costloom.runtime.scratch import materialize

_SIGNATURE_WORDS = 3

# Pairs of sets above this size use single-token signatures: they contain rare tokens and have too many triples.
_LONG_SET = 24


def find_similar_sets(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs (`id_a`, `id_b`) of sets within a tenant with `similarity` >= `threshold`.

    `token_sets` must have `tenant_id`, a globally unique `set_id` and `words`, a non-empty array of distinct tokens.
    Sets must be unique within a tenant, and `threshold` must be strictly between 0 and 1.
    """
    ranked = materialize(_sort_words_by_rarity(token_sets))
    # Distinct sets that meet threshold t share at least t / (1 - t) tokens.
    width = min(_SIGNATURE_WORDS, math.ceil(threshold / (1 - threshold)))
    short_signatures = _prefix_signatures(
        ranked.filter(F.col("size") <= int(_LONG_SET / threshold)), width, threshold
    )
    signatures = short_signatures.unionByName(
        _prefix_signatures(ranked.filter(F.col("size") > _LONG_SET), 1, threshold)
    )
    pairs = _candidate_pairs(signatures, threshold)
    for side in "ab":
        side_df = token_sets.select(
            F.col("set_id").alias(f"id_{side}"), F.col("words").alias(f"words_{side}")
        )
        pairs = pairs.join(side_df, f"id_{side}")
    intersection_size = F.size(F.array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    return pairs.filter(
        intersection_size >= _ceil_fraction(union_size, threshold)
    ).select("id_a", "id_b", (intersection_size / union_size).alias("similarity"))


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return `size * fraction`, rounded up to an integer."""
    return F.ceil(size.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _sort_words_by_rarity(token_sets: DataFrame) -> DataFrame:
    """Return each set's original `size` and the tokens it shares with the tenant's other sets, rarest first."""
    tokens = token_sets.select(
        "tenant_id",
        "set_id",
        F.size("words").alias("size"),
        F.explode("words").alias("word"),
    )
    tokens = tokens.withColumn("word", F.xxhash64("word"))
    shared_token_counts = (
        tokens.groupBy("tenant_id", "word").count().filter("count > 1")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    tokens_with_counts = lookup_join(
        tokens, shared_token_counts, ["tenant_id", "word"], "inner"
    )
    repartitioned = tokens_with_counts.repartition(
        target_partition_count(token_sets.sparkSession), "set_id"
    )
    return repartitioned.groupBy("tenant_id", "set_id", "size").agg(
        sorted_tokens.alias("words")
    )


def _prefix_signatures(ranked: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Hash each combination of `width` prefix tokens that could be the first ones shared with a similar set.

    `reach` is the upper bound on the overlap of two sets that first match on that signature.
    """
    slack = F.size("words") - F.greatest(
        _ceil_fraction(F.col("size"), threshold), F.lit(width)
    )
    df = ranked.withColumns(
        {"spare": slack, "place": F.lit(-1), "signature": F.lit(width)}
    )
    df = df.filter("spare >= 0")
    for i in range(width):
        df = df.withColumn(
            "place", F.explode(F.sequence(F.col("place") + 1, F.col("spare") + i))
        )
        df = df.withColumn(
            "signature", F.xxhash64("signature", F.get("words", "place"))
        )
    max_overlap = F.size("words") - F.col("place") + (width - 1)
    return df.select(
        "signature", "tenant_id", "set_id", "size", max_overlap.alias("reach")
    )


def _candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a signature and can still meet the minimum overlap. `id_a` is the smaller set."""
    overlap_ratio = threshold / (1 + threshold)
    smaller_side = signatures.filter(
        F.col("reach") >= _ceil_fraction(F.col("size") * 2, overlap_ratio)
    )
    min_overlap = _ceil_fraction(F.col("a.size") + F.col("b.size"), overlap_ratio)
    joined = smaller_side.alias("a").join(
        signatures.alias("b"), ["signature", "tenant_id"]
    )
    candidates = joined.filter(
        "a.size < b.size OR (a.size = b.size AND a.set_id < b.set_id)"
    ).filter(F.least("a.reach", "b.reach") >= min_overlap)
    return candidates.selectExpr("a.set_id AS id_a", "b.set_id AS id_b").distinct()
