"""Near-duplicate grouping with an exact Jaccard self-join on word shingles, using parity sketches.

1. Identical sets are linked to the one with the lowest id, which represents them in later steps.
2. Sets share a bucket if their sketches match in a segment, which the pigeonhole principle guarantees for
   every similar pair (`parity_sketch`). All pairs within a small bucket are candidates.
3. Boilerplate and large near-duplicate clusters produce skewed buckets, which are never expanded into
   pairs. Their members are regrouped by individual sketch bits, rarest first (prefix filtering), so that
   boilerplate alone no longer produces candidates. Each member is compared with one leader, and only
   members still in different groups are compared pairwise, so no edge between two groups is missed.
4. Candidates are pruned by the Hamming bound of their folded sketches before the full sets are compared.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.llm.arrays import to_list_array
from costloom.llm.frames import (
    ROW_COL,
    map_texts,
    join_flags,
    pack_docs,
    materialize_join_side,
    sanitize_text,
)
from costloom.llm.parity_sketch import FOLDED_WORDS, ShingleSets
from costloom.operators.components import connected_components
from costloom.operators.skew import lookup_join
from costloom.runtime.scratch import materialize, scratch_scope, temporary_folder

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)

# Buckets with more members are treated as skewed. This affects candidate generation, never the result.
SMALL_BUCKET = 8

# The members of a skewed bit are distributed across tasks in tiles of about this size.
_TILE_SIZE = 500

_DIGEST_COLUMNS = ["size", "high", "low"]
_SKETCH_SCHEMA = (
    "id bigint, size int, high bigint, low bigint, signatures array<bigint>"
)
_SET_SCHEMA = (
    "id bigint, size int, high bigint, folded array<bigint>, shingles array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    small_bucket: int = SMALL_BUCKET,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the lowest id in its connected component) for each row.

    A document's shingles are its distinct n-grams of `width` words, split on ASCII whitespace with A to Z
    lowercased; a shorter text is a single shingle. Two documents share an edge if their Jaccard similarity
    is at least `threshold`. The comparison is exact, including at the threshold and for any text length.

    A null or blank text has no shingles or edges. Rows with the same id, including duplicate rows, form one
    document with all of their edges. A row with a null id has no edges and a null component. Other columns
    are ignored, and empty input produces an empty result.
    """
    threshold = Fraction(str(threshold))
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitize_text().alias("text")
    )
    output_path = f"{temporary_folder(docs.sparkSession)}/groups"
    with scratch_scope(docs.sparkSession):
        _assign_groups(texts, width, threshold, small_bucket).write.parquet(output_path)
    return docs.sparkSession.read.parquet(output_path)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Keep the rows with the lowest id in each of the `near_duplicate_groups`, preserving the input columns."""
    duplicates = near_duplicate_groups(docs, width, threshold).filter(
        "doc_id != component_id"
    )
    flagged = join_flags(
        pack_docs(docs, F.col("doc_id")),
        "doc_id",
        duplicates.selectExpr("doc_id", "true AS copied"),
    )
    return flagged.filter("NOT copied").select(f"{ROW_COL}.*")


def _assign_groups(
    texts: DataFrame, width: int, threshold: Fraction, small_bucket: int
) -> DataFrame:
    sketches = materialize(
        map_texts(
            texts,
            partial(_sketch_batch, width=width, threshold=threshold),
            _SKETCH_SCHEMA,
        )
    )
    nodes = sketches.filter("id IS NOT NULL AND size > 0")
    duplicates = _find_exact_duplicates(nodes)
    distinct = nodes.join(duplicates, ["id", *_DIGEST_COLUMNS], "left_anti")
    pairs, skewed_ids = _bucket_candidates(
        distinct.select("id", F.explode("signatures").alias("signature")), small_bucket
    )

    candidate_ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(
        skewed_ids
    )
    sets = _build_shingle_sets(
        join_flags(texts, "id", candidate_ids.withColumn("wanted", F.lit(True))).filter(
            "wanted"
        ),
        width,
    )
    bits = materialize(
        _prefix_filter_bits(sets.join(skewed_ids, "id", "left_semi"), threshold)
    )
    candidates = materialize(
        pairs.union(_ordered_pairs(bits.filter("feasible"), "id", "leader")).distinct()
    )
    groups = _connected_components(
        _verify_pairs(candidates, sets, threshold).union(
            duplicates.select("first", "id")
        )
    )

    new_pairs = materialize(
        _cross_group_candidates(bits, groups, threshold).join(
            candidates, ["a", "b"], "left_anti"
        )
    )
    if not new_pairs.isEmpty():
        groups = _connected_components(
            _verify_pairs(new_pairs, sets, threshold).union(
                groups.select("group", "id")
            )
        )
    grouped = sketches.select("id", "size").join(groups, "id", "left")
    return grouped.selectExpr(
        "id AS doc_id",
        "bigint(size) AS n_shingles",
        "coalesce(group, id) AS component_id",
    )


def _sketch_batch(batch: pa.RecordBatch, width: int, threshold: Fraction) -> dict:
    sets = ShingleSets.of(batch["text"], width)
    (high, low), signatures = sets.digests(), to_list_array(*sets.signatures(threshold))
    return {
        "id": batch["id"],
        "size": sets.sizes,
        "high": high,
        "low": low,
        "signatures": signatures,
    }


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], width)
        return {
            "id": batch["id"],
            "size": sets.sizes,
            "high": sets.digests()[0],
            "folded": to_list_array(
                sets.folded(), np.arange(len(sets.edges)) * FOLDED_WORDS
            ),
            "shingles": to_list_array(sets.hashes, sets.edges),
        }

    shingle_sets = materialize(map_texts(texts, shingle_batch, _SET_SCHEMA))
    duplicates = shingle_sets.groupBy("id", "high").count().filter("count > 1")
    return (
        shingle_sets
        if duplicates.isEmpty()
        else materialize(shingle_sets.dropDuplicates(["id", "high"]))
    )


def _find_exact_duplicates(nodes: DataFrame) -> DataFrame:
    """Return the sets that duplicate a set with a lower id, with the lowest such id as `first`."""
    digest_groups = nodes.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicates = lookup_join(
        nodes, digest_groups.filter("first < last"), _DIGEST_COLUMNS, "inner"
    ).filter("first < id")
    return materialize_join_side(duplicates.select("id", *_DIGEST_COLUMNS, "first"))


def _bucket_candidates(
    signatures: DataFrame, small_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs from small buckets and the ids in skewed buckets.

    Detecting skew takes only `small_bucket + 1` rows per bucket, so Spark drops the rest before the shuffle.
    """
    window = (
        Window.partitionBy("signature")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = signatures.withColumns(
        {"place": F.row_number().over(window), "first": F.min("id").over(window)}
    )
    after_first = ranked.filter(F.col("place") <= small_bucket + 1).filter("place > 1")
    ids = F.sort_array(F.array_append(F.collect_list("id"), F.min("first")))
    is_small = F.size("ids") <= small_bucket
    buckets = after_first.groupBy("signature").agg(ids.alias("ids"))
    buckets = buckets.select(
        F.when(is_small, F.col("ids")).alias("few"),
        F.when(~is_small, F.col("signature")).alias("many"),
    )
    buckets = materialize(buckets.distinct())

    pairs = buckets.select("few", F.explode("few").alias("a")).select(
        "a", F.explode("few").alias("b")
    )
    skewed_signatures = materialize_join_side(
        buckets.select(F.col("many").alias("signature")).dropna()
    )
    skewed_ids = (
        signatures.join(skewed_signatures, "signature", "left_semi")
        .select("id")
        .distinct()
    )
    return pairs.filter("a < b"), materialize_join_side(skewed_ids)


def _prefix_filter_bits(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: every `bit` that could be the rarest one it shares with a similar set.

    `reach` is the upper bound on their overlap in that case. A bit's `leader` is the member with the fewest
    rarer bits, which in a near-duplicate cluster is the one closest to the original.
    """
    bits = sets.select("id", "high", "size", F.explode("shingles").alias("bit"))
    bit_counts = materialize(bits.groupBy("bit").count().filter("count > 1"))
    by_frequency = Window.partitionBy("id", "high").orderBy(F.desc("count"), "bit")
    ranked = bits.join(bit_counts.hint("shuffle_hash"), "bit").withColumn(
        "reach", F.row_number().over(by_frequency)
    )
    prefixes = materialize(
        ranked.filter(_ratio_at_least(F.col("reach"), threshold, F.col("size"))).drop(
            "high", "count"
        )
    )

    leader = F.min(
        F.struct(F.col("size") - F.col("reach"), "id", "size", "reach")
    ).alias("central")
    buckets = prefixes.groupBy("bit").agg(
        leader, F.min("size").alias("smallest"), F.count("*").alias("members")
    )
    members = lookup_join(prefixes, buckets.filter("members > 1"), ["bit"], "inner")
    feasible = _meets_threshold(
        F.least("reach", "central.reach"),
        F.col("size"),
        F.col("central.size"),
        threshold,
    )
    return members.filter(
        _meets_threshold(F.col("reach"), F.col("size"), F.col("smallest"), threshold)
    ).select(
        "bit",
        "id",
        "size",
        "reach",
        "members",
        F.col("central.id").alias("leader"),
        feasible.alias("feasible"),
    )


def _cross_group_candidates(
    bits: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs from different groups that share a bit and could meet the threshold.

    At least one member of each pair is outside the leader's group.
    """
    members = bits.join(groups, "id", "left").join(
        groups.toDF("leader", "leading"), "leader", "left"
    )
    members = members.withColumns(
        {
            "group": F.coalesce("group", "id"),
            "tiles": F.expr(f"members DIV {_TILE_SIZE} + 1"),
        }
    )
    members = materialize(
        members.withColumn("outside", F.col("group") != F.coalesce("leading", "leader"))
    )
    salted = members.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    replicated = members.filter("outside").withColumn(
        "tile", F.explode(F.expr("sequence(0L, tiles - 1)"))
    )
    pairs = replicated.alias("x").join(
        salted.alias("y").hint("shuffle_hash"), ["bit", "tile"]
    )
    pairs = pairs.filter("x.group != y.group AND (NOT y.outside OR x.id < y.id)")
    feasible = _meets_threshold(
        F.least("x.reach", "y.reach"), F.col("x.size"), F.col("y.size"), threshold
    )
    return _ordered_pairs(pairs.filter(feasible), "x.id", "y.id").distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, joining full sets only for those within the Hamming bound."""

    def join_both_sides(df: DataFrame, lookup: DataFrame) -> DataFrame:
        for side in "ab":
            suffixed = lookup.toDF(
                side, *(f"{name}_{side}" for name in lookup.columns[1:])
            )
            df = df.join(suffixed.hint("shuffle_hash"), side)
        return df

    sizes = F.col("size_a"), F.col("size_b")
    differences = F.zip_with(
        "folded_a", "folded_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(differences, F.lit(0), lambda acc, x: acc + x)
    max_overlap = F.least(
        *sizes, F.shiftright(sizes[0] + sizes[1] - hamming_distance, 1)
    )
    candidates = join_both_sides(pairs, sets.select("id", "size", "folded")).filter(
        _meets_threshold(max_overlap, *sizes, threshold)
    )
    candidates = materialize(candidates.select("a", "b"))

    candidate_ids = materialize_join_side(
        candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    )
    joined = join_both_sides(
        candidates,
        sets.join(candidate_ids, "id", "left_semi").select("id", "size", "shingles"),
    )
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return joined.filter(_meets_threshold(overlap, *sizes, threshold)).select("a", "b")


def _connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `id` to its `group`, given pairs with the lower id first. Each group's lowest id is omitted."""
    edges = pairs.toDF("lower", "node").withColumn("tenant_id", F.lit(0))
    return materialize(
        connected_components(edges).selectExpr("node AS id", "lower AS group")
    )


def _ordered_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    ).filter("a < b")


def _meets_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return _ratio_at_least(overlap, threshold / (1 + threshold), size_a + size_b)


def _ratio_at_least(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return (
        count.cast("bigint") * min_ratio.denominator
        >= total.cast("bigint") * min_ratio.numerator
    )
