"""Removing boilerplate: lines that many different sites carry. Only built-in functions are used.

How often a line occurs says little, since one site may repeat its own content. Its spread does. A
HyperLogLog sketch of sites per line hash has a fixed size and merges on the map side, however common
the line is. Only lines whose estimate is too near the threshold to trust are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.frames import (
    ROW_COL,
    doc_key_columns,
    materialize_join_side,
    unpack_docs,
    join_findings,
)
from costloom.runtime.scratch import materialize

MIN_SITES = 10

# A sketch has at most 2 ** SKETCH_BITS registers.
SKETCH_BITS = 10

# An estimate is trusted if it lies this many standard errors away from the threshold.
_STANDARD_ERRORS = 6

_PADDING = " \t\r\x0b\x0c\xa0"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Every row of `docs` without the lines that `min_sites` or more sites carry.

    Adds `n_lines`, the lines that `text` had, and `removed_lines`. Lines end at line feeds, and are
    compared without the white space around them by a 64-bit hash. Blank lines always stay.

    A null text stays null and has no lines; one that is all boilerplate becomes empty. Rows without a
    site count as one site. Repeated rows add nothing to a line's spread and are each cleaned, as are
    rows that share an id or lack one. An empty table gives an empty one.
    """
    lines = materialize(_lines(docs, site))
    boilerplate = materialize_join_side(
        _find_frequent_lines(lines, min_sites, sketch_bits).select("line")
    )
    hits = lines.join(boilerplate, "line", "left_semi")
    rows = join_findings(
        docs,
        hits.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")),
    )
    text = F.col(ROW_COL)["text"]
    places = F.col("places")
    return unpack_docs(
        rows,
        text=F.when(places.isNull(), text).otherwise(_remove_lines(text, places)),
        n_lines=F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)),
        removed_lines=F.coalesce(F.array_size(places), F.lit(0)),
    )


def boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """The hash of each `line` that would be removed, its number of `sites`, and whether that is `exact`."""
    return _find_frequent_lines(materialize(_lines(docs, site)), min_sites, sketch_bits)


def _lines(docs: DataFrame, site: str) -> DataFrame:
    texts = docs.select(
        *doc_key_columns(), F.xxhash64(site).alias("site"), F.col("text")
    )
    lines = texts.select(
        "doc_id",
        "version",
        "site",
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    trimmed = F.btrim(F.col("line"), F.lit(_PADDING))
    return lines.filter(trimmed != "").withColumn("line", F.xxhash64(trimmed))


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    likely = materialize(
        lines.groupBy("line")
        .agg(sites.alias("sites"))
        .filter(F.col("sites") >= min_sites - margin)
    )
    certain = F.col("sites") > min_sites + margin
    doubtful = lines.join(
        materialize_join_side(likely.filter(~certain).select("line")),
        "line",
        "left_semi",
    )
    counted = doubtful.groupBy("line").agg(F.count_distinct("site").alias("sites"))
    confirmed = counted.filter(F.col("sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return (
        likely.filter(certain).withColumn("exact", F.lit(False)).unionByName(confirmed)
    )


def _remove_lines(text: Column, places: Column) -> Column:
    """The text without the lines at `places`, in time linear in its length: it is split only once."""

    def joined(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n")

    return F.transform(F.array(F.split(text, "\n")), joined)[0]
