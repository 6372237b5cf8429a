"""Readers for the tables in a corpus folder, each stored as `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm.decontamination import split_items
from costloom.llm.frames import join_flags
from costloom.sources.tables import Tables


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source`, `n_chars` and any additional columns."""
    return Tables(spark, folder).as_stored("documents")


def read_toxicity_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return `doc_id`, `text` and `toxic` for documents that the `labels` table marks as toxic (1) or non-toxic (0).

    Labels are deduplicated, a document with both labels yields one example per class, and other values are ignored.
    """
    labels = Tables(spark, folder).as_stored("labels")
    label_flags = labels.selectExpr(
        "doc_id", "int(toxic) = 0 AS ordinary", "int(toxic) = 1 AS toxic"
    )
    labeled_docs = join_flags(
        read_documents(spark, folder).select("doc_id", "text"), "doc_id", label_flags
    )
    classes = F.array_compact(
        F.array(F.when(F.col("ordinary"), 0), F.when(F.col("toxic"), 1))
    )
    return labeled_docs.select("doc_id", "text", F.explode(classes).alias("toxic"))


def read_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `benchmark` table: `item_id`, `question` and `answer`, splitting `text` into the last two if present."""
    items = Tables(spark, folder).as_stored("benchmark")
    return split_items(items) if "text" in items.columns else items
