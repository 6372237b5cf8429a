"""Build a training mixture from raw documents in five stages, each written as Parquet and read by the next.

Each stage takes a session, the previous stage's output, and the corpus directory containing `labels` and
`benchmark`. All stages except the last preserve the input columns. Null and empty texts pass every filter,
duplicate rows are kept or dropped together, and empty input produces empty output.

Stages that run Python code default to a small Arrow batch size unless the session already sets one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm.decontamination import find_leaks
from costloom.llm.frames import ROW_COL, pack_docs
from costloom.llm.jaccard_join import drop_near_duplicates
from costloom.llm.line_dedup import remove_boilerplate
from costloom.llm.mixing import interleave, schedule_sources
from costloom.llm.tables import read_documents, read_test_items, read_toxicity_examples
from costloom.llm.toxicity import train_toxicity
from costloom.runtime.scratch import scratch_scope, temporary_folder
from costloom.session import SMALL_ARROW_BATCHES, build_session, apply_default_settings


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on all labelled examples in `sf_dir` and drop the documents it flags."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return train_toxicity(read_toxicity_examples(spark, sf_dir)).keep_ordinary(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, update `n_chars`, and drop boilerplate-only documents."""
    packed_df = pack_docs(docs, F.col("doc_id"), F.col("text"), F.col("source"))
    cleaned_df = remove_boilerplate(
        packed_df.withColumn(ROW_COL, F.col(ROW_COL).withField("text", F.lit("")))
    )
    is_modified = F.col("removed_lines") > 0
    doc_struct = F.col(ROW_COL).withField("text", F.col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = F.when(is_modified, F.length("text").cast(n_chars_type)).otherwise(
            F.col(ROW_COL)["n_chars"]
        )
        doc_struct = doc_struct.withField("n_chars", n_chars)
    return (
        cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(doc_struct.alias(ROW_COL))
        .select(f"{ROW_COL}.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    apply_default_settings(spark, SMALL_ARROW_BATCHES)
    checked_df = find_leaks(
        pack_docs(docs, F.col("doc_id"), F.col("text")), read_test_items(spark, sf_dir)
    )
    return checked_df.filter("NOT contaminated").select(f"{ROW_COL}.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build an ordered mixture with the input's row count, weighting each source by the square root of its size."""
    return interleave(schedule_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    The result is written to the new directory `output_dir`, with files in mixture order. Intermediate tables
    go to the shared checkpoint directory, as does the result if `output_dir` is not set.
    """
    docs = read_documents(spark, sf_dir)
    scratch_dir = temporary_folder(spark)
    for name, stage in STAGES:
        path = (
            output_dir
            if output_dir and stage is STAGES[-1][1]
            else f"{scratch_dir}/{name}"
        )
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into a training mixture."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
