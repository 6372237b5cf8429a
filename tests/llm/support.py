"""Test helpers for generating synthetic text and inspecting results."""

import random

from pyspark.sql import DataFrame


def words(rng: random.Random, num_words: int, vocabulary: int = 50_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each `doc_id` to its column value, or to a tuple of values if several columns are given."""
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in df.select("doc_id", *columns).collect()
    }


def sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
