"""Tests for the queries and the corpus pipeline, run on the sample corpus."""

import os
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from costloom.llm import queries, sql
from costloom.llm.token_counts import DEFAULT_MODEL
from costloom.runtime.scratch import materialize
from tests.llm.support import index_by_id, sorted_tuples
from tests.support import assert_matches_sql

DOCUMENT_SCHEMA = "lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def stored(medium_folder):
    """Return a function that reads a column into a dict keyed by the table's first (ID) column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{medium_folder}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join", "line_dedup"])
def test_query_matches_reference_sql(spark, medium_folder, name):
    assert assert_matches_sql(
        getattr(queries, name)(spark, medium_folder),
        medium_folder,
        getattr(sql, name.upper()),
    )


def test_token_counts_match_sentencepiece(spark, medium_folder, stored):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    texts = stored("documents", "text")
    rows = queries.token_counts(spark, medium_folder).collect()
    assert len(rows) == len(texts) and any(row.over_limit for row in rows)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in rows:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(tokenizer.encode(text)),
            n_tokens > 4096,
        )
        assert len(tokenizer.encode(text[:prefix_length])) <= 4096
        assert (
            prefix_length == len(text)
            or len(tokenizer.encode(text[: prefix_length + 1])) > 4096
        )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_folder, stored
):
    items = [
        " ".join(item.lower().split()) for item in stored("benchmark", "text").values()
    ]
    texts = {
        doc_id: " ".join(text.lower().split())
        for doc_id, text in stored("documents", "text").items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        index_by_id(
            queries.benchmark_decontamination(spark, medium_folder), "contaminated"
        )
        == expected
    )


def test_toxicity_on_held_out_labels(spark, medium_folder, stored):
    labels = stored("labels", "toxic")
    rows = queries.toxicity(spark, medium_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 2 * (confusion[1, 0] + confusion[0, 1])
        and confusion[0, 1] <= 2
    )


def test_language_id_on_held_out_documents(spark, medium_folder, stored):
    languages = stored("documents", "lang")
    rows = queries.language_id(spark, medium_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == languages[row.doc_id] and not row.rejected for row in held_out
    ) > 0.95 * len(held_out)


def test_each_stage_drops_target_rows_and_preserves_edge_cases(
    spark, medium_folder, stored, documents
):
    # Build synthetic texts from the words in the sample's non-toxic documents.
    rng = random.Random(15)
    texts = stored("documents", "text")
    clean_words = [
        word
        for n, toxic in stored("labels", "toxic").items()
        if not toxic
        for word in texts[n].split()
    ]

    def make_text():
        return " ".join(rng.choices(clean_words, k=200))

    original, repeated = make_text(), make_text()
    dropped_by_stage = {
        "toxicity": (1, "You stupid, worthless idiot. Pathetic clown."),
        "line_dedup": (2, "Home | About"),
        "jaccard_join": (9, f"{original} again"),
        "decontamination": (
            4,
            f"{make_text()} {stored('benchmark', 'text')[0]} {make_text()}",
        ),
    }
    retained = [
        (3, original),
        (5, None),
        (6, ""),
        (None, make_text()),
        (7, repeated),
        (7, repeated),
        (8, make_text() * 2000),
    ]
    pages = [(doc_id, make_text()) for doc_id in range(10, 22)]

    def make_row(doc_id, text):
        return (
            doc_id,
            text,
            None,
            f"site {doc_id}" if doc_id else None,
            len(text or ""),
            1,
            2,
            3,
        )

    rows = [
        *dropped_by_stage.values(),
        *retained,
        *((doc_id, f"Home | About\n{text}") for doc_id, text in pages),
    ]
    docs = documents(
        [make_row(*row) for row in rows],
        f"{DOCUMENT_SCHEMA}, score int, row int, contaminated int",
    )
    columns = docs.columns
    remaining_ids = [doc_id for doc_id, _ in rows]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_folder))
        remaining_ids.remove(dropped_by_stage[name][0])
        assert docs.columns == columns and sorted_tuples(
            docs.select("doc_id")
        ) == sorted_tuples(zip(remaining_ids))
    assert sorted_tuples(docs) == sorted_tuples(
        make_row(*row) for row in retained + pages
    )
    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, medium_folder)
    assert [position for (position,) in mixture.select("position").collect()] == list(
        range(len(remaining_ids))
    )


def test_empty_corpus_produces_empty_mixture(spark, small_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_folder}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
