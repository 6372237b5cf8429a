import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from costloom.llm.token_counts import (
    DEFAULT_MODEL,
    PREFIX_TOKENS_COL,
    PrefixTokenCounter,
    token_count,
    truncate_to_budget,
    with_prefix_tokens,
)
from tests.llm.support import index_by_id, sorted_tuples

MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL))


def reference_prefix_token_counts(tokenizer, text):
    return [
        len(ids)
        for ids in tokenizer.encode(
            [text[:length] for length in range(len(text) + 1)], num_threads=1
        )
    ]


def test_prefix_token_counts_match_sentencepiece(library):
    rng = random.Random(6)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    edge_cases = [
        *" \n\r\t\x00ae=é▁語𝄞🧪�",
        "   ",
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
        "tion",
        "12",
    ]
    texts = [
        "".join(rng.choices(rng.choice([pieces, edge_cases]), k=rng.randrange(15)))
        for _ in range(1500)
    ]
    texts += ["a" * 300, " " * 300, "=" * 300, "abab" * 80, "internationalization" * 10]
    counter = PrefixTokenCounter(MODEL.read_bytes())
    expected = [reference_prefix_token_counts(library, text) for text in texts]
    assert counter.tables(pa.array(texts)).to_pylist() == expected
    assert [
        counter.tables(pa.array([text]))[0].as_py() for text in texts[:100]
    ] == expected[:100]


def test_truncates_and_counts_tokens_from_persisted_prefix_counts(
    spark, documents, library, tmp_path
):
    text = "Unbelievably, internationalization 🧪 works."
    counts = reference_prefix_token_counts(library, text)
    assert counts != sorted(counts)
    budgets = range(counts[-1] + 2)
    with_prefix_tokens(
        documents([(budget, text) for budget in budgets]), str(MODEL)
    ).write.parquet(f"{tmp_path}/t")
    counts_col = F.col(PREFIX_TOKENS_COL)
    budget = F.col("doc_id")
    exprs = {
        "cut": truncate_to_budget(F.col("text"), counts_col, budget),
        "tokens": token_count(counts_col, budget * 4),
    }
    assert index_by_id(
        spark.read.parquet(f"{tmp_path}/t").withColumns(exprs), "cut", "tokens"
    ) == {
        n: (
            text[: max(length for length, count in enumerate(counts) if count <= n)],
            counts[min(4 * n, len(text))],
        )
        for n in budgets
    }


def test_edge_case_rows(documents, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "Many words. " * 300_000),
        (4, "x" * 50_000),
        (5, "a"),
        (5, "a"),
    ]
    result = with_prefix_tokens(
        documents([(*row, 1) for row in rows], f"{PREFIX_TOKENS_COL} int")
    )
    expected = [(doc_id, len(library.encode(text or ""))) for doc_id, text in rows]
    assert sorted_tuples(
        result.select("doc_id", token_count(F.col(PREFIX_TOKENS_COL)))
    ) == sorted_tuples(expected)


def test_empty_table(documents):
    assert with_prefix_tokens(documents([])).collect() == []
