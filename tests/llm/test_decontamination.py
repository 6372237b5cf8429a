import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from costloom.llm.arrays import sizes_to_run_ids
from costloom.llm.bm25 import K1, B, Bm25Index, inverse_document_frequency
from costloom.llm.decontamination import find_leaks, split_items
from tests.llm.support import index_by_id, sorted_tuples, get_executed_plan, random_text

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize(
    ("count", "block", "threshold"),
    [(1, 8, 0.3), (150, 1, 0.31), (150, 4, 0.51), (400, 8, 0.71)],
)
def test_bm25_search_matches_brute_force_scoring(count, block, threshold):
    rng = np.random.default_rng(count + block)
    items = [rng.zipf(1.3, rng.integers(1, 40)) % 500 for _ in range(count)]
    queries = [
        np.append(rng.zipf(1.3, rng.integers(90)) % 500, items[n % count][n % 5 :])
        for n in range(200)
    ]
    doc_freqs = pd.Series(Counter(term for item in items for term in set(item)))
    idf = inverse_document_frequency(doc_freqs, count)
    avg_length = np.mean([len(item) for item in items])

    expected = {}
    for item_id, item in enumerate(items):
        weights = {
            t: idf[t] * tf / (tf + K1 * (1 - B + B * len(item) / avg_length))
            for t, tf in Counter(item).items()
        }
        for query_id, terms in enumerate(map(set, queries)):
            if (
                score := sum(weights[term] for term in terms & weights.keys())
                / sum(weights.values())
            ) >= threshold:
                expected[query_id, item_id] = pytest.approx(score, abs=1e-5)

    index = Bm25Index(
        np.concatenate(items), np.array(list(map(len, items))), idf, avg_length, block
    )
    terms = index.term_numbers(np.concatenate(queries))
    hits = index.search(
        sizes_to_run_ids(list(map(len, queries)))[terms >= 0],
        terms[terms >= 0],
        threshold,
    )
    assert len(hits) == len(expected) > 0
    assert {(query_id, item_id): score for query_id, item_id, score in hits} == expected


def test_detects_leaks_at_any_offset_without_false_positives(documents, table):
    rng = random.Random(7)
    items = [
        (item_id, random_text(rng, rng.choice([20, 40, 150])), random_text(rng, 6))
        for item_id in range(30)
    ]
    _, question, answer = items[0]
    edited_question = " ".join(
        word if position != 9 else "other"
        for position, word in enumerate(question.split())
    )
    texts = {
        -1: f"{question.upper().replace(' ', ', ')}?\nAnswer: {answer}",
        -2: f"{edited_question} {answer}",
        -3: f"{question} {random_text(rng, 50)}",
        -4: f"{random_text(rng, 50)} {answer}",
        -5: " ".join(reversed(f"{question} {answer}".split())),
    }
    texts |= {
        n: f"{random_text(rng, 7 * n)} {items[n][1]} {items[n][2]} {random_text(rng, n % 3 * 100)}"
        for n in range(30)
    }
    docs_df = documents(list(texts.items()))
    benchmark_df = table(items, ITEM_SCHEMA)
    leaks = index_by_id(find_leaks(docs_df, benchmark_df), "leaks")
    expected = {-1: [0], -2: [0], -3: [0], -4: [], -5: []} | {n: [n] for n in range(30)}
    assert {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    } == expected
    assert [
        (leak.question_overlap, leak.answer_overlap) for leak in leaks[-1] + leaks[-3]
    ] == [(1, 1), (1, 0)]
    assert (
        index_by_id(find_leaks(docs_df, benchmark_df, shard_words=700), "leaks")
        == leaks
    )


def test_long_question_or_answer_alone_is_a_leak_regardless_of_weight(documents, table):
    rng = random.Random(9)
    lengths = [(40, 20), (400, 13), (40, 12), (20, 40), (13, 400), (12, 40)]
    items = [
        (item_id, random_text(rng, question_len), random_text(rng, answer_len))
        for item_id, (question_len, answer_len) in enumerate(lengths)
    ]
    rows = [
        (
            item_id,
            f"{random_text(rng, 120)} {min(parts, key=len)} {random_text(rng, 90)}",
        )
        for item_id, *parts in items
    ]
    leaks = index_by_id(find_leaks(documents(rows), table(items, ITEM_SCHEMA)), "leaks")
    actual = {
        n: [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in leaks[n]
        ]
        for n in leaks
    }
    assert actual == {
        0: [(0, 0, 1)],
        1: [(1, 0, 1)],
        2: [],
        3: [(3, 1, 0)],
        4: [(4, 1, 0)],
        5: [],
    }


def test_splits_item_text_into_question_and_answer(table):
    rows = [(1, "Why? Or how? Like so."), (2, "a b c\nd e f"), (3, "What?"), (4, None)]
    items_df = table(rows, "item_id int, text string")
    expected = [
        (1, "Why? Or how?", "Like so."),
        (2, "a b c d", "e f"),
        (3, "What?", ""),
        (4, "", ""),
    ]
    assert sorted_tuples(split_items(items_df)) == expected


def test_edge_case_rows(documents, table):
    rng = random.Random(8)
    question = random_text(rng, 10)
    answer = random_text(rng, 10)
    items_df = table(
        [
            (1, question, None),
            (1, question, None),
            (None, "", answer),
            (2, None, None),
            (3, "...", ""),
        ],
        ITEM_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (None, answer),
        (3, question),
        (3, question),
        (4, f"{random_text(rng, 300_000)} {question} {question}"),
    ]
    result_df = find_leaks(
        documents([(*row, 1, 2) for row in rows], "all int, leaks int"), items_df
    )
    expected = [(1, []), (2, []), (None, [None]), (3, [1]), (3, [1]), (4, [1])]
    actual_df = result_df.select("doc_id", "leaks.item_id", "contaminated", "all")
    assert sorted_tuples(actual_df) == sorted_tuples(
        (doc_id, item_ids, bool(item_ids), 1) for doc_id, item_ids in expected
    )
    assert (
        "Exchange" not in get_executed_plan(actual_df)
        and get_executed_plan(actual_df).count("ArrowEvalPython") == 1
    )


def test_empty_tables(documents, table):
    assert (
        find_leaks(documents([]), table([(1, "a", "b")], ITEM_SCHEMA)).collect() == []
    )
    assert index_by_id(
        find_leaks(documents([(1, "a b")]), table([], ITEM_SCHEMA)), "contaminated"
    ) == {1: False}
