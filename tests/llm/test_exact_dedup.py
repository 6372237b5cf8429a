import random
from collections import defaultdict

import numpy as np
import pytest

from costloom.llm.exact_dedup import Directory, HashIndex, deduplicate
from tests.llm.support import index_by_id, sorted_tuples, random_text


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    return {
        doc_id: (
            max(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == max(ids_by_text[text]),
        )
        for doc_id, text in rows
    }


def corpus(num_docs):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(1, 30)) for _ in range(num_docs // 2)]
    return [
        (doc_id, texts[0] if doc_id % 3 == 0 else rng.choice(texts))
        for doc_id in range(num_docs)
    ]


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory().split(np.array([1, 1, 1, 1, 1, 1, 4, 4]), capacity=4)
    assert [f"{bucket:b}"[1:] for bucket in directory.cells] == [
        "0",
        "0",
        "0",
        "0",
        "10",
        "10",
        "110",
        "111",
    ]
    split_directory = directory.split(np.array([1, 3, 1, 1, 1, 1, 4, 99]), capacity=4)
    assert [f"{bucket:b}"[1:] for bucket in split_directory.cells] == [
        "00",
        "00",
        "01",
        "01",
        "10",
        "10",
        "110",
        "111",
    ]
    assert list(split_directory.buckets_of(np.array([0, -1]))) == [0b100, 0b1111]


@pytest.mark.parametrize("key_bits", [64, 5])
def test_groups_match_reference_despite_hash_collisions(
    spark, documents, tmp_path, as_on_a_cluster, key_bits
):
    rows = corpus(300)
    index, groups_df = HashIndex(spark, key_bits).add(
        documents(rows), str(tmp_path / "index"), bucket_bytes=3000
    )
    assert index_by_id(groups_df, "keep_id", "group_size", "kept") == expected_groups(
        rows
    )
    assert index.directory.depth >= 3
    assert sorted(row.text for row in index.texts().collect()) == sorted(
        {text for _, text in rows}
    )


def test_reopened_index_grows_and_rewrites_only_affected_buckets(
    spark, documents, tmp_path
):
    rows = corpus(300)
    index_v1, _ = deduplicate(
        documents(rows[:60]), str(tmp_path / "1"), bucket_bytes=3000
    )
    index_v2, _ = HashIndex.open(spark, str(tmp_path / "1")).add(
        documents(rows[60:-1]), str(tmp_path / "2"), 3000
    )
    index_v3, groups_df = index_v2.add(documents(rows[-1:]), str(tmp_path / "3"), 4000)
    assert len(index_v2.pages) > len(index_v1.pages)
    assert len(index_v3.pages.items() - index_v2.pages.items()) == 1
    expected = expected_groups(rows)
    assert index_by_id(groups_df, "keep_id", "group_size", "kept") == {
        299: expected[299]
    }
    stored_df = index_v3.texts().select("keep_id", "group_size")
    assert sorted_tuples(stored_df) == sorted_tuples(
        {group[:2] for group in expected.values()}
    )


def test_edge_case_rows(documents):
    long_text = "é" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, long_text + "!"),
        (6, "a"),
        (6, "a"),
        (None, "a"),
        (None, "b"),
    ]
    _, groups_df = deduplicate(
        documents([(*row, "x", None) for row in rows], "key string, keep_id string")
    )
    assert sorted_tuples(groups_df.drop("key", "slot")) == sorted_tuples(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
        + [(6, 6, 3, True), (6, 6, 3, True), (None, 6, 3, False), (None, None, 1, True)]
    )


def test_empty_table(documents):
    index, groups_df = deduplicate(documents([]))
    assert groups_df.isEmpty() and index.texts().isEmpty()
