import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from costloom.llm.parity_sketch import ShingleSets
from tests.llm.support import index_by_id, sorted_tuples, random_text, words


def shingles(text, width):
    tokens = text.encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def meets_jaccard_threshold(a, b, threshold):
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force_clusters(texts, width, threshold):
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in range(len(texts))
    }


def generate_near_duplicates(seed, num_docs):
    """Generate near-duplicates by applying small random edits to earlier texts. Many share a common passage."""
    rng = random.Random(seed)
    shared_passage = words(rng, 70)
    token_lists = [words(rng, size) for size in (1, 2, 6, 9, 17, 33, 64, 67, 130, 260)]
    token_lists += [shared_passage + words(rng, rng.randrange(30)) for _ in range(30)]
    while len(token_lists) < num_docs:
        tokens = list(
            rng.choice(token_lists[:10] if rng.random() < 0.4 else token_lists)
        )
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(tokens), rng.randrange(len(tokens) + 1)])
            tokens[position : position + rng.randrange(3)] = words(
                rng, rng.randrange(3), vocabulary=4
            )
        token_lists.append(tokens)
    return [" ".join(tokens) for tokens in rng.sample(token_lists, num_docs)]


@pytest.mark.parametrize(
    ("width", "threshold"),
    [(1, Fraction(1, 3)), (3, Fraction(9, 10)), (5, Fraction(4, 5))],
)
def test_sketches_have_no_false_negatives(width, threshold):
    texts = generate_near_duplicates(9, 500)
    shingle_sets = [shingles(text, width) for text in texts]
    sketches = ShingleSets.of(pa.array(texts), width)
    values, offsets = sketches.signatures(threshold)
    signatures = list(map(set, np.split(values, offsets[1:-1])))
    parity_bits = sketches.folded().reshape(len(texts), -1)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold)
    ]
    assert (
        list(sketches.sizes) == list(map(len, shingle_sets))
        and len(similar_pairs) > 500
    )
    assert all(
        shingle_sets[a] == shingle_sets[b] or signatures[a] & signatures[b]
        for a, b in similar_pairs
    )
    assert all(
        np.bitwise_count(parity_bits[a] ^ parity_bits[b]).sum()
        <= len(shingle_sets[a] ^ shingle_sets[b])
        for a, b in similar_pairs
    )


def test_groups_match_brute_force_clusters(documents):
    texts = generate_near_duplicates(10, 400)
    result_df = near_duplicate_groups(
        documents(list(enumerate(texts))), 3, Fraction(9, 10)
    )
    assert index_by_id(result_df, "n_shingles", "component_id") == brute_force_clusters(
        texts, 3, Fraction(9, 10)
    )


def test_groups_match_brute_force_when_all_buckets_are_oversized(
    documents, as_on_a_cluster
):
    texts = generate_near_duplicates(11, 300)
    result_df = near_duplicate_groups(documents(list(enumerate(texts))), small_bucket=1)
    assert index_by_id(result_df, "n_shingles", "component_id") == brute_force_clusters(
        texts, 5, Fraction(4, 5)
    )


def test_edge_case_rows(documents):
    long_text = random_text(random.Random(12), 200_000)
    boundary_text = "a b c d e f g h"
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, boundary_text),
        (4, boundary_text),
        (None, boundary_text),
        (7, long_text),
        (9, "É x"),
        (10, "é x"),
    ]
    duplicate_rows = [
        (5, boundary_text + " i"),
        (6, "A\tB  c d e f g h"),
        (8, long_text + " more"),
        (11, "é X"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(
            [(*row, 1, 2) for row in retained_rows + duplicate_rows],
            "id int, component_id int",
        )
    )
    assert sorted_tuples(deduplicated_df) == sorted_tuples(
        (*row, 1, 2) for row in retained_rows
    )


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).collect() == []
