import random
import re

import pytest

from costloom.llm.span_dedup import SpanRule, remove_repeated_spans
from tests.llm.support import index_by_id, sorted_tuples, random_text, words


def reference_span_dedup(rows, rule):
    """Deduplicate spans sequentially in document ID order, tracking every span seen so far."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        sentences = [""]
        for word, space in re.findall(r"(\S+)(\s*)", text):
            sentences[-1] += word + space
            if re.search(r"""[.!?]["')\]]?$""", word) or "\n" in space:
                sentences.append("")
        sentences, removed_indices = list(filter(None, sentences)), set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(
                    tuple(sentence.split()) for sentence in sentences[start:stop]
                )
                word_count = sum(map(len, span))
                if word_count >= rule.enough_words or (
                    len(span) >= rule.sentences and word_count >= rule.min_words
                ):
                    removed_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
                    break
        retained = (
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        cleaned[doc_id] = re.match(r"\s*", text)[0] + "".join(retained)
    return cleaned


@pytest.mark.parametrize("rule", [SpanRule(3, 1, 1000), SpanRule(2, 9, 12)])
def test_matches_sequential_reference(documents, as_on_a_cluster, rule):
    rng = random.Random(2)
    pool = [
        " ".join(words(rng, rng.randrange(1, 14)))
        + rng.choice([".", "é!", '?"', "", ","])
        for _ in range(9)
    ]

    def make_text():
        parts = (
            rng.choice(pool) + rng.choice([" ", " ", "\n", " \r\n\n"])
            for _ in range(rng.randrange(14))
        )
        return rng.choice(["", " "]) + "".join(parts).rstrip(rng.choice(["", " "]))

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(-50, 500), 150)]
    expected = reference_span_dedup(rows, rule)
    assert index_by_id(remove_repeated_spans(documents(rows), rule), "text") == expected
    assert 20 < sum(expected[doc_id] != text for doc_id, text in rows) < 140


def test_removes_long_duplicate_sentence_but_keeps_short_ones(documents):
    passage = random_text(random.Random(3), 51) + ". "
    rows = [
        (1, f"Start. {passage}Yes. No. Why?"),
        (2, f"Öther. {passage}End."),
        (3, "Yes. No. Why?"),
    ]
    result = index_by_id(
        remove_repeated_spans(documents(rows)), "text", "removed", "removed_bytes"
    )
    assert result == {
        1: (rows[0][1], [], 0),
        2: ("Öther. End.", [(8, 8 + len(passage))], len(passage)),
        3: (rows[2][1], [], 0),
    }


@pytest.mark.parametrize(("length", "found"), [(51, True), (31, False)])
def test_removes_mid_sentence_duplicate_only_if_long_enough(documents, length, found):
    rng = random.Random(5)
    rows = []
    passage_offsets = {}
    for pair_id in range(200):
        sentence_ends = rng.sample(range(length), pair_id % 4)
        passage = "".join(
            f"{word}{'.' * (i in sentence_ends)} "
            for i, word in enumerate(words(rng, length))
        )
        for doc_id in (pair_id, 1000 + pair_id):
            prefix = random_text(rng, rng.randrange(1, 40)) + " "
            rows.append(
                (doc_id, prefix + passage + random_text(rng, rng.randrange(40)))
            )
            passage_offsets[doc_id] = len(prefix), len(prefix + passage)
    result = index_by_id(remove_repeated_spans(documents(rows)), "text", "removed")
    for doc_id, text in rows:
        (cleaned, removed_spans), (start, stop) = (
            result[doc_id],
            passage_offsets[doc_id],
        )
        assert bool(removed_spans) == (found and doc_id >= 1000)
        assert removed_spans in ([], [(start, stop)])
        assert cleaned == "".join(
            char
            for i, char in enumerate(text)
            if not any(a <= i < b for a, b in removed_spans)
        )


def test_fully_removes_passages_repeated_from_any_earlier_document(
    documents, as_on_a_cluster
):
    rng = random.Random(6)
    pool = (
        [word + "." * (rng.random() < 0.05) for word in words(rng, 3000)]
        + ["la"] * 90
        + ["di", "da"] * 50
    )

    def sample_excerpt():
        start = rng.randrange(len(pool))
        return (
            words(rng, rng.randrange(3)) + pool[start : start + rng.randrange(20, 130)]
        )

    texts = [sample_excerpt() + sample_excerpt() for _ in range(120)]
    texts += texts[:5]
    removed = index_by_id(
        remove_repeated_spans(documents(list(enumerate(map(" ".join, texts))))),
        "removed",
    )

    def match_and_record_ngrams(tokens, n, seen):
        ngrams = [
            tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        ]
        indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(n)
        }
        seen.update(ngrams)
        return indices

    seen_passages, seen_words = set(), set()
    for doc_id, text in enumerate(texts):
        starts = [word.start() for word in re.finditer(r"\S+", " ".join(text))]
        removed_indices = {
            i
            for i, start in enumerate(starts)
            if any(a <= start < b for a, b in removed[doc_id])
        }
        repeated_indices = match_and_record_ngrams(text, 1, seen_words) | {
            i for i, word in enumerate(text) if word in text[:i]
        }
        assert (
            match_and_record_ngrams(text, 51, seen_passages)
            <= removed_indices
            <= repeated_indices
        )


def test_keeps_repeated_word_run_in_first_document(documents):
    rows = [
        (1, "one " + "la " * 300 + "end"),
        (2, "two " + "la " * 200),
        (3, "la la la"),
    ]
    result = index_by_id(remove_repeated_spans(documents(rows)), "text")
    assert (result[1], result[3]) == (rows[0][1], rows[2][1]) and result[2].count(
        "la"
    ) < 20


def test_edge_case_rows(documents):
    rng = random.Random(4)
    a = random_text(rng, 60) + "\n"
    b = random_text(rng, 60) + "\n"
    rows = [
        (1, None),
        (2, ""),
        (3, a),
        (3, a),
        (3, "Own. " + a),
        (4, a),
        (4, "Else."),
        (None, a),
        (5, b * 5000),
    ]
    docs = documents(
        [(*row, 1, 2, 3) for row in rows], "row int, `a.b` int, Removed int"
    )
    result = remove_repeated_spans(docs)
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "a.b",
        "removed",
        "removed_bytes",
    ]
    expected = [
        (1, None),
        (2, ""),
        (3, a),
        (3, a),
        (3, "Own. " + a),
        (4, ""),
        (4, "Else."),
        (None, ""),
        (5, b),
    ]
    assert sorted_tuples(result.drop("removed", "removed_bytes")) == sorted_tuples(
        (*row, 1, 2) for row in expected
    )


def test_empty_table(documents):
    assert remove_repeated_spans(documents([])).isEmpty()
