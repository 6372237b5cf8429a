import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm.arrays import chunk_slices
from costloom.llm.words import tokenize_whitespace, tokenize_terms

TEXTS = st.lists(st.text(" \t\n\x0b\x00\xa0abé𝄞", max_size=60), min_size=1, max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    all_words = sum(expected, [])
    assert [
        bytes(tokens.data[start:end]).decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == all_words
    assert list(tokens.edges[1:] - tokens.edges[:-1]) == list(map(len, expected))
    assert (
        len(set(zip(all_words, tokens.hashes)))
        == len(set(all_words))
        == len(set(tokens.hashes))
    )


def test_terms_ignore_case_and_punctuation():
    tokens = tokenize_terms(
        pa.array(["«Élan» — it’s\xa0DONE、ok?", "élan it s done ok"])
    )
    assert list(tokens.edges) == [0, 5, 10]
    assert list(tokens.hashes[:5]) == list(tokens.hashes[5:])


@given(TEXTS, st.integers(1, 80))
@settings(database=None, deadline=None)
def test_chunks_cover_each_text_exactly_once(texts, chunk_size):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts), chunk_size)
        for text in texts[chunk]
    ] == texts
