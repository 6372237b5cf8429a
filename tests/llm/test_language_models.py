import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm.kneser_ney import (
    DISCOUNT,
    KneserNey,
    NgramExtractor,
    backoff_probabilities,
)
from costloom.llm.language_id import UNDETERMINED, train_languages
from costloom.llm.toxicity import THRESHOLD, train_toxicity
from tests.llm.support import index_by_id, sorted_tuples

# The languages and insults are synthetic test data.
SYLLABLES = {
    "aa": "ka lo mi na su te ri po".split(),
    "bb": "ka lo ber ung sch ei te zu".split(),
    "cc": "ка ло ми на су те ри по".split(),
    "unseen": "wy qx gh th ough ly".split(),
}
INSULTS = ["grobnak", "snarf", "vlurg"]


def random_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4)))
        for _ in range(num_words)
    )


def extract_ngrams(text, order):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        word[max(stop - order, 0) : stop]
        for word in padded_words
        for stop in range(2, len(word) + 1)
    ]


def build_reference_model(text, order, alphabet_size):
    counts = Counter(extract_ngrams(text, order))
    for size in range(order, 1, -1):
        counts.update([ngram[1:] for ngram in counts if len(ngram) == size])

    def probability(ngram):
        if not ngram:
            return 1 / alphabet_size
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        return (
            (
                max(counts[ngram] - DISCOUNT, 0)
                + DISCOUNT * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return probability


@pytest.mark.parametrize("order", [2, 3, 4, 5])
def test_kneser_ney_matches_recursive_reference(order):
    rng = random.Random(order)
    extractor = NgramExtractor(order)
    train_text = random_language_text(rng, "bb", 60)
    texts = [
        "",
        "Kalo, 7 BERZU!",
        "...",
        random_language_text(rng, "aa", 9),
        random_language_text(rng, "cc", 3),
    ]
    train_ngrams = extractor.of(pa.array([train_text]))
    eval_ngrams = extractor.of(pa.array(texts))
    weights = np.repeat(
        np.bincount(train_ngrams.words), np.diff(train_ngrams.word_edges)
    )
    model = KneserNey(
        extractor, train_ngrams.distinct, np.bincount(train_ngrams.grams, weights)
    )
    probability = build_reference_model(train_text, order, 2**extractor.bits)
    expected = [
        sum(math.log(probability(ngram)) for ngram in extract_ngrams(text, order))
        for text in texts
    ]
    assert list(
        eval_ngrams.totals(model.log_probabilities(eval_ngrams.distinct))
    ) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("order", [3, 8])
def test_spark_backoff_probabilities_match_local_model(table, order):
    extractor = NgramExtractor(order)
    ngrams = extractor.of(
        pa.array(
            [
                random_language_text(random.Random(order), lang, 200)
                for lang in SYLLABLES
            ]
        )
    ).distinct
    backoff_probs = np.exp(
        KneserNey(extractor, ngrams, np.ones(len(ngrams))).log_probabilities(
            extractor.shortened(ngrams)
        )
    )
    expected = {
        ngram: prob
        for ngram, prob in zip(ngrams.view(np.int64).tolist(), backoff_probs)
        if ngram % 3 == 0
    }
    ngrams_df = table(list(zip(ngrams.view(np.int64).tolist())), "gram bigint")
    result_df = backoff_probabilities(
        ngrams_df, ngrams_df.filter("gram % 3 = 0"), extractor
    )
    assert dict(result_df.collect()) == pytest.approx(expected, rel=1e-5)


def test_max_repeats_caps_word_repeats_per_text():
    assert list(
        NgramExtractor(8, max_repeats=2)
        .of(pa.array(["ab " * 9, "", "ab", "ab ab ab c"]))
        .lengths
    ) == [6, 0, 3, 8]


def test_repeat_limit_scales_with_text_length():
    texts = pa.array(["ab " * num_words for num_words in (500, 501, 3, 100_000)])
    assert list(np.diff(NgramExtractor(8, max_repeats=2).of(texts).text_edges)) == [
        2,
        4,
        2,
        400,
    ]


def test_identifies_known_languages_and_rejects_unseen_language(documents):
    rng = random.Random(13)
    known_langs = ["aa", "bb", "cc"]
    train_rows = [
        (0, random_language_text(rng, lang, rng.randrange(1, 60)), lang)
        for lang in known_langs * 150
    ]
    model = train_languages(
        documents([*train_rows, (0, None, "aa"), (0, "wy qx", None)], "lang string"),
        max_counts=3000,
    )
    true_langs = (known_langs + ["unseen"]) * 40
    predictions = model.identify(
        documents(
            [
                (n, random_language_text(rng, lang, 30))
                for n, lang in enumerate(true_langs)
            ]
        )
    ).collect()
    known_predictions = [
        row for row in predictions if true_langs[row.doc_id] in known_langs
    ]
    assert all(
        row.lang_pred == true_langs[row.doc_id] and row.score > 0.9
        for row in known_predictions
    )
    assert sum(row.rejected for row in known_predictions) <= 4
    assert all(
        row.rejected and row.lang_pred in known_langs
        for row in predictions
        if true_langs[row.doc_id] == "unseen"
    )

    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "милоте"),
        (4, "berung " * 400_000),
        (5, "mi"),
        (5, "mi"),
    ]
    edge_case_df = model.identify(
        documents([(*row, 1, 2) for row in rows], "values int, score int")
    )
    expected = [(n, UNDETERMINED) for n in (1, 2, 3)] + [
        (None, "cc"),
        (4, "bb"),
        (5, "aa"),
        (5, "aa"),
    ]
    assert sorted_tuples(
        edge_case_df.selectExpr("doc_id", "lang_pred", "score = 0", "values")
    ) == sorted_tuples(
        (doc_id, lang, lang == UNDETERMINED, 1) for doc_id, lang in expected
    )


def test_pruned_model_matches_full_model_on_common_words(documents):
    rng = random.Random(17)
    rows = [
        (0, "kalo милоте " * 9 + random_language_text(rng, lang, 20), lang)
        for lang in ["aa", "bb", "cc"] * 20
    ]
    train_df = documents(rows, "lang string")
    full_model = train_languages(train_df)
    pruned_model = train_languages(train_df, max_counts=400)
    common_ngrams, all_ngrams = (
        NgramExtractor(4).of(pa.array(texts)).distinct
        for texts in (["kalo милоте"], [row[1] for row in rows])
    )
    for full_lm, pruned_lm in zip(full_model.models, pruned_model.models, strict=True):
        assert pruned_lm.log_probabilities(common_ngrams) == pytest.approx(
            full_lm.log_probabilities(common_ngrams), abs=1e-5
        )
        assert (
            pruned_lm.log_probabilities(all_ngrams).sum()
            < full_lm.log_probabilities(all_ngrams).sum() - 1
        )


def test_language_predictions_are_independent_of_broadcast_model_size(documents):
    rng = random.Random(18)
    train_df = documents(
        [
            (0, random_language_text(rng, lang, 12), lang)
            for lang in ["aa", "bb", "cc"] * 20
        ],
        "lang string",
    )
    texts = [
        None,
        "",
        "12",
        "kalo",
        "kalo",
        *(
            random_language_text(rng, lang, size)
            for lang in SYLLABLES
            for size in (1, 2, 900)
        ),
    ]
    docs_df = documents(list(enumerate(texts)))
    columns = ("lang_pred", "score", "cross_entropy", "rejected")
    full_model = train_languages(train_df)
    pruned_model = train_languages(train_df, max_counts=100)
    expected = index_by_id(full_model.identify(docs_df), *columns)
    assert index_by_id(pruned_model.identify(docs_df), *columns) == {
        n: pytest.approx(row, abs=1e-9) for n, row in expected.items()
    }
    assert (pruned_model.temperature, pruned_model.usual, pruned_model.ceilings) == (
        full_model.temperature,
        full_model.usual,
        full_model.ceilings,
    )


def test_language_ties_break_alphabetically(documents):
    model = train_languages(
        documents([(1, "kalo mina", "y"), (2, "kalo mina", "x")], "lang string")
    )
    assert index_by_id(
        model.identify(documents([(1, "kalo")])), "lang_pred", "score"
    ) == {1: ("x", 0.5)}


def test_detects_toxic_text_with_unseen_suffixes(documents):
    rng = random.Random(14)

    def make_example(doc_id, suffix=""):
        tokens = random_language_text(
            rng, rng.choice(["aa", "bb"]), rng.randrange(20, 150)
        ).split()
        is_toxic = doc_id % 8 == 0
        for _ in range(is_toxic * 3):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS) + suffix)
        return doc_id, " ".join(tokens), int(is_toxic)

    train_rows = [
        *map(make_example, range(500)),
        (None, None, 1),
        (0, "snarf", None),
        (0, "snarf", 7),
    ]
    model = train_toxicity(documents(train_rows, "toxic int"))
    eval_rows = [make_example(n, "ish") for n in range(200)]
    scores = index_by_id(model.score(documents(eval_rows, "toxic int")), "score")
    assert {doc_id: int(score >= THRESHOLD) for doc_id, score in scores.items()} == {
        n: label for n, _, label in eval_rows
    }

    retained_rows = [
        (1, None),
        (2, ""),
        (None, "kalo mina"),
        (3, random_language_text(rng, "aa", 300_000)),
        (4, "ka"),
        (4, "ka"),
    ]
    edge_case_df = documents(
        [(*row, 1, 2) for row in [*retained_rows, (5, "VLURG, you snarf!")]],
        "score int, row int",
    )
    assert sorted_tuples(model.keep_ordinary(edge_case_df)) == sorted_tuples(
        (*row, 1, 2) for row in retained_rows
    )
    assert index_by_id(model.score(edge_case_df.filter("doc_id < 3")), "score") == {
        1: 0,
        2: 0,
    }


def test_detects_toxic_text_regardless_of_length(documents):
    rng = random.Random(16)

    def make_text(num_words, is_toxic):
        return " ".join(
            f"{random_language_text(rng, 'bb', 49)} {rng.choice(INSULTS) * is_toxic}"
            for _ in range(num_words // 50)
        )

    train_rows = [
        (n, make_text(rng.randrange(50, 300), n % 8 == 0), int(n % 8 == 0))
        for n in range(500)
    ]
    model = train_toxicity(documents(train_rows, "toxic int"))
    rows = [
        (num_words + is_toxic, make_text(num_words, is_toxic))
        for num_words in (500, 20_000, 100_000)
        for is_toxic in (0, 1)
    ]
    scores = index_by_id(model.score(documents(rows)), "score")
    assert {doc_id for doc_id, score in scores.items() if score >= THRESHOLD} == {
        501,
        20_001,
        100_001,
    }
    assert scores[100_001] == pytest.approx(scores[501], abs=0.02)


def test_toxicity_scores_are_independent_of_broadcast_model_size(documents):
    rng = random.Random(19)
    rows = [
        (
            n,
            f"{random_language_text(rng, 'bb', 20)} {rng.choice(INSULTS) * (n % 4 == 0)}",
            int(n % 4 == 0),
        )
        for n in range(200)
    ]
    texts = [
        None,
        "",
        "kalo",
        "snarl",
        "snarf snarf",
        "snarf snarf",
        *(f"ber {insult} zu" for insult in INSULTS),
    ]
    train_df = documents(rows, "toxic int")
    docs_df = documents(list(enumerate(texts)))
    full_model = train_toxicity(train_df)
    pruned_model = train_toxicity(train_df, max_distinctive=3)
    columns = "score", "toxic_log_likelihood", "ordinary_log_likelihood"
    expected = index_by_id(full_model.score(docs_df), *columns)
    assert index_by_id(pruned_model.score(docs_df), *columns) == {
        n: pytest.approx(row, abs=1e-9) for n, row in expected.items()
    }
    assert index_by_id(
        pruned_model.keep_ordinary(docs_df.filter("doc_id != 3")), "text"
    ) == {0: None, 1: "", 2: "kalo"}


def test_empty_tables(documents):
    language_model = train_languages(documents([], "lang string"))
    toxicity_model = train_toxicity(documents([], "toxic int"))
    assert (
        language_model.identify(documents([])).collect()
        == toxicity_model.score(documents([])).collect()
        == []
    )
    assert index_by_id(
        language_model.identify(documents([(1, "kalo")])), "lang_pred", "rejected"
    ) == {1: (UNDETERMINED, True)}
    assert toxicity_model.keep_ordinary(documents([(1, "kalo")])).count() == 1
