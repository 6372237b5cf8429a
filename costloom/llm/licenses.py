"""Recognising licences by their sentences (after German et al., 2010). Only built-in functions are used.

A text is cut into sentences, and each one that sounds legal is normalised and mapped to the identifier
of a known licence sentence. The rules then run in order over that sequence, and each takes the
sentences that it matches out of it. A text needs no other row, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.frames import ROW_COL, pack_docs, unpack_docs
from costloom.llm.license_rules import CATEGORIES, COMMON_LICENSES, Rule, Rulebook

UNKNOWN = "UNKNOWN"

# A full stop before white space, but not the one in "v. 2.0". Line breaks end nothing, as headers are wrapped.
_SENTENCE_END = r"\.(?<!\b[vV]\.)\s"

_MATCHES_SCHEMA = "array<struct<strictness:int,license:string>>"


def scan_licenses(docs: DataFrame, rulebook: Rulebook = COMMON_LICENSES) -> DataFrame:
    """Every row of `docs` with the licences that its text declares, anywhere in it.

    Adds `sentence_ids`, the legal sentences in order; `licenses`, the names that the rules give, in their
    order; and the strictest of them as `license`, the first at a tie, with its `license_category`.
    Case, punctuation, comment markers and line wrapping make no difference. A legal sentence that the
    rulebook lacks is UNKNOWN and interrupts a sequence, so an inserted clause does not pass unseen.

    Null and empty texts, like all without a licence, give empty arrays and nulls. No other column is
    read, so repeated rows get the same answer each. An empty table gives an empty one.
    """
    text = F.col(ROW_COL)["text"]
    written = F.split(
        F.when(_may_have_cue(text, rulebook), text).otherwise(""), _SENTENCE_END
    )
    sentences = F.transform(
        F.filter(written, lambda sentence: _may_have_cue(sentence, rulebook)),
        _normalise_sentence,
    )
    legal = F.filter(
        sentences, lambda sentence: reduce(or_, map(sentence.contains, rulebook.cues))
    )
    sentence_ids = F.flatten(
        F.transform(legal, lambda sentence: _match_sentence_ids(sentence, rulebook))
    )
    # A generator is evaluated once per row, whatever is later selected from it or filtered by it.
    rows = pack_docs(docs).select(
        ROW_COL,
        F.inline(
            F.array(
                _evaluate_once(sentence_ids, lambda ids: _match_licenses(ids, rulebook))
            )
        ),
    )
    strictness = F.array_max(F.col("found.strictness"))
    return unpack_docs(
        rows,
        sentence_ids=F.col("sentence_ids"),
        licenses=F.array_distinct(F.col("found.license")),
        license=F.get(
            F.filter("found", lambda found: found.strictness == strictness), 0
        ).license,
        license_category=F.get(F.lit(list(CATEGORIES)), strictness),
    )


def _may_have_cue(text: Column, rulebook: Rulebook) -> Column:
    """Whether the text has the longest word of any cue. This is far cheaper than normalising it."""
    words = dict.fromkeys(max(cue.split(), key=len) for cue in rulebook.cues)
    return _evaluate_once(
        _normalise_spelling(text), lambda plain: reduce(or_, map(plain.contains, words))
    )


def _normalise_sentence(sentence: Column) -> Column:
    return _normalise_spelling(
        F.regexp_replace(sentence, "[^A-Za-z0-9]{2,}|[^A-Za-z0-9 ]", " ")
    )


def _normalise_spelling(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column, rulebook: Rulebook) -> Column:
    """The known sentences in this one, in order. Headers without full stops run several together."""
    places = (
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("id"),
        )
        for name, pattern in rulebook.sentences.items()
    )
    known = F.sort_array(F.filter(F.array(*places), lambda match: match.place > 0))[
        "id"
    ]
    return _evaluate_once(
        known,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
    )


def _match_licenses(sentence_ids: Column, rulebook: Rulebook) -> Column:
    nothing = F.array().cast(_MATCHES_SCHEMA)
    start = F.struct(
        F.array_join(sentence_ids, " ").alias("rest"), nothing.alias("found")
    )
    found = F.aggregate(F.array(*map(_rule, rulebook.rules)), start, _apply_rule).found
    found = F.when(
        F.exists(sentence_ids, lambda name: name != UNKNOWN), found
    ).otherwise(nothing)
    return F.struct(sentence_ids.alias("sentence_ids"), found.alias("found"))


def _rule(rule: Rule) -> Column:
    pattern = rf"(?<!\S)(?:{'|'.join(map(re.escape, rule.sequences))})(?!\S)"
    finding = F.struct(
        F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
        F.lit(rule.license).alias("license"),
    )
    return F.struct(
        F.lit(pattern).alias("pattern"),
        F.lit(rule.last_resort).alias("last"),
        finding.alias("finding"),
    )


def _apply_rule(state: Column, rule: Column) -> Column:
    applies = (~rule.last | (F.size(state.found) == 0)) & F.regexp_like(
        state.rest, rule.pattern
    )
    rest = F.regexp_replace(state.rest, rule.pattern, F.lit("-"))
    applied = F.struct(
        rest.alias("rest"), F.concat(state.found, F.array(rule.finding)).alias("found")
    )
    return F.when(applies, applied).otherwise(state)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
