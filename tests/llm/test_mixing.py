from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.errors import InputError
from costloom.llm.mixing import (
    interleave,
    pfair_schedule,
    schedule_sources,
    to_integer_shares,
)
from tests.llm.support import sorted_tuples


def reference_schedule(weights, num_slots):
    """Yield the source for each slot using earliest-deadline-first scheduling, starting at slot 0."""
    allocated = Counter()
    for slot in range(num_slots):
        released = (
            name
            for name, weight in weights.items()
            if floor(allocated[name] / weight) <= slot
        )
        name = min(
            released,
            key=lambda name: (ceil((allocated[name] + 1) / weights[name]), name),
        )
        allocated[name] += 1
        yield name


@given(st.lists(st.integers(0, 40), min_size=1, max_size=12).filter(any))
@settings(database=None, deadline=None)
def test_source_lag_stays_below_one_block(shares):
    period = sum(shares)
    schedule = list(pfair_schedule(shares, 0, period))
    for source_index, share in enumerate(shares):
        slots = [slot for slot, source, *_ in schedule if source == source_index]
        assert all(
            abs(sum(slot < t for slot in slots) * period - share * t) < period
            for t in range(period + 1)
        )


@given(
    st.lists(st.integers(0, 9) | st.floats(0.5, 90), min_size=1, max_size=12).filter(
        any
    ),
    st.integers(0, 900),
)
@settings(database=None, deadline=None, max_examples=500)
def test_slot_range_matches_slice_of_full_schedule(weights, start):
    shares = to_integer_shares(weights)
    assert (
        list(pfair_schedule(shares, start, start + 60))
        == list(pfair_schedule(shares, 0, start + 60))[start:]
    )


def test_converts_weights_to_exact_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert Fraction(*to_integer_shares([2**0.5, 3**0.5])) == Fraction(
        str(2**0.5)
    ) / Fraction(str(3**0.5))
    assert to_integer_shares([1, 1e-9]) == [10**9, 1]
    with pytest.raises(ValueError):
        to_integer_shares([1, -1])


def test_mixture_matches_reference_schedule(documents, as_on_a_cluster):
    sources = ["a"] * 1500 + ["b"] * 400 + ["c"] * 70 + ["d"] * 5
    docs = documents(
        [(doc_id, "text", name) for doc_id, name in enumerate(sources)], "source string"
    )
    mixing_config = {
        "weights": {"a": 0.45, "b": 0.35, "c": 0.2},
        "total_rows": 1003,
        "block_rows": 4,
    }
    schedule = schedule_sources(docs, **mixing_config)
    mixture = interleave(schedule).collect()

    weights = {
        name: Fraction(str(weight)) for name, weight in mixing_config["weights"].items()
    }
    assert [row.position for row in mixture] == list(range(1003))
    assert [row.source for row in mixture] == [
        name for name in reference_schedule(weights, 251) for _ in range(4)
    ][:1003]
    assert all(row.release <= row.slot < row.deadline for row in mixture)
    sample_counts = Counter((row.source, row.doc_id) for row in mixture)
    assert {(name, count) for (name, _), count in sample_counts.items()} == {
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("c", 3),
    }
    assert schedule.select("doc_id").distinct().count() == len(sources)
    assert sorted_tuples(
        schedule_sources(docs.repartition(3), **mixing_config)
    ) == sorted_tuples(schedule)


@pytest.mark.parametrize(
    "weights", [{"a": 0.500005, "b": 0.299995, "c": 0.2}, {"a": 1, "b": 0.000003}]
)
def test_large_mixture_tracks_unrounded_weights(documents, weights):
    docs = documents(
        [(doc_id, "text", name) for doc_id in range(20) for name in weights],
        "source string",
    )
    mixture = schedule_sources(docs, weights, total_rows=600_000, block_rows=1).where(
        "selected"
    )
    mixture = (
        mixture.select("source", "target_weight", "slot")
        .toArrow()
        .to_pandas()
        .sort_values("slot")
    )
    assert mixture["slot"].tolist() == list(range(600_000))
    for name, weight in weights.items():
        source_mask = mixture["source"] == name
        target = weight / sum(weights.values())
        assert (source_mask.cumsum() - target * (mixture["slot"] + 1)).abs().max() < 1
        assert mixture["target_weight"][source_mask].unique().tolist() == [
            pytest.approx(target, rel=1e-12)
        ]


def test_edge_case_rows(documents):
    rows = [
        (1, None, None),
        (None, "", None),
        (2, "x" * 3_000_000, "a"),
        (3, "x", "a"),
        (3, "x", "a"),
    ]
    docs = documents(
        [(*row, 7, {"k": 1}) for row in rows],
        "source string, rank int, slot map<string,int>",
    )
    mixture = interleave(
        schedule_sources(docs, {None: 2, "a": 3}, block_rows=1)
    ).collect()
    assert [(row.source, row.slot) for row in mixture] == [
        ("a", 0),
        (None, 1),
        ("a", 2),
        (None, 3),
        ("a", 4),
    ]
    assert sorted_tuples(row[:4] for row in mixture) == sorted_tuples(
        (*row, 7) for row in rows
    )
    with pytest.raises(InputError):
        schedule_sources(docs, {"absent": 1})


def test_empty_table(documents):
    assert schedule_sources(documents([], "source string"), {"a": 1}).isEmpty()
