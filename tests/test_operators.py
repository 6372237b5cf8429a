"""Compare each distributed operator with a plain Python reference implementation."""

import itertools
import random
import re
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from costloom.operators import deadband, skew, skus
from costloom.operators.components import connected_components
from costloom.operators.deadband import detect_cost_changes
from costloom.operators.ranking import lower_medians
from costloom.operators.reconciliation import reconcile
from costloom.operators.running import MAX, SUM, with_running_aggregate
from costloom.operators.similarity import find_similar_sets
from costloom.sources import typed
from tests.support import catalogue_entry, purchase, collect_sorted_rows


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("tiny_groups")


@pytest.mark.usefixtures("either_way")
def test_running_aggregates(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1] * 40 + list(range(60))),
            n * 2**50,
            rng.choice([None, 1, 7, -4]),
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(rows, "key int, place long, value int")
    df = with_running_aggregate(df, "total", SUM, F.col("value"), ["key"], ["place"])
    df = with_running_aggregate(
        df, "previous", MAX, F.col("place"), ["key"], ["place"], inclusive=False
    )
    totals, previous, expected = {}, {}, []
    for key, position, value in rows:
        if value is not None:
            totals[key] = totals.get(key, 0) + value
        expected.append((position, totals.get(key), previous.get(key)))
        previous[key] = position
    assert collect_sorted_rows(df, "place", "total", "previous") == expected


@pytest.mark.usefixtures("tiny_groups")
def test_splits_all_large_groups_regardless_of_group_count(spark):
    df = spark.range(72_003).selectExpr("id DIV 6 AS key", "id")
    small_df, large_df = skew.split_large_groups(df, ["key"], ["id"])
    assert (small_df.count(), large_df.count()) == (3, 72_000)
    assert large_df.select(skew.BLOCK_COL).distinct().count() > 1


def test_lower_medians(spark):
    rng = random.Random(4)
    groups = {
        size: [float(rng.randrange(9)) for _ in range(size)] for size in range(1, 30)
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key int, v double",
    )
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(lower_medians(df, ["key"], "v")) == expected


@pytest.mark.usefixtures("either_way")
def test_reconciliation_matches_sequential_merge(make_tables):
    rng = random.Random(5)

    def random_product_key():
        return {"tenant_id": rng.randrange(150), "asin": rng.choice("ABC")}

    entries = [
        catalogue_entry(
            n, cost=rng.choice([None, None, 1.0, 2.0]), **random_product_key()
        )
        for n in range(400)
    ]
    purchases = [
        purchase(
            n,
            cogs=rng.choice([None, "1", "2"]),
            sale_price=rng.choice(["9", "9", "Replen"]),
            **random_product_key(),
        )
        for n in range(1000, 2500)
    ]
    costs, expected_events = defaultdict(dict), []
    for row in entries:
        costs[row["tenant_id"], row["asin"]][row["entry_id"]] = row["cost"]
    for row in (row for row in purchases if row["sale_price"] != "Replen"):
        entry_costs, cost = costs[row["tenant_id"], row["asin"]], row["cogs"] and float(
            row["cogs"]
        )
        old_cost = next(iter(entry_costs.values()), None)
        kind = (
            "NEW"
            if not entry_costs
            else (
                "ACTUAL"
                if old_cost is None
                else "NOOP" if old_cost == cost else "POTENTIAL"
            )
        )
        if old_cost is None:
            entry_costs.update(dict.fromkeys(entry_costs or [row["purchase_id"]], cost))
        expected_events.append((row["purchase_id"], kind, old_cost, cost))

    tables = make_tables(purchases=purchases, cost_catalogue=entries)
    merged = reconcile(typed.purchases(tables), typed.catalogue(tables)).with_skus()
    assert (
        collect_sorted_rows(
            merged.events(), "purchase_id", "kind", "old_cost", "new_cost"
        )
        == expected_events
    )
    expected_catalogue = sorted(
        item for entry_costs in costs.values() for item in entry_costs.items()
    )
    assert (
        collect_sorted_rows(merged.catalogue_after(), "entry_id", "cost")
        == expected_catalogue
    )


def _make_products(spark, product_ids):
    rows = [(1, f"P{product_id}", product_id, None) for product_id in product_ids] + [
        (1, "KNOWN", -1, "ITS-OWN")
    ]
    return spark.createDataFrame(
        rows, "tenant_id long, asin string, first_id long, sku string"
    )


def _run_assignment(spark, product_ids, taken=()):
    reserved_df = spark.createDataFrame(taken, "tenant_id long, sku string")
    assigned = dict(
        collect_sorted_rows(
            skus.assign_skus(_make_products(spark, product_ids), reserved_df),
            "first_id",
            "sku",
        )
    )
    assert assigned.pop(-1) == "ITS-OWN"
    return assigned


def test_does_not_assign_sku_already_used_by_tenant(spark):
    first = _run_assignment(spark, range(3))
    second = _run_assignment(
        spark, range(3), taken=[(1, first[0]), (1, first[0]), (2, first[1])]
    )
    assert all(re.fullmatch("[A-Z]{4}-[A-Z0-9]{6}", sku) for sku in second.values())
    assert [second[n] == first[n] for n in range(3)] == [False, True, True]


def test_sku_collision_resolution_is_independent_of_batching(spark, monkeypatch):
    original_proposed_sku = skus.proposed_sku
    monkeypatch.setattr(
        skus,
        "proposed_sku",
        lambda attempt: F.substring(original_proposed_sku(attempt), 1, 1),
    )
    assert (
        _make_products(spark, range(10))
        .filter("sku IS NULL")
        .select(skus.proposed_sku(F.lit(0)))
        .distinct()
        .count()
        < 10
    )
    full_batch = _run_assignment(spark, range(10))
    assert len(set(full_batch.values())) == 10
    first_batch = _run_assignment(spark, range(5))
    assert (
        first_batch
        | _run_assignment(
            spark, range(5, 10), taken=[(1, sku) for sku in first_batch.values()]
        )
        == full_batch
    )


@pytest.mark.usefixtures("either_way")
def test_detect_cost_changes(spark):
    rng = random.Random(6)
    series = {
        "noisy": [round(rng.uniform(8, 12), 2) for _ in range(600)],
        "calm": [rng.choice([10.0, 11.0, 9.0, 10.5]) for _ in range(300)],
        "rising": [1.004**n for n in range(400)],
        "falling": [50 * 0.99**n for n in range(300)],
        "short": [10.0, 11.0, 11.01],
    }
    rows, expected = [], []
    for (tenant_id, initial_cost), (asin, costs) in itertools.product(
        enumerate([None, 10.0]), series.items()
    ):
        baseline, change_no = initial_cost, 0
        for cost in costs:
            rows.append((tenant_id, asin, len(rows), cost, initial_cost))
            if baseline is None or abs(cost - baseline) > 0.1 * baseline:
                change_no += 1
                expected.append((len(rows) - 1, change_no, baseline, cost))
                baseline = cost
    df = spark.createDataFrame(
        rows,
        "tenant_id long, asin string, purchase_id long, cost double, standing double",
    )
    assert (
        collect_sorted_rows(
            detect_cost_changes(df, 0.1),
            "purchase_id",
            "change_no",
            "old_cost",
            "new_cost",
        )
        == expected
    )


def test_python_only_processes_purchases_from_second_cost_change_onward(
    spark, monkeypatch
):
    series = {
        "still": [10.0, 10.5],
        "once": [10.0, 20.0, 21.0],
        "twice": [20.0, 21.0, 30.0, 31.0],
    }
    rows = [
        (1, asin, purchase_id, cost, 10.0)
        for asin, costs in series.items()
        for purchase_id, cost in enumerate(costs)
    ]
    original_fn = deadband._further_moves
    captured_rows = []

    def spy(remaining_df, band):
        captured_rows.extend(collect_sorted_rows(remaining_df, "asin", "cost"))
        return original_fn(remaining_df, band)

    monkeypatch.setattr(deadband, "_further_moves", spy)
    df = spark.createDataFrame(
        rows,
        "tenant_id long, asin string, purchase_id long, cost double, standing double",
    )
    assert detect_cost_changes(df, 0.1).count() == 3
    assert captured_rows == [("twice", 30.0), ("twice", 31.0)]


def test_block_of_increasing_costs_has_few_first_change_candidates():
    block = ((purchase_id, 100.0 + purchase_id, None) for purchase_id in range(50_000))
    assert len(list(deadband.Deadband(0.1).openings(block))) == 24


@pytest.mark.usefixtures("either_way")
def test_connected_components(spark):
    nodes = [f"N{n:02d}" for n in range(40)]
    random.Random(7).shuffle(nodes)
    chains = [
        (1, nodes[:24]),
        (1, [*nodes[24:30], nodes[24]]),
        (1, nodes[30:32]),
        (2, nodes[20:26:2]),
    ]
    edges = [
        (tenant_id, max(edge), min(edge))
        for tenant_id, chain in chains
        for edge in itertools.pairwise(chain)
    ]
    df = spark.createDataFrame(
        edges + edges[:3], "tenant_id long, node string, lower string"
    )
    expected = {
        (tenant_id, node, min(chain))
        for tenant_id, chain in chains
        for node in chain
        if node != min(chain)
    }
    assert collect_sorted_rows(connected_components(df)) == sorted(expected)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force_for_small_and_large_sets(
    spark, threshold
):
    rng = random.Random(8)
    distinct_sets = set()
    for size in [1, 2, 3, 4, 5, 7, 10, 10, 14, 20, 23, 24, 25, 26, 30, 34, 35, 80]:
        base = rng.sample(range(100), size)
        for _ in range(14):
            subset = rng.sample(base, rng.randint((size * 2 + 2) // 3, size))
            distinct_sets.add(
                (
                    rng.choice([1, 1, 2]),
                    frozenset(subset + rng.sample(range(400), rng.randrange(3))),
                )
            )
    sets = list(enumerate(distinct_sets))
    expected = {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, (tenant_a, set_a)), (b, (tenant_b, set_b)) in itertools.combinations(
            sets, 2
        )
        if tenant_a == tenant_b
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    }
    rows = [
        (tenant_id, set_id, list(map(str, words)))
        for set_id, (tenant_id, words) in sets
    ]
    df = spark.createDataFrame(rows, "tenant_id long, set_id long, words array<string>")
    actual = collect_sorted_rows(find_similar_sets(df, threshold))
    assert len(actual) == len(expected) > 100
    assert {
        (min(a, b), max(a, b)): similarity for a, b, similarity in actual
    } == expected
