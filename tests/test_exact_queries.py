"""Tests that each query with a reference statement in its sibling `sql` module returns exactly the same rows."""

import importlib
import importlib.util

import pytest

from costloom.queries import all_queries
from costloom.session import settings
from tests.support import assert_matches_sql, catalogue_entry

QUERIES = all_queries()


def _find_sql_statement(query):
    module_name = f"{query.__module__.rpartition('.')[0]}.sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := _find_sql_statement(query))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_messy_tables(spark, messy_folder, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, messy_folder), messy_folder, STATEMENTS[name]
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "prep_sheet_job",
        "cost_fill_job",
        "reconcile_job",
        "reconcile_summary",
        "listing_cells",
        "sheet_ingest",
    ],
)
def test_matches_sql_on_sample_tables(spark, small_folder, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, small_folder), small_folder, STATEMENTS[name]
        )
        > 0
    )


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize(
    "name",
    [
        "catalogue_auto_update",
        "cost_fill_report",
        "cost_outliers",
        "prep_csv_lines",
        "repeated_purchases",
    ],
)
def test_matches_sql_with_split_groups_and_without_auto_broadcast_or_ansi_mode(
    spark, messy_folder, name
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_matches_sql(
            QUERIES[name](spark, messy_folder), messy_folder, STATEMENTS[name]
        )


def test_similar_titles_returns_each_pair_once_when_title_spans_shards(
    spark, make_tables
):
    entries = [
        catalogue_entry(i, f"P{i}", title="a b c" if i else "a b c d")
        for i in range(700)
    ]
    pairs_df = QUERIES["similar_titles"](
        spark, make_tables(cost_catalogue=entries).folder
    ).filter("asin_a < asin_b")
    assert pairs_df.count() == pairs_df.distinct().count() == 700 * 699 // 2
