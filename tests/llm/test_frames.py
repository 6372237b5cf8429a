import random

import pytest

from costloom.llm.frames import BROADCAST_SETTING, join_flags
from costloom.llm.tables import read_toxicity_examples
from costloom.session import settings
from tests.llm.support import sorted_tuples, get_executed_plan


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("-1", "ShuffledHashJoin")]
)
def test_join_flags_matches_set_membership(spark, table, limit, join):
    rng = random.Random(1)
    keys = [None, -(2**63), 2**63 - 1, 7, *range(-200, 200)]
    flag_rows = [
        (key, rng.choice([True, False, None]), True)
        for key in keys[:3] + rng.choices(keys, k=300)
    ]
    a_keys, b_keys = (
        {row[0] for row in flag_rows if row[col_index]} - {None} for col_index in (1, 2)
    )
    with settings(spark, {BROADCAST_SETTING: limit}):
        result_df = join_flags(
            table(list(zip(keys)), "id bigint"),
            "id",
            table(flag_rows, "id bigint, a boolean, b boolean"),
        )
    assert join in get_executed_plan(result_df)
    assert sorted_tuples(result_df) == sorted_tuples(
        (key, key in a_keys, key in b_keys) for key in keys
    )


def test_flags_for_consecutive_ids_use_under_one_byte_each(spark):
    ids_df = spark.range(100_000)
    with settings(spark, {BROADCAST_SETTING: "100000"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            join_flags(ids_df, "id", ids_df.selectExpr("id", "true AS chosen"))
        )


def test_toxicity_examples_handle_duplicate_conflicting_and_missing_labels(
    spark, table, documents, tmp_path
):
    labels = [
        (1, 0),
        (1, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 2),
        (9, 1),
        (None, 1),
    ]
    table(labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents([(doc_id, "text") for doc_id in (None, *range(7))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    examples_df = read_toxicity_examples(spark, str(tmp_path))
    assert sorted_tuples(examples_df) == [
        (1, "text", 0),
        (2, "text", 1),
        (3, "text", 0),
        (3, "text", 1),
    ]
