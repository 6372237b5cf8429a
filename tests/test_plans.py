"""Test the physical plan properties that determine whether the jobs scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from costloom.operators.skew import lookup_join
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.quality.purchases import stage_monthly_purchases
from costloom.plans.reconcile.job import stage_reconcile
from costloom.plans.reconcile.pending import pending_reconciliation
from costloom.plans.reconcile.reports import EVENT_COLUMNS
from costloom.queries import all_queries
from costloom.runtime.scratch import materialize, scratch_root
from costloom.session import settings
from costloom.sources.tables import Tables
from costloom.sources.watermarks import read_pending_purchases
from tests.support import local, mark, purchase, collect_sorted_rows, tenant

QUERIES = all_queries()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plans_run_by(events_of):
    """Return a function that captures the physical plan of every SQL execution an action triggers."""
    return lambda action: [
        event["physicalPlanDescription"]
        for event in events_of(action)
        if event["Event"].endswith("SQLExecutionStart")
    ]


@pytest.mark.parametrize(
    "name",
    [
        "cost_fill_summary",
        "cost_three_way_audit",
        "prep_delivery_audit",
        "reconcile_events",
        "reconcile_summary",
        "sheet_column_resolution",
        "spend_rollup",
        "tenant_run_plan",
    ],
)
def test_uses_only_equi_joins_and_partial_aggregates_in_jvm(
    spark, small_folder, plan_of, name
):
    with settings(spark, NO_BROADCASTS):
        plan = plan_of(QUERIES[name](spark, small_folder))
    assert not re.findall(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|InArrow", plan
    )
    assert all(
        "mark_id" in window
        for window in re.findall(r"windowspecdefinition\([^(]*", plan)
    )


def test_reconciliation_prunes_columns_and_avoids_sort_aggregate(
    spark, small_folder, plan_of
):
    plan = plan_of(
        pending_reconciliation(Tables(spark, small_folder))
        .events()
        .select(*EVENT_COLUMNS)
    )
    assert not re.findall("item_name|prep_notes|order_no|title|SortAggregate", plan)


def test_reconcile_job_avoids_sort_aggregate_on_products(
    spark, small_folder, plans_run_by
):
    plans = [
        plan
        for plan in plans_run_by(lambda: QUERIES["reconcile_job"](spark, small_folder))
        if "asin" in plan
    ]
    assert any("HashAggregate" in plan for plan in plans) and not any(
        "SortAggregate" in plan for plan in plans
    )


def test_prep_job_scans_purchases_once(spark, small_folder, plans_run_by):
    plans = plans_run_by(
        lambda: QUERIES["prep_sheet_job"](spark, small_folder).collect()
    )
    assert len(re.findall(r"Location: .*/purchases\.parquet", "".join(plans))) == 1


@pytest.mark.parametrize(
    "name", ["sheet_file_check", "sheet_column_resolution", "upload_check"]
)
def test_validation_does_not_shuffle_file_bodies(spark, small_folder, plan_of, name):
    with settings(spark, NO_BROADCASTS):
        exchanges = re.findall(
            r"\) Exchange\nInput .*", plan_of(QUERIES[name](spark, small_folder))
        )
    assert exchanges and "body" not in "".join(exchanges)


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("rolling_average_cost", "regexp_extract_all(date_text"),
        ("sheet_column_resolution", "regexp_extract(body"),
    ],
)
def test_filter_column_is_parsed_by_single_operator(
    spark, small_folder, plan_of, name, parser
):
    plan = plan_of(QUERIES[name](spark, small_folder), "simple")
    assert sum(parser in operator for operator in plan.splitlines()) == 1


def test_prunes_monthly_partitions_before_watermark(make_tables, workspace):
    dates = ["12/31/2024", "1/9/2025", "1/10/2025", "2/1/2025", "soon"]
    purchases = [
        purchase(purchase_id, date_text=date) for purchase_id, date in enumerate(dates)
    ]
    tables = make_tables(
        tenants=[tenant()],
        purchases=purchases,
        job_watermarks=[mark(1, "prep", "2025-01-10")],
    )
    partitioned_path = stage_monthly_purchases(tables, workspace).path("purchases")
    for part_file in local(partitioned_path).glob("purchase_month=2024-12-01/part-*"):
        part_file.write_bytes(
            b"damaged on purpose, so that reading this month would fail"
        )
    pending_df = read_pending_purchases(
        tables.using(purchases=partitioned_path), "prep"
    )
    assert collect_sorted_rows(pending_df, "purchase_id") == [(2,), (3,)]


def test_prunes_old_partitions_as_tenant_watermarks_advance(make_tables, workspace):
    dates = {1: ["11/5/2024", "2/1/2025"], 2: ["11/6/2024", "1/9/2025"]}
    rows = [
        purchase(10 * n + index, tenant_id=n, date_text=date)
        for n in dates
        for index, date in enumerate(dates[n])
    ]
    tables = make_tables(tenants=[tenant(1), tenant(2)], purchases=rows)
    partitioned_path = stage_monthly_purchases(tables, workspace).path("purchases")
    tables = tables.using(purchases=partitioned_path)
    options = JobOptions(DEFAULT_CLOCK, tenant_watermarks=True, listings=False)
    stage_reconcile(tables, workspace, options).commit()
    tables = tables.using(purchases=tables.read("purchases"))
    for part_file in local(partitioned_path).glob("purchase_month=2024-11-01/part-*"):
        part_file.write_bytes(
            b"damaged on purpose, so that reading this month would fail"
        )
    assert collect_sorted_rows(
        stage_reconcile(tables, workspace, options).read("reports"), "purchase_id"
    ) == [(11,), (21,)]


def test_ranking_applies_group_limit_before_shuffle(spark, small_folder, plan_of):
    plan = plan_of(QUERIES["top_products_by_margin"](spark, small_folder), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_join_splits_skewed_key_when_joining_rows_to_their_aggregate(
    spark, plan_of
):
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
    with settings(spark, NO_BROADCASTS | small_thresholds):
        plain_join_df = df.join(min_ids_df, "key", "left")
        lookup_join_df = lookup_join(df, min_ids_df, ["key"])
        assert sorted(plain_join_df.collect()) == sorted(lookup_join_df.collect())
    assert (
        "skew=true" in plan_of(plain_join_df),
        "skew=true" in plan_of(lookup_join_df),
    ) == (False, True)


def test_intermediate_tables_are_written_to_shared_directory(spark):
    shared_dir = scratch_root(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_root(cluster_session) == "hdfs:///shared/costloom"
