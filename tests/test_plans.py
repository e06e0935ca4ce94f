"""Test the physical plan properties that determine how the jobs scale."""

import re

from pyspark.sql import DataFrame

from plantledger.operators.joins import lookup
from plantledger.plans import queries as plans
from plantledger.plans.staging import build_stage_rows
from plantledger.reports import queries as reports
from plantledger.session import default_settings
from plantledger.sources.schemas import COST_USD, EVENT_DATE
from plantledger.sources.tables import Sources
from tests.support import data_folder


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(reports.plant_cost_trend(spark, data_folder("sf0.001")))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {"plant", EVENT_DATE, COST_USD}
    assert f"PushedFilters: [IsNotNull({EVENT_DATE})]" in plan


def test_rollup_scans_ledger_once(spark):
    plan = get_final_plan(
        reports.cost_rollup_by_hierarchy(spark, data_folder("sf0.001"))
    )
    assert plan.count("FileScan") == 1


def test_fx_rate_lookups_reuse_one_broadcast_without_shuffle(spark):
    plan = get_final_plan(plans.txn_usd_costs(spark, data_folder("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 5 and plan.count("ReusedExchange") == 4
    assert "ShuffleQueryStage" not in plan


def test_large_part_master_uses_sort_merge_join(scattered):
    plan = get_final_plan(plans.txn_part_lookup(scattered, data_folder("sf0.001")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_duplicate_messages_are_dropped_before_shuffle(spark):
    plan = get_final_plan(
        build_stage_rows(Sources(spark, data_folder("sf0.001")), "transactions")
    )
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit.*Partial", plan, re.DOTALL
    )


def test_skew_join_applies_when_lookup_table_is_grouped_by_join_key(scattered):
    key_expr = "if(id % 3 = 0, 0, id) AS key"
    skewed_df = scattered.range(0, 60_000, numPartitions=8).selectExpr(
        key_expr, "hash(id) AS payload"
    )
    lookup_df = scattered.range(1000).selectExpr(key_expr).groupBy("key").count()
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(scattered, skew_settings):
        assert "skew=true" in get_final_plan(lookup(skewed_df, lookup_df, ["key"]))
