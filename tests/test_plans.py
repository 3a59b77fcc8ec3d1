"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re

import pytest

from spindlecast.operators.joins import lookup_join
from spindlecast.queries import (
    effectiveness,
    extraction,
    features,
    feed,
    models,
    results,
)
from tests.support import session_settings, disable_broadcast_joins

SHUFFLE_COUNTS = {
    effectiveness.daily_oee: 1,
    effectiveness.time_loss_ranking: 1,
    effectiveness.reporting_gaps: 2,
    extraction.request_plan: 0,
    extraction.parse_response_items: 2,
    extraction.union_signal_extracts: 0,
    feed.latest_readings: 1,
    feed.pivot_readings: 1,
    features.lag_features: 2,
    features.rolling_features: 2,
    features.chronological_split: 2,
    models.baseline_metrics: 2,
    results.forecast_json_documents: 1,
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", list(SHUFFLE_COUNTS), ids=lambda query: query.__name__
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, small_data, query
):
    plan = get_executed_plan(query(spark, small_data))
    assert len(re.findall(r"\bExchange ", plan)) == SHUFFLE_COUNTS[query]
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition|from_json", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(feed.latest_readings(spark, small_data))
        assert (
            re.search(r"DataFilters: \[[^]]*event_time#\d+ >= 2021-01-01", plan)
            and "received_at" not in plan
        )
        assert not re.search(
            "machine_name|coolant_on",
            get_executed_plan(effectiveness.daily_oee(spark, small_data)),
        )


@pytest.mark.parametrize(
    "query", [effectiveness.worst_machines, results.serve_forecast_requests]
)
def test_window_group_limit_applies_before_shuffle(spark, small_data, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, small_data))
    )


def test_recursive_forecast_plan_has_single_python_udf_node(spark, small_data):
    assert (
        get_executed_plan(models.recursive_forecast_causal(spark, small_data)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_lookup_join_distributes_skewed_key_across_partitions_without_broadcast(spark):
    facts_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    with disable_broadcast_joins(spark), session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], spread=["id"]).where(
            "value = -key"
        )
        partition_sizes = dict(
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ).values()
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_000
