"""Test the physical plan properties that matter on large and skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from stowline.models import activity, facts
from stowline.operators.joins import join_on
from stowline.scratch import materialize_as_parquet
from stowline.snapshot import read_table
from stowline.sources import queries
from tests.support import get_final_plan

SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def events(spark, sample_snapshot):
    return read_table(spark, sample_snapshot, "raw_events")


@pytest.mark.parametrize("hot_key", ["hot", None])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_to_aggregate_uses_skew_join_for_hot_key(spark, settings, how, hot_key):
    settings(SMALL_SKEW_THRESHOLDS)
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(
        col("id").cast("string")
    )
    df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), md5(F.hex("id")).alias("payload")
    )
    assert "skew=true" in get_final_plan(
        join_on(df, df.groupBy("key").count(), ["key"], how)
    )


@pytest.mark.parametrize("model", [facts.fact_events, activity.top_organizations])
def test_activity_models_scan_once_with_column_pruning(events, model):
    scans = [
        line
        for line in get_final_plan(model(events)).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 1 and "user_email" not in scans[0]


def test_fact_events_uses_no_window_functions(events):
    assert "Window" not in get_final_plan(facts.fact_events(events))


def test_top_organizations_applies_group_limit_before_shuffle(events):
    plan = get_final_plan(activity.top_organizations(events))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_day_filter_is_pushed_down_to_scan(spark, sample_snapshot):
    assert "GreaterThanOrEqual(received_at,2024-03-27T00:00)" in get_final_plan(
        queries.filter_day(spark, sample_snapshot)
    )


@pytest.mark.parametrize("query", [queries.conform_types, queries.json_decode])
def test_parsing_avoids_python_udfs_and_from_json_in_filters(
    spark, sample_snapshot, query
):
    plan = get_final_plan(query(spark, sample_snapshot))
    assert "Python" not in plan
    assert not any(
        " Filter " in line and "from_json" in line for line in plan.splitlines()
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark, events):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize_as_parquet(events).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
