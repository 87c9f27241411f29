"""Queries that run the machine learning models on a snapshot (see :mod:`stowline.snapshot`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.times import parse_day
from stowline.learning import forecast, linkage, removal_risk, segments
from stowline.snapshot import read_table


def user_removal_risk(
    spark: SparkSession, snapshot: str, cutoff: str = "2024-03-04"
) -> DataFrame:
    """Return the four-week removal risk and actual outcome for each account active at the cut-off."""
    return removal_risk.predict_removal_risk(
        read_table(spark, snapshot, "raw_events"), parse_day(cutoff)
    )


def daily_volume_forecast(
    spark: SparkSession, snapshot: str, first_day: str = "2024-03-11"
) -> DataFrame:
    """Return each organisation's predicted and actual daily event counts over two weeks."""
    return forecast.forecast_daily_volume(
        read_table(spark, snapshot, "raw_events"), parse_day(first_day)
    )


def org_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster organisations into five segments by size, growth and account churn."""
    return segments.segment_organizations(read_table(spark, snapshot, "raw_events"))


def account_linkage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resolve each account to a person."""
    return linkage.link_accounts(read_table(spark, snapshot, "raw_events"))


def daily_unique_people(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count daily unique users by username, by account and by linked person."""
    events = read_table(spark, snapshot, "raw_events")
    return linkage.daily_unique_people(events, linkage.link_accounts(events))
