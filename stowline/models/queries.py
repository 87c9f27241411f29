"""Read-only model queries that run against a snapshot (see :mod:`stowline.snapshot`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stowline.functions.times import truncate_to_day, duration, start_of_day
from stowline.functions.values import fill_null_label
from stowline.models import accounts, activity, facts, identity, organizations
from stowline.operators.joins import join_on, with_group_size
from stowline.snapshot import read_table


def distinct_activity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the distinct (day, username, user type, organisation) combinations that the fact table counts."""
    return facts.distinct_activity(_read_events(spark, snapshot))


def count_by_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count activities per day."""
    return facts.count_by_day(distinct_activity(spark, snapshot), facts.BY_DAY)


def count_by_day_usertype(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count activities per day and user type."""
    return facts.count_by_day(
        distinct_activity(spark, snapshot), facts.BY_USER_TYPE, "user_type"
    )


def count_by_day_org(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count activities per day and organisation."""
    return facts.count_by_day(
        distinct_activity(spark, snapshot), facts.BY_ORGANIZATION, "organization_name"
    )


def unique_users_by_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count distinct non-null usernames per day."""
    return facts.daily_totals(timestamp_to_day(spark, snapshot)).drop(facts.BY_DAY)


def activity_with_user_type_total(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each activity with the activity count for its day and user type."""
    return with_group_size(
        distinct_activity(spark, snapshot),
        ["event_day", "user_type"],
        facts.BY_USER_TYPE,
    )


def activity_with_org_total(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each activity with the activity count for its day and organisation."""
    group_keys = ["event_day", "organization_name"]
    return with_group_size(
        distinct_activity(spark, snapshot), group_keys, facts.BY_ORGANIZATION
    )


def activity_with_day_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each activity with its day's activity and unique user counts, both null if the day is null."""
    activities = distinct_activity(spark, snapshot)
    return join_on(activities, facts.daily_totals(activities), ["event_day"], "left")


def activity_with_dimension_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each dated activity with its totals by organisation and by user type, using null-safe joins."""
    activities = result = facts.distinct_activity(
        activity.with_event_day(_read_events(spark, snapshot))
    )
    for dimension, count_col in (
        ("organization_name", facts.BY_ORGANIZATION),
        ("user_type", facts.BY_USER_TYPE),
    ):
        totals = facts.count_by_day(activities, count_col, dimension)
        result = join_on(
            result, totals, ["event_day", dimension], "left", nulls_match=True
        )
    return result


def facts_in_day_order(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fact rows sorted by day, nulls last, without storing them."""
    return facts.sort_by_day(
        facts.fact_events(_read_events(spark, snapshot)),
        "organization_name",
        "user_type",
    )


def timestamp_to_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each event with its calendar day, independent of the session time zone."""
    return _read_events(spark, snapshot).withColumn(
        "event_day", truncate_to_day("received_at")
    )


def day_bounds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the event count and midnight-to-midnight load window for each day that has events."""
    start = start_of_day(col("event_day"))
    daily_counts = (
        activity.with_event_day(_read_events(spark, snapshot))
        .groupBy("event_day")
        .agg(count("*").alias("event_count"))
    )
    return daily_counts.withColumns(
        {"day_start": start, "day_end": start + duration(days=1)}
    )


def labelled_events(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the events with missing organisations and user types filled with ``none``."""
    return _read_events(spark, snapshot).withColumns(
        {name: fill_null_label(name) for name in ("organization_name", "user_type")}
    )


def daily_event_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count events and unique users per day: in total, by organisation, by user type and by both."""
    return activity.daily_event_rollup(_read_events(spark, snapshot))


def top_orgs_by_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the ten most active organisations for each day."""
    return activity.top_organizations(_read_events(spark, snapshot))


def rolling_active_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count unique users over the trailing 1, 7 and 28 days, and first-time users."""
    return activity.rolling_active_users(_read_events(spark, snapshot))


def user_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the versions of each account with their validity intervals."""
    return accounts.user_history(_read_events(spark, snapshot))


def org_daily_seats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count live accounts per organisation and plan at the end of each day."""
    return accounts.daily_seats(_read_events(spark, snapshot))


def role_plan_transitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return weekly account transitions between user types and between plans."""
    return accounts.role_plan_transitions(_read_events(spark, snapshot))


def signup_cohort_retention(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fraction of each weekly signup cohort that is active in each later week."""
    return accounts.cohort_retention(_read_events(spark, snapshot))


def identity_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster accounts that are transitively connected by shared e-mail addresses."""
    return identity.identity_clusters(_read_events(spark, snapshot))


def events_with_orgs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each event with its organisation's key and registration time."""
    return organizations.events_with_organizations(
        _read_events(spark, snapshot), _read_organizations(spark, snapshot)
    )


def org_activity_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarise the activity of every organisation, registered or not."""
    return organizations.activity_summary(
        _read_events(spark, snapshot), _read_organizations(spark, snapshot)
    )


def orphan_org_matching(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fuzzy-match unregistered organisation names to registered ones."""
    return organizations.match_unregistered_orgs(
        _read_events(spark, snapshot), _read_organizations(spark, snapshot)
    )


def org_move_rank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score organisations by PageRank over the account transitions between them."""
    return organizations.rank_orgs_by_transitions(
        _read_events(spark, snapshot), _read_organizations(spark, snapshot)
    )


def _read_events(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "raw_events")


def _read_organizations(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "raw_orgs")
