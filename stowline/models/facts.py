"""The daily activity fact table.

The grain is one row per *activity*: a distinct combination of day, username, user type and organisation. Measures
count activities rather than events, so duplicate events do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from stowline.functions.times import truncate_to_day
from stowline.operators.joins import join_on

BY_DAY = "total_events_by_date"
UNIQUE_USERS = "total_events_by_date_unique_users"
BY_ORGANIZATION = "total_events_by_date_by_org"
BY_USER_TYPE = "total_events_by_date_by_usertype"


def distinct_activity(events: DataFrame) -> DataFrame:
    """Deduplicate events into activities, treating null as a regular value in every column."""
    day = truncate_to_day("received_at").alias("event_day")
    return events.select(day, "username", "user_type", "organization_name").distinct()


def count_by_day(activity: DataFrame, count_col: str, *dimensions: str) -> DataFrame:
    """Count activities grouped by day and any additional dimensions."""
    return activity.groupBy("event_day", *dimensions).agg(count("*").alias(count_col))


def daily_totals(activity: DataFrame) -> DataFrame:
    """Count activities and distinct non-null usernames per day."""
    return activity.groupBy("event_day").agg(
        count("*").alias(BY_DAY), count_distinct("username").alias(UNIQUE_USERS)
    )


def fact_events(events: DataFrame) -> DataFrame:
    """Build the fact table: one row per activity with four daily measures, which are null when the day is null.

    The username is dropped, so the output can contain duplicate rows and the measures must not be summed. Counts are
    aggregated and joined back because a window function would send all rows for a day and user type to one task.
    All branches reuse the shuffle that deduplicates the activities, so the events are scanned once.
    """
    activity = distinct_activity(events)
    org_counts = count_by_day(activity, BY_ORGANIZATION, "organization_name")
    user_type_counts = count_by_day(activity, BY_USER_TYPE, "user_type")
    user_type_counts = join_on(
        user_type_counts,
        daily_totals(activity),
        ["event_day"],
        "left",
        nulls_match=True,
    )

    facts = join_on(
        activity,
        org_counts,
        ["event_day", "organization_name"],
        "left",
        nulls_match=True,
    )
    facts = join_on(
        facts, user_type_counts, ["event_day", "user_type"], "left", nulls_match=True
    )
    day = col("event_day")
    measures = (BY_DAY, UNIQUE_USERS, BY_ORGANIZATION, BY_USER_TYPE)
    return facts.select(
        day.alias("received_at"),
        "organization_name",
        "user_type",
        *(when(day.isNotNull(), col(name)).alias(name) for name in measures),
    )


def sort_by_day(facts: DataFrame, *secondary_keys: Column | str) -> DataFrame:
    """Sort fact rows by day, nulls last.

    Rows with equal sort keys go to the same partition, so choose ``secondary_keys`` that split up large days.
    """
    return facts.orderBy(col("received_at").asc_nulls_last(), *secondary_keys)
