"""Daily activity reports that supplement the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    get,
    grouping_id,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from stowline.functions.times import truncate_to_day
from stowline.functions.values import fill_null_label
from stowline.models.facts import count_by_day, distinct_activity
from stowline.operators.joins import join_on
from stowline.operators.sequences import ChunkedKeyedWindow


def with_event_day(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp and add the event date as ``event_day``."""
    return events.where(col("received_at").isNotNull()).withColumn(
        "event_day", truncate_to_day("received_at")
    )


def activity_report(events: DataFrame) -> DataFrame:
    """Count activities per day, organisation and user type, with ``row_no`` in that order and null days last.

    A null organisation or user type is labelled ``none``, so it is grouped with any real value of that name.
    """
    dimensions = ("organization_name", "user_type")
    activity = distinct_activity(events).withColumns(
        {name: fill_null_label(name) for name in dimensions}
    )
    counts = count_by_day(activity, "activity_count", *dimensions).withColumn(
        "undated", isnull("event_day")
    )
    numbered = ChunkedKeyedWindow.of(
        counts, [], ["undated", "event_day", *dimensions]
    ).with_position("row_no")
    return numbered.rows.select("row_no", "event_day", *dimensions, "activity_count")


def daily_event_rollup(events: DataFrame) -> DataFrame:
    """Count daily events and distinct usernames and ids per ``grain``: total, organisation, user type and both."""
    day = "event_day"
    organization = "organization_name"
    user_type = "user_type"
    # Entries must be in grouping id order.
    grains = {
        "org_user_type": [day, organization, user_type],
        "org": [day, organization],
        "user_type": [day, user_type],
        "day": [day],
    }
    return (
        with_event_day(events)
        .groupingSets(list(grains.values()), day, organization, user_type)
        .agg(
            get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
            count("*").alias("event_count"),
            count_distinct("username").alias("unique_usernames"),
            count_distinct("id").alias("unique_ids"),
        )
        .select(
            day,
            "grain",
            organization,
            user_type,
            "event_count",
            "unique_usernames",
            "unique_ids",
        )
    )


def top_organizations(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most active organisations, with their share of the daily total and previous-day count."""
    counts = count_by_day(
        distinct_activity(with_event_day(events)), "activity_count", "organization_name"
    )
    # Sort null names last instead of filtering them out up front, so that all three uses of the counts share one
    # scan. Spark also applies the rank filter before the shuffle, so no task receives a full day of rows.
    sort_keys = (
        isnull("organization_name"),
        desc("activity_count"),
        "organization_name",
    )
    ranked = counts.withColumn(
        "day_rank",
        row_number().over(Window.partitionBy("event_day").orderBy(*sort_keys)),
    )
    top_orgs = ranked.where(
        (col("day_rank") <= top_n) & col("organization_name").isNotNull()
    )

    totals = counts.groupBy("event_day").agg(F.sum("activity_count").alias("day_total"))
    previous_counts = counts.toDF(
        "previous_day", "organization_name", "previous_day_count"
    )
    top_orgs = join_on(top_orgs, totals, ["event_day"], "left", nulls_match=True)
    top_orgs = top_orgs.withColumn("previous_day", date_sub("event_day", 1))
    return join_on(
        top_orgs,
        previous_counts,
        ["previous_day", "organization_name"],
        "left",
        nulls_match=True,
    ).select(
        "event_day",
        "day_rank",
        "organization_name",
        "activity_count",
        (col("activity_count") / col("day_total")).alias("day_share"),
        coalesce("previous_day_count", lit(0)).alias("previous_day_count"),
    )


def rolling_active_users(
    events: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct usernames over trailing windows for each day that has events.

    A visit counts from its day until the user's next visit or the end of the window, whichever comes first. Each
    visit becomes a +1 and a -1 delta and the counts are running sums, which avoids exploding rows across every day
    of a window. Both sorts are bounded by the number of days, since each partition holds at most one row per day.
    """
    day = col("event_day")
    user_window = Window.partitionBy("username").orderBy(day)
    visits = with_event_day(events).select(day, "username").distinct()
    visits = visits.withColumns(
        {
            "next_day": lead(day).over(user_window),
            "is_first": lag(day).over(user_window).isNull(),
        }
    )

    # Window 0 marks the visit itself. Other values mark the day the visit expires for that window size.
    expirations = (
        struct(
            least("next_day", date_add(day, size)).alias("event_day"),
            lit(size).alias("window"),
        )
        for size in window_sizes
    )
    boundaries = visits.select(
        "username",
        "is_first",
        inline(array(struct(day, lit(0).alias("window")), *expirations)),
    )
    has_username = col("username").isNotNull()
    is_visit = col("window") == 0
    daily_deltas = boundaries.groupBy(day).agg(
        bool_or(is_visit).alias("has_events"),
        count_if(has_username & is_visit & col("is_first")).alias("new_users"),
        *(
            (
                count_if(has_username & is_visit)
                - count_if(has_username & (col("window") == size))
            ).alias(f"users_{size}d")
            for size in window_sizes
        ),
    )
    count_cols = [f"users_{size}d" for size in window_sizes]
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy(day)) for name in count_cols}
    )
    return running_totals.where("has_events").select(day, *count_cols, "new_users")
