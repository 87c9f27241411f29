"""Streaming aggregations over decoded events.

No watermark is applied, so an event counts towards its own hour or day however late it arrives. Running totals are
kept in Spark's state store, and each micro-batch rewrites only the day partitions whose totals changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.times import duration, truncate_to_hour
from stowline.models.activity import with_event_day
from stowline.models.sketches import build_user_sketch
from stowline.operators.joins import join_on
from stowline.scratch import cached
from stowline.sources.warehouse import Slicing, Table
from stowline.streaming.commits import Commit, Progress, for_each_commit
from stowline.streaming.events import sightings

WATERMARK_DELAY_HOURS = 1
_AGGREGATE_STATE_PARTITIONS = 8
_DAILY_ACTIVITY_SCHEMA = "event_day date, organization_name string, event_count bigint, activity_count bigint, unique_users bigint"


def maintain_hourly_counts(
    events: DataFrame, table: Table, config: Progress
) -> StreamingQuery:
    """Maintain the event count, late event count and latest publish time per hour and event type."""
    is_late = col("published_at") - col("received_at") > duration(
        hours=WATERMARK_DELAY_HOURS
    )
    counts = (
        with_event_day(events)
        .groupBy(truncate_to_hour("received_at").alias("hour_start"), "event_type")
        .agg(
            count("*").alias("event_count"),
            count_if(is_late).alias("late_count"),
            F.max("published_at").alias("last_published_at"),
        )
    )
    return _write_streaming_aggregate(
        counts, ["hour_start", "event_type"], table, config
    )


def maintain_unique_users(
    events: DataFrame, table: Table, config: Progress
) -> StreamingQuery:
    """Maintain daily event counts and approximate unique users. State is one bounded-size HLL sketch per day."""
    estimate = hll_sketch_estimate(build_user_sketch())
    counts = (
        with_event_day(events)
        .groupBy("event_day")
        .agg(count("*").alias("event_count"), estimate.alias("approx_users"))
    )
    return _write_streaming_aggregate(counts, ["event_day"], table, config)


def maintain_daily_activity(
    events: DataFrame, table: Table, config: Progress
) -> StreamingQuery:
    """Maintain exact event, activity and unique user counts per day and organisation.

    Streaming aggregations do not support distinct counts, and collecting a set per group would put a large
    organisation into a single state row. Instead, each user and each activity gets its own state row and
    increments its group's count on first occurrence.
    """
    group_keys = ["event_day", "organization_name"]
    table.create(_DAILY_ACTIVITY_SCHEMA, Slicing("event_day"))
    # The columns whose distinct values each measure counts.
    distinct_columns = {
        "event_count": [],
        "activity_count": ["username", "user_type"],
        "unique_users": ["username"],
    }
    measure_structs = (
        struct(
            lit(name).alias("measure"),
            array(*columns).cast("array<string>").alias("subject"),
        )
        for name, columns in distinct_columns.items()
    )
    measure = col("measure")
    measures_df = with_event_day(events).select(
        *group_keys, "username", inline(array(*measure_structs))
    )
    measures_df = measures_df.where(
        (measure != "unique_users") | col("username").isNotNull()
    ).drop("username")

    def apply_deltas(batch_df: DataFrame, _: Commit) -> None:
        deltas = batch_df.groupBy(*group_keys).agg(
            F.max(when(measure == "event_count", col("sightings"))).alias(
                "event_total"
            ),
            *(
                count_if((measure == name) & col("is_new")).alias(f"{name}_gain")
                for name in distinct_columns
            ),
        )

        def increment(name: str) -> Column:
            # The event total grows with every batch, so a matching stored total means this delta was already applied.
            delta = when(col("event_count") == col("event_total"), 0).otherwise(
                col(f"{name}_gain")
            )
            return (coalesce(name, lit(0)) + delta).alias(name)

        with cached(deltas):
            totals = join_on(
                deltas, table.read_near(deltas), group_keys, "left", nulls_match=True
            ).select(
                *group_keys,
                col("event_total").alias("event_count"),
                increment("activity_count"),
                increment("unique_users"),
            )
            with cached(totals):
                table.put(totals, group_keys)

    return for_each_commit(sightings(measures_df), apply_deltas, config, "update")


def _write_streaming_aggregate(
    totals: DataFrame, keys: Sequence[str], table: Table, config: Progress
) -> StreamingQuery:
    """Upsert a streaming aggregate with few groups per day into a table partitioned by the day of its first key."""
    table.create(totals.schema, Slicing(keys[0]))

    def upsert_batch(batch_df: DataFrame, _: Commit) -> None:
        with cached(batch_df):
            table.put(batch_df, keys)

    return for_each_commit(
        totals, upsert_batch, config, "update", _AGGREGATE_STATE_PARTITIONS
    )
