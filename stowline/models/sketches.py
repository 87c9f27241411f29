"""Approximate unique user counts for any period, from mergeable HyperLogLog sketches instead of raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from stowline.functions.times import truncate_to_week
from stowline.models.activity import with_event_day

# HyperLogLog with 2^14 registers: at most 16 KiB, a standard error of 0.8%, and nearly exact at low cardinality.
_LOG2_REGISTERS = 14


def build_user_sketch() -> Column:
    """Aggregate non-null usernames into a sketch. They are hashed first because the sketch would skip ``''``."""
    return hll_sketch_agg(
        when(col("username").isNotNull(), xxhash64("username")), _LOG2_REGISTERS
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one sketch per day and organisation from the events that have a timestamp and a username."""
    user_events = with_event_day(events).where(col("username").isNotNull())
    return user_events.groupBy("event_day", "organization_name").agg(
        count("*").alias("event_count"), build_user_sketch().alias("users")
    )


def unique_user_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated users by week, month and all time, per organisation and in total."""
    period_starts = {
        "week": truncate_to_week("event_day"),
        "month": trunc("event_day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(period_type).alias("period_type"), start.alias("period_start"))
        for period_type, start in period_starts.items()
    )
    period_cols = ["period_type", "period_start"]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupingSets(
            [[*period_cols, "organization_name"], period_cols],
            *period_cols,
            "organization_name",
        )
        .agg(
            (grouping("organization_name") == 1).alias("all_orgs"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .select(
            *period_cols, "all_orgs", "organization_name", "event_count", "approx_users"
        )
    )
