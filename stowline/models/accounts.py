"""Account models: current state, SCD Type 2 history, daily seats, transitions and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from stowline.functions.times import truncate_to_day, truncate_to_week
from stowline.operators.joins import join_on
from stowline.operators.sequences import KeyedWindow, in_sequence

# Event types in account lifecycle order.
ADDED, CHANGED, REMOVED = LIFECYCLE = ("user_added", "user_changed", "user_removed")
ATTRIBUTES = ("username", "user_email", "user_type", "organization_name", "plan_name")
# An account's events are ordered by timestamp. The other columns are only deterministic tie-breakers.
EVENT_ORDER = ("received_at", "event_type", *ATTRIBUTES)


def filter_account_events(events: DataFrame) -> DataFrame:
    """Keep events that have the non-empty id and the timestamp needed to build an account's history."""
    return events.where((col("id") != "") & col("received_at").isNotNull())


def is_removal(event_type_col: str = "event_type") -> Column:
    """Return whether an event removes its account. The result is never null."""
    return col(event_type_col).eqNullSafe(REMOVED)


def account_states(events: DataFrame) -> DataFrame:
    """Return each account's latest event and the timestamp of its first event."""
    event_time = col("received_at")
    return get_latest_states(
        filter_account_events(events).withColumns(
            {"first_event_at": event_time, "last_event_at": event_time}
        )
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each account.

    The result is unaffected by input order or duplicates, so late-arriving events never overwrite newer state.
    ``event_type`` is retained to break ties with states that arrive later with the same timestamp.
    """
    latest_state = F.max(struct("last_event_at", "event_type", *ATTRIBUTES))
    aggregated = states.groupBy("id").agg(
        latest_state.alias("last"), F.min("first_event_at").alias("first_event_at")
    )
    return aggregated.select(
        "id",
        *(f"last.{name}" for name in ATTRIBUTES),
        is_removal("last.event_type").alias("is_removed"),
        "first_event_at",
        "last.last_event_at",
        "last.event_type",
    )


def user_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history, collapsing consecutive identical states into one version.

    Each version is valid from its first event until the next version starts. When an account's events share a
    timestamp, only the last in ``EVENT_ORDER`` is used.
    """
    state = struct(
        *(f"last.{name}" for name in ATTRIBUTES),
        is_removal("last.event_type").alias("is_removed"),
    )

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy("id", "received_at").agg(
            F.max(struct("event_type", *ATTRIBUTES)).alias("last")
        )
        return deduplicated.select(
            "id", col("received_at").alias("valid_from"), state.alias("state")
        )

    def assign_versions(states: KeyedWindow) -> KeyedWindow:
        changes = states.with_previous("earlier", col("state")).where(
            ~col("state").eqNullSafe(col("earlier"))
        )
        return changes.with_position("version_no").with_next(
            "valid_to", col("valid_from")
        )

    versions = in_sequence(
        filter_account_events(events),
        "id",
        ["valid_from"],
        assign_versions,
        condense=deduplicate_by_timestamp,
    )
    return versions.select(
        "id", col("version_no").cast("int"), "state.*", "valid_from", "valid_to"
    )


def role_plan_transitions(events: DataFrame) -> DataFrame:
    """Count user type and plan transitions, and the distinct accounts involved, per week and from/to value."""
    tracked_cols = ("user_type", "plan_name")
    account_events = filter_account_events(events).select("id", *EVENT_ORDER)
    lagged_events = in_sequence(
        account_events,
        "id",
        EVENT_ORDER,
        lambda history: history.with_previous("earlier", struct(*tracked_cols)),
    )
    transitions = (
        struct(
            lit(name).alias("attribute_name"),
            col(f"earlier.{name}").alias("from_value"),
            col(name).alias("to_value"),
        )
        for name in tracked_cols
    )
    return (
        lagged_events.where(col("earlier").isNotNull())
        .select(
            "id",
            truncate_to_week("received_at").alias("week_start"),
            inline(array(*transitions)),
        )
        .where(~col("from_value").eqNullSafe(col("to_value")))
        .groupBy("week_start", "attribute_name", "from_value", "to_value")
        .agg(
            count("*").alias("transition_count"),
            count_distinct("id").alias("account_count"),
        )
    )


def daily_seats(events: DataFrame) -> DataFrame:
    """Count non-removed accounts per organisation and plan at the end of each day that has any account event.

    Each account state contributes +1 on its start day and -1 on the day of the next state. These deltas are summed
    per organisation and plan before forward-filling days without changes, which avoids an account-by-day row
    explosion. Every window partition holds at most one row per calendar day.
    """
    seat_keys = ("organization_name", "plan_name")
    account_events = filter_account_events(events).withColumn(
        "seat_day", truncate_to_day("received_at")
    )
    seat_intervals = (
        account_events.groupBy("id", "seat_day")
        .agg(F.max(struct(*EVENT_ORDER)).alias("last"))
        .select(
            "id", "seat_day", "last.event_type", *(f"last.{name}" for name in seat_keys)
        )
        .withColumn(
            "until", lead("seat_day").over(Window.partitionBy("id").orderBy("seat_day"))
        )
        .where(~is_removal())
    )
    start_delta = struct("seat_day", lit(1).alias("step"))
    end_delta = struct(col("until").alias("seat_day"), lit(-1).alias("step"))
    deltas = (
        seat_intervals.select(*seat_keys, inline(array(start_delta, end_delta)))
        .groupBy(*seat_keys, "seat_day")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )

    # Index the observed days so that an outlier date adds one row rather than one for every day in the gap.
    calendar = account_events.select("seat_day").distinct()
    calendar = calendar.withColumn(
        "day_no", row_number().over(Window.orderBy("seat_day"))
    )
    last_day_no = F.max("day_no").over(Window.partitionBy())
    seat_window = Window.partitionBy(*seat_keys).orderBy("day_no")
    seat_counts = (
        join_on(deltas, calendar.withColumn("last_day_no", last_day_no), ["seat_day"])
        .withColumn("seats", F.sum("step").over(seat_window))
        .withColumn(
            "through", coalesce(lead("day_no").over(seat_window) - 1, "last_day_no")
        )
        .where(col("seats") > 0)
        .select(
            *seat_keys, "seats", explode(sequence("day_no", "through")).alias("day_no")
        )
    )
    return join_on(seat_counts, calendar, ["day_no"], "left").select(
        "seat_day", *seat_keys, "seats"
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of accounts, grouped by the week they were first added.

    An account counts as retained in any week in which it has an event other than a removal.
    """
    weekly_activity = (
        filter_account_events(events)
        .where(~is_removal())
        .groupBy("id", truncate_to_week("received_at").alias("week"))
        .agg(bool_or(col("event_type") == ADDED).alias("added"))
    )
    # In both windows, each partition holds at most one row per calendar week.
    cohort_week = F.min(when(col("added"), col("week"))).over(Window.partitionBy("id"))
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return (
        weekly_activity.withColumn("cohort_week", cohort_week)
        .where(col("week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("active_accounts"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_accounts",
        )
        .withColumn("retention", col("active_accounts") / col("cohort_size"))
    )
