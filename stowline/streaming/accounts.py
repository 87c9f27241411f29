"""Account tables maintained from a stream of decoded events. Results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.times import (
    truncate_to_day,
    duration,
    start_of_day,
    seconds_between,
)
from stowline.models.accounts import (
    ADDED,
    ATTRIBUTES,
    REMOVED,
    filter_account_events,
    is_removal,
)
from stowline.operators.joins import join_on
from stowline.scratch import cached
from stowline.sources.warehouse import Slicing, Table
from stowline.spec import DEFAULT_BUCKETS
from stowline.streaming.commits import Commit, Progress, for_each_commit

# Number of bits needed to represent a time of day in microseconds.
_CLOCK_BITS = 37


def maintain_states(
    events: DataFrame, table: Table, config: Progress, buckets: int = DEFAULT_BUCKETS
) -> StreamingQuery:
    """Maintain one row per account holding its latest event, ordered by timestamp and then message id.

    Each micro-batch rewrites only the files that contain a superseded state, so retries are idempotent.
    """
    states_df = filter_account_events(events).select(
        "id",
        *ATTRIBUTES,
        is_removal().alias("is_removed"),
        col("received_at").alias("last_event_at"),
        col("message_id").alias("last_message_id"),
    )
    table.create(states_df.schema, Slicing("id", buckets))
    state = struct("last_event_at", "last_message_id", "is_removed", *ATTRIBUTES)

    def write_batch(batch_df: DataFrame, _: Commit) -> None:
        with cached(
            batch_df.groupBy("id").agg(F.max(state).alias("seen"))
        ) as incoming_df:
            joined_df = join_on(
                incoming_df,
                table.read_near(incoming_df).select("id", state.alias("known")),
                ["id"],
                "left",
            )
            newer_df = joined_df.where(
                col("known").isNull() | (col("seen") > col("known"))
            )
            with cached(newer_df.select("id", "seen.*")) as updates_df:
                table.put(updates_df, ["id"])

    return for_each_commit(states_df, write_batch, config)


def maintain_sessions(
    events: DataFrame, table: Table, config: Progress, *, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each account's events, allowing gaps of up to ``gap_minutes``. A late event can merge two sessions.

    Sessions are partitioned by end date, and the table properties track each partition's earliest start date. A
    micro-batch therefore reads only the partitions that can overlap its own dates, however late an event arrives.
    The last commit is recorded atomically with the data, so a retry never double-counts events.
    """
    event_times_df = filter_account_events(events).select("id", "received_at")
    table.create(
        _aggregate_time_buckets(event_times_df, gap_minutes).schema,
        Slicing("session_end"),
    )
    start = col("session_start")
    end = col("session_end")
    gap = duration(minutes=gap_minutes)

    def compute_changes(
        partial_sessions_df: DataFrame, min_start_dates: dict[str, str]
    ) -> DataFrame:
        date_ranges = _collect_date_ranges(partial_sessions_df, start - gap, end + gap)
        days = {
            end_date
            for end_date, start_date in min_start_dates.items()
            if any(start_date <= high and low <= end_date for low, high in date_ranges)
        }
        existing_df = join_on(
            table.read(days),
            partial_sessions_df.select("id").distinct(),
            ["id"],
            "semi",
        )
        merged_df = _merge_sessions(
            existing_df.unionByName(partial_sessions_df), gap_minutes
        )
        changelog_df = existing_df.withColumn("change", lit(-1)).unionByName(
            merged_df.withColumn("change", lit(1))
        )
        return (
            changelog_df.groupBy(*existing_df.columns)
            .agg(F.sum("change").alias("change"))
            .where(col("change") != 0)
        )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        properties = table.shape.notes
        if properties.get("last_commit") == commit.load_id:
            return
        min_start_dates = properties.get("reach", {})
        with cached(
            _aggregate_time_buckets(batch_df, gap_minutes)
        ) as partial_sessions_df, cached(
            compute_changes(partial_sessions_df, min_start_dates)
        ) as changes_df:
            for start_date, end_date in _collect_date_ranges(changes_df, start, end):
                min_start_dates[end_date] = min(
                    start_date, min_start_dates.get(end_date, start_date)
                )
            with table.transaction() as txn:
                txn.merge(
                    changes_df.select("id", "session_end"),
                    changes_df.where(col("change") > 0),
                )
                txn.annotate(reach=min_start_dates, last_commit=commit.load_id)

    return for_each_commit(event_times_df, write_batch, config)


def alert_short_lives(
    events: DataFrame, alerts: Table, config: Progress, *, marks: Table
) -> StreamingQuery:
    """Append an alert for each account addition that is followed by a removal within 24 hours.

    ``marks`` stores the deduplicated additions and removals seen so far, partitioned by day. A micro-batch reads
    only the partitions within one day of its events. To avoid duplicate alerts, it emits only the pairs in which
    at least one event is new.
    """
    columns = ["id", "event_type", "received_at"]
    lifecycle_events_df = (
        filter_account_events(events)
        .where(col("event_type").isin(ADDED, REMOVED))
        .select(*columns)
    )
    partitioning = Slicing("received_at")
    marks.create(lifecycle_events_df.schema, partitioning)
    alerts.create(_find_short_lived_accounts(marks.read(), marks.read()).schema)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            day = truncate_to_day("received_at")
            candidate_days_df = incoming_df.select(
                explode(array(day - 1, day, day + 1)).alias("received_at")
            )
            existing_df = marks.read(
                partitioning.slices_of(candidate_days_df), except_load=commit.load_id
            )
            new_df = join_on(incoming_df, existing_df, columns, "anti")
            alerts.append(
                _find_short_lived_accounts(new_df, existing_df.union(new_df)).union(
                    _find_short_lived_accounts(existing_df, new_df)
                ),
                commit.load_id,
            )
            marks.append(new_df, commit.load_id)

    return for_each_commit(lifecycle_events_df, write_batch, config)


def _collect_date_ranges(
    df: DataFrame, start: Column, end: Column
) -> list[tuple[str, str]]:
    """Collect the distinct (start date, end date) pairs."""
    return (
        df.select(
            truncate_to_day(start).cast("string"), truncate_to_day(end).cast("string")
        )
        .distinct()
        .collect()
    )


def _aggregate_time_buckets(event_times_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each account's events into ``gap_minutes`` buckets. Events in a bucket always share a session."""
    event_time = col("received_at")
    time_bucket = floor(
        seconds_between(start_of_day(lit("1970-01-01")), event_time)
        / (gap_minutes * 60)
    )
    return (
        event_times_df.groupBy("id", time_bucket.alias("slot"))
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            count("*").alias("event_count"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge partial and existing sessions that are at most ``gap_minutes`` apart.

    Even a high-volume account has at most two input rows per time bucket.
    """
    window = Window.partitionBy("id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "opens",
            col("session_start") - max_previous_end > duration(minutes=gap_minutes),
        )
        .withColumn("session_no", count_if("opens").over(window))
        .groupBy("id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("session_no")
    )


def _find_short_lived_accounts(
    addition_source_df: DataFrame, removal_source_df: DataFrame
) -> DataFrame:
    """Pair additions with removals in the next 24 hours, using an equi-join that needs no range filter.

    A removal matches an addition if it occurs later on the same day, or at an earlier time on the next day. In both
    cases, the two times of day share a binary prefix and differ in the next bit. Removals are therefore keyed by
    every prefix of their time, and additions by every prefix with its last bit flipped. This spreads a high-volume
    account across many join keys.
    """
    event_type = col("event_type")
    event_time = col("received_at")
    day = truncate_to_day("received_at")
    micros_of_day = (
        (seconds_between(start_of_day(day), event_time) * 1_000_000)
        .cast("long")
        .alias("clock")
    )
    additions_df = addition_source_df.where(event_type == ADDED).select(
        "id",
        event_time.alias("added_at"),
        micros_of_day,
        posexplode(array(day, day + 1)).alias("days_on", "day"),
    )
    removals_df = removal_source_df.where(event_type == REMOVED).select(
        "id", event_time.alias("removed_at"), micros_of_day, day.alias("day")
    )

    def explode_prefixes(marks: DataFrame, other_df: DataFrame) -> DataFrame:
        """Explode time prefixes only for the few events with a match on id and day. Level -1 matches equal times."""
        candidates_df = join_on(
            marks, other_df.select("id", "day").distinct(), ["id", "day"], "semi"
        )
        exploded_df = candidates_df.withColumn(
            "level", explode(sequence(lit(-1), lit(_CLOCK_BITS - 1)))
        )
        return exploded_df.withColumn(
            "prefix", expr("shiftright(clock, greatest(level, 0))")
        ).drop("clock")

    prefix = col("prefix")
    is_exact = col("level") < 0
    addition_keys_df = explode_prefixes(additions_df, removals_df).where(
        is_exact | (prefix % 2 == col("days_on"))
    )
    addition_keys_df = addition_keys_df.withColumn(
        "prefix", when(is_exact, prefix).otherwise(prefix.bitwiseXOR(1))
    )
    pairs_df = join_on(
        addition_keys_df,
        explode_prefixes(removals_df, additions_df).hint("merge"),
        ["id", "day", "level", "prefix"],
    )
    lifetime = floor(seconds_between(col("added_at"), col("removed_at"))).cast("long")
    return pairs_df.select(
        "id", "added_at", "removed_at", lifetime.alias("lifetime_seconds")
    )
