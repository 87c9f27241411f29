"""Organisation-level models. The organisation name is the only join key between events and organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from stowline.functions.times import truncate_to_day
from stowline.models.accounts import filter_account_events
from stowline.operators.graphs import page_rank
from stowline.operators.joins import join_on
from stowline.operators.sequences import in_sequence
from stowline.operators.spelling import find_closest_matches
from stowline.scratch import materialize_as_parquet

ORG_NAME_COLUMN = "organization_name"


def with_registration(events: DataFrame, organizations: DataFrame) -> DataFrame:
    """Add a ``registration`` struct (``created_at``, ``organization_key``), null if the name is not registered.

    Registrations are deduplicated by name, keeping the earliest ``created_at`` and then the smallest key, with
    nulls last in both. The join therefore never duplicates events.
    """
    columns = ("created_at", "organization_key")
    sort_key = struct(
        *(field for name in columns for field in (isnull(name), col(name)))
    )
    registrations = organizations.groupBy(ORG_NAME_COLUMN).agg(
        min_by(struct(*columns), sort_key).alias("registration")
    )
    return join_on(events, registrations, [ORG_NAME_COLUMN], "left")


def events_with_organizations(events: DataFrame, organizations: DataFrame) -> DataFrame:
    """Enrich events with their organisation's key and registration time, and a ``match_status``."""
    created_at = col("registration.created_at")
    status = (
        when(col(ORG_NAME_COLUMN).isNull(), "no_name")
        .when(col("registration").isNull(), "unknown")
        .when(col("received_at") < created_at, "before_creation")
        .otherwise("matched")
    )
    return with_registration(events, organizations).select(
        *events.columns,
        "registration.organization_key",
        created_at.alias("org_created_at"),
        status.alias("match_status"),
    )


def activity_summary(events: DataFrame, organizations: DataFrame) -> DataFrame:
    """Return registration details and activity metrics for each registered or active organisation name."""
    active = events.select(
        ORG_NAME_COLUMN, "username", "received_at", lit(False).alias("registers")
    )
    registered = organizations.select(
        ORG_NAME_COLUMN, "created_at", lit(True).alias("registers")
    )
    return (
        active.unionByName(registered, allowMissingColumns=True)
        .where(col(ORG_NAME_COLUMN).isNotNull())
        .groupBy(ORG_NAME_COLUMN)
        .agg(
            bool_or("registers").alias("is_registered"),
            F.min("created_at").alias("created_at"),
            count_if(~col("registers")).alias("event_count"),
            count_distinct("username").alias("unique_users"),
            count_distinct(truncate_to_day("received_at")).alias("active_days"),
            F.min("received_at").alias("first_event_at"),
            F.max("received_at").alias("last_event_at"),
        )
    )


def match_unregistered_orgs(
    events: DataFrame, organizations: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unregistered name in the events to the closest registered name.

    The edit distance ignores case and leading or trailing spaces.
    """
    registered = (
        organizations.select(ORG_NAME_COLUMN)
        .where(col(ORG_NAME_COLUMN).isNotNull())
        .distinct()
    )
    event_counts = (
        events.where(col(ORG_NAME_COLUMN) != "")
        .groupBy(ORG_NAME_COLUMN)
        .agg(count("*").alias("event_count"))
    )
    normalized_name = lower(trim(ORG_NAME_COLUMN)).alias("text")
    unregistered = materialize_as_parquet(
        join_on(event_counts, registered, [ORG_NAME_COLUMN], "anti").select(
            "*", normalized_name
        )
    )
    matches = find_closest_matches(
        unregistered,
        registered.select(normalized_name, col(ORG_NAME_COLUMN).alias("label")),
        max_distance,
    )
    return join_on(unregistered, matches, ["text"], "left").select(
        ORG_NAME_COLUMN,
        "event_count",
        col("label").alias("suggested_name"),
        col("distance").alias("edit_distance"),
    )


def count_org_transitions(events: DataFrame, organizations: DataFrame) -> DataFrame:
    """Count account transitions (``weight``) from one registered organisation (``src``) to another (``dst``)."""
    account_events = filter_account_events(events).select(
        "id", "received_at", ORG_NAME_COLUMN
    )
    matched_events = join_on(
        account_events,
        organizations.select(ORG_NAME_COLUMN).distinct(),
        [ORG_NAME_COLUMN],
        "semi",
    )
    lagged = in_sequence(
        matched_events,
        "id",
        ["received_at", ORG_NAME_COLUMN],
        lambda window: window.with_previous("src", col(ORG_NAME_COLUMN)),
    )
    transitions = lagged.where(col("src") != col(ORG_NAME_COLUMN))
    return transitions.groupBy("src", col(ORG_NAME_COLUMN).alias("dst")).agg(
        count("*").alias("weight")
    )


def rank_orgs_by_transitions(
    events: DataFrame, organizations: DataFrame, iterations: int = 20
) -> DataFrame:
    """Rank organisations by incoming account transitions, using PageRank over :func:`count_org_transitions`."""
    return page_rank(count_org_transitions(events, organizations), iterations).toDF(
        ORG_NAME_COLUMN, "moves_in", "moves_out", "score"
    )
