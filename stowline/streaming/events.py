"""Streaming jobs that deduplicate or enrich decoded events and append them to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, datediff
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.times import truncate_to_day
from stowline.models.organizations import with_registration
from stowline.operators.rows import gathered
from stowline.sources.warehouse import Table
from stowline.streaming.commits import Commit, Progress, for_each_commit


def sightings(stream: DataFrame) -> DataFrame:
    """Return each micro-batch's distinct rows with a running count (``sightings``) and an ``is_new`` flag.

    Intended for update output mode. ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas
    an aggregation combines duplicates before the shuffle. ``current_timestamp`` is constant within a micro-batch,
    even on retry, so a row is new if and only if all its occurrences have the same timestamp.
    """
    return (
        stream.withColumn("_seen_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            count("*").alias("sightings"),
            (F.min("_seen_at") == F.max("_seen_at")).alias("is_new"),
        )
    )


def store_once(events: DataFrame, table: Table, config: Progress) -> StreamingQuery:
    """Append the first occurrence of each row and drop its duplicates, however late they arrive."""
    table.create(events.schema)

    def append_new_rows(batch_df: DataFrame, commit: Commit) -> None:
        table.append(gathered(batch_df.where("is_new")), commit.load_id)

    return for_each_commit(sightings(events), append_new_rows, config, "update")


def store_enriched(
    events: DataFrame,
    table: Table,
    config: Progress,
    *,
    read_organizations: Callable[[], DataFrame],
) -> StreamingQuery:
    """Append each event enriched with its organisation's key and age in days at event time.

    Organisations are reloaded for each micro-batch, so a refreshed snapshot takes effect without a restart.
    """

    def enrich(df: DataFrame) -> DataFrame:
        age_days = datediff(
            truncate_to_day("received_at"), truncate_to_day("registration.created_at")
        )
        joined_df = with_registration(df, read_organizations())
        return joined_df.select(
            *df.columns, "registration.organization_key", age_days.alias("org_age_days")
        )

    table.create(enrich(events).schema)
    return for_each_commit(
        events,
        lambda batch_df, commit: table.append(enrich(batch_df), commit.load_id),
        config,
    )
