"""Streaming jobs that run in a sandbox until a snapshot is fully processed (see :mod:`stowline.snapshot`)."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    json_object_keys,
    lit,
    regexp_replace,
)
from pyspark.sql.streaming import StreamingQuery

from stowline.functions import json_text
from stowline.functions.times import start_of_day, parse_day
from stowline.plans import modelling, repair
from stowline.snapshot import Sandbox, stream_messages
from stowline.sources import landing, messages
from stowline.sources.warehouse import Table
from stowline.spec import EVENTS, STREAMED_EVENTS
from stowline.streaming import accounts, counts, events
from stowline.streaming.commits import Progress
from stowline.streaming.consumer import Consumer
from stowline.streaming.ingest import DEFAULT_GROUP_SIZE, PRODUCER, Ingest
from stowline.streaming.upsert import upsert_files
from stowline.streaming.watch import WatchedFolder

_MIN_GROUP_SIZE = 5


def stream_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the event files through the producer, queue and consumer into a new table, and return it."""
    sandbox = Sandbox(spark, snapshot)
    pipeline = _create_ingest(sandbox, sandbox.land("event_files"))
    pipeline.drain()
    return pipeline.target.read()


def stream_ingest_and_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the event files into the existing master table, then rebuild and return the fact table."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_master()
    _create_ingest(sandbox, sandbox.land("event_files")).drain()
    modelling.rebuild_facts(sandbox.warehouse)
    return modelling.read_facts(sandbox.warehouse)


def stream_resume(
    spark: SparkSession, snapshot: str, cutoff_date: str = "2024-04-01"
) -> DataFrame:
    """Ingest in three runs, resuming from the checkpoints, and return the target table.

    The runs process the files that landed before ``cutoff_date``, then the remaining files, then no new files.
    Each row includes its source file, its record number and the run that wrote it.
    """
    sandbox = Sandbox(spark, snapshot)
    is_before_cutoff = col("landed_at") < start_of_day(
        lit(parse_day(cutoff_date).isoformat())
    )
    for run_no, file_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff, lit(False)), start=1
    ):
        pipeline = _create_ingest(
            sandbox, sandbox.land("event_files", only=file_filter)
        )
        pipeline.start(PRODUCER).awaitTermination()
        consumer = _create_consumer(
            sandbox, carry=("source_file", "record_no", "run_no")
        )
        stream = pipeline.queue.stream().withColumn("run_no", lit(run_no))
        consumer.consume(stream, _create_progress(sandbox)).awaitTermination()
    return consumer.target.read()


def stream_publish(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the producer and return the queued messages with each body's distinct key count and account id."""
    messages_df = messages.with_parsed_record(
        _run_producer(spark, snapshot).queue.read(), ["id"]
    )
    key_count = array_size(array_distinct(json_object_keys("body")))
    return messages_df.select(
        "source_file", "record_no", "body", key_count.alias("key_count"), "record.id"
    )


def stream_file_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the producer and return its receipts, which record each file's kind and message count."""
    return _run_producer(spark, snapshot).receipts.read()


def stream_archive(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the producer and return each file's final location: ``archive`` or ``landing``."""
    pipeline = _run_producer(spark, snapshot)
    landing_df = landing.read_folder(spark, pipeline.landing_folder).select(
        "file_path", lit("landing").alias("location")
    )
    original_path = regexp_replace("file_path", r"\A[^/]*/", "")
    return landing_df.union(
        landing.read_folder(spark, pipeline.archive).select(
            original_path, lit("archive")
        )
    )


def stream_watch_dir(spark: SparkSession, snapshot: str) -> DataFrame:
    """Watch an initially empty folder as the event files arrive, and return each detected file's path and size."""
    sandbox = Sandbox(spark, snapshot)
    folder = sandbox.land("event_files", only=lit(False))
    arrival_log, query = _start_arrival_log(
        sandbox, folder, Progress(sandbox.path("checkpoint"), every_seconds=0.5)
    )
    try:
        sandbox.land("event_files")
        query.processAllAvailable()
        # The first call may return based on a folder listing that started before the last file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    return arrival_log.read().drop("landed_at")


def stream_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Watch a folder that already contains the event files, and return each detected file's path and size."""
    sandbox = Sandbox(spark, snapshot)
    arrival_log, query = _start_arrival_log(
        sandbox, sandbox.land("event_files"), _create_progress(sandbox)
    )
    query.awaitTermination()
    return arrival_log.read().drop("landed_at")


def stream_split_records(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the producer and return one row per record, flagging whether it is a JSON object as consumers expect."""
    messages_df = _run_producer(spark, snapshot).queue.read()
    return messages_df.select(
        "source_file",
        "record_no",
        json_text.is_json_object(col("body")).alias("is_object"),
    )


def stream_upsert_master(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the event files into the master table in arrival order, and return the table."""
    sandbox = Sandbox(spark, snapshot)
    master = sandbox.restore_master()
    folder = sandbox.land("event_files")
    arrivals = sandbox.read("event_files")
    upsert_files(
        sandbox.warehouse, EVENTS, folder, _create_progress(sandbox), arrivals
    ).awaitTermination()
    return master.read()


def stream_consume(spark: SparkSession, snapshot: str) -> DataFrame:
    """Consume the queue into a new table, and return it."""
    return _run_consumer(Sandbox(spark, snapshot)).target.read()


def stream_dead_letters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Consume the queue and return the dead-letter messages with their rejection reasons."""
    return _run_consumer(Sandbox(spark, snapshot)).dead_letters.read()


def dead_letter_retry(spark: SparkSession, snapshot: str) -> DataFrame:
    """Consume the queue, retry the dead letters with length limits removed, and return the target table."""
    sandbox = Sandbox(spark, snapshot)
    consumer = _run_consumer(sandbox)
    relaxed_spec = replace(
        STREAMED_EVENTS,
        fields=tuple(replace(field, limit=None) for field in STREAMED_EVENTS.fields),
    )
    repair.retry_dead_letters(sandbox.warehouse, relaxed_spec)
    return consumer.target.read()


def stream_consume_batched(
    spark: SparkSession, snapshot: str, group_size: int | None = None
) -> DataFrame:
    """Consume the queue in groups and return the rows with their message id and commit number.

    ``group_size`` defaults to a third of the queue, clamped between ``_MIN_GROUP_SIZE`` and ``DEFAULT_GROUP_SIZE``.
    """
    sandbox = Sandbox(spark, snapshot)
    if group_size is None:
        third_of_queue = math.ceil(sandbox.read("event_messages").count() / 3)
        group_size = min(DEFAULT_GROUP_SIZE, max(_MIN_GROUP_SIZE, third_of_queue))
    consumer = _create_consumer(sandbox, carry=("message_id", "commit_no"))
    consumer.consume_in_groups(
        stream_messages(spark, snapshot), _create_progress(sandbox), group_size
    ).awaitTermination()
    return consumer.target.read().select(
        "message_id", *STREAMED_EVENTS.names, "commit_no"
    )


def stream_dedupe(spark: SparkSession, snapshot: str) -> DataFrame:
    """Consume the queue into a table of deduplicated events, and return it."""
    sandbox = Sandbox(spark, snapshot)
    return _run_until_drained(
        sandbox,
        events.store_once,
        _read_queued_events(sandbox).select(*STREAMED_EVENTS.names),
    )


def stream_enrich_orgs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the queued events enriched with their organisation's key and age."""
    sandbox = Sandbox(spark, snapshot)
    stream = _read_queued_events(sandbox).select("message_id", *STREAMED_EVENTS.names)
    return _run_until_drained(
        sandbox,
        events.store_enriched,
        stream,
        read_organizations=lambda: sandbox.read("raw_orgs"),
    )


def stream_daily_activity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return event, activity and unique user counts per day and organisation."""
    sandbox = Sandbox(spark, snapshot)
    return _run_until_drained(
        sandbox, counts.maintain_daily_activity, _read_queued_events(sandbox)
    )


def stream_hourly_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return total and late event counts per hour and event type."""
    sandbox = Sandbox(spark, snapshot)
    return _run_until_drained(
        sandbox, counts.maintain_hourly_counts, _read_queued_events(sandbox)
    )


def stream_approx_unique_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the approximate number of unique users per day."""
    sandbox = Sandbox(spark, snapshot)
    return _run_until_drained(
        sandbox, counts.maintain_unique_users, _read_queued_events(sandbox)
    )


def stream_user_state(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest state of each account."""
    sandbox = Sandbox(spark, snapshot)
    return _run_until_drained(
        sandbox, accounts.maintain_states, _read_queued_events(sandbox)
    )


def stream_user_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each account's sessions, which end after more than 30 minutes of inactivity."""
    sandbox = Sandbox(spark, snapshot)
    return _run_until_drained(
        sandbox, accounts.maintain_sessions, _read_queued_events(sandbox)
    )


def stream_short_lived_accounts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return alerts for accounts that were removed within a day of being added."""
    sandbox = Sandbox(spark, snapshot)
    lifecycle_table = sandbox.warehouse.table("live.lifecycle_marks")
    return _run_until_drained(
        sandbox,
        accounts.alert_short_lives,
        _read_queued_events(sandbox),
        marks=lifecycle_table,
    )


def _create_progress(sandbox: Sandbox) -> Progress:
    return Progress(sandbox.path("checkpoint"))


def _create_ingest(sandbox: Sandbox, landing_folder: str) -> Ingest:
    return Ingest(
        sandbox.warehouse, STREAMED_EVENTS, landing_folder, sandbox.path("stream")
    )


def _run_producer(spark: SparkSession, snapshot: str) -> Ingest:
    sandbox = Sandbox(spark, snapshot)
    pipeline = _create_ingest(sandbox, sandbox.land("event_files"))
    pipeline.start(PRODUCER).awaitTermination()
    return pipeline


def _create_consumer(sandbox: Sandbox, carry: Sequence[str] = ()) -> Consumer:
    spec = STREAMED_EVENTS
    get_table = sandbox.warehouse.table
    return Consumer(
        spec,
        get_table(spec.final_table),
        get_table(spec.audit_table("dead_letters")),
        carry,
    )


def _run_consumer(sandbox: Sandbox) -> Consumer:
    consumer = _create_consumer(sandbox)
    consumer.consume(
        stream_messages(sandbox.spark, sandbox.snapshot), _create_progress(sandbox)
    ).awaitTermination()
    return consumer


def _start_arrival_log(
    sandbox: Sandbox, folder: str, config: Progress
) -> tuple[Table, StreamingQuery]:
    arrival_log = sandbox.warehouse.table("audit.noticed_files")
    return arrival_log, WatchedFolder(sandbox.spark, folder).log_arrivals(
        arrival_log, config
    )


def _read_queued_events(sandbox: Sandbox) -> DataFrame:
    return messages.parse_valid_events(
        stream_messages(sandbox.spark, sandbox.snapshot), STREAMED_EVENTS.fields
    )


def _run_until_drained(
    sandbox: Sandbox,
    job: Callable[..., StreamingQuery],
    stream: DataFrame,
    **options: object,
) -> DataFrame:
    """Run a streaming job until all available input is processed, and return the rows of its output table."""
    table = sandbox.warehouse.table("live.result")
    job(stream, table, _create_progress(sandbox), **options).awaitTermination()
    return table.read()
