"""Ingestion, conversion and export queries that run against a snapshot (see :mod:`stowline.snapshot`)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stowline.functions import times, values
from stowline.plans.load import report_rejections
from stowline.quality.reconcile import nullify_empty_strings
from stowline.scratch import checkpointed
from stowline.session import runs_in_one_process, generate_unique_name
from stowline.snapshot import Sandbox, read_table, read_text_table
from stowline.sources import delimited, files, messages
from stowline.spec import EVENTS, ORGANIZATIONS
from stowline.streaming.queue import MessageQueue

_RAW_FIELDS = [field.unchecked for field in EVENTS.fields]


def json_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the records of every organization export that is a JSON array of objects, with fields as strings."""
    fields = [field.unchecked for field in ORGANIZATIONS.fields]
    return files.extract_raw_records(
        files.validate_json(read_text_table(spark, snapshot, "org_files"), fields)
    )


def json_dir_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the event folder's records as unvalidated strings, each with its file path and record number."""
    sandbox = Sandbox(spark, snapshot)
    folder = sandbox.land("event_files")
    validated_df = checkpointed(files.validate_json_folder(spark, folder, _RAW_FIELDS))
    report_rejections(sandbox.warehouse, folder, validated_df)
    return files.extract_raw_records(validated_df)


def conform_types(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return typed records from the event files whose values all conform to their declared type and length."""
    return files.extract_loadable_records(
        read_text_table(spark, snapshot, "event_files"), EVENTS.fields
    )


def project_declared(spark: SparkSession, snapshot: str) -> DataFrame:
    """Select the declared fields, as strings in schema order, from every message that contains all of them."""
    parsed_df = messages.with_parsed_record(
        read_text_table(spark, snapshot, "event_messages"), EVENTS.names
    )
    is_complete = (
        col("record").isNotNull()
        & messages.find_first_missing_key(EVENTS.names).isNull()
    )
    return parsed_df.where(is_complete).select("message_id", "record.*")


def parse_timestamp(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each non-null ``received_at`` as a raw string and as a parsed timestamp (null if invalid)."""
    field = EVENTS.field("received_at")
    raw_value = col("record.received_at")
    parsed_df = messages.with_parsed_record(
        read_text_table(spark, snapshot, "event_messages"), [field.name]
    )
    timestamp = when(
        values.is_castable(raw_value, field),
        values.cast_to_field_type(raw_value, field),
    )
    return parsed_df.where(raw_value.isNotNull()).select(
        "message_id", raw_value.alias("raw_value"), timestamp.alias("received_at")
    )


def json_decode(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decode each valid message into a typed event."""
    events_df = messages.parse_valid_events(
        read_text_table(spark, snapshot, "event_messages"), EVENTS.fields
    )
    return events_df.select("message_id", *EVENTS.names)


def json_encode(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the master table into a queue and return each message body with its decoded event."""
    sandbox = Sandbox(spark, snapshot)
    queue = MessageQueue(spark, sandbox.path("queue"))
    queue.replay(read_text_table(spark, snapshot, "raw_events"), source=EVENTS.master)
    return messages.decode(queue.read(), EVENTS.fields).select("body", *EVENTS.names)


def empty_to_null(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the master table with empty strings converted to null, as a batch load would store them."""
    return nullify_empty_strings(read_table(spark, snapshot, "raw_events"))


def filter_day(
    spark: SparkSession, snapshot: str, day: str = "2024-03-27"
) -> DataFrame:
    """Return the master table's events in the load window for ``day``: midnight to midnight, both inclusive."""
    events_df = read_table(spark, snapshot, "raw_events")
    return events_df.where(
        times.is_within_day(col("received_at"), times.parse_day(day))
    )


def csv_export(spark: SparkSession, snapshot: str, delimiter: str = ";") -> DataFrame:
    """Export the master table as delimited files and read them back."""
    sandbox = Sandbox(spark, snapshot)
    delimited.write_csv(
        sandbox.read("raw_events").select(*EVENTS.names),
        sandbox.path("export"),
        delimiter,
    )
    return delimited.read_csv(spark, sandbox.path("export"), EVENTS.schema, delimiter)
