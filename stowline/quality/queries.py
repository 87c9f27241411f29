"""Entry points for running the data quality audits on a snapshot (see :mod:`stowline.snapshot`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.quality import profile, queued, reconcile
from stowline.snapshot import read_table, read_text_table
from stowline.sources import files, messages
from stowline.spec import EVENTS, ORGANIZATIONS


def source_master_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile the event files with the master table by day."""
    master_df = read_table(spark, snapshot, "raw_events")
    return reconcile.reconcile_source_with_master(
        _read_landed_events(spark, snapshot), master_df, EVENTS.filter_key
    )


def batch_stream_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return events found only in the batch files or only in the queue."""
    return reconcile.reconcile_batch_with_stream(
        _read_landed_events(spark, snapshot), _read_queued_events(spark, snapshot)
    )


def org_snapshot_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the organizations that loading the latest export would add, remove or change."""
    export_df = files.extract_loadable_records(
        read_text_table(spark, snapshot, "org_files"), ORGANIZATIONS.fields
    )
    return reconcile.diff_organizations(
        read_table(spark, snapshot, "raw_orgs"), export_df
    )


def upsert_change_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the net row changes that upserting the delta would make."""
    return reconcile.upsert_change_feed(
        *_read_master_and_delta(spark, snapshot), EVENTS.key
    )


def upsert_loss_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return events that upserting the delta would delete because another account's event has the same timestamp."""
    return reconcile.find_upsert_losses(
        *_read_master_and_delta(spark, snapshot), EVENTS.key
    )


def column_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile every string column of the three staging tables."""
    table_names = ("raw_events", "raw_events_delta", "raw_orgs")
    return profile.column_profile(
        {name: read_table(spark, snapshot, name) for name in table_names}
    )


def heavy_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the account IDs, usernames, emails and organizations that appear in at least 0.5% of all events."""
    columns = ("id", "username", "user_email", "organization_name")
    return profile.find_heavy_hitters(
        read_table(spark, snapshot, "raw_events"), columns
    )


def load_gap_detection(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the master table's hourly event counts, flagging hours far below their baseline."""
    return profile.detect_load_gaps(read_table(spark, snapshot, "raw_events"))


def lifecycle_violations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return account events that violate the lifecycle order."""
    return profile.find_lifecycle_violations(read_table(spark, snapshot, "raw_events"))


def schema_drift_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the keys and JSON types found in the messages, by day."""
    return queued.detect_schema_drift(
        read_text_table(spark, snapshot, "event_messages"), EVENTS.names
    )


def arrival_lag_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute daily percentiles of the lag between event time and message publish time."""
    return queued.compute_arrival_lag_percentiles(_read_queued_events(spark, snapshot))


def _read_landed_events(spark: SparkSession, snapshot: str) -> DataFrame:
    return files.extract_loadable_records(
        read_text_table(spark, snapshot, "event_files"), EVENTS.fields
    ).drop("file_path")


def _read_queued_events(spark: SparkSession, snapshot: str) -> DataFrame:
    return messages.parse_valid_events(
        read_text_table(spark, snapshot, "event_messages"), EVENTS.fields
    )


def _read_master_and_delta(
    spark: SparkSession, snapshot: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, snapshot, "raw_events"), read_table(
        spark, snapshot, "raw_events_delta"
    )
