"""Batch jobs, each run against a snapshot in an isolated sandbox (see :mod:`stowline.snapshot`)."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from itertools import islice
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from stowline.functions.times import start_of_day, parse_day
from stowline.models import sketches
from stowline.plans import (
    backfill,
    daily_runs,
    export,
    load,
    migration,
    modelling,
    repair,
    scripts,
)
from stowline.scratch import materialize_as_parquet
from stowline.session import run_concurrently
from stowline.snapshot import Sandbox, read_table, read_text_table
from stowline.sources import delimited, files
from stowline.sources.warehouse import BASE_LOAD, Warehouse
from stowline.spec import BUNDLED_SPECS, EVENTS, ORGANIZATIONS, TableSpec, read_spec

log = logging.getLogger(__name__)

_BATCH_SPECS_DIR = BUNDLED_SPECS / "batch"
_ARCHIVE_SCRIPT = Path(__file__).parent / "sql" / "archive_events.sql"


def fact_events(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the daily activity fact table from the master table and return it."""
    sandbox = Sandbox(spark, snapshot)
    modelling.rebuild_facts(sandbox.warehouse, sandbox.read("raw_events"))
    return modelling.read_facts(sandbox.warehouse)


def fact_events_incremental(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the facts, upsert the delta and refresh only the affected days. Return the fact table."""
    sandbox = Sandbox(spark, snapshot)
    run_concurrently(
        spark, sandbox.restore_master, partial(sandbox.restore, "raw_events_delta")
    )
    modelling.rebuild_facts(sandbox.warehouse)
    modelling.merge_and_refresh_facts(sandbox.warehouse)
    return modelling.read_facts(sandbox.warehouse)


def load_and_model(
    spark: SparkSession, snapshot: str, day: str | None = None
) -> DataFrame:
    """Run the main batch pipeline: load all datasets and rebuild the facts. Return the fact table."""
    sandbox = _prepare_load_sandbox(spark, snapshot, "event_files", "org_files")
    modelling.load_and_model(
        sandbox.warehouse, _BATCH_SPECS_DIR, sandbox.raw_folder, day
    )
    return modelling.read_facts(sandbox.warehouse)


def load_and_model_day(
    spark: SparkSession, snapshot: str, day: str = "2024-03-27"
) -> DataFrame:
    """Run the main batch pipeline for one day's events. Return the full fact table."""
    return load_and_model(spark, snapshot, day)


def import_sources(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load all datasets, with later files overriding earlier ones by key. Return the master table."""
    sandbox = _prepare_load_sandbox(spark, snapshot, "event_files", "org_files")
    load.import_sources(sandbox.warehouse, _BATCH_SPECS_DIR, sandbox.raw_folder)
    return sandbox.warehouse.table(EVENTS.master).read()


def import_sources_day(
    spark: SparkSession, snapshot: str, day: str = "2024-03-27"
) -> DataFrame:
    """Load one day of events and all organisations. Return the delta and master rows, labelled by ``table_name``."""
    sandbox = _prepare_load_sandbox(spark, snapshot, "event_files", "org_files")
    load.import_sources(sandbox.warehouse, _BATCH_SPECS_DIR, sandbox.raw_folder, day)

    def read_labelled_table(name: str) -> DataFrame:
        df = sandbox.warehouse.table(f"staging.{name}").create(EVENTS.schema).read()
        return df.select(lit(name).alias("table_name"), *EVENTS.names)

    return read_labelled_table("raw_events_delta").union(
        read_labelled_table("raw_events")
    )


def import_single_delta(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the event files as a single delta, so that no file overrides another. Return the master table."""
    sandbox = _prepare_load_sandbox(spark, snapshot, "event_files")
    load.import_sources(
        sandbox.warehouse, _BATCH_SPECS_DIR, sandbox.raw_folder, single_delta=True
    )
    return sandbox.warehouse.table(EVENTS.master).read()


def import_rerun(spark: SparkSession, snapshot: str) -> DataFrame:
    """Interrupt a load after staging, restart it, then load the same files again. Return the master table."""
    sandbox = _prepare_load_sandbox(spark, snapshot, "event_files")
    folder = load.get_dataset_folder(EVENTS, sandbox.raw_folder)
    load.stage_files(
        sandbox.warehouse,
        EVENTS,
        files.validate_json_folder(spark, folder, EVENTS.fields),
    )
    for _ in range(2):
        load.import_dataset(sandbox.warehouse, EVENTS, sandbox.raw_folder)
    return sandbox.warehouse.table(EVENTS.master).read()


def import_orgs_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """Overwrite the organisations table with the latest export and return it."""
    sandbox = Sandbox(spark, snapshot)
    table = sandbox.restore("raw_orgs")
    sandbox.land("org_files")
    load.import_dataset(sandbox.warehouse, ORGANIZATIONS, sandbox.raw_folder)
    return table.read()


def import_custom_spec(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load and return the seat usage dataset, which is defined only by a spec file."""
    sandbox = Sandbox(spark, snapshot)
    spec = read_spec(BUNDLED_SPECS / "examples" / "seat_usage.yaml")
    sandbox.land("event_files")
    load.import_dataset(sandbox.warehouse, spec, sandbox.raw_folder)
    return load.final_table(sandbox.warehouse, spec).read()


def import_scheduled_strict(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load each landing day's files as one atomic run. Return the run ledger."""
    sandbox = _prepare_load_sandbox(spark, snapshot)
    return daily_runs.load_new_files(
        sandbox.warehouse, EVENTS, read_text_table(spark, snapshot, "event_files")
    )


def backfill_date_range(
    spark: SparkSession,
    snapshot: str,
    first_day: str = "2024-03-26",
    last_day: str = "2024-04-02",
) -> DataFrame:
    """Backfill a date range, pausing after the third day and then resuming. Return the backfill ledger."""
    sandbox = _prepare_load_sandbox(spark, snapshot)
    files_df = read_text_table(spark, snapshot, "event_files")
    backfill.backfill(
        sandbox.warehouse, EVENTS, files_df, first_day, last_day, max_days=3
    )
    return backfill.backfill(sandbox.warehouse, EVENTS, files_df, first_day, last_day)


def load_csv_to_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the CSV extracts into the delta and upsert them. Return the master table."""
    sandbox = _prepare_load_sandbox(spark, snapshot)
    load.load_csv(sandbox.warehouse, EVENTS, sandbox.land("event_csv_files"))
    return sandbox.warehouse.table(EVENTS.master).read()


def csv_bulk_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append the CSV extracts to the master table and return it."""
    sandbox = Sandbox(spark, snapshot)
    master = sandbox.restore("raw_events")
    load.append_csv(sandbox.warehouse, EVENTS, sandbox.land("event_csv_files"))
    return master.read()


def extract_json_to_csv(
    spark: SparkSession, snapshot: str, day: str | None = "2024-03-27"
) -> DataFrame:
    """Convert one day of events from JSON to CSV and return the written records as string columns."""
    sandbox = Sandbox(spark, snapshot)
    export.extract_to_csv(
        sandbox.warehouse,
        EVENTS,
        sandbox.land("event_files"),
        sandbox.path("extract"),
        day,
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in EVENTS.names]
    )
    return delimited.read_csv(
        spark, sandbox.path("extract"), string_schema, EVENTS.delimiter
    )


def activity_report_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the sorted daily activity report and return it."""
    sandbox = Sandbox(spark, snapshot)
    return export.export_activity_report(
        sandbox.read("raw_events"), sandbox.path("report")
    )


def upsert_by_key(
    spark: SparkSession, snapshot: str, spec: TableSpec = EVENTS
) -> DataFrame:
    """Upsert the delta into the master table, replacing all rows with a matching key. Return the master table."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_master(spec)
    master = load.final_table(sandbox.warehouse, spec)
    master.upsert(sandbox.read("raw_events_delta"), spec.key)
    return master.read()


def upsert_by_user_id(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the delta using the account ID as the merge key. Return the master table."""
    return upsert_by_key(spark, snapshot, replace(EVENTS, key="id"))


def delete_by_key(spark: SparkSession, snapshot: str) -> DataFrame:
    """Delete the accounts that have a removal event in the delta. Return the master table."""
    sandbox = Sandbox(spark, snapshot)
    master = sandbox.restore_master()
    repair.delete_removed_accounts(master, sandbox.read("raw_events_delta"))
    return master.read()


def warehouse_sql_script(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the bundled event archival script, then one that fails midway. Return the master and archive rows."""
    sandbox = Sandbox(spark, snapshot)
    run_concurrently(
        spark, sandbox.restore_master, partial(sandbox.restore, "raw_events_delta")
    )
    scripts.run_script(sandbox.warehouse, _ARCHIVE_SCRIPT.read_text(encoding="utf-8"))
    failing_insert = (
        "INSERT INTO staging.events_archive SELECT * FROM staging.raw_events_delta"
    )
    with _expect_failure(failing_insert):
        scripts.run_script(
            sandbox.warehouse, ["DELETE FROM staging.events_archive", failing_insert]
        )
    table_names = ("raw_events", "events_archive")
    return _union_with_labels(
        "table_name",
        {
            name: sandbox.warehouse.table(f"staging.{name}").read()
            for name in table_names
        },
    )


def spec_migration(spark: SparkSession, snapshot: str) -> DataFrame:
    """Migrate the master table to a spec with added columns, then load the event files. Return the master table."""
    sandbox = _prepare_load_sandbox(spark, snapshot, "event_files")
    extended_spec = read_spec(BUNDLED_SPECS / "examples" / "events_with_billing.yaml")
    migration.migrate(sandbox.warehouse, extended_spec)
    load.import_dataset(sandbox.warehouse, extended_spec, sandbox.raw_folder)
    return sandbox.warehouse.table(extended_spec.master).read()


def dedupe_master(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate the master table. Return the distinct rows with their original occurrence counts."""
    return repair.deduplicate(Sandbox(spark, snapshot).restore("raw_events"))


def compact_master(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append the delta to the master table, then compact its daily partitions. Return the master table."""
    sandbox = Sandbox(spark, snapshot)
    master = sandbox.restore_master()
    master.append(sandbox.read("raw_events_delta"))
    repair.compact(master)
    return master.read()


def model_materialize(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the bundled SQL models in order. Return the final model, activity by day and dimension."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore("raw_events")
    modelling.run_models(
        sandbox.warehouse, modelling.read_models(modelling.BUNDLED_MODELS)
    )
    return sandbox.warehouse.table("modelled.activity_by_dimension").read()


def user_state_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build each account's state from the master table, then merge in the delta. Return the account states."""
    sandbox = Sandbox(spark, snapshot)
    modelling.merge_account_states(sandbox.warehouse, sandbox.read("raw_events"))
    states_table = modelling.merge_account_states(
        sandbox.warehouse, sandbox.read("raw_events_delta")
    )
    return states_table.read().drop("event_type")


def unique_user_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store daily user sketches and estimate weekly, monthly and overall unique users from the sketches alone."""
    sandbox = Sandbox(spark, snapshot)
    sketches_table = modelling.store_user_sketches(
        sandbox.warehouse, sandbox.read("raw_events")
    )
    return sketches.unique_user_rollup(sketches_table.read())


def table_from_spec(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert into an empty warehouse, creating the namespace and master table from the spec. Return the table."""
    sandbox = Sandbox(spark, snapshot)
    master = load.final_table(sandbox.warehouse, EVENTS)
    master.upsert(sandbox.read("raw_events_delta"), EVENTS.key)
    return master.read()


def table_full_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Overwrite the staged delta with the records from the event files and return it."""
    sandbox = Sandbox(spark, snapshot)
    delta = sandbox.restore("raw_events_delta")
    delta.replace(
        files.extract_loadable_records(
            read_text_table(spark, snapshot, "event_files"), EVENTS.fields
        )
    )
    return delta.read()


def table_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append the delta to the master table, keeping all existing rows. Return the master table."""
    sandbox = Sandbox(spark, snapshot)
    master = sandbox.restore("raw_events")
    master.append(sandbox.read("raw_events_delta"))
    return master.read()


def union_all(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the union of the master and delta rows, including duplicates."""
    return read_table(spark, snapshot, "raw_events").unionByName(
        read_table(spark, snapshot, "raw_events_delta")
    )


@contextmanager
def _expect_failure(expected_message: str) -> Iterator[None]:
    """Require the block to raise an error containing ``expected_message``. Any other error propagates."""
    try:
        yield
    except Exception as error:
        if expected_message not in str(error):
            raise
        log.warning("as planned: %s", str(error).partition("\n")[0])
    else:
        raise RuntimeError(f"the step should have failed: {expected_message}")


def _union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        ),
    )


def _prepare_load_sandbox(
    spark: SparkSession, snapshot: str, *file_tables: str
) -> Sandbox:
    """Create a sandbox, restore the master table and write the given files to their landing folders."""
    sandbox = Sandbox(spark, snapshot)
    run_concurrently(
        spark,
        sandbox.restore_master,
        *(partial(sandbox.land, name) for name in file_tables),
    )
    return sandbox
