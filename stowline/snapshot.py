"""Deployment snapshots, and sandboxes for running jobs against them in isolation.

A snapshot is a directory of Parquet tables, each named ``<name>.parquet``:

* ``raw_events``, ``raw_events_delta`` and ``raw_orgs``: the staging tables;
* ``event_files``, ``org_files`` and ``event_csv_files``: the landing directories, stored as one row per file;
* ``event_messages``: the message queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from stowline.plans.load import get_partitioning
from stowline.scratch import get_shared_folder
from stowline.session import generate_unique_name
from stowline.sources import landing, storage
from stowline.sources.warehouse import Table, Warehouse
from stowline.spec import EVENTS, ORGANIZATIONS, TableSpec, get_max_lengths
from stowline.streaming.queue import FILES_PER_BATCH

# Maps each file table to its landing directory.
_LANDING_FOLDERS = {
    "event_files": EVENTS.folder,
    "org_files": ORGANIZATIONS.folder,
    "event_csv_files": "extracts",
}
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a table from a snapshot."""
    return spark.read.parquet(f"{storage.literal_glob(snapshot)}/{name}.parquet")


def read_text_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a table of raw files or messages, repartitioning it if needed to parallelize parsing."""
    return _repartition_if_small(read_table(spark, snapshot, name), snapshot, name)


def stream_messages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the snapshot's message queue as a streaming DataFrame."""
    name = "event_messages"
    reader = spark.readStream.schema(read_table(spark, snapshot, name).schema)
    # A file stream source accepts a single file only if the path is a glob pattern.
    pattern = f"{storage.literal_glob(snapshot)}/{{{name}}}.parquet"
    return _repartition_if_small(
        reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(pattern),
        snapshot,
        name,
    )


def _repartition_if_small(rows: DataFrame, snapshot: str, name: str) -> DataFrame:
    """Repartition a table that may have fewer row groups than cores, since parsing costs far more than reading."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        storage.size(rows.sparkSession, f"{snapshot}/{name}.parquet")
        < parallelism * _ROW_GROUP_BYTES
    )
    return rows.repartition(parallelism) if is_small else rows


class Sandbox:
    """An empty warehouse and landing zone at a unique path in the shared directory, to populate from a snapshot."""

    def __init__(self, spark: SparkSession, snapshot: str) -> None:
        self.spark = spark
        self.snapshot = snapshot
        self.root = f"{get_shared_folder(spark)}/{generate_unique_name('sandbox')}"
        self.warehouse = Warehouse(spark, self.path("warehouse"))
        self.raw_folder = self.path("raw")

    def path(self, name: str) -> str:
        """Return a path under the sandbox root."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from the snapshot."""
        return read_table(self.spark, self.snapshot, name)

    def restore(self, name: str) -> Table:
        """Restore a snapshot table into the staging namespace."""
        table = self.warehouse.table(f"staging.{name}")
        table.replace(self.read(name))
        return table

    def restore_master(self, spec: TableSpec = EVENTS) -> Table:
        """Restore the snapshot's events as the master table, partitioned according to the spec's key."""
        table = self.warehouse.table(spec.master)
        table.replace(
            self.read("raw_events"),
            get_partitioning(spec),
            limits=get_max_lengths(spec.fields),
        )
        return table

    def land(self, name: str, only: Column | None = None) -> str:
        """Extract a file table, optionally filtered by ``only``, into its landing directory and return the path."""
        landing_dir = f"{self.raw_folder}/{_LANDING_FOLDERS[name]}"
        files_df = self.read(name)
        landing.write_files(
            files_df if only is None else files_df.where(only), landing_dir
        )
        return landing_dir
