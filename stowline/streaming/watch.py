"""File discovery for a landing folder.

Spark's file source discovers most files. Those it skips are found by a *sweep*: a distributed listing job that
appends new paths to a manifest in the checkpoint folder. The stream reads the manifest as a second source, so these
files trigger micro-batches and are tracked by the checkpoint like any other.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date, octet_length
from pyspark.sql.streaming import StreamingQuery

from stowline.sources import landing, storage
from stowline.sources.warehouse import Table
from stowline.streaming.commits import Commit, Progress, for_each_commit

_NAMES_PER_LIST_FILE = 1000


@dataclass(frozen=True)
class WatchedFolder:
    """A folder monitored for incoming JSON files. Writers must rename finished files into place, under new names.

    A micro-batch reads at most ``files_per_batch`` files from Spark's file source and as many again from the
    manifest; None means no limit. A sweep runs before the stream starts, then every ``sweep_seconds`` while it is
    active.
    """

    spark: SparkSession
    path: str
    recursive: bool = True
    files_per_batch: int | None = 100_000
    sweep_seconds: float = 30

    def for_each_commit(
        self, handler: Callable[[DataFrame, Commit], None], config: Progress
    ) -> StreamingQuery:
        """Pass each existing or newly arriving file to ``handler`` once, in DataFrames with one row per file."""
        manifest_path = f"{config.checkpoint}/swept"
        storage.make_folder(self.spark, manifest_path)
        file_stream = landing.stream_folder(
            self.spark,
            self.path,
            recursive=self.recursive,
            files_per_batch=self.files_per_batch,
        )
        self._sweep(manifest_path)
        reader = self.spark.readStream.schema(landing.LISTING)
        if self.files_per_batch is not None:
            reader = reader.option(
                "maxFilesPerTrigger",
                max(1, self.files_per_batch // _NAMES_PER_LIST_FILE),
            )
        manifest = reader.parquet(
            storage.literal_glob(manifest_path), recursiveFileLookup=True
        )
        query = for_each_commit(
            file_stream.unionByName(landing.read_file_contents(manifest, self.path)),
            handler,
            config,
        )
        if config.every_seconds is None:
            return query
        return _QueryWithSweeper(
            query, lambda: self._sweep(manifest_path), self.sweep_seconds
        )

    def log_arrivals(self, arrival_log: Table, config: Progress) -> StreamingQuery:
        """Record each file's path, landing time and size without moving the file."""
        arrival_log.create(
            "file_path string, landed_at timestamp_ntz, text_bytes bigint"
        )

        def log_batch(batch_df: DataFrame, commit: Commit) -> None:
            arrival_log.append(
                batch_df.withColumn("text_bytes", octet_length("file_text")),
                commit.load_id,
            )

        return self.for_each_commit(log_batch, config)

    def _sweep(self, manifest_path: str) -> None:
        skipped_files = landing.passed_over(
            self.spark, self.path, suffix=landing.JSON_SUFFIX, recursive=self.recursive
        )
        if storage.glob_paths(self.spark, manifest_path, "day=*"):
            known_files = self.spark.read.schema(landing.LISTING).parquet(
                storage.literal_glob(manifest_path)
            )
            skipped_files = skipped_files.join(known_files, "file_path", "left_anti")
        # Unlike an unpartitioned write, a partitioned one creates no file for empty input, so it triggers no batch.
        writer = skipped_files.withColumn("day", current_date()).write.partitionBy(
            "day"
        )
        paths_per_file = min(
            _NAMES_PER_LIST_FILE, self.files_per_batch or _NAMES_PER_LIST_FILE
        )
        writer.option("maxRecordsPerFile", paths_per_file).parquet(
            manifest_path, "append"
        )


class _QueryWithSweeper(StreamingQuery):
    """A streaming query with a background sweep thread. If a sweep fails, the query stops and re-raises the error."""

    def __init__(
        self, query: StreamingQuery, sweep: Callable[[], None], interval_seconds: float
    ) -> None:
        super().__init__(query._jsq)
        self._sweep = sweep
        self._sweeping = threading.Lock()
        self._failure: Exception | None = None
        threading.Thread(
            target=self._keep_sweeping, args=(interval_seconds,), daemon=True
        ).start()

    def processAllAvailable(self) -> None:
        with self._sweeping:
            self._sweep()
        super().processAllAvailable()
        self._raise_failure()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        self._raise_failure()
        return terminated

    def stop(self) -> None:
        with self._sweeping:
            super().stop()

    def _keep_sweeping(self, interval_seconds: float) -> None:
        while True:
            time.sleep(interval_seconds)
            with self._sweeping:
                if not self.isActive:
                    return
                try:
                    self._sweep()
                except Exception as error:
                    self._failure = error
                    super().stop()

    def _raise_failure(self) -> None:
        if self._failure is not None:
            raise self._failure
