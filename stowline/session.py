"""Spark session creation, and scoped configuration overrides that preserve the caller's settings."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each load or commit runs dozens of small plans, so keep their generated code cached for the next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SMALL_FILES_CONFIG = {
    "spark.sql.files.openCostInBytes": "8k",
    "spark.sql.files.maxPartitionBytes": "32m",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()
_capping_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master and resources passed to ``spark-submit``."""
    return (
        SparkSession.builder.appName("stowline")
        .config(map={**_DEFAULT_CONFIG, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        _SHUFFLE_PARTITIONS_KEY: str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Without its native library, Hadoop spawns a chmod process for every file and directory it creates.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Listing local files on the driver is faster than scheduling a job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }
    return build_session({**local_settings, **(settings or {})})


def runs_locally(spark: SparkSession) -> bool:
    """Return whether all of the session's tasks run on this machine."""
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before adaptive query execution coalesces small ones."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def capped_shuffle_partitions(
    spark: SparkSession, max_partitions: int | None
) -> Iterator[None]:
    """Temporarily cap the number of shuffle partitions, for example while starting a streaming query."""
    with _capping_lock:
        original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        if max_partitions is not None:
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY,
                min(max_partitions, get_shuffle_partitions(spark)),
            )
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
            else:
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block, except those already set explicitly on the session.

    Settings are reference-counted, so blocks may overlap across threads. Each is unset when its last block exits.
    """
    with _ref_counts_lock:
        acquired_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that a small step does not leave the cluster idle.

    All steps run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session, tuned for reading many small files. Move its DataFrames back with :func:`rebind_to_session`.

    By default Spark lists each file in a separate task and reads only 32 files per task, regardless of size.
    A file source keeps the settings of the session that created it, so the caller's settings are left unchanged.
    """
    tuned_settings = {**get_listing_settings(spark), **_SMALL_FILES_CONFIG}
    new_session = spark.newSession()
    for key, value in {**tuned_settings, **spark.conf.getAll}.items():
        if not key.startswith("spark.") or (
            key.startswith("spark.sql.") and new_session.conf.isModifiable(key)
        ):
            new_session.conf.set(key, value)
    return new_session


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session of the same Spark application."""
    view_name = generate_unique_name("moving")
    df.createGlobalTempView(view_name)
    try:
        reader = spark.readStream if df.isStreaming else spark.read
        return reader.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def generate_unique_name(prefix: str) -> str:
    """Return a name that is unique across runs and valid as both a directory name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"
