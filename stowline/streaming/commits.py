"""Run a stream as a series of micro-batch commits with exactly-once semantics.

Spark logs a micro-batch's input before running it, and replays it with the same input and batch id after a failure.
A handler that writes under its commit's ``load_id`` is therefore idempotent: a retry overwrites the earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowline.session import (
    capped_shuffle_partitions,
    default_settings,
    rebind_to_session,
)

# Late events are never dropped, so state is unbounded and belongs on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Progress:
    """A stream's checkpoint location and trigger interval.

    ``checkpoint`` is a directory on shared storage that must be unique to this stream. If ``every_seconds`` is
    unset, the stream processes all available input and stops.
    """

    checkpoint: str
    every_seconds: float | None = None


class Commit(NamedTuple):
    """Identifies a micro-batch. Its ``load_id`` is stable across restarts and unique across streams."""

    number: int
    load_id: str


def for_each_commit(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Commit], None],
    config: Progress,
    output_mode: str = "append",
    max_state_stores: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``. Offsets are committed once the handler returns.

    Spark commits one state store per shuffle partition in every batch. Use ``max_state_stores`` to limit that
    overhead when the state is small.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId").replace(
            "-", ""
        )
        # The batch is bound to the query's private session, where adaptive query execution may be disabled.
        handler(
            rebind_to_session(batch_df, spark),
            Commit(batch_id, f"stream_{query_id}_{batch_id:010d}"),
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if config.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(config.every_seconds * 1000)} milliseconds"
        )
    with default_settings(spark, _ROCKSDB_STATE_CONFIG), capped_shuffle_partitions(
        spark, max_state_stores
    ):
        return writer.option("checkpointLocation", config.checkpoint).start()
