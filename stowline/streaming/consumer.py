"""Consumers that write valid queue messages to a target table and invalid ones to a dead-letter table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.rows import gathered
from stowline.operators.sequences import ChunkedKeyedWindow
from stowline.plans.load import get_partitioning
from stowline.scratch import cached
from stowline.session import run_concurrently
from stowline.sources import messages
from stowline.sources.warehouse import Table
from stowline.spec import TableSpec
from stowline.streaming.commits import Commit, Progress, for_each_commit

MAX_IDLE_SECONDS = 15
_GROUPS_PER_BATCH = 2**32


@dataclass(frozen=True)
class Consumer:
    """Appends each message to exactly one of ``target`` and ``dead_letters``, creating the tables if needed.

    Messages are never filtered, overwritten or deduplicated. ``carry`` lists passthrough message columns, such as
    ``message_id``, to store before the columns declared in the spec.
    """

    spec: TableSpec
    target: Table
    dead_letters: Table
    carry: Sequence[str] = ()

    def consume(self, stream_df: DataFrame, config: Progress) -> StreamingQuery:
        """Start a query that writes messages as they arrive."""

        def write_batch(decoded_df: DataFrame, commit: Commit) -> None:
            with cached(decoded_df):
                run_concurrently(
                    decoded_df.sparkSession,
                    lambda: self.target.append(
                        messages.filter_valid_messages(decoded_df), commit.load_id
                    ),
                    lambda: self.dead_letters.append(
                        gathered(messages.dead_letters(decoded_df)), commit.load_id
                    ),
                )

        return for_each_commit(self._prepared(stream_df), write_batch, config)

    def consume_in_groups(
        self, stream_df: DataFrame, config: Progress, group_size: int
    ) -> StreamingQuery:
        """Commit messages in groups of at most ``group_size``. Add ``commit_no`` to ``carry`` to store group numbers.

        A single job writes all groups in a micro-batch, which are then committed one at a time. A retry overwrites
        everything the failed attempt wrote, regardless of that attempt's role or group size. A partial group is
        written with the others, at most :data:`MAX_IDLE_SECONDS` after its last message arrived.
        """
        if group_size < 1:
            raise ValueError("a group must hold at least one message")
        if config.every_seconds is not None:
            config = replace(
                config, every_seconds=min(config.every_seconds, MAX_IDLE_SECONDS)
            )

        def write_batch(decoded_df: DataFrame, commit: Commit) -> None:
            with ExitStack() as stack:

                def cache_for_batch(df: DataFrame) -> DataFrame:
                    return stack.enter_context(cached(df))

                window = ChunkedKeyedWindow.of(
                    messages.filter_valid_messages(cache_for_batch(decoded_df)),
                    [],
                    ["message_id"],
                    cache_for_batch,
                )
                group_col = expr(f"(_place - 1) div {group_size}")
                numbered_df = window.with_position("_place").rows
                output_df = numbered_df.withColumn(
                    "commit_no", group_col + commit.number * _GROUPS_PER_BATCH
                )
                self.target.append_in_groups(output_df, commit.load_id, group_col)
                self.dead_letters.append(
                    gathered(messages.dead_letters(decoded_df)), commit.load_id
                )

        return for_each_commit(
            self._prepared(stream_df.withColumn("commit_no", lit(0).cast("long"))),
            write_batch,
            config,
        )

    def _prepared(self, stream_df: DataFrame) -> DataFrame:
        """Create both tables and decode the stream, retaining the raw body only for dead letters."""
        decoded_df = messages.decode(stream_df, self.spec.fields)
        self.target.create(
            decoded_df.select(*self.carry, *self.spec.names).schema,
            get_partitioning(self.spec),
        )
        self.dead_letters.create(messages.dead_letters(decoded_df).schema)
        return decoded_df.withColumn(
            "body", when(col("fault").isNotNull(), col("body"))
        )
