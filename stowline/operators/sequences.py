"""Ordered window functions that handle skewed keys.

``lag(...) OVER (PARTITION BY key ...)`` sorts all rows of a key in one task, so it is used only for non-skewed
keys. Rows with skewed keys are range-partitioned into chunks of equal size. Windows then run within each chunk,
and values needed across chunk boundaries are carried over through a table with one row per chunk. That table's
size is bounded by the number of shuffle partitions regardless of the data, so it is safe to sort in one task and
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from stowline.scratch import checkpointed
from stowline.session import get_shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

# Skew detection samples enough to expect at least this many rows per skewed key. A miss affects only performance.
_SAMPLES_PER_SKEWED_KEY = 50
_CHUNK = "_chunk"


def in_sequence(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    window_fn: Callable[[KeyedWindow], KeyedWindow],
    *,
    condense: Transform = lambda rows: rows.distinct(),
    large_key_rows: int = 20_000,
) -> DataFrame:
    """Apply ``window_fn`` to the rows of each key, in ascending order with nulls first.

    ``condense`` runs first. Its grouping columns must include the key, and it must leave no ties in the sort order.
    A key is skewed if it would fill half a shuffle partition by itself and has at least ``large_key_rows`` rows.
    """

    def apply_unchunked(df: DataFrame) -> DataFrame:
        return window_fn(KeyedWindow(condense(df.repartition(key)), [key], order)).rows

    skewed_keys = _find_skewed_keys(rows, key, large_key_rows)
    if not skewed_keys:
        return apply_unchunked(rows)
    is_skewed = coalesce(col(key).isin(sorted(skewed_keys - {None})), lit(False))
    if None in skewed_keys:
        is_skewed |= col(key).isNull()
    chunked_window = ChunkedKeyedWindow.of(
        condense(rows.where(is_skewed)), [key], order
    )
    return apply_unchunked(rows.where(~is_skewed)).unionByName(
        window_fn(chunked_window).rows
    )


def _find_skewed_keys(rows: DataFrame, key: str, min_rows: int) -> set:
    """Detect skewed keys by sampling. The threshold limits the result to twice the number of shuffle partitions."""
    fraction = min(1.0, _SAMPLES_PER_SKEWED_KEY / min_rows)
    key_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    half_partition = key_counts.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(rows.sparkSession)
    )
    skewed_keys = key_counts.where(
        col("count") >= greatest(half_partition, lit(min_rows * fraction))
    )
    return {row[key] for row in skewed_keys.collect()}


@dataclass(frozen=True)
class KeyedWindow:
    """Ordered window operations that process each key in a single task."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.frame

    def where(self, condition: Column) -> KeyedWindow:
        """Filter rows by a condition; later operations see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def with_previous(self, name: str, value: Column) -> KeyedWindow:
        """Add ``value`` from the previous row, or null for a key's first row."""
        return self._with(name, lag(value).over(self._window))

    def with_next(self, name: str, value: Column) -> KeyedWindow:
        """Add ``value`` from the next row, or null for a key's last row."""
        return self._with(name, lead(value).over(self._window))

    def with_position(self, name: str) -> KeyedWindow:
        """Add the 1-based row number within each key."""
        return self._with(name, F.row_number().over(self._window).cast("long"))

    def _with(self, name: str, value: Column) -> KeyedWindow:
        return replace(self, frame=self.frame.withColumn(name, value))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


class ChunkedKeyedWindow(KeyedWindow):
    """Ordered window operations where a single key can span many tasks."""

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        materialize: Transform = checkpointed,
    ) -> KeyedWindow:
        """Range-partition the rows into chunks. Empty ``keys`` give a single global window.

        Chunk boundaries come from sampling, so ``materialize`` is applied to keep them stable.
        """
        return cls(
            materialize(
                rows.repartitionByRange(*keys, *order).withColumn(
                    _CHUNK, spark_partition_id()
                )
            ),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_CHUNK)

    def where(self, condition: Column) -> KeyedWindow:
        # Every operation reads its input twice, so checkpoint to avoid recomputing those before the filter.
        return replace(self, frame=checkpointed(self.frame.where(condition)))

    def with_previous(self, name: str, value: Column) -> KeyedWindow:
        return self._with_neighbour(name, value, lag, F.max)

    def with_next(self, name: str, value: Column) -> KeyedWindow:
        return self._with_neighbour(name, value, lead, F.min)

    def with_position(self, name: str) -> KeyedWindow:
        key_counts = self.frame.groupBy(_CHUNK, self._key.alias("key")).agg(
            count("*").alias("size")
        )
        last_key_counts = (
            key_counts.groupBy(_CHUNK)
            .agg(F.max(struct("key", "size")).alias("tail"))
            .select(_CHUNK, "tail.*")
        )
        last_key_counts = last_key_counts.withColumn(
            "value", F.sum("size").over(Window.partitionBy("key").orderBy(_CHUNK))
        )
        carryover = lag(struct("key", "value")).over(Window.orderBy(_CHUNK))
        row_number = F.row_number().over(self._window) + coalesce(
            self._handed_value, lit(0)
        )
        return self._with_handover(last_key_counts, carryover, name, row_number)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> KeyedWindow:
        boundary = struct(
            self._key.alias("key"),
            struct(*self.order).alias("order"),
            value.alias("value"),
        )
        boundaries = self.frame.groupBy(_CHUNK).agg(
            boundary_agg(boundary).alias("edge")
        )
        carryover = offset_fn("edge").over(Window.orderBy(_CHUNK))
        within_chunk = offset_fn(struct(value.alias("value"))).over(self._window)
        neighbour = coalesce(within_chunk, struct(self._handed_value.alias("value")))[
            "value"
        ]
        return self._with_handover(boundaries, carryover, name, neighbour)

    def _with_handover(
        self, chunk_summaries: DataFrame, carryover: Column, name: str, value: Column
    ) -> KeyedWindow:
        carryovers = broadcast(
            chunk_summaries.select(_CHUNK, carryover.alias("_handed"))
        )
        # Partition by chunk id, since hash partitioning could put several chunks in one task.
        num_partitions = get_shuffle_partitions(self.frame.sparkSession)
        joined = self.frame.repartitionById(num_partitions, _CHUNK).join(
            carryovers, _CHUNK, "left"
        )
        return replace(self, frame=joined.withColumn(name, value).drop("_handed"))

    @property
    def _handed_value(self) -> Column:
        return when(col("_handed.key") == self._key, col("_handed.value"))

    @property
    def _key(self) -> Column:
        return struct(*self.keys) if self.keys else lit(True)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(_CHUNK, *self.keys).orderBy(*self.order)
