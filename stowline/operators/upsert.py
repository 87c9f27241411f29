"""Upsert operators with delete-and-insert semantics.

Keys need not be unique: incoming rows replace all existing rows with the same key, and duplicates among the
incoming rows are preserved. Null keys never match, so those rows are always appended.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lag,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from stowline.operators.joins import join_on

ROWS_PER_PART = 400_000


def get_max_rank_per_key(df: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Return the maximum ``rank_col`` value (for example, a file path) for each non-null key."""
    return (
        df.where(col(key).isNotNull()).groupBy(key).agg(F.max(rank_col).alias(rank_col))
    )


def get_latest_records(df: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Return the highest-ranked rows for each key, plus all rows with a null key.

    Equivalent to upserting batches in ``rank_col`` order, but computed in a single pass.
    """
    keyed_rows = df.where(col(key).isNotNull())
    latest = join_on(
        keyed_rows, get_max_rank_per_key(df, key, rank_col), [key, rank_col], "semi"
    )
    return latest.unionByName(df.where(col(key).isNull()))


def get_latest_records_by_partition(
    df: DataFrame,
    key: str,
    rank_col: str,
    partition_col: str,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Compute :func:`get_latest_records` with one shuffle that also co-locates each partition's rows for writing.

    ``partition_col`` must be determined by the key and have low cardinality. Large partitions are split into buckets
    by key hash. A bucket skewed by a hot key is resolved with a join instead, which Spark can split across tasks.
    """
    keyed_rows = df.where(col(key).isNotNull())
    partition_value = col(partition_col).cast("string")
    partition_sizes = dict(keyed_rows.groupBy(partition_value).count().collect())
    bucket_counts = {
        name: math.ceil(size / rows_per_part)
        for name, size in partition_sizes.items()
        if size > rows_per_part
    }
    num_buckets = (
        create_map(*(lit(value) for item in bucket_counts.items() for value in item))[
            partition_value
        ]
        if bucket_counts
        else lit(1)
    )
    keyed_rows = keyed_rows.withColumn(
        "_part",
        xxhash64(partition_col, pmod(F.hash(key), coalesce(num_buckets, lit(1)))),
    )
    skewed_buckets = (
        keyed_rows.groupBy("_part")
        .count()
        .where(col("count") > 2 * rows_per_part)
        .collect()
        if bucket_counts
        else []
    )

    other_rows = df.where(col(key).isNull())
    if skewed_buckets:
        is_skewed = col("_part").isin([bucket for bucket, _ in skewed_buckets])
        other_rows = other_rows.unionByName(
            get_latest_records(keyed_rows.where(is_skewed).drop("_part"), key, rank_col)
        )
        keyed_rows = keyed_rows.where(~is_skewed)
    # Buckets are assigned to tasks by hash, so use extra tasks to reduce collisions.
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(2 * sum(partition_sizes.values()) / rows_per_part),
    )
    ranked = keyed_rows.repartition(num_tasks, "_part").withColumn(
        "_best", F.max(rank_col).over(Window.partitionBy(key, "_part"))
    )
    latest = ranked.where(col(rank_col) == col("_best")).drop("_part", "_best")
    return latest.unionByName(other_rows.hint("rebalance", partition_col))


def compute_upsert_metrics(
    source: DataFrame, target: DataFrame, key: str, batch_col: str, rank_col: str
) -> DataFrame:
    """Compute per-batch row counts for upserting ``source`` into ``target`` in ``batch_col`` order (e.g. by day).

    ``source_rows`` counts the batch's rows, ``inserted_rows`` those not superseded by a higher ``rank_col`` in the
    batch, and ``deleted_rows`` the rows they replace: for each key, those present after the previous batch.
    """
    has_key = col("_key").isNotNull()
    rank_counts = source.groupBy(col(key).alias("_key"), batch_col, rank_col).agg(
        count("*").alias("size")
    )
    batch_counts = rank_counts.groupBy("_key", batch_col).agg(
        F.sum("size").alias("source"),
        when(has_key, max_by("size", rank_col))
        .otherwise(F.sum("size"))
        .alias("inserted"),
    )
    initial_counts = target.groupBy(col(key).alias("_key")).agg(
        count("*").alias("at_start")
    )
    previous_inserted = lag("inserted").over(
        Window.partitionBy("_key").orderBy(batch_col)
    )
    return (
        join_on(batch_counts, initial_counts, ["_key"], "left")
        .withColumn(
            "deleted",
            when(has_key, coalesce(previous_inserted, "at_start", lit(0))).otherwise(0),
        )
        .groupBy(batch_col)
        .agg(
            *(
                F.sum(name).alias(f"{name}_rows")
                for name in ("source", "deleted", "inserted")
            )
        )
    )
