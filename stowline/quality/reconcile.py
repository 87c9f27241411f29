"""Reconciliation checks between two copies of the same data.

Rows are compared on all columns with null-safe equality. Both sides are counted in a single aggregation, so any
number of duplicate rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from stowline.functions.times import truncate_to_day
from stowline.functions.values import empty_to_null
from stowline.operators.joins import join_on


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as a batch load does."""
    return df.withColumns(
        {
            name: empty_to_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as ``in_left`` and ``in_right``, using the columns of ``left``."""
    is_left = col("_is_left")
    combined_df = left.withColumn("_is_left", lit(True)).union(
        right.select(*left.columns, lit(False))
    )
    return combined_df.groupBy(*left.columns).agg(
        count_if(is_left).alias("in_left"), count_if(~is_left).alias("in_right")
    )


def reconcile_source_with_master(
    source_df: DataFrame, master_df: DataFrame, time_column: str
) -> DataFrame:
    """Count each side's distinct rows per day, and those missing from the other side, to find days to backfill."""
    in_master = col("in_left") > 0
    in_source = col("in_right") > 0
    return (
        count_row_occurrences(
            nullify_empty_strings(master_df), nullify_empty_strings(source_df)
        )
        .groupBy(truncate_to_day(time_column).alias("event_day"))
        .agg(
            count_if(in_source).alias("source_rows"),
            count_if(in_master).alias("master_rows"),
            count_if(~in_master).alias("only_in_source"),
            count_if(~in_source).alias("only_in_master"),
        )
    )


def reconcile_batch_with_stream(batch_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Return distinct rows found only in the batch or only in the stream, with their source and occurrence count."""
    batch_count = col("in_left")
    stream_count = col("in_right")
    return (
        count_row_occurrences(
            nullify_empty_strings(batch_df), nullify_empty_strings(stream_df)
        )
        .where((batch_count == 0) | (stream_count == 0))
        .select(
            *batch_df.columns,
            when(batch_count > 0, "batch").otherwise("stream").alias("found_in"),
            (batch_count + stream_count).alias("copies"),
        )
    )


def upsert_change_feed(
    master_df: DataFrame, delta_df: DataFrame, key: str
) -> DataFrame:
    """Return distinct rows whose occurrence count an upsert would change, with the counts before and after."""
    # Only master rows that share a key with the delta can change. Null-key rows are retained but may gain duplicates.
    affected_df = join_on(
        master_df, delta_df.select(key).distinct(), [key], "semi", nulls_match=True
    )
    count_before = col("in_left")
    count_after = col("in_right") + when(col(key).isNull(), count_before).otherwise(0)
    changed_df = count_row_occurrences(affected_df, delta_df).where(
        count_before != count_after
    )
    return changed_df.select(
        *master_df.columns,
        count_before.alias("copies_before"),
        count_after.alias("copies_after"),
    )


def find_upsert_losses(
    master_df: DataFrame, delta_df: DataFrame, key: str, entity_key: str = "id"
) -> DataFrame:
    """Return master rows that an upsert would delete although no delta row matches both ``key`` and ``entity_key``."""
    delta_counts = delta_df.groupBy(key).agg(count("*").alias("delta_rows_at_instant"))
    deleted_df = join_on(master_df.where(col(key).isNotNull()), delta_counts, [key])
    master_counts = deleted_df.groupBy(key).agg(
        count("*").alias("master_rows_at_instant")
    )
    unmatched_df = join_on(
        deleted_df,
        delta_df.select(key, entity_key).distinct(),
        [key, entity_key],
        "anti",
        nulls_match=True,
    )
    return join_on(unmatched_df, master_counts, [key]).select(
        *master_df.columns, "master_rows_at_instant", "delta_rows_at_instant"
    )


def diff_organizations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the organization keys added, removed or changed between two snapshots.

    Each side is deduplicated by key, keeping the first row ordered by ``created_at`` and then name, both nulls last.
    """
    key = "organization_key"
    value_columns = ("created_at", "organization_name")
    combined_df = old_df.select(key, *value_columns, lit(False).alias("is_new")).union(
        new_df.select(key, *value_columns, lit(True))
    )
    sort_key = struct(
        *(expr for name in value_columns for expr in (isnull(name), col(name)))
    )
    paired_df = (
        nullify_empty_strings(combined_df)
        .where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(when(~col("is_new"), sort_key)).alias("old"),
            F.min(when(col("is_new"), sort_key)).alias("new"),
        )
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return paired_df.where(~col("old").eqNullSafe(col("new"))).select(
        key,
        change_type.alias("change_type"),
        col("old.organization_name").alias("old_name"),
        col("new.organization_name").alias("new_name"),
        col("old.created_at").alias("old_created_at"),
        col("new.created_at").alias("new_created_at"),
    )
