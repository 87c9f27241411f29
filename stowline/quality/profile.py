"""Data profiling and anomaly detection for the staging tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from stowline.functions.times import duration, truncate_to_hour
from stowline.models.accounts import ADDED, LIFECYCLE, REMOVED, filter_account_events
from stowline.operators.sequences import in_sequence

# An hour is a gap if its baseline is at least GAP_MIN_BASELINE and its event count is below baseline * GAP_MAX_RATIO.
GAP_MIN_BASELINE = 5
GAP_MAX_RATIO = 0.25


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, maximum length and most frequent value of each string column, in one scan per table."""
    value, frequency = col("value"), col("copies")

    def unpivot_string_columns(table_name: str, df: DataFrame) -> DataFrame:
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        # A zero-weight row ensures that the columns of an empty table still appear in the result.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("_weight")
        )
        weighted_df = df.select(*string_columns, lit(1).alias("_weight")).unionByName(
            placeholder_df, allowMissingColumns=True
        )
        return weighted_df.unpivot(
            "_weight", string_columns, "column_name", "value"
        ).withColumn("table_name", lit(table_name))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return (
        reduce(
            DataFrame.union,
            (unpivot_string_columns(name, df) for name, df in tables.items()),
        )
        .groupBy("table_name", "column_name", value)
        .agg(F.sum("_weight").alias("copies"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return the non-null values of each given string column with a relative frequency of at least ``min_support``.

    A fixed-size Misra-Gries summary finds candidates with no false negatives, regardless of row order. A second scan
    counts only the candidates, so the long tail of values is never shuffled.
    """
    candidates = df.freqItems(list(columns), support=min_support / 2).first()
    total_rows = df.count()
    candidate_columns = (
        when(
            col(name).isin([value for value in values if value is not None]), col(name)
        ).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    )
    return (
        df.select(*candidate_columns)
        .unpivot([], list(columns), "column_name", "key_value")
        .where(col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_count"))
        .withColumn("total_rows", lit(total_rows).cast("long"))
        .where(col("approx_count") / col("total_rows") >= min_support)
    )


def detect_load_gaps(events: DataFrame) -> DataFrame:
    """Compare each hour's event count with its baseline, the median of the same hour in the previous four weeks.

    Hours with no events are included if their baseline is nonzero.
    """
    hourly_counts = (
        events.where(col("received_at").isNotNull())
        .groupBy(truncate_to_hour("received_at").alias("hour"))
        .count()
    )
    weeks_ago = col("weeks_ago")
    # Explode each count to its own hour and to the same hour in the next four weeks, whose baselines depend on it.
    history_df = (
        hourly_counts.withColumn("weeks_ago", explode(sequence(lit(0), lit(4))))
        .withColumn("hour_start", col("hour") + duration(days=7) * weeks_ago)
        .where(col("hour_start") <= hourly_counts.agg(F.max("hour")).scalar())
        .groupBy("hour_start")
        .agg(
            *(
                F.max(when(weeks_ago == lag, col("count")).otherwise(0)).alias(
                    f"ago_{lag}"
                )
                for lag in range(5)
            )
        )
    )
    prior_counts = sort_array(array("ago_1", "ago_2", "ago_3", "ago_4"))
    event_count = col("ago_0")
    baseline = (prior_counts[1] + prior_counts[2]) / 2
    is_gap = (baseline >= GAP_MIN_BASELINE) & (event_count < baseline * GAP_MAX_RATIO)
    return history_df.where((event_count > 0) | (baseline > 0)).select(
        "hour_start",
        event_count.alias("event_count"),
        baseline.alias("usual_count"),
        is_gap.alias("is_gap"),
    )


def find_lifecycle_violations(events: DataFrame) -> DataFrame:
    """Return events that are invalid account lifecycle transitions, which indicate lost or replayed records."""
    current_type = col("event_type")
    previous_type = col("previous_type")
    lifecycle_df = (
        filter_account_events(events)
        .where(current_type.isin(*LIFECYCLE))
        .select("id", "received_at", current_type)
    )
    lifecycle_df = lifecycle_df.withColumn(
        "phase", array_position(lit(list(LIFECYCLE)), current_type)
    )
    violation = (
        when(previous_type.isNull() & (current_type != ADDED), "no_start")
        .when((previous_type != REMOVED) & (current_type == ADDED), "added_while_live")
        .when((previous_type == REMOVED) & (current_type != ADDED), "after_removal")
    )
    order_by = ["received_at", "phase"]
    lifecycle_df = in_sequence(
        lifecycle_df,
        "id",
        order_by,
        lambda seq: seq.with_previous("previous_type", current_type),
    )
    return (
        lifecycle_df.drop("phase")
        .withColumn("violation", violation)
        .where(col("violation").isNotNull())
    )
