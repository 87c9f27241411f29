"""Data quality audits for queued messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    transform,
)

from stowline.functions import json_text
from stowline.functions.times import truncate_to_day, seconds_between
from stowline.operators.rows import with_column_evaluated_once

_PERCENTILES = (50, 95, 99)
# The relative rank error of percentile_approx is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def detect_schema_drift(
    messages: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Count messages with a JSON object body by day, top-level field and JSON type.

    A declared field that is absent from a body is counted under the type ``missing``.
    """

    def mark_missing(name: Column) -> Column:
        return struct(name.alias("field_name"), lit("missing").alias("json_type"))

    typed_df = with_column_evaluated_once(
        messages, "types", json_text.member_types(col("body"))
    )
    missing_fields = transform(
        array_except(lit(list(declared_fields)), "types.field_name"), mark_missing
    )
    return (
        typed_df.select(
            "message_id",
            truncate_to_day("published_at").alias("publish_day"),
            inline(concat("types", missing_fields)),
        )
        .groupBy(
            "publish_day",
            "field_name",
            "json_type",
            col("field_name").isin(*declared_fields).alias("is_declared"),
        )
        .agg(
            count("*").alias("message_count"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def compute_arrival_lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute percentiles of the lag from ``received_at`` to ``published_at``, in microseconds, by publish day."""
    lag_us = (
        seconds_between(col("received_at"), col("published_at")) * 1_000_000
    ).cast("long")
    quantiles = percentile_approx(
        "lag", [percentile / 100 for percentile in _PERCENTILES], _RANK_ACCURACY
    )
    return (
        events.select(
            truncate_to_day("published_at").alias("publish_day"), lag_us.alias("lag")
        )
        .where(col("lag").isNotNull())
        .groupBy("publish_day")
        .agg(
            count("*").alias("message_count"),
            *(
                quantiles[index].alias(f"p{percentile}_lag_us")
                for index, percentile in enumerate(_PERCENTILES)
            ),
            F.max("lag").alias("max_lag_us"),
        )
    )
