"""Predict which active accounts are likely to be removed soon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    struct,
    when,
)

from stowline.functions.times import duration, start_of_day
from stowline.learning.classifier import fit_classifier
from stowline.models.accounts import filter_account_events, is_removal

_FEATURES = ("user_type", "plan_name", "recent_activity")


def predict_removal_risk(
    events: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return the ``risk`` of removal within the horizon and the actual outcome for each account active at ``cutoff``.

    The model is trained on accounts that were active one horizon earlier, whose labels are all known by the
    cut-off. Events at or after the cut-off are used only to populate ``removed_later``.
    """
    training_data = _build_live_account_features(
        events, cutoff - timedelta(horizon_days), horizon_days
    )
    with_probability = fit_classifier(training_data, _FEATURES, "removed_later")
    scored = with_probability(
        _build_live_account_features(events, cutoff, horizon_days)
    )
    return scored.select("id", col("probability").alias("risk"), "removed_later")


def _build_live_account_features(
    events: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and labels for accounts seen and never removed before ``cutoff``."""
    event_ts = col("received_at")
    cutoff_ts = start_of_day(lit(cutoff.isoformat()))
    horizon = duration(days=horizon_days)
    before_cutoff = event_ts < cutoff_ts

    def get_latest_value(col_name: str, condition: Column) -> Column:
        return coalesce(
            F.max(when(condition, struct(event_ts, col_name)))[col_name], lit("")
        ).alias(col_name)

    return (
        filter_account_events(events)
        .where(event_ts < cutoff_ts + horizon)
        .groupBy("id")
        .agg(
            # A missing user type is unknown and is skipped, whereas a missing plan means a free account.
            get_latest_value("user_type", before_cutoff & (col("user_type") != "")),
            get_latest_value("plan_name", before_cutoff),
            floor(
                log(
                    4.0, count_if(before_cutoff & (event_ts >= cutoff_ts - horizon)) + 1
                )
            ).alias("recent_activity"),
            (bool_or(before_cutoff) & ~bool_or(before_cutoff & is_removal())).alias(
                "is_live"
            ),
            bool_or(~before_cutoff & is_removal()).alias("removed_later"),
        )
        .where("is_live")
    )
