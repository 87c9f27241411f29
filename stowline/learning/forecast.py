"""Forecast daily event volume per organisation.

Most organisations have too few events to estimate their own seasonality or trend, so the forecast is top-down:
it projects the total across all organisations and allocates it by each one's recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    when,
)

from stowline.models.activity import with_event_day
from stowline.operators.joins import join_on
from stowline.scratch import checkpointed

_OUTLIER_FACTOR = 3
_HALF_LIFE_DAYS = 28
# Fraction of the historical weekly growth that is expected to continue.
_TREND_DAMPING = 0.5


def forecast_daily_volume(
    events_df: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return predicted and actual daily event counts from ``start_date``, for each organisation seen before that date.

    Predictions use only events before ``start_date``.
    """
    org_col = "organization_name"
    offset = col("offset")
    daily_df = checkpointed(
        with_event_day(events_df)
        .select(
            org_col, datediff("event_day", lit(start_date.isoformat())).alias("offset")
        )
        .where(col(org_col).isNotNull() & (offset < horizon_days))
        .groupBy(org_col, offset)
        .agg(F.count("*").alias("events"))
    )
    history_df = daily_df.where(offset < 0)
    daily_totals = dict(history_df.groupBy(offset).agg(F.sum("events")).collect())
    existing_share = _existing_org_share(history_df, horizon_days)
    projected_totals = [
        total * existing_share for total in project_totals(daily_totals, horizon_days)
    ]

    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    total_weight = sum(
        count * decay**-day for day, count in sorted(daily_totals.items())
    )
    share = F.sum(col("events") * F.pow(lit(decay), -offset)) / (total_weight or 1.0)
    shares_df = history_df.groupBy(org_col).agg(share.alias("share"))
    forecast_df = shares_df.select(
        "*", posexplode(lit(projected_totals)).alias("offset", "total")
    )
    return join_on(
        forecast_df, daily_df.where(offset >= 0), [org_col, "offset"], "left"
    ).select(
        org_col,
        date_add(lit(start_date.isoformat()), offset).alias("forecast_day"),
        F.round(col("share") * col("total"), 6).alias("predicted_events"),
        coalesce("events", lit(0)).alias("actual_events"),
    )


def _existing_org_share(history_df: DataFrame, lookback_days: int) -> float:
    """Return the share of events in the lookback window that came from organisations seen before the window.

    Projected totals include new organisations, which get no forecast; their volume must not go to existing ones.
    """
    recent_events = F.sum(when(col("offset") >= -lookback_days, col("events"))).alias(
        "recent"
    )
    orgs_df = history_df.groupBy("organization_name").agg(
        recent_events, (F.min("offset") < -lookback_days).alias("is_established")
    )
    share = F.sum(when(col("is_established"), col("recent"))) / F.sum("recent")
    return orgs_df.agg(share).first()[0] or 1.0


def project_totals(daily_totals: dict[int, int], horizon_days: int) -> list[float]:
    """Extrapolate daily totals, which are keyed by their negative day offset from the forecast start.

    Uses all complete weeks, exponentially weighted by recency. Weekly volume follows a linear trend, damped after
    the last observed week, and is allocated by day-of-week share. Outliers are first replaced with their day-of-week
    median, so that past outages or spikes do not distort the forecast.
    """
    num_weeks = max(1, -min(daily_totals, default=0) // 7)
    history = np.array(
        [daily_totals.get(day, 0) for day in range(-7 * num_weeks, 0)], dtype=float
    ).reshape(num_weeks, 7)
    age_weeks = np.arange(num_weeks)[::-1]
    weights = 0.5 ** (7 * age_weeks / _HALF_LIFE_DAYS)
    medians = np.quantile(history, 0.5, axis=0, weights=weights, method="inverted_cdf")
    is_outlier = (medians > 0) & (
        (history > medians * _OUTLIER_FACTOR) | (history < medians / _OUTLIER_FACTOR)
    )
    history = np.where(is_outlier, medians, history)
    weekday_totals = weights @ history
    if not weekday_totals.any():
        return [0.0] * horizon_days

    weekly_volumes = history.sum(axis=1)
    weekday_shares = weekday_totals / weekday_totals.sum()
    slope, level = (
        np.polyfit(-age_weeks, weekly_volumes, 1, w=np.sqrt(weights))
        if num_weeks > 2
        else (0.0, weekly_volumes.mean())
    )
    return [
        float(
            max(
                0.0,
                weekday_shares[day % 7]
                * (level + _TREND_DAMPING * slope * (day // 7 + 1)),
            )
        )
        for day in range(horizon_days)
    ]
