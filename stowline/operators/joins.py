"""Equi-joins that let Spark split skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on columns of the same name, keeping the join keys of ``left``. ``how`` is inner, left, semi or anti.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    That does not hold when ``right`` was just aggregated by the same keys, which is the usual case. A null-safe
    condition shuffles on derived keys, so both sides get the shuffle that makes splitting possible. Spark may
    still broadcast ``right`` instead, depending on its size.
    """
    if not nulls_match:
        for key in keys:
            right = right.where(col(key).isNotNull())
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_size(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a column with the row count of each row's group, treating null as a regular key value.

    Equivalent to ``count(*) OVER (PARTITION BY keys)``, without shuffling a whole group into one task.
    """
    return join_on(
        df,
        df.groupBy(*keys).agg(count("*").alias(name)),
        keys,
        "left",
        nulls_match=True,
    )
