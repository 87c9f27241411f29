"""Operators that control how Spark executes a plan, without changing its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With a plain ``withColumn``, the optimiser inlines the expression into every filter on it, which would parse
    the same file several times. Wrapping it in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def gathered(df: DataFrame) -> DataFrame:
    """Rebalance small partitions to avoid writing one small file per task."""
    return df.hint("rebalance")
