"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it.

    Spark has no ``let`` expression. Aggregating an empty array passes the initial value directly to ``finish``.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)
