"""Validate raw strings against field definitions and cast them to the declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    get,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

from stowline.spec import Field

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DECIMAL_PATTERN = r"[-+]?(?:\d++(?:\.\d*+)?|\.\d++)"

# Required format for each type. Spark's casts would also accept padding, time zones, "yes" and the like.
_TYPE_PATTERNS: dict[type[DataType], str] = {
    BooleanType: "true|false",
    IntegralType: r"[-+]?\d++",
    DecimalType: _DECIMAL_PATTERN,
    FractionalType: rf"{_DECIMAL_PATTERN}(?:[eE][-+]?\d++)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: rf"{_DATE_PATTERN}[ T]\d\d:\d\d:[0-5]\d(?:\.\d{{1,6}})?",
}


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, since batch files do not distinguish empty values from missing ones."""
    return when(text != "", text)


def fill_null_label(value: Column | str, label: str = "none") -> Column:
    """Replace null dimension values with a label for reporting."""
    return coalesce(value, lit(label))


def cast_to_field_type(text: Column, field: Field) -> Column:
    """Cast an already validated string to the field's type."""
    return text if field.is_text else text.try_cast(field.type)


def is_castable(text: Column, field: Field) -> Column:
    """Check whether a string meets the field's format, range and length constraints. Null is always valid."""
    if field.is_text:
        return (
            lit(True)
            if field.limit is None
            else text.isNull() | (length(text) <= field.limit)
        )
    type_pattern = next(
        pattern
        for data_type, pattern in _TYPE_PATTERNS.items()
        if isinstance(field.type, data_type)
    )
    value = cast_to_field_type(text, field)
    in_range = value.isNotNull()
    if isinstance(field.type, FloatType | DoubleType):
        in_range &= F.abs(value) < float("inf")
    return text.isNull() | (text.rlike(rf"\A(?:{type_pattern})\z") & in_range)


def is_batch_value_castable(text: Column, field: Field) -> Column:
    """Apply :func:`is_castable` to a batch file value, treating an empty string as null."""
    return is_castable(text if field.is_text else empty_to_null(text), field)


def fault(reason: Column | str, column_name: Column | str | None) -> Column:
    """Build a validation error struct with the rejection reason and the name of the invalid column."""
    return struct(
        lit(reason).alias("reason"),
        lit(column_name).cast("string").alias("column_name"),
    )


def first_cast_error(record: Column, fields: Sequence[Field]) -> Column:
    """Return the :func:`fault` for the first field in ``record`` that is not castable, or null if all are valid."""
    if not fields:
        return when(lit(False), fault("", None))
    error_position = array_position(
        array(*(is_castable(record[field.name], field) for field in fields)), False
    )
    return get(
        array(*(fault(field.fault, field.name) for field in fields)),
        (error_position - 1).cast("int"),
    )
