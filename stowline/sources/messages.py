"""Split files into JSON messages and decode them into typed rows. All transformations are stateless and shuffle-free."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    get,
    json_object_keys,
    lit,
    locate,
    posexplode,
    size,
    struct,
    when,
)

from stowline.functions import json_text
from stowline.functions.binding import let_bind
from stowline.functions.values import cast_to_field_type, fault, first_cast_error
from stowline.operators.rows import with_column_evaluated_once
from stowline.spec import Field

MALFORMED = "malformed"


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's text with its ``file_kind``, its message ``bodies`` and their ``message_count``.

    An ``array`` file produces one message per element, regardless of its content, and an ``object`` file produces
    a single message. ``scalar`` and ``malformed`` files produce none.
    """
    split_df = (
        with_column_evaluated_once(files_df, "content", _parse_file_content())
        .select("*", "content.*")
        .drop("file_text", "content")
    )
    return split_df.withColumn("message_count", size("bodies").cast("long"))


def explode_messages(
    split_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode split files into one row per message: ``source_file``, a 1-based ``record_no`` and ``body``."""
    exploded_df = split_df.select(
        "file_path", *passthrough_cols, posexplode("bodies").alias("place", "body")
    )
    record_no = (col("place") + 1).alias("record_no")
    return exploded_df.select(
        col("file_path").alias("source_file"), record_no, "body", *passthrough_cols
    )


def with_parsed_record(messages_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse the given fields of each ``body`` into a ``record`` struct of strings (null if not a JSON object)."""
    return with_column_evaluated_once(
        messages_df, "record", _parse_record(tuple(field_names))
    )


def find_first_missing_key(field_names: Sequence[str]) -> Column:
    """Return the first of ``field_names`` that is missing from a JSON object ``body``.

    In a body with no escapes or nested objects, a quoted name followed by a colon must be a top-level key. A body is
    therefore reparsed only when ``record`` has a null field whose key this substring check cannot confirm.
    """
    body = col("body")
    is_flat_unescaped = ~body.contains("\\") & (locate("{", body, 2) == 0)
    presence_checks = (
        col("record")[name].isNotNull()
        | (body.contains(f'"{name}":') & is_flat_unescaped)
        for name in field_names
    )
    missing_keys = array_except(lit(list(field_names)), json_object_keys(body))
    return when(~reduce(operator.and_, presence_checks), get(missing_keys, 0))


def decode(messages_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each ``body`` into the declared columns and add a ``fault`` struct that is null for valid messages.

    Unlike a batch file, a message must contain every declared key, and its empty strings are not converted to null.
    ``fault.reason`` is the first match among ``malformed``, ``not_object``, ``missing_key``, ``too_long``
    and ``bad_<type>``; ``fault.column_name`` is the first column with that error.
    """
    field_names = [field.name for field in fields]
    validated_df = with_column_evaluated_once(
        with_parsed_record(messages_df, field_names),
        "fault",
        _find_first_error(tuple(fields)),
    )
    typed_cols = (
        cast_to_field_type(col("record")[field.name], field).alias(field.name)
        for field in fields
    )
    return validated_df.select(
        *(name for name in messages_df.columns if name not in field_names),
        *typed_cols,
        "fault",
    )


def filter_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the valid decoded messages without the ``fault`` and ``body`` columns."""
    return decoded_df.where(col("fault").isNull()).drop("fault", "body")


def parse_valid_events(messages_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the valid messages as typed rows, for jobs that leave dead-letter handling to the consumer."""
    return filter_valid_messages(decode(messages_df, fields))


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid decoded messages with their original body and error details."""
    return decoded_df.where(col("fault").isNotNull()).select(
        "message_id", "source_file", "body", "fault.*"
    )


# Cached because building these expressions takes thousands of JVM calls, too many to repeat for every micro-batch.
@cache
def _parse_file_content() -> Column:
    text = col("file_text")
    empty_array = array().cast("array<string>")

    def build_content(kind: str, bodies: Column) -> Column:
        return struct(lit(kind).alias("file_kind"), bodies.alias("bodies"))

    def classify(elements: Column) -> Column:
        return (
            when(elements.isNotNull(), build_content("array", elements))
            .when(~json_text.is_json(text), build_content(MALFORMED, empty_array))
            .when(json_text.is_json_object(text), build_content("object", array(text)))
            .otherwise(build_content("scalar", empty_array))
        )

    return let_bind(json_text.elements(text), classify)


@cache
def _parse_record(field_names: tuple[str, ...]) -> Column:
    return json_text.record(col("body"), field_names)


@cache
def _find_first_error(fields: tuple[Field, ...]) -> Column:
    record = col("record")
    missing_key = find_first_missing_key([field.name for field in fields])
    parse_error_reason = when(json_text.is_json(col("body")), "not_object").otherwise(
        MALFORMED
    )
    string_fields_first = sorted(fields, key=lambda field: not field.is_text)
    return (
        when(record.isNull(), fault(parse_error_reason, None))
        .when(missing_key.isNotNull(), fault("missing_key", missing_key))
        .otherwise(first_cast_error(record, string_fields_first))
    )
