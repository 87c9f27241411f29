"""Validate landed JSON and CSV files against a declared schema and extract the records of valid files.

Each file is parsed and validated within its own row, so no shuffle is needed. Validation returns the file table
without ``file_text`` and with these additional columns:

``verdict``
    ``malformed`` (not valid JSON or CSV), ``wrong_shape`` (not an array of objects, or a record with the wrong
    number of fields), ``bad_values`` (a value violates its column's type or length) or ``sound`` (valid).
``records``, ``record_count``, ``bad_record_count``
    The file's records as raw strings, and the total and invalid counts. Null for ``malformed`` and ``wrong_shape``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from stowline.functions import csv_text, json_text
from stowline.functions.binding import let_bind
from stowline.functions.times import is_within_day
from stowline.functions.values import (
    cast_to_field_type,
    empty_to_null,
    is_batch_value_castable,
)
from stowline.operators.rows import with_column_evaluated_once
from stowline.sources import landing
from stowline.spec import Field, TableSpec

VALID = "sound"
VALIDATION_COLUMNS = ("file_path", "verdict", "record_count", "bad_record_count")


def is_valid() -> Column:
    """Return a predicate matching files that passed validation and can be loaded."""
    return col("verdict") == VALID


def validate_json(files_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate files as JSON arrays of objects. Fields are matched by name, and undeclared ones are dropped."""
    return _with_validation_status(files_df, _validate_json_content(tuple(fields)))


def validate_json_folder(
    spark: SparkSession, folder: str, fields: Sequence[Field]
) -> DataFrame:
    """Validate the top-level JSON files in a folder."""
    return validate_json(landing.read_batch_files(spark, folder), fields)


def validate_csv(
    files_df: DataFrame, fields: Sequence[Field], delimiter: str
) -> DataFrame:
    """Validate delimited files with a header row. Fields are matched by position, ignoring the header names."""
    return _with_validation_status(
        files_df, _validate_csv_content(tuple(fields), delimiter)
    )


def filter_records_by_day(
    validated_df: DataFrame, spec: TableSpec, day: date | None
) -> DataFrame:
    """Filter ``records`` to the load window for ``day``. The validation status still describes the whole file."""
    if day is None or not spec.filter_key:
        return validated_df
    filter_field = spec.field(spec.filter_key)
    day_records = F.filter(
        "records",
        lambda record: is_within_day(
            cast_to_field_type(record[filter_field.name], filter_field), day
        ),
    )
    return validated_df.withColumn("records", day_records)


def extract_raw_records(
    validated_df: DataFrame, carry: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Explode valid files into one row per record: the ``carry`` columns, a 1-based ``record_no`` and raw fields."""
    records_df = validated_df.where(is_valid()).select(
        *carry, posexplode("records").alias("place", "record")
    )
    return records_df.select(*carry, (col("place") + 1).alias("record_no"), "record.*")


def extract_typed_records(
    validated_df: DataFrame,
    fields: Sequence[Field],
    carry: Sequence[str] = ("file_path",),
) -> DataFrame:
    """Return the records of valid files cast to their declared types, with empty strings converted to null."""
    typed_cols = (
        cast_to_field_type(empty_to_null(col(field.name)), field).alias(field.name)
        for field in fields
    )
    return extract_raw_records(validated_df, carry).select(*typed_cols, *carry)


def extract_loadable_records(files_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the records a batch load would ingest from a file table, before deduplication across files."""
    return extract_typed_records(
        validate_json(files_df.where(landing.is_batch_file()), fields), fields
    )


# Cached because building these expressions takes thousands of JVM calls, too many to repeat for every micro-batch.
@cache
def _validate_json_content(fields: tuple[Field, ...]) -> Column:
    text = col("file_text")
    return _build_validation_result(
        fields,
        json_text.records(text, [field.name for field in fields]),
        json_text.is_json(text),
    )


@cache
def _validate_csv_content(fields: tuple[Field, ...], delimiter: str) -> Column:
    def to_struct(row: Column) -> Column:
        return struct(
            *(row[index].alias(field.name) for index, field in enumerate(fields))
        )

    def to_records_or_null(rows: Column) -> Column:
        return when(
            forall(rows, lambda row: size(row) == len(fields)),
            transform(rows, to_struct),
        )

    text = col("file_text")
    is_well_formed = csv_text.is_valid_csv(text, delimiter)
    data_lines = F.filter(
        csv_text.split_records(text, delimiter), lambda _, index: index > 0
    )
    parsed_rows = transform(
        data_lines, lambda line: csv_text.split_fields(line, delimiter)
    )
    return _build_validation_result(
        fields,
        when(is_well_formed, let_bind(parsed_rows, to_records_or_null)),
        is_well_formed,
    )


def _build_validation_result(
    fields: Sequence[Field], records: Column, is_well_formed: Column
) -> Column:
    """Build the result struct. ``is_well_formed`` is evaluated only if ``records`` is null (not a list of records)."""

    def is_invalid(record: Column) -> Column:
        return ~reduce(
            operator.and_,
            (is_batch_value_castable(record[field.name], field) for field in fields),
        )

    def build_result(parsed_records: Column) -> Column:
        return struct(
            parsed_records.alias("records"),
            array_size(parsed_records).cast("long").alias("record_count"),
            array_size(F.filter(parsed_records, is_invalid))
            .cast("long")
            .alias("bad_record_count"),
            when(parsed_records.isNull(), is_well_formed).alias("well_formed"),
        )

    return let_bind(records, build_result)


def _with_validation_status(
    files_df: DataFrame, validation_result: Column
) -> DataFrame:
    status = (
        when(col("bad_record_count") == 0, VALID)
        .when(col("bad_record_count") > 0, "bad_values")
        .when(col("well_formed"), "wrong_shape")
        .otherwise("malformed")
    )
    validated_df = with_column_evaluated_once(
        files_df, "findings", validation_result
    ).select("*", "findings.*")
    return validated_df.withColumn("verdict", status).drop(
        "file_text", "findings", "well_formed"
    )
