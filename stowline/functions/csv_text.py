"""Strict (RFC 4180) parsing of delimited text.

Spark's CSV reader repairs unescaped quotes and skips blank lines, so it cannot detect malformed files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_RECORD_END = r"(?:\r?\n|\z)"


def is_valid_csv(text: Column, delimiter: str) -> Column:
    """Check whether the entire text consists of correctly quoted records with LF or CRLF line endings."""
    return text.rlike(rf"\A(?:(?!\z){_record_pattern(delimiter)}{_RECORD_END})*+\z")


def split_records(text: Column, delimiter: str) -> Column:
    """Split text into records, including the header. Line breaks inside quotes do not end a record."""
    return regexp_extract_all(
        text, lit(rf"\G(?!\z)({_record_pattern(delimiter)}){_RECORD_END}")
    )


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into fields and unquote them."""
    pattern = rf"\G({_field_pattern(delimiter)}){_escape_regex_char(delimiter)}"
    return transform(
        regexp_extract_all(concat(record, lit(delimiter)), lit(pattern)), _unquote_field
    )


def _unquote_field(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def _record_pattern(delimiter: str) -> str:
    return f"{_field_pattern(delimiter)}(?:{_escape_regex_char(delimiter)}{_field_pattern(delimiter)})*+"


def _field_pattern(delimiter: str) -> str:
    return rf'(?>"(?>[^"]*)(?:""(?>[^"]*))*+"|[^"\r\n{_escape_regex_char(delimiter)}]*)'


def _escape_regex_char(char: str) -> str:
    return rf"\x{{{ord(char):x}}}"
