"""Strict (RFC 8259) JSON parsing with Spark's built-in parser.

``from_json`` alone is lossy, and too permissive for a load that must reject malformed input:

* It ignores anything after the first value. The text is therefore parsed as the first element of an array whose
  second element is a *sentinel* derived from the text's hash, which only matches after exactly one complete value.
* It reformats numbers as doubles (``1.10`` becomes ``1.1``). Where needed, numbers are encoded as *tagged* strings
  and restored verbatim. The tag is also derived from the text's hash, to avoid collisions with real strings.
* It does not distinguish the string ``"17"`` from the number ``17``. Where needed, a *masked* copy of the text with
  all strings emptied is also parsed, in which the first character of a value identifies its type.

Typical input needs neither tagging nor masking and is parsed only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    element_at,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from stowline.functions.binding import let_bind
from stowline.functions.times import TIMESTAMP_FORMAT

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_NEXT_STRING = rf'\G((?>[^"]*)){_STRING}'
_NEXT_NUMBER = rf'\G((?:(?>[^-"0123456789]+)|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
# Short decimals such as 12.5 or 19.99, which round-trip through a double unchanged.
_STABLE_FRACTION = r"[1-9]\d{0,3}+\.(?:\d?[1-9]|0)(?![\deE])"
# Any other decimal, exponent or -0 within an array, excluding timestamp seconds. False positives only cost time.
_MAYBE_REFORMATTED_PATTERN = (
    rf"[:,\[](?<!\d:)\s*+(?=[-\d])(?:-0|-?+(?!{_STABLE_FRACTION})\d++[.eE])"
)
# Values in which from_json may have reformatted a number: nested values, 0 (from -0), doubles and overflows.
_REFORMATTED_VALUE_PATTERN = r'\A(?:[\[{]|0\z|-?\d++\.\d|"-?Infinity)'

_STRING_TYPE = StringType()


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single valid JSON value."""
    return _parse_with_sentinel(
        text, _STRING_TYPE, '"?"', lambda sentinel: sentinel
    ).isNotNull()


def is_json_object(text: Column) -> Column:
    """Check whether the text is a JSON object, assuming it is valid JSON."""
    return text.rlike(r"\A\s*+\{")


def record(text: Column, names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct of strings, or return null if the text is not a JSON object.

    Strings are decoded, null or missing fields become null, and other values are returned as JSON text. For
    duplicate keys, the last value is used.
    """
    lossless = let_bind(
        _parse_record(_tag_numbers(text), names),
        lambda tagged: _untag_fields(tagged, names, _number_tag(text)),
    )
    return let_bind(
        _parse_record(text, names),
        lambda parsed: when(_has_reformatted_values(parsed, names), lossless).otherwise(
            parsed
        ),
    )


def records(text: Column, names: Sequence[str]) -> Column:
    """Parse each array element as in :func:`record`, or return null if the text is not an array of objects."""
    tagged = _parse_records(_tag_numbers(text), names)
    lossless = let_bind(
        _number_tag(text),
        lambda tag: transform(tagged, lambda fields: _untag_fields(fields, names, tag)),
    )
    return let_bind(
        _parse_records(text, names),
        lambda parsed: when(
            exists(parsed, lambda fields: _has_reformatted_values(fields, names)),
            lossless,
        ).otherwise(parsed),
    )


def elements(text: Column) -> Column:
    """Return each array element as JSON text, or null if the text is not a JSON array."""

    def serialize_element(tag: Column, value: Column, masked_value: Column) -> Column:
        quoted = regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")
        return (
            when(value.isNull(), "null")
            .when(masked_value == "", quoted)
            .otherwise(_untag(value, tag))
        )

    def serialize_elements(values: Column) -> Column:
        # A value starting with a brace is an object, unless some string starts with a literal or escaped brace.
        is_ambiguous = (
            text.contains('"{')
            | text.contains('"\\u007')
            | exists(values, lambda x: ~x.startswith("{"))
        )
        masked_values = when(is_ambiguous, _parse_array(_mask_strings(text))).otherwise(
            array()
        )
        return let_bind(
            _number_tag(text),
            lambda tag: zip_with(
                values,
                masked_values,
                lambda x, masked: serialize_element(tag, x, masked),
            ),
        )

    return let_bind(
        _parse_array(
            when(text.rlike(_MAYBE_REFORMATTED_PATTERN), _tag_numbers(text)).otherwise(
                text
            )
        ),
        serialize_elements,
    )


def member_types(text: Column) -> Column:
    """Return ``field_name`` and ``json_type`` per distinct top-level key, or null if the text is not a JSON object."""

    def infer_field_types(members: Column) -> Column:
        def describe_field(key: Column) -> Column:
            masked_value = element_at(
                members["outlines"], array_position(members["keys"], key).cast("int")
            )
            return struct(
                key.alias("field_name"),
                _infer_json_type(masked_value).alias("json_type"),
            )

        return transform(array_distinct(members["keys"]), describe_field)

    # Reverse both arrays so that array_position finds the last occurrence of a duplicate key.
    keys = reverse(
        map_keys(
            _parse_with_sentinel(
                text,
                MapType(_STRING_TYPE, _STRING_TYPE),
                '{"":"?"}',
                lambda sentinel: sentinel[""],
            )[0]
        )
    )
    masked_values = reverse(
        map_values(from_json(_mask_strings(text), MapType(_STRING_TYPE, _STRING_TYPE)))
    )
    return let_bind(
        struct(keys.alias("keys"), masked_values.alias("outlines")), infer_field_types
    )


def encode(names: Sequence[str]) -> Column:
    """Serialize the named columns as a single-line JSON object, preserving nulls and microsecond precision."""
    return to_json(
        struct(*names),
        {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT},
    )


def _infer_json_type(masked_value: Column) -> Column:
    return (
        when(masked_value.isNull(), "null")
        .when(masked_value == "", "string")
        .when(masked_value.isin("true", "false"), "boolean")
        .when(masked_value.startswith("["), "array")
        .when(masked_value.startswith("{"), "object")
        .otherwise("number")
    )


def _parse_record(text: Column, names: Sequence[str]) -> Column:
    return _parse_with_sentinel(
        text,
        _string_schema(names),
        f'{{"{names[0]}":"?"}}',
        lambda sentinel: sentinel[names[0]],
    )[0]


def _parse_records(text: Column, names: Sequence[str]) -> Column:
    schema = ArrayType(_string_schema(names))
    first_field = names[0]
    parsed = _parse_with_sentinel(
        text,
        schema,
        f'[{{"{first_field}":"?"}}]',
        lambda sentinel: get(sentinel, 0)[first_field],
    )[0]
    return let_bind(parsed, lambda structs: when(forall(structs, isnotnull), structs))


def _parse_array(text: Column) -> Column:
    return _parse_with_sentinel(
        text, ArrayType(_STRING_TYPE), '["?"]', lambda sentinel: get(sentinel, 0)
    )[0]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, _STRING_TYPE) for name in names])


def _parse_with_sentinel(
    text: Column,
    schema: DataType,
    sentinel_template: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Return ``[parsed value, sentinel]``, or null if the text is not exactly one value matching the schema.

    ``sentinel_template`` is a JSON value matching the schema, with ``?`` as the placeholder for the sentinel.
    """
    prefix, suffix = sentinel_template.split("?")

    def parse(raw_json: Column) -> Column:
        sentinel = xxhash64(raw_json).cast("string")
        wrapped = concat(
            lit("["), raw_json, lit(f",{prefix}"), sentinel, lit(f"{suffix}]")
        )
        parsed = from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
        return let_bind(
            parsed, lambda pair: when(get_sentinel(get(pair, 1)) == sentinel, pair)
        )

    return let_bind(text, parse)


def _mask_strings(text: Column) -> Column:
    return regexp_replace(text, _NEXT_STRING, '$1""')


def _has_reformatted_values(fields: Column, names: Sequence[str]) -> Column:
    return exists(
        array(*(fields[name] for name in names)),
        lambda value: value.rlike(_REFORMATTED_VALUE_PATTERN),
    )


def _number_tag(text: Column) -> Column:
    return concat(lit("number:"), xxhash64(text).cast("string"), lit(":"))


def _tag_numbers(text: Column) -> Column:
    return regexp_replace(
        text, _NEXT_NUMBER, concat(lit('$1"'), _number_tag(text), lit('$2"'))
    )


def _untag_fields(fields: Column, names: Sequence[str], tag: Column) -> Column:
    values = transform(
        array(*(fields[name] for name in names)), lambda value: _untag(value, tag)
    )
    return let_bind(
        values,
        lambda untagged: struct(
            *(untagged[i].alias(name) for i, name in enumerate(names))
        ),
    )


def _untag(value: Column, tag: Column) -> Column:
    tag_pattern = concat(lit(r"\A"), tag, lit('|"'), tag, lit('([^"]*)"'))
    return when(
        value.contains(tag), regexp_replace(value, tag_pattern, "$1")
    ).otherwise(value)
