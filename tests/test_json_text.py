"""Test the JSON expressions against Python's strict parser, using synthetic inputs and fuzzed copies of them."""

import json
import random

import pytest
from pyspark.sql.functions import col, concat, lit, replace, size

from stowline.functions import json_text
from tests.support import frame

FIELD_NAMES = ["a", "b"]
JSON_TEXTS = [
    '[{"a": "x", "b": null}, {"b": "007", "c": [1, {"a": 2}]}]',
    '[{"a": 1.10, "b": -0}, {"a": 1e400, "b": 0.00001}, {"a": 12345678901234567890123, "b": true}]',
    '{"a": "first", "A": "other", "a": "last", "b": 1, "b": null}',
    '{"\\u0061": "\\"q\\" \\\\ \\n \\ud83c\\udf31 é 12.50, 3}", "b": {"x": [1.50, "2"]}}',
    '[null, "17", 17, "{}", {}, "", [], false, "a\\"b", 0.1000000000000000000001]',
    ' \r\n\t{"a": "1.50", "b": "", "": 2E+2} \n',
    '{"a": "0", "b": "number:5f0c7d1e9ab24368:7"}',
    *[
        '[{}, "{}"]',
        '[{}, "\\u007b}"]',
        '[{"a" : -0}]',
        '[{"a": [ 1.10]}]',
        '[{"a": [1,\n2e0]}]',
    ],
    *[
        "",
        " ",
        "null",
        "17",
        "-",
        '"x"',
        "[]",
        "{}",
        "[[]]",
        "[{},]",
        "[{}] x",
        "[{}][{}]",
        "{},{}",
        "[{}],[{}]",
    ],
    *[
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": "\\q"}',
        '{"a": "\n"}',
        "{1.5: 2}",
        "\ufeff[]",
    ],
    *[
        '{"a": 1} // note',
        '{"a": "x"}, {"a": "0"}] ',
        "[{}, null]",
        '[{"c": "\t"}]',
        '{"a": "x"}\x00',
    ],
]


class RawNumber(str):
    """A JSON number that preserves its source text."""

    def __eq__(self, other):
        return isinstance(other, RawNumber) and str(self) == str(other)


INVALID = object()
JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID


def assert_fields(actual, expected, text):
    for name in FIELD_NAMES:
        value = expected.get(name)
        if value is None or isinstance(value, str):
            # An unpaired surrogate cannot be encoded as UTF-8, so it is stored as a question mark.
            assert actual[name] == (
                None if value is None else value.encode(errors="replace").decode()
            ), text
        else:
            assert parse_json(actual[name]) == value, text


@pytest.fixture(scope="module")
def evaluate(spark):
    rng = random.Random(1)
    texts = list(JSON_TEXTS)
    for _ in range(4000):
        text = rng.choice(JSON_TEXTS[:6])
        offset = rng.randrange(len(text))
        texts.append(
            text[:offset]
            + rng.choice(["", *'[]{}",:\\.-e01 '])
            + text[offset + rng.choice([0, 1, 1, 3]) :]
        )
    df = frame(spark, [(text,) for text in texts], "text string")
    return lambda build_expr: [
        (text, parse_json(text), actual)
        for text, actual in df.select("text", build_expr(col("text"))).collect()
    ]


def test_is_json_accepts_only_complete_valid_documents(evaluate):
    for text, value, actual in evaluate(json_text.is_json):
        assert actual == (value is not INVALID), text


def test_record_keeps_last_raw_value_per_key(evaluate):
    for text, value, actual in evaluate(
        lambda column: json_text.record(column, FIELD_NAMES)
    ):
        assert (actual is not None) == isinstance(value, dict), text
        if actual is not None:
            assert_fields(actual, value, text)


def test_records_requires_array_of_objects(evaluate):
    for text, value, actual in evaluate(
        lambda column: json_text.records(column, FIELD_NAMES)
    ):
        assert (actual is not None) == (
            isinstance(value, list) and all(isinstance(item, dict) for item in value)
        ), text
        for fields, expected in (
            zip(actual, value, strict=True) if actual is not None else ()
        ):
            assert_fields(fields, expected, text)


def test_elements_preserves_types_and_values(evaluate):
    for text, value, actual in evaluate(json_text.elements):
        expected = value if isinstance(value, list) else None
        assert (
            None if actual is None else [parse_json(element) for element in actual]
        ) == expected, text


def test_short_decimals_round_trip_exactly(spark):
    fractions = ["0", *(f"{hundredths:02}".rstrip("0") for hundredths in range(1, 100))]
    element = replace(
        lit('{"a":[%s]}' % ",".join(f"N.{part}" for part in fractions)),
        lit("N"),
        col("id"),
    )
    df = spark.range(1, 10_000).select(element.alias("element"))
    parsed_element = json_text.elements(concat(lit("["), "element", lit("]")))[0]
    assert df.where(~parsed_element.eqNullSafe(col("element"))).isEmpty()


def test_member_types_distinguishes_numeric_strings_from_numbers(evaluate):
    for text, value, actual in evaluate(json_text.member_types):
        expected = (
            sorted(
                (key, JSON_TYPE_NAMES[type(member)]) for key, member in value.items()
            )
            if isinstance(value, dict)
            else None
        )
        assert (
            None if actual is None else sorted(map(tuple, actual))
        ) == expected, text


def test_large_documents_are_not_truncated(spark):
    value = '\\"x' * 300_000
    text = json.dumps([{"a": value, "b": 1.5}] + [{"a": "y"}] * 100_000)
    df = frame(spark, [(text,)], "text string")
    records = json_text.records(col("text"), FIELD_NAMES)
    elements = json_text.elements(col("text"))
    assert df.select(records[0], size(records), size(elements)).first() == (
        (value, "1.5"),
        100_001,
        100_001,
    )
