from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from stowline.functions import times
from stowline.functions.values import cast_to_field_type, is_castable
from stowline.spec import parse_spec
from tests.support import at, frame, values

CASES = {
    "varchar(3)": (
        {"007": "007", " a ": " a ", "🌱🌱🌱": "🌱🌱🌱", "": ""},
        ["abcd", "abc ", "abe\u0301"],
    ),
    "smallint": ({"-32768": -32768}, ["32768"]),
    "integer": (
        {"+7": 7, "007": 7, "-2147483648": -(2**31)},
        ["2147483648", "1.0", " 1", "1\n", "1e3", "٣", ""],
    ),
    "boolean": ({"true": True, "false": False}, ["True", "yes", "1"]),
    "numeric(8,2)": (
        {
            "2.675": Decimal("2.68"),
            "-0.005": Decimal("-0.01"),
            "999999.994": Decimal("999999.99"),
            "12": Decimal(12),
        },
        ["999999.995", "1e3", "1,5", ".", "NaN"],
    ),
    "double precision": ({"1e3": 1000.0, "-.5": -0.5}, ["1e999", "NaN", "1d"]),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2024-2-9", "2024-02-29 00:00:00"],
    ),
    "timestamp": (
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-03-01T08:00:00.5": datetime(2024, 3, 1, 8, 0, 0, 500_000),
            "2024-03-01 23:59:59.999999": datetime(2024, 3, 1, 23, 59, 59, 999_999),
        },
        [
            *[
                "2024-03-01",
                "2024-02-30 00:00:00",
                "2024-03-01 24:00:00",
                "2024-03-01 23:59:60",
                "0000-01-01 00:00:00",
            ],
            *[
                "2024-03-01 08:00:00Z",
                "2024-03-01 08:00:00.",
                "2024-03-01 08:00:00.1234567",
                "2024-03-01 08:00:00\n",
            ],
        ],
    ),
}


@pytest.mark.parametrize("declared", CASES)
def test_cast_accepts_only_strictly_formatted_values(spark, declared):
    valid, invalid = CASES[declared]
    (field,) = parse_spec(
        {"schema": "s", "table_name": "t", "columns": [{"name": "c", "type": declared}]}
    ).fields
    text_col = col("text")
    df = frame(spark, [(value,) for value in (*valid, *invalid, None)], "text string")
    assert dict(
        df.where(is_castable(text_col, field))
        .select(text_col, cast_to_field_type(text_col, field))
        .collect()
    ) == {**valid, None: None}
    assert set(values(df.where(~is_castable(text_col, field)), "text")) == set(invalid)


def test_is_within_day_includes_next_midnight_by_default(spark):
    timestamps = [
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00",
        "2024-03-02 00:00",
        "2024-03-02 00:00:00.000001",
        None,
    ]
    df = frame(
        spark, [(at(timestamp),) for timestamp in timestamps], "time timestamp_ntz"
    )
    in_closed_range = times.is_within_day(col("time"), date(2024, 3, 1))
    in_half_open_range = times.is_within_day(
        col("time"), date(2024, 3, 1), next_midnight=False
    )
    assert values(df.where(in_closed_range), "time") == [
        at(timestamps[1]),
        at(timestamps[2]),
    ]
    assert values(df.where(in_half_open_range), "time") == [at(timestamps[1])]


@pytest.mark.parametrize(
    "text", ["2024-02-30", "20240301", "2024-3-1", "2024-03-01 ", "", "2024-W10-1"]
)
def test_parse_day_rejects_invalid_date(text):
    with pytest.raises(ValueError):
        times.parse_day(text)
