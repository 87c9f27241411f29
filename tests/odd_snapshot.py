"""Generate a small snapshot dense in nulls, duplicates, ties, boundary values and skewed keys.

All data is synthetic, including the deliberately malformed files and messages.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stowline.spec import EVENTS, ORGANIZATIONS

FILE_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("landed_at", pa.timestamp("us")),
        ("file_text", pa.string()),
    ]
)
MESSAGE_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "source_file": pa.string(),
        "published_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)
SCHEMAS = {
    "raw_events": to_arrow_schema(EVENTS.schema),
    "raw_events_delta": to_arrow_schema(EVENTS.schema),
    "raw_orgs": to_arrow_schema(ORGANIZATIONS.schema),
    "event_files": FILE_SCHEMA,
    "org_files": FILE_SCHEMA,
    "event_csv_files": FILE_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
}

_EDGE_CASE_STRINGS = [
    None,
    "",
    "none",
    "None",
    " pad ",
    'a"b',
    "a,b;c",
    "a\\",
    "a\nb",
    "a\r\nb",
    "o'c",
    "\u00e9",
    "e\u0301",
]
_EDGE_CASE_STRINGS += ["\uff5e", "🌱" * 100, "007", "#1"]
_ORGANIZATION_NAMES = [
    "Acme",
    "Acme",
    "Acme",
    "ACME ",
    "Acne",
    "Bolt",
    "Blot",
    "Cord",
    "Dune",
    "Dune Works",
    "x",
]
_DAYS = [
    "2023-12-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-03",
    "2024-03-10",
    "2024-03-17",
    "2024-03-26",
]
_DAYS += ["2024-03-27", "2024-03-28", "2024-04-02"]
_TIMES_OF_DAY = [
    "00:00:00",
    "00:00:00.000001",
    "02:00:00",
    "02:30:00",
    "03:00:00.000001",
    "12:00:00.500",
    "23:59:59.999999",
]
_MALFORMED_PAYLOADS = [
    "",
    " ",
    "[",
    "[{}] x",
    "{'id': 1}",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '[{}, null, "{}", 3, [1]]',
]


def write_edge_case_snapshot(folder, seed=7):
    rng = random.Random(seed)
    master_rows = [_random_event(rng) for _ in range(500)]
    tables = {
        "raw_events": master_rows + rng.choices(master_rows, k=60),
        "raw_events_delta": [_random_event(rng) for _ in range(25)]
        + rng.choices(master_rows, k=10) * 2,
        "raw_orgs": [_random_organization(rng) for _ in range(18)] * 2,
        "event_files": _generate_json_files(
            rng, _random_event, "username", "received_at"
        ),
        "org_files": _generate_json_files(
            rng, _random_organization, "organization_name", "created_at"
        ),
        "event_csv_files": _generate_csv_files(rng),
        "event_messages": _generate_messages(rng),
    }
    return write_snapshot(folder, tables)


def write_snapshot(folder, tables):
    """Write every snapshot table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _random_timestamp(rng):
    return (
        None
        if rng.random() < 0.08
        else datetime.fromisoformat(f"{rng.choice(_DAYS)} {rng.choice(_TIMES_OF_DAY)}")
    )


def _random_text(rng, typical_values):
    return rng.choice(_EDGE_CASE_STRINGS if rng.random() < 0.2 else typical_values)


def _random_event(rng):
    return {
        "id": _random_text(rng, ["hot"] * 20 + [f"u{i}" for i in range(40)]),
        "event_type": _random_text(
            rng, ["user_added", "user_changed", "user_changed", "user_removed"]
        ),
        "username": _random_text(rng, ["ann", "Ann", "bob", "cy"]),
        "user_email": _random_text(
            rng,
            [f"m{rng.randrange(2000)}@mail.test", f" M{rng.randrange(2000)}@mail.test"],
        ),
        "user_type": _random_text(rng, ["owner", "member"]),
        "organization_name": _random_text(rng, _ORGANIZATION_NAMES),
        "plan_name": _random_text(rng, ["team", None]),
        "received_at": _random_timestamp(rng),
    }


def _random_organization(rng):
    key = _random_text(rng, [f"k{i}" for i in range(60)])
    return {
        "organization_key": key,
        "organization_name": _random_text(rng, _ORGANIZATION_NAMES[2::2]),
        "created_at": _random_timestamp(rng),
    }


def _to_fuzzed_record(rng, row):
    """Convert a row to a JSON object with shuffled, missing or extra keys and a space or `T` timestamp separator."""
    items = [
        (
            key,
            value.isoformat(rng.choice(" T")) if isinstance(value, datetime) else value,
        )
        for key, value in row.items()
        if rng.random() > 0.01
    ]
    extra_fields = {
        "login_count": rng.choice([7, "-12", 0]),
        "sso": True,
        "seat_price": 4.5,
        "client": {"id": "inner"},
    }
    items += rng.sample(sorted(extra_fields.items()), rng.randrange(3))
    rng.shuffle(items)
    return dict(items)


def _dump_json(rng, value):
    return json.dumps(
        value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _build_file_rows(rng, contents_by_path):
    def random_landed_at():
        day = rng.choice(
            [
                "2024-03-10 02:30",
                "2024-03-29",
                "2024-03-30",
                "2024-03-31",
                "2024-04-01",
                "2024-04-02",
            ]
        )
        return datetime.fromisoformat(day) + timedelta(microseconds=rng.randrange(3))

    return [
        {
            "file_path": path,
            "landed_at": datetime(2024, 3, 30) if "bad" in path else random_landed_at(),
            "file_text": text,
        }
        for path, text in contents_by_path.items()
    ]


def _generate_json_files(rng, make_row, text_column, timestamp_column):
    def make_json_array(*extra_records):
        return _dump_json(
            rng,
            [
                *(
                    _to_fuzzed_record(rng, make_row(rng))
                    for _ in range(rng.randrange(1, 12))
                ),
                *extra_records,
            ],
        )

    paths = [f"page{i}.json" for i in range(14)]
    paths += [
        "a b+c%20.json",
        "g[1]{2}.json",
        "_early.json",
        ".dot.json",
        "_k=v.json",
        "UPPER.JSON",
        "notes.txt",
    ]
    paths += [
        "sub/deep/x.json",
        "day=1/x.json",
        "_sub/x.json",
        "folder.json/x.json",
        "at 10:30.json",
    ]
    contents = {path: make_json_array() for path in paths}
    contents |= {
        f"bad{i}.json": text for i, text in enumerate([*_MALFORMED_PAYLOADS, ""])
    }
    invalid_values = [
        {text_column: "x" * 101},
        {timestamp_column: "2024-02-30 00:00:00"},
        {timestamp_column: "2024-03-27"},
    ]
    contents |= {
        f"bad value {i}.json": make_json_array(
            {**_to_fuzzed_record(rng, make_row(rng)), **override}
        )
        for i, override in enumerate(invalid_values)
    }
    contents["bad lone.json"] = _dump_json(rng, _to_fuzzed_record(rng, make_row(rng)))
    contents["mild.json"] = make_json_array(
        {text_column: 1204, timestamp_column: ""}, {}
    )
    contents["page3 (copy).json"] = contents["sub/page3.json"] = contents["page3.json"]
    return _build_file_rows(rng, contents)


def _generate_csv_files(rng):
    def make_csv(num_rows):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows(
            [
                EVENTS.names[: rng.choice([3, 8])],
                *(_random_event(rng).values() for _ in range(num_rows)),
            ]
        )
        return buffer.getvalue()

    contents = {f"part{i}.csv": make_csv(i * 3) for i in range(6)}
    contents |= {
        "sub/other.txt": make_csv(4),
        "_open.csv": make_csv(3).rstrip("\r\n"),
        "empty.csv": "",
    }
    invalid_lines = [
        "\n",
        "a,b\n",
        'a"b,,,,,,,\n',
        '"a"b,,,,,,,\n',
        '"open,,,,,,,\n',
        ",,,,,,,soon\n",
        ",,,,,,,,\n",
    ]
    return _build_file_rows(
        rng,
        contents
        | {f"bad{i}.csv": make_csv(2) + line for i, line in enumerate(invalid_lines)},
    )


def _generate_messages(rng):
    bodies = [
        _dump_json(rng, _to_fuzzed_record(rng, _random_event(rng))) for _ in range(300)
    ]
    overrides = [
        {"username": "x" * 101, "received_at": "soon"},
        {"received_at": ""},
        {"id": "x" * 301},
        {"id": 1204},
    ]
    bodies += [
        _dump_json(rng, {**_to_fuzzed_record(rng, _random_event(rng)), **override})
        for override in overrides
    ] + _MALFORMED_PAYLOADS
    bodies += rng.choices(bodies, k=40)
    message_ids = rng.sample(range(-100, 10**12), len(bodies))
    return [
        {
            "message_id": message_id,
            "source_file": rng.choice([None, "push.json"]),
            "published_at": _random_timestamp(rng),
            "body": body,
        }
        for message_id, body in zip(message_ids, bodies, strict=True)
    ]
