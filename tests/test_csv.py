"""Test CSV loads against a reference parser and check that exports round-trip. All records are synthetic."""

import csv
import io
import random
import re
from dataclasses import replace
from pathlib import Path

import pytest

from stowline.plans import export, load, queries
from stowline.sources import delimited
from stowline.spec import EVENTS
from tests.support import (
    at,
    bag,
    make_event,
    make_events_df,
    land,
    read_snapshot_rows,
    values,
)

FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'


def parse_valid_records(text):
    """Parse CSV text into typed records, returning an empty list if any record is invalid."""
    if not re.fullmatch(rf"{FIELD_PATTERN}((,|\r?\n){FIELD_PATTERN})*", text):
        return []
    records = list(csv.reader(io.StringIO(text, newline="")))[1:]
    for record in records:
        if len(record) != 8 or any(
            len(cell) > field.limit
            for cell, field in zip(record[:7], EVENTS.fields[:7], strict=True)
        ):
            return []
        if not re.fullmatch(
            r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", record[7]
        ):
            return []
    try:
        return [
            (*(cell or None for cell in record[:7]), at(record[7] or None))
            for record in records
        ]
    except ValueError:
        return []


def read_master_and_extracts(snapshot):
    csv_files = sorted(
        read_snapshot_rows(snapshot, "event_csv_files"),
        key=lambda file: file["file_path"],
    )
    master_rows = [
        tuple(row.values()) for row in read_snapshot_rows(snapshot, "raw_events")
    ]
    return master_rows, [parse_valid_records(file["file_text"]) for file in csv_files]


def test_bulk_load_appends_valid_files(spark, snapshot):
    master_rows, extracts = read_master_and_extracts(snapshot)
    assert bag(queries.csv_bulk_load(spark, snapshot)) == bag(
        master_rows + [row for rows in extracts for row in rows]
    )


def test_load_matches_sequential_file_upserts(spark, snapshot):
    master_rows, extracts = read_master_and_extracts(snapshot)
    for rows in extracts:
        upsert_keys = {row[7] for row in rows} - {None}
        master_rows = [row for row in master_rows if row[7] not in upsert_keys] + rows
    assert bag(queries.load_csv_to_table(spark, snapshot)) == bag(master_rows)


def test_loads_single_file_and_raises_on_missing_file(warehouse, tmp_path):
    land(
        tmp_path,
        {"one.csv": "any,header\n007,,,,,,,\n", "two.csv": "h\nother,,,,,,,\n"},
    )
    with pytest.raises(FileNotFoundError):
        load.load_csv(warehouse, EVENTS, str(tmp_path / "absent.csv"))
    load.load_csv(warehouse, EVENTS, str(tmp_path / "one.csv"))
    assert values(warehouse.table(EVENTS.table).read(), "id") == ["007"]
    assert values(warehouse.table(EVENTS.master).read(), "id") == ["007"]


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_export_round_trips(spark, warehouse, tmp_path, delimiter):
    rng = random.Random(2)

    def random_text():
        return (
            "".join(
                rng.choices(
                    [*" \t\"\\,;|#\r\na0é🌱'\x00\ufeff", "\r\n", "None"],
                    k=rng.randrange(4),
                )
            )
            or None
        )

    events = [
        {**{name: random_text() for name in EVENTS.names}, "received_at": None}
        for _ in range(1500)
    ]
    events += [
        dict.fromkeys(EVENTS.names),
        make_event(received_at="2024-03-10 02:30:00.000001"),
    ]
    events_df = make_events_df(spark, events)
    export_dir = str(tmp_path / "export")
    delimited.write_csv(events_df, export_dir, delimiter)
    assert bag(delimited.read_csv(spark, export_dir, EVENTS.schema, delimiter)) == bag(
        events_df
    )
    assert (
        load.append_csv(
            warehouse, replace(EVENTS, delimiter=delimiter), export_dir
        ).rejected_files
        == 0
    )
    assert bag(warehouse.table(EVENTS.master).read()) == bag(events_df)


def test_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        delimited.write_csv(
            make_events_df(spark, [make_event()]), land(tmp_path, {"keep.txt": "kept"})
        )


def test_extract_writes_header_and_microsecond_timestamps(warehouse, tmp_path):
    records = [
        make_event("in", "2024-03-01T08:00:00.5", username='say "hi", ok'),
        make_event("out", "2024-03-05 08:00:00"),
    ]
    source_dir = land(
        tmp_path / "json",
        {"a.json": records, "b.json": [make_event(received_at="soon")]},
    )
    report = export.extract_to_csv(
        warehouse, EVENTS, source_dir, str(tmp_path / "csv"), "2024-03-01"
    )
    lines = {
        line
        for path in (tmp_path / "csv").glob("*.csv")
        for line in path.read_text().splitlines()
    }
    expected_line = (
        'in,user_changed,"say ""hi"", ok",,member,Acme,,2024-03-01 08:00:00.500000'
    )
    assert lines == {",".join(EVENTS.names), expected_line}
    assert (report.sound_files, report.rejected_files) == (1, 1)


def test_report_preserves_row_order_across_part_files(
    spark, settings, odd_snapshot, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events_df = spark.read.parquet(f"{odd_snapshot}/raw_events.parquet")
    report_df = export.export_activity_report(events_df, str(tmp_path / "report"))
    paths = sorted(Path(tmp_path / "report").glob("*.csv"))
    buffers = (io.StringIO(path.read_bytes().decode(), newline="") for path in paths)
    assert len(paths) > 1
    assert [
        int(row["row_no"]) for buffer in buffers for row in csv.DictReader(buffer)
    ] == list(range(1, report_df.count() + 1))
