"""Test batch jobs on small input folders. The malformed files are synthetic."""

import os
from dataclasses import replace
from datetime import date

import pytest

from stowline import snapshot as snapshots
from stowline.plans import backfill, daily_runs, load, modelling
from stowline.sources import files, landing
from stowline.sources.warehouse import Slicing, Table
from stowline.spec import BUNDLED_SPECS, EVENTS, ORGANIZATIONS, SpecError
from tests.support import (
    at,
    bag,
    make_event,
    make_events_df,
    list_files_recursively,
    get_final_plan,
    frame,
    land,
    values,
)

BATCH_SPECS_DIR = BUNDLED_SPECS / "batch"


def read_column_values(warehouse, table, column="id"):
    return values(warehouse.table(table).read(), column)


def test_invalid_files_are_fully_rejected_and_reported(warehouse, tmp_path):
    raw_files = {
        "events/good.json": [make_event("kept")],
        "events/long.json": [make_event("lost"), make_event(username="x" * 101)],
        "events/cut.json": '[{"id": "lost"',
        "events/empty.json": "",
        "events/latin.json": b'[{"id": "caf\xe9"}]',
        "events/lone.json": make_event("lost"),
        "events/sub/deep.json": [make_event("unseen")],
    }
    reports = load.import_sources(
        warehouse, BATCH_SPECS_DIR, land(tmp_path / "raw", raw_files)
    )
    assert reports == [
        load.LoadReport(EVENTS.table, 1, 5),
        load.LoadReport(ORGANIZATIONS.table, 0, 0),
    ]
    assert read_column_values(warehouse, EVENTS.master) == ["kept"]
    assert dict(
        warehouse.table(load.REJECTED_FILES_TABLE)
        .read()
        .select("file_path", "verdict")
        .collect()
    ) == {
        "long.json": "bad_values",
        "cut.json": "malformed",
        "empty.json": "malformed",
        "latin.json": "malformed",
        "lone.json": "wrong_shape",
    }


def test_missing_input_is_noop_and_empty_day_truncates_only_delta_table(
    warehouse, tmp_path
):
    raw_files = {
        "events/a.json": [make_event("a")],
        "events/b.json": [make_event("b")],
        "orgs/all.json": [{"organization_key": "k"}],
    }
    raw_dir = land(tmp_path / "raw", raw_files)
    load.import_sources(warehouse, BATCH_SPECS_DIR, raw_dir)
    load.import_sources(warehouse, BATCH_SPECS_DIR, str(tmp_path / "absent"))
    assert (
        read_column_values(warehouse, EVENTS.table),
        read_column_values(warehouse, EVENTS.master),
    ) == (["a", "b"], ["b"])
    load.import_sources(warehouse, BATCH_SPECS_DIR, raw_dir, "2030-01-01")
    assert (
        read_column_values(warehouse, EVENTS.table),
        read_column_values(warehouse, EVENTS.master),
    ) == ([], ["b"])
    assert read_column_values(warehouse, ORGANIZATIONS.table, "organization_key") == [
        "k"
    ]


def test_invalid_date_or_spec_fails_before_any_write(warehouse, tmp_path):
    raw_dir = land(
        tmp_path / "raw", {"events/a.json": [make_event()], "orgs/a.json": [{}]}
    )
    specs = {
        f"{mode}.yaml": (BUNDLED_SPECS / mode / "events.yaml").read_text()
        for mode in ("batch", "stream")
    }
    with pytest.raises(ValueError, match="day"):
        modelling.load_and_model(warehouse, BATCH_SPECS_DIR, raw_dir, "2024-02-30")
    with pytest.raises(SpecError, match="load_prefix"):
        modelling.load_and_model(warehouse, land(tmp_path / "specs", specs), raw_dir)
    assert not list_files_recursively(warehouse.root)


@pytest.mark.parametrize("key", ["received_at", "id"])
def test_backfill_resumes_and_audit_log_reconciles(spark, warehouse, tmp_path, key):
    spec = replace(EVENTS, key=key)
    days = [f"2024-03-0{day} 00:00:00" for day in (1, 2, 4, 5)]
    raw_files = {
        "a.json": [make_event("x", day) for day in days] + [make_event("x", None)],
        "b.json": [make_event("y", days[1])] * 2,
    }
    files_df = landing.read_folder(spark, land(tmp_path / "raw", raw_files))
    master = load.final_table(warehouse, spec)
    master.append(
        make_events_df(spark, [make_event("x", days[0]), make_event("z", days[0])])
    )

    assert (
        backfill.backfill(
            warehouse, spec, files_df, "2024-03-01", "2024-03-04", max_days=1
        ).count()
        == 1
    )
    for _ in range(2):
        audit_log_df = backfill.backfill(
            warehouse, spec, files_df, "2024-03-01", "2024-03-04"
        )
    expected = {
        "received_at": [(1, 2, 1, 1), (3, 0, 2, 3), (0, 0, 0, 3), (1, 0, 1, 4)],
        "id": [(1, 1, 1, 2), (3, 1, 3, 4), (0, 0, 0, 4), (1, 1, 1, 4)],
    }
    assert [tuple(row)[1:] for row in sorted(audit_log_df.collect())] == expected[key]
    assert master.read().count() == 4


def test_retried_backfill_audit_log_matches_uninterrupted_run(
    spark, warehouse, tmp_path, monkeypatch
):
    files_df = landing.read_folder(
        spark, land(tmp_path / "raw", {"a.json": [make_event("a"), make_event("b")]})
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "append", None)
        backfill.backfill(warehouse, EVENTS, files_df, "2024-03-01", "2024-03-01")
    assert read_column_values(warehouse, EVENTS.master) == []
    audit_log_df = backfill.backfill(
        warehouse, EVENTS, files_df, "2024-03-01", "2024-03-01"
    )
    assert bag(audit_log_df) == bag([(date(2024, 3, 1), 2, 0, 2, 2)])


def test_daily_load_validates_whole_files_and_filters_records_by_day(spark, tmp_path):
    other_day = "2024-03-09 08:00:00"
    raw_files = {
        "a.json": [make_event("in"), make_event("out", other_day)],
        "b.json": [make_event(), make_event("x" * 301, other_day)],
    }
    validated_df = files.validate_json_folder(
        spark, land(tmp_path, raw_files), EVENTS.fields
    )
    filtered_df = (
        files.filter_records_by_day(validated_df, EVENTS, date(2024, 3, 1))
        .orderBy("file_path")
        .select("verdict", "records.id")
    )
    assert filtered_df.collect() == [("sound", ["in"]), ("bad_values", ["a1"])]


def test_master_table_uses_bucket_count_from_spec(warehouse):
    assert load.final_table(
        warehouse, replace(EVENTS, key="id", buckets=4096)
    ).slicing == Slicing("id", 4096)


def test_reads_all_files_from_viewfs_mount(spark, tmp_path):
    land(tmp_path / "in", {"a.json": "[]", "_b.json": "[]"})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landed.link./raw", tmp_path.as_uri()
    )
    assert values(
        landing.read_batch_files(spark, "viewfs://landed/raw/in"), "file_path"
    ) == ["_b.json", "a.json"]


def test_rejects_folder_that_executors_cannot_list(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.odd.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.other.link./raw", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="cannot reach"):
        landing.read_folder(spark, "odd://other/raw")


def test_text_table_rows_match_with_and_without_repartitioning(
    spark, odd_snapshot, monkeypatch
):
    repartitioned_df = snapshots.read_text_table(spark, odd_snapshot, "event_files")
    monkeypatch.setattr(snapshots, "_ROW_GROUP_BYTES", 1)
    unshuffled_df = snapshots.read_text_table(spark, odd_snapshot, "event_files")
    assert "Exchange" in get_final_plan(
        repartitioned_df
    ) and "Exchange" not in get_final_plan(unshuffled_df)
    assert bag(repartitioned_df) == bag(unshuffled_df)


def test_daily_runs_process_files_exactly_once_after_interruption(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_daily_load(day, new_files):
        for name in new_files:
            noon = at(f"2024-04-0{day} 12:00+00:00").timestamp()
            os.utime(
                f"{land(tmp_path / 'raw', {name: new_files[name]})}/{name}",
                (noon, noon),
            )
        return daily_runs.load_new_files(
            warehouse, EVENTS, landing.read_folder(spark, str(tmp_path / "raw"))
        )

    def fail_on_run_files_append(table, *args, original_append=Table.append, **kwargs):
        if "run_files" in table.name:
            raise InterruptedError
        original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_run_files_append)
        run_daily_load(
            1, {"z.json": [make_event("first"), make_event("untimed", None)]}
        )
    run_daily_load(2, {"b.json": [make_event("held back")], "c.json": "["})
    assert (
        read_column_values(warehouse, EVENTS.master)
        == read_column_values(warehouse, EVENTS.table)
        == ["first", "untimed"]
    )
    run_daily_load(3, {"a.json": [make_event("third")]})
    assert bag(run_daily_load(4, {})) == bag(
        [
            (date(2024, 4, 1), "loaded", 1, 0, 0, 2, 2),
            (date(2024, 4, 2), "failed", 2, 1, 0, 0, 2),
            (date(2024, 4, 3), "loaded", 1, 0, 1, 1, 2),
        ]
    )
    assert read_column_values(warehouse, EVENTS.master) == ["third", "untimed"]


def test_file_table_round_trips_through_write_files(spark, odd_snapshot, tmp_path):
    files_df = spark.read.parquet(f"{odd_snapshot}/event_files.parquet")
    output_dir = str(tmp_path / "un packed [1]")
    landing.write_files(files_df, output_dir)
    assert bag(landing.read_folder(spark, output_dir), "file_path", "file_text") == bag(
        files_df, "file_path", "file_text"
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="no path below the folder"):
        landing.write_files(
            frame(spark, [("../out.json", "")], "file_path string, file_text string"),
            str(tmp_path / "in"),
        )
    assert not list_files_recursively(tmp_path)
