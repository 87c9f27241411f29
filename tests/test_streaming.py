"""Test streaming queries with incremental input, restarts between batches and failures during commits."""

import json
import os
import random
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when
from pyspark.sql.streaming import DataStreamReader

from stowline.plans.load import final_table
from stowline.plans.repair import retry_dead_letters
from stowline.sources import landing, messages
from stowline.sources import queries as source_queries
from stowline.sources.expected import JSON_DECODE
from stowline.sources.warehouse import Table
from stowline.spec import EVENTS, STREAMED_EVENTS
from stowline.streaming import accounts, counts, queries
from stowline.streaming.commits import Progress
from stowline.streaming.ingest import BATCH_CONSUMER, CONSUMER, PRODUCER, Ingest
from stowline.streaming.queue import MessageQueue
from stowline.streaming.upsert import upsert_files
from stowline.streaming.watch import WatchedFolder
from tests.support import (
    at,
    bag,
    run_duckdb_query,
    make_event,
    make_events_df,
    list_files_recursively,
    count_spark_jobs,
    land,
    read_snapshot_rows,
    values,
)

NUM_BATCHES = 3


def decoded(stream_df):
    return messages.parse_valid_events(stream_df, STREAMED_EVENTS.fields)


def land_files_in_batches(landing_dir, snapshot):
    """Write the event files in shuffled batches, setting each file's modification time to its ``landed_at``."""
    files = read_snapshot_rows(snapshot, "event_files")
    random.Random(6).shuffle(files)
    for batch_index in range(NUM_BATCHES):
        for file in files[batch_index::NUM_BATCHES]:
            land(landing_dir, {file["file_path"]: file["file_text"]})
            os.utime(
                Path(landing_dir) / file["file_path"],
                (file["landed_at"].timestamp(),) * 2,
            )
        yield batch_index


def test_running_ingest_picks_up_new_files_and_flushes_partial_group(
    warehouse, tmp_path
):
    ingest = Ingest(
        warehouse,
        STREAMED_EVENTS,
        land(tmp_path / "in", {"a.json": [make_event("early")]}),
        str(tmp_path / "w"),
    )

    def wait_for_ids(expected_ids):
        deadline = time.monotonic() + 90
        while values(ingest.target.read(), "id") != expected_ids:
            assert time.monotonic() < deadline and all(
                query.isActive for query in active_queries
            )
            time.sleep(0.3)

    active_queries = [
        ingest.start(PRODUCER, 0.2),
        ingest.start(BATCH_CONSUMER, 0.2, group_size=5),
    ]
    try:
        wait_for_ids(["early"])
        land(tmp_path / "in", {"sub/b.tmp": make_event("late")})
        (tmp_path / "in/sub/b.tmp").rename(tmp_path / "in/sub/b.json")
        wait_for_ids(["early", "late"])
    finally:
        for query in active_queries:
            query.stop()


def test_drain_ingests_hidden_files_when_no_other_files_exist(warehouse, tmp_path):
    files = {
        "_a.json": [make_event("a")],
        "_sub/b.json": make_event("b"),
        "c:d.json": [make_event("c")],
        ".empty.json": "",
    }
    files |= {
        f"day {number}/deep/.{number}.json": make_event("deep") for number in range(12)
    }
    ingest = Ingest(
        warehouse, STREAMED_EVENTS, land(tmp_path / "in", files), str(tmp_path / "work")
    )
    for _ in range(2):
        ingest.drain()
    assert values(ingest.target.read(), "id") == ["a", "b", "c"] + ["deep"] * 12
    assert values(ingest.receipts.read(), "file_path") == sorted(files)


def test_watcher_polls_for_hidden_files_and_stops_if_polling_fails(
    spark, warehouse, tmp_path, monkeypatch
):
    audit_table = warehouse.table("audit.noticed")
    folder = WatchedFolder(spark, str(tmp_path / "in"), sweep_seconds=0.2)
    query = folder.log_arrivals(
        audit_table, Progress(str(tmp_path / "checkpoint"), 0.2)
    )
    try:
        land(folder.path, {"_late.json": "[]"})
        deadline = time.monotonic() + 90
        while not audit_table.partitions():
            assert time.monotonic() < deadline
            time.sleep(0.3)
        monkeypatch.setattr(landing, "passed_over", None)
        with pytest.raises(TypeError):
            query.awaitTermination(90)
    finally:
        query.stop()
    assert values(audit_table.read(), "file_path") == ["_late.json"]


@pytest.mark.parametrize(
    "attempts",
    [
        [(CONSUMER, 5), (BATCH_CONSUMER, 5)],
        [(BATCH_CONSUMER, 5), (BATCH_CONSUMER, 100)],
    ],
)
def test_replay_with_different_role_or_group_size_writes_no_duplicates(
    warehouse, tmp_path, monkeypatch, attempts
):
    records = [
        make_event(f"a{number:02}", f"2024-03-0{1 + number % 3} 08:00:00")
        for number in range(12)
    ]
    ingest = Ingest(
        warehouse,
        STREAMED_EVENTS,
        land(tmp_path / "in", {"a.json": records}),
        str(tmp_path / "work"),
    )
    ingest.start(PRODUCER).awaitTermination()
    (first_role, first_size), (retry_role, retry_size) = attempts
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("stowline.streaming.consumer.gathered", None)
        ingest.start(first_role, group_size=first_size).awaitTermination()
    assert ingest.target.read().count() == 12
    ingest.start(retry_role, group_size=retry_size).awaitTermination()
    assert values(ingest.target.read(), "id") == [record["id"] for record in records]


def test_job_count_is_independent_of_group_count(spark, odd_snapshot):
    consume = partial(queries.stream_consume_batched, spark, odd_snapshot)
    assert count_spark_jobs(spark, partial(consume, 999)) == count_spark_jobs(
        spark, partial(consume, 9)
    )


def test_upsert_into_streamed_master_rewrites_only_affected_day_partition(
    spark, warehouse, tmp_path
):
    records = [make_event("old", f"2024-03-0{day} 08:00:00") for day in (1, 2, 3)]
    Ingest(
        warehouse,
        STREAMED_EVENTS,
        land(tmp_path / "in", {"a.json": records}),
        str(tmp_path / "work"),
    ).drain()
    master = final_table(warehouse, EVENTS)
    files_before = list_files_recursively(master.folder)
    master.upsert(
        make_events_df(spark, [make_event("new", "2024-03-02 08:00:00")]), EVENTS.key
    )
    assert {
        path.split("/")[0]
        for path in files_before ^ list_files_recursively(master.folder)
    } == {"received_at__day=2024-03-02"}
    assert values(master.read(), "id") == ["new", "old", "old"]


def test_producer_rejects_archive_inside_watched_folder(warehouse, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        Ingest(warehouse, STREAMED_EVENTS, str(tmp_path), str(tmp_path / "work")).start(
            PRODUCER
        )


def test_entire_backlog_is_upserted_in_one_micro_batch(
    warehouse, tmp_path, monkeypatch
):
    original_option = DataStreamReader.option

    def force_file_limit_to_one(reader, name, value):
        return original_option(
            reader, name, 1 if name == "maxFilesPerTrigger" else value
        )

    monkeypatch.setattr(DataStreamReader, "option", force_file_limit_to_one)
    names = ["_a", "b", "c"]
    backlog = {
        f"{name}.json": [make_event(name, f"2024-03-01 08:00:0{second}")]
        for second, name in enumerate(names)
    }
    query = upsert_files(
        warehouse,
        EVENTS,
        land(tmp_path / "landing", backlog),
        Progress(str(tmp_path / "checkpoint")),
    )
    query.awaitTermination()
    assert values(final_table(warehouse, EVENTS).read(), "id") == names
    assert {progress["batchId"] for progress in query.recentProgress} == {0}


def test_dead_letter_retry_is_idempotent_after_interruption(
    warehouse, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    records = [
        make_event("fine"),
        make_event("long", username="x" * 101),
        make_event("untimed", "soon"),
    ]
    ingest = Ingest(
        warehouse,
        STREAMED_EVENTS,
        land(tmp_path / "in", {"a.json": records}),
        str(tmp_path / "work"),
    )
    ingest.drain()
    widened_spec = replace(
        STREAMED_EVENTS,
        fields=tuple(replace(field, limit=None) for field in STREAMED_EVENTS.fields),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "delete", raise_interrupted)
        retry_dead_letters(warehouse, widened_spec)
    for _ in range(2):
        retry_dead_letters(warehouse, widened_spec)
    assert values(ingest.target.read(), "id") == ["fine", "long"]
    assert values(ingest.dead_letters.read(), "reason") == ["bad_timestamp"]


def test_short_lived_accounts_avoids_join_explosion_on_hot_key(spark):
    event_type = (
        when(col("id") < 3000, "user_removed")
        .otherwise("user_added")
        .alias("event_type")
    )
    received_at = expr(
        "TIMESTAMP_NTZ '2024-03-10 01:59:59' + id * INTERVAL 1 MILLISECOND"
    ).alias("received_at")
    events_df = spark.range(6000).select(
        lit("busy").alias("id"), event_type, received_at
    )
    pairs_df = accounts._find_short_lived_accounts(events_df, events_df)
    assert pairs_df.isEmpty()
    joins = [
        line
        for line in pairs_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .splitlines()
        if "Inner" in line
    ]
    assert len(joins) == 1 and "prefix" in joins[0] and "added_at" not in joins[0]


def test_batched_query_writes_all_valid_messages_in_multiple_commits(spark, snapshot):
    df = queries.stream_consume_batched(spark, snapshot)
    assert bag(df.drop("commit_no")) == bag(run_duckdb_query(snapshot, JSON_DECODE))
    assert df.select("commit_no").distinct().count() > 1


def test_published_message_bodies_match_source_file_elements(spark, snapshot):
    expected = {}
    for file in read_snapshot_rows(snapshot, "event_files"):
        try:
            payload = (
                json.loads(file["file_text"])
                if file["file_path"].endswith(".json")
                else None
            )
        except ValueError:
            continue
        for position, element in enumerate(
            {list: payload, dict: [payload]}.get(type(payload), []), 1
        ):
            account_id = element.get("id") if isinstance(element, dict) else None
            expected[file["file_path"], position] = (
                element,
                len(element) if isinstance(element, dict) else None,
                account_id,
            )
    rows = queries.stream_publish(spark, snapshot).collect()
    assert len(rows) == len(expected)
    assert {
        row[:2]: (json.loads(row.body), row.key_count, row.id) for row in rows
    } == expected


def test_replayed_events_round_trip_through_json(spark, snapshot):
    encoded_df = source_queries.json_encode(spark, snapshot)
    assert bag(encoded_df.drop("body")) == bag(
        run_duckdb_query(snapshot, "SELECT * FROM raw_events")
    )
    for body, received_at in encoded_df.select("body", "received_at").collect():
        assert "\n" not in body and list(json.loads(body)) == EVENTS.names
        assert json.loads(body)["received_at"] == (
            received_at and received_at.isoformat(" ", "microseconds")
        )


def test_message_ids_are_unique_across_replays(spark, tmp_path):
    queue = MessageQueue(spark, str(tmp_path / "queue"))
    for num_events in (6, 0, 6):
        queue.replay(
            make_events_df(spark, [make_event()] * num_events).repartition(3),
            source="master",
        )
    assert queue.read().agg(count("*"), count_distinct("message_id")).first() == (
        12,
        12,
    )
