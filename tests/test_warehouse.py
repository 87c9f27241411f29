import time
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, upper, when

from stowline.operators.upsert import (
    get_latest_records,
    get_latest_records_by_partition,
)
from stowline.plans.repair import compact
from stowline.sources import storage
from stowline.sources.warehouse import MissingTableError, Slicing, Warehouse
from tests.support import (
    at,
    bag,
    list_files_recursively,
    get_final_plan,
    frame,
    count_spark_jobs,
    land,
    values,
)

SCHEMA = "k int, v string, t timestamp_ntz"
MON = at("2024-03-04 10:00")
TUE = at("2024-03-05 10:00")
WED = at("2024-03-06 10:00")
ROWS = [(1, "a", MON), (1, "b", TUE), (2, "c", WED), (None, "d", None)]
parametrize_slicing = pytest.mark.parametrize(
    "slicing", [None, Slicing("t"), Slicing("k", 3)], ids=["whole", "days", "buckets"]
)


@pytest.fixture
def filled(spark, warehouse):
    def populate_table(partitioning):
        table = warehouse.table("shop.items")
        table.replace(frame(spark, ROWS, SCHEMA), partitioning)
        return table

    return populate_table


def reload_table(warehouse):
    """Return the table from a new Warehouse instance, as a fresh session would see it."""
    return Warehouse(warehouse.spark, warehouse.root).table("shop.items")


@parametrize_slicing
def test_upsert_replaces_all_matching_rows_and_appends_null_keys(
    spark, warehouse, filled, slicing
):
    table = filled(slicing)
    delta = [(1, "x", WED), (3, "y", None), (3, "y", None), (None, "z", MON)]
    table.upsert(frame(spark, delta, SCHEMA), "k")
    assert bag(table.read()) == bag(ROWS[2:] + delta)
    table.upsert(frame(spark, delta, SCHEMA), "k")
    assert bag(reload_table(warehouse).read()) == bag(ROWS[2:] + delta + delta[3:])
    assert reload_table(warehouse).slicing == slicing


def test_upsert_with_same_load_id_is_idempotent(spark, filled):
    table = filled(Slicing("t"))
    for _ in range(2):
        table.upsert(
            frame(spark, [(7, "x", MON), (8, "y", None)], SCHEMA), "t", "nightly"
        )
    assert values(table.read(), "v") == ["b", "c", "d", "x", "y"]


def test_upsert_rewrites_only_affected_day_partitions(spark, filled):
    table = filled(Slicing("t"))
    table.append(frame(spark, [(4, "streamed", MON), (5, "kept", TUE)], SCHEMA))
    files_before = list_files_recursively(table.folder)
    assert table.upsert(frame(spark, [(9, "x", MON), (9, "y", None)], SCHEMA), "t") == {
        "2024-03-04",
        None,
    }
    assert {
        path.split("/")[0]
        for path in files_before - list_files_recursively(table.folder)
    } == {"t__day=2024-03-04"}
    assert values(table.read(), "v") == ["b", "c", "d", "kept", "x", "y"]


def test_upsert_too_large_to_broadcast_shuffles_each_row_once(
    spark, filled, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = filled(Slicing("t"))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_final_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table.upsert(
        frame(
            spark, [(5, "early", MON), (6, "late", MON), (7, "timeless", None)], SCHEMA
        ),
        "t",
        rank="v",
    )
    assert values(table.read(), "v") == ["b", "c", "d", "late", "timeless"]
    # Expect one shuffle for rows with non-null keys and one for rows with null keys.
    assert [plan.count("Exchange ") for plan in plans] == [2] and "Join" not in plans[0]


@parametrize_slicing
def test_null_rank_replaces_existing_rows_but_ranks_last_in_delta(
    spark, filled, slicing
):
    table = filled(slicing)
    delta = [
        (1, None, MON),
        (2, None, MON),
        (2, "x", MON),
        (2, "x", MON),
        (None, None, MON),
    ]
    table.upsert(frame(spark, delta, SCHEMA), "k", rank="v")
    assert bag(table.read()) == bag(ROWS[3:] + delta[2:])


@pytest.mark.parametrize("hot_key", [0, None])
def test_upsert_distributes_large_partitions_and_hot_keys_across_tasks(
    spark, settings, hot_key
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 7001)
    df = spark.range(40_000, numPartitions=8).select(
        "id", key.alias("key"), (col("id") % 5 > 0).alias("rank")
    )
    df = df.withColumn("slice", col("key") > 6900)
    latest_df = get_latest_records_by_partition(
        df, "key", "rank", "slice", rows_per_part=1000
    )
    actual = latest_df.withColumn("task", spark_partition_id()).toArrow()
    assert bag(actual.drop_columns("task")) == bag(
        get_latest_records(df, "key", "rank")
    )
    assert max(bag(actual.select(["task"])).values()) <= 5000


def test_upsert_does_not_write_lower_ranked_rows_to_any_partition(spark, filled):
    table = filled(Slicing("t"))
    table.upsert(
        frame(spark, [(1, "early", MON), (1, "late", WED)], SCHEMA), "k", rank="v"
    )
    assert values(table.read(), "v") == ["c", "d", "late"]


@parametrize_slicing
def test_delete_can_permanently_empty_partitions(spark, warehouse, filled, slicing):
    table = filled(slicing)
    table.delete(frame(spark, [(1,), (1,), (None,)], "k int"))
    assert values(table.read(), "v") == ["c", "d"]
    table.delete(frame(spark, [("d",)], "v string"))
    assert values(reload_table(warehouse).read(), "v") == ["c"]
    table.delete(frame(spark, [(2,)], "k int"))
    assert table.read().isEmpty()


@parametrize_slicing
def test_replace_overwrites_all_existing_rows(spark, filled, slicing):
    table = filled(slicing)
    table.append(frame(spark, ROWS, SCHEMA))
    table.replace(frame(spark, ROWS[:1], SCHEMA), slicing)
    assert bag(table.read()) == bag(ROWS[:1])
    table.replace(frame(spark, [], SCHEMA), slicing)
    assert table.read().isEmpty()


@parametrize_slicing
def test_replace_can_change_schema_and_partitioning(spark, warehouse, filled, slicing):
    table = filled(slicing)
    table.replace(table.read().select(upper("v").alias("w"), "t"), Slicing("t"))
    assert (
        values(table.read(), "w")
        == values(reload_table(warehouse).read(), "w")
        == ["A", "B", "C", "D"]
    )


def test_append_keeps_duplicate_rows_but_is_idempotent_per_load_id(spark, filled):
    table = filled(None)
    for load_id in ("first", "first", "second", None):
        table.append(frame(spark, ROWS[:1], SCHEMA).select("t", "v", "k"), load_id)
    assert bag(table.read()) == bag(ROWS + ROWS[:1] * 3)
    assert table.has_load("first") and not table.has_load("third")


@pytest.mark.parametrize("slicing", [None, Slicing("t")], ids=["whole", "days"])
def test_failed_write_leaves_table_unchanged(spark, filled, slicing):
    table = filled(slicing)
    df = frame(spark, ROWS, SCHEMA).repartition(4)
    failing_df = df.withColumn(
        "v", when(col("v") == "c", raise_error("poisoned")).otherwise("new")
    )
    writes = [
        lambda: table.replace(failing_df, slicing),
        lambda: table.replace(failing_df.drop("k")),
        lambda: table.append(failing_df),
        lambda: table.upsert(failing_df, "t"),
    ]
    for write in writes:
        with pytest.raises(Exception, match="poisoned"):
            write()
        assert bag(table.read()) == bag(ROWS)


class SimulatedCrash(BaseException):
    """Simulate a process crash: nothing the writer does afterwards is persisted to disk."""


def inject_move_failure(patch, fail_at, error_type):
    call_counter = count()
    original_move = storage.move

    def move_or_fail(*args):
        call_index = next(call_counter)
        if call_index == fail_at or (
            call_index > fail_at and error_type is SimulatedCrash
        ):
            raise error_type
        original_move(*args)

    patch.setattr(storage, "move", move_or_fail)


WRITE_OPERATIONS = {
    "delete": (
        lambda table, make_df: table.delete(make_df([(1, "", None)]).select("k")),
        ROWS[2:],
    ),
    "upsert": (
        lambda table, make_df: table.upsert(make_df([(1, "new", WED)]), "k"),
        [*ROWS[2:], (1, "new", WED)],
    ),
    "replace": (
        lambda table, make_df: table.replace(make_df(ROWS[2:3]), Slicing("k", 2)),
        ROWS[2:3],
    ),
}


@pytest.mark.parametrize("name", WRITE_OPERATIONS)
def test_write_rolls_back_on_failure_at_any_step(
    spark, warehouse, filled, monkeypatch, name
):
    write, expected_rows = WRITE_OPERATIONS[name]
    table = filled(Slicing("t"))
    table.append(frame(spark, ROWS[:1], SCHEMA))
    files_before = list_files_recursively(table.folder)
    for step in count():
        try:
            with monkeypatch.context() as patch:
                inject_move_failure(patch, step, OSError)
                write(table, lambda rows: frame(spark, rows, SCHEMA))
            break
        except OSError:
            assert list_files_recursively(table.folder) == files_before
            assert bag(reload_table(warehouse).read()) == bag(ROWS + ROWS[:1])
    assert step >= 4 and bag(reload_table(warehouse).read()) == bag(expected_rows)


@pytest.mark.parametrize("name", WRITE_OPERATIONS)
def test_write_is_atomic_when_writer_crashes_at_any_step(
    spark, warehouse, filled, monkeypatch, name
):
    write, expected_rows = WRITE_OPERATIONS[name]
    for step in count():
        table = filled(Slicing("t"))
        table.append(frame(spark, ROWS[:1], SCHEMA))
        try:
            with monkeypatch.context() as patch:
                inject_move_failure(patch, step, SimulatedCrash)
                write(table, lambda rows: frame(spark, rows, SCHEMA))
            break
        except SimulatedCrash:
            assert bag(reload_table(warehouse).read()) == bag(
                expected_rows if step else ROWS + ROWS[:1]
            )
    assert step >= 4


def test_transaction_changes_are_isolated_until_commit(spark, warehouse, filled):
    table = filled(Slicing("t"))
    delta_df = frame(spark, [(5, "e", MON), (6, "f", TUE)], SCHEMA)
    with warehouse.transaction() as txn:
        staged_table = txn.table(table.name)
        staged_table.upsert(delta_df, "k")
        staged_table.delete(frame(spark, [(1,), (6,)], "k int"))
        txn.table("shop.log").append(staged_table.read())
        assert values(staged_table.read(), "v") == ["c", "d", "e"]
        assert (
            bag(table.read()) == bag(ROWS) and not warehouse.table("shop.log").exists()
        )
    assert (
        values(table.read(), "v")
        == values(warehouse.table("shop.log").read(), "v")
        == ["c", "d", "e"]
    )
    assert not list_files_recursively(f"{warehouse.root}/_staging")


def test_rows_move_between_tables_when_warehouse_path_has_glob_characters(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "ware [1] {a,b} 100% é"))
    warehouse.table("shop.items").replace(frame(spark, ROWS, SCHEMA), Slicing("t"))
    with warehouse.transaction() as txn:
        moved_df = txn.table("shop.items").read().where("k = 1")
        txn.table("shop.moved").append(moved_df)
        txn.table("shop.items").delete(moved_df.select("k"))
    assert bag(warehouse.table("shop.moved").read()) == bag(ROWS[:2])
    assert bag(warehouse.table("shop.items").read()) == bag(ROWS[2:])


def test_small_upsert_rewrites_few_files_of_hash_partitioned_table(
    spark, warehouse, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "50"})
    table = warehouse.table("shop.items")
    table.replace(spark.range(2000).withColumn("v", lit("old")), Slicing("id", 4))
    files_before = list_files_recursively(table.folder)
    table.upsert(spark.range(0, 2000, 400).withColumn("v", lit("new")), "id")
    assert (
        len(files_before) > 40
        and len(files_before - list_files_recursively(table.folder)) <= 5
    )
    assert bag(table.read().groupBy("v").count()) == bag([("old", 1995), ("new", 5)])


@pytest.mark.parametrize("slicing", [None, Slicing("t")], ids=["whole", "days"])
def test_compaction_preserves_rows_without_a_job_per_partition(
    spark, warehouse, filled, slicing
):
    table = filled(slicing)
    df = frame(spark, [(key, "x", WED) for key in range(30)], SCHEMA)
    table.append_in_groups(df, "streamed", col("k"))
    assert len(table.partitions()) > 30
    assert count_spark_jobs(spark, lambda: compact(table, Slicing("t"))) <= 3
    assert bag(reload_table(warehouse).read()) == bag(ROWS) + bag(df)
    assert len(table.partitions()) == len(ROWS) and not table.scattered_slices()


def test_long_running_session_sees_partitions_written_by_another_session(
    spark, warehouse, filled
):
    table = filled(Slicing("t"))
    reload_table(warehouse).upsert(
        frame(spark, [(5, "theirs", at("2024-03-08 09:00"))], SCHEMA), "t"
    )
    table.upsert(frame(spark, [(6, "ours", at("2024-03-08 10:00"))], SCHEMA), "t")
    assert values(table.read(), "v") == ["a", "b", "c", "d", "ours", "theirs"]


def test_read_prunes_unselected_partitions(filled):
    assert values(filled(Slicing("t")).read(["2024-03-05", None]), "v") == ["b", "d"]


def test_sql_resolves_table_placeholders_and_preserves_other_braces(warehouse, filled):
    filled(None)
    assert bag(
        warehouse.sql("SELECT *, '{x}' FROM {shop.items} WHERE v RLIKE '^a{1}$'")
    ) == bag([(*ROWS[0], "{x}")])


def test_write_rejects_directory_not_managed_by_warehouse(spark, warehouse):
    land(warehouse.root, {"shop/theirs/notes.txt": "mine"})
    table = warehouse.table("shop.theirs")
    for write in (table.append, table.replace):
        with pytest.raises(ValueError, match="not the warehouse table"):
            write(frame(spark, ROWS, SCHEMA))
    assert list_files_recursively(table.folder) == {"notes.txt"}


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("shop.absent").read()


def test_writes_do_not_modify_session_config(spark, filled):
    conf_before = spark.conf.getAll
    filled(Slicing("t"))
    assert spark.conf.getAll == conf_before
