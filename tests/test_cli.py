import pytest

from stowline import cli
from stowline.plans.modelling import FACT_TABLE
from stowline.session import generate_unique_name
from stowline.spec import BUNDLED_SPECS, EVENTS
from tests.support import make_event, list_files_recursively, land, values


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "Warehouse", lambda *_: warehouse)
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", warehouse.root], spark
    )


@pytest.fixture
def raw(tmp_path):
    return land(
        tmp_path / "raw",
        {"events/a.json": [make_event("a"), make_event("b", "2024-03-05 08:00:00")]},
    )


def read_master_ids(warehouse):
    return values(warehouse.table(EVENTS.master).read(), "id")


def test_batch_commands(run, warehouse, raw, capsys):
    assert run("load", "--raw", raw, "--day", "2024-03-01") == 0
    assert (read_master_ids(warehouse), warehouse.table(FACT_TABLE).read().count()) == (
        ["a"],
        1,
    )
    assert run("backfill", "--raw", raw, "2024-03-05", "2024-03-05") == 0
    assert run("load-new", "--raw", raw) == 0
    assert run("model") == 0
    assert (read_master_ids(warehouse), warehouse.table(FACT_TABLE).read().count()) == (
        ["a", "b"],
        2,
    )
    assert (
        run(
            "sql",
            "SELECT concat('rows=', count(*)) FROM {modelled.activity_by_dimension}",
        )
        == 0
    )
    assert "rows=6" in capsys.readouterr().out


def test_csv_and_database_commands(run, warehouse, raw, tmp_path, monkeypatch, capsys):
    assert run("extract", "--raw", raw, tmp_path / "extract") == 0
    assert run("load-csv", tmp_path / "extract") == 0
    assert run("export", EVENTS.master, tmp_path / "export") == 0
    assert run("load-csv", tmp_path / "export", "--append") == 0
    assert read_master_ids(warehouse) == ["a", "a", "b", "b"]
    assert run("deduplicate", EVENTS.master) == 0
    monkeypatch.setenv(
        "STOWLINE_JDBC_URL",
        f"jdbc:derby:memory:{generate_unique_name('test')};create=true",
    )
    assert run("deliver", "events") == 0
    assert "events: 2 rows" in capsys.readouterr().out


def test_stream_commands(run, warehouse, raw, tmp_path):
    assert (
        run("stream-upsert", "--raw", raw, "--checkpoint", tmp_path / "checkpoint") == 0
    )
    for role in ("producer", "consumer"):
        assert (
            run(
                "stream",
                role,
                "--landing",
                f"{raw}/events",
                "--work",
                tmp_path / "work",
            )
            == 0
        )
    assert run("retry") == 0
    assert run("compact", EVENTS.master) == 0
    assert read_master_ids(warehouse) == ["a", "a", "b", "b"]
    assert not list_files_recursively(raw)


def test_migrate_and_script_commands(run, warehouse, tmp_path, capsys):
    evolved_spec_path = BUNDLED_SPECS / "examples" / "events_with_billing.yaml"
    assert run("migrate") == run("migrate", "--spec", evolved_spec_path) == 0
    land(
        tmp_path,
        {
            "fill.sql": "INSERT INTO staging.raw_events (id, sso) VALUES ('a', true), ('b', false);"
        },
    )
    assert (
        run(
            "sql",
            "DELETE FROM staging.raw_events WHERE sso",
            "--file",
            tmp_path / "fill.sql",
        )
        == 0
    )
    assert run("sql", "TRUNCATE staging.raw_events", "DROP TABLE staging.absent") == 1
    assert (
        read_master_ids(warehouse) == ["b"]
        and "statement 2 failed" in capsys.readouterr().err
    )


def test_validate_fails_on_invalid_file(spark, raw, capsys):
    assert cli.main(["validate", "--raw", raw], spark) == 0
    assert (
        cli.main(["validate", "--raw", land(raw, {"events/cut.json": "["})], spark) == 1
    )
    assert "cut.json" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, odd_snapshot, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "column_profile",
                odd_snapshot,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 16


def test_invalid_arguments_print_error_messages(run, raw, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("load", "--raw", raw, "--day", "1 March")
    assert (
        run("load-csv", tmp_path / "absent.csv")
        == run("export", "no.table", tmp_path / "out")
        == 1
    )
    stderr = capsys.readouterr().err
    assert "YYYY-MM-DD" in stderr and "absent.csv does not exist" in stderr
