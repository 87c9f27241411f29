from dataclasses import replace

import pytest
from pyspark.sql.types import IntegerType, LongType, ShortType

from stowline.plans import load
from stowline.plans.migration import migrate
from stowline.sources.warehouse import Slicing, Table
from stowline.spec import EVENTS, Field, SpecError
from tests.support import bag, make_event, make_events_df, list_files_recursively, land

EVOLVED_SPEC = replace(EVENTS, fields=(*EVENTS.fields, Field("seats", IntegerType())))


@pytest.fixture
def master(spark, warehouse):
    table = load.final_table(warehouse, EVENTS)
    table.append(make_events_df(spark, [make_event("007"), make_event("12", None)]))
    return table


def changed(column, **overrides):
    fields = (
        replace(field, **overrides) if field.name == column else field
        for field in EVENTS.fields
    )
    return replace(EVENTS, fields=tuple(fields))


def test_added_columns_default_to_null_without_rewriting_files(
    warehouse, master, tmp_path
):
    raw_dir = land(
        tmp_path / "raw",
        {"events/a.json": [make_event("new", "2024-03-02 08:00:00", seats=3)]},
    )
    with pytest.raises(SpecError, match="migrate"):
        load.import_dataset(warehouse, EVOLVED_SPEC, raw_dir)
    files_before = list_files_recursively(master.folder)
    assert [migrate(warehouse, EVOLVED_SPEC) for _ in range(2)] == [True, False]
    assert list_files_recursively(master.folder) == files_before
    load.import_dataset(warehouse, EVOLVED_SPEC, raw_dir)
    assert bag(master.read(), "id", "seats") == bag(
        [("007", None), ("12", None), ("new", 3)]
    )


def test_lossy_migration_fails_before_any_write(warehouse, master):
    files_before = list_files_recursively(warehouse.root)
    lossy_specs = [
        changed("username", name="login"),
        changed("id", type=LongType(), limit=None),
        changed("id", limit=2),
    ]
    for spec in lossy_specs:
        with pytest.raises(SpecError, match="would lose"):
            migrate(warehouse, spec)
    assert list_files_recursively(warehouse.root) == files_before


def test_lossless_migration_rewrites_table(warehouse, master):
    spec = replace(
        changed("plan_name", name="tier", type=ShortType(), limit=None),
        key="id",
        buckets=2,
    )
    assert migrate(warehouse, spec)
    assert (master.read().columns, master.slicing) == (spec.names, Slicing("id", 2))
    assert bag(master.read(), "id", "tier") == bag([("007", None), ("12", None)])


def test_failed_migration_leaves_schema_unchanged(warehouse, master, monkeypatch):
    monkeypatch.setattr(Table, "annotate", None)
    with pytest.raises(TypeError):
        migrate(warehouse, EVOLVED_SPEC)
    assert master.read().columns == EVENTS.names
