from datetime import date

import pytest

from stowline.models import facts, queries
from stowline.plans import load, modelling
from stowline.plans.modelling import Model
from stowline.plans.scripts import run_script
from stowline.spec import EVENTS
from tests.support import (
    bag,
    make_event,
    make_events_df,
    list_files_recursively,
    get_final_plan,
    count_spark_jobs,
    values,
)

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
ACTIVITY = [
    ("ann", "owner", "Acme", "2024-03-01 08:00"),
    ("ann", "owner", "Acme", "2024-03-01 09:00"),
    ("bob", "owner", "Acme", "2024-03-01 10:00"),
    ("ann", "guest", "Bolt", "2024-03-01 11:00"),
    (None, None, "Bolt", "2024-03-01 12:00"),
    ("cy", "guest", None, "2024-03-01 13:00"),
    ("di", "guest", "none", "2024-03-01 14:00"),
    ("ed", "guest", "Acme", "2024-03-02 00:00"),
    ("flo", "guest", "Acme", None),
]


@pytest.fixture
def events(spark):
    columns = ("username", "user_type", "organization_name", "received_at")
    return make_events_df(
        spark, [make_event(**dict(zip(columns, row, strict=True))) for row in ACTIVITY]
    )


def test_facts_count_activities_and_distinguish_null_from_none_string(events):
    assert bag(facts.fact_events(events)) == bag(
        [
            (FIRST, "Acme", "owner", 6, 4, 2, 2),
            (FIRST, "Acme", "owner", 6, 4, 2, 2),
            (FIRST, "Bolt", "guest", 6, 4, 2, 3),
            (FIRST, "Bolt", None, 6, 4, 2, 1),
            (FIRST, None, "guest", 6, 4, 1, 3),
            (FIRST, "none", "guest", 6, 4, 1, 3),
            (SECOND, "Acme", "guest", 1, 1, 1, 1),
            (None, "Acme", "guest", None, None, None, None),
        ]
    )


def test_read_facts_sorts_by_day_with_nulls_last(warehouse, events):
    modelling.rebuild_facts(warehouse, events)
    days = [
        row.received_at
        for row in modelling.read_facts(warehouse, in_order=True).collect()
    ]
    assert days == [FIRST] * 6 + [SECOND, None]
    assert "Exchange" not in get_final_plan(modelling.read_facts(warehouse))


def test_snapshot_facts_are_sorted_by_day(spark, odd_snapshot):
    days = [
        row.received_at
        for row in queries.facts_in_day_order(spark, odd_snapshot).collect()
    ]
    assert days == sorted(days, key=lambda day: day or date.max) and days[-1] is None


def test_refresh_resyncs_facts_after_master_or_facts_change(spark, warehouse, events):
    master = load.final_table(warehouse, EVENTS)
    fact_table = warehouse.table(modelling.FACT_TABLE)
    master.append(events)
    modelling.refresh_facts(warehouse)
    master.append(make_events_df(spark, [make_event(received_at="2024-03-07 10:00")]))
    run_script(
        warehouse, "DELETE FROM staging.raw_events WHERE username IN ('ed', 'flo')"
    )
    run_script(warehouse, "DELETE FROM modelled.fact_events WHERE user_type = 'owner'")
    modelling.refresh_facts(warehouse)
    assert bag(fact_table.read()) == bag(facts.fact_events(master.read()))
    assert count_spark_jobs(spark, lambda: modelling.refresh_facts(warehouse)) == 0


def test_refresh_rewrites_only_day_partitions_in_delta(spark, warehouse, events):
    master = load.final_table(warehouse, EVENTS)
    fact_table = warehouse.table(modelling.FACT_TABLE)
    master.upsert(events, EVENTS.key)
    modelling.rebuild_facts(warehouse)
    files_before = list_files_recursively(fact_table.folder)
    warehouse.table(EVENTS.table).replace(
        make_events_df(spark, [make_event(received_at="2024-03-02 00:00")])
    )
    modelling.merge_and_refresh_facts(warehouse)
    assert {
        path.split("/")[0]
        for path in files_before - list_files_recursively(fact_table.folder)
    } == {"received_at__day=2024-03-02"}
    assert bag(fact_table.read()) == bag(facts.fact_events(master.read()))


def test_failing_model_aborts_run_and_leaves_its_table_unchanged(warehouse):
    def make_models(initial_value, second_sql):
        return [
            Model("one", f"SELECT {initial_value} AS n"),
            Model("two", second_sql),
            Model("three", "FROM {modelled.one}"),
        ]

    modelling.run_models(
        warehouse, make_models(1, "SELECT n + 1 AS n FROM {modelled.one}")
    )
    failing_sql = "SELECT if(n > 0, raise_error('broken'), n) AS n FROM {modelled.one}"
    with pytest.raises(Exception, match="broken"):
        modelling.run_models(warehouse, make_models(5, failing_sql))
    stored_values = [
        values(warehouse.table(f"modelled.{name}").read(), "n")
        for name in ("one", "two", "three")
    ]
    assert stored_values == [[5], [2], [1]]
