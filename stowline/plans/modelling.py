"""Jobs that build the tables in the ``modelled`` namespace. A failed build leaves the existing table unchanged."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from stowline import models
from stowline.models import accounts, facts, sketches
from stowline.operators.joins import join_on
from stowline.plans.load import LoadReport, final_table, import_sources, merge_delta
from stowline.scratch import cached
from stowline.sources.warehouse import Slicing, Table, Warehouse
from stowline.spec import DEFAULT_BUCKETS, EVENTS

FACT_TABLE = "modelled.fact_events"
ACCOUNT_STATES_TABLE = "modelled.account_states"
USER_SKETCHES_TABLE = "modelled.daily_user_sketches"
BUNDLED_MODELS = Path(models.__file__).parent / "sql"

_DAILY_PARTITIONING = Slicing("received_at")


class Model(NamedTuple):
    """A query materialized as ``modelled.<name>``. See :meth:`Warehouse.sql` for how to reference tables."""

    name: str
    sql: str


def load_and_model(
    warehouse: Warehouse,
    spec_folder: str | Path,
    raw_folder: str,
    day: str | date | None = None,
    *,
    single_delta: bool = False,
) -> list[LoadReport]:
    """Run the main batch pipeline: load every dataset, in full or for one day, then refresh the fact table."""
    reports = import_sources(
        warehouse, spec_folder, raw_folder, day, single_delta=single_delta
    )
    refresh_facts(warehouse)
    return reports


def rebuild_facts(warehouse: Warehouse, events_df: DataFrame | None = None) -> None:
    """Rebuild the fact table from ``events_df`` (default: the master table), as ordered daily partitions."""
    properties = {}
    if events_df is None:
        master = final_table(warehouse, EVENTS)
        properties["sources"], events_df = (
            list(master.versions().items()),
            master.read(),
        )
    with warehouse.table(FACT_TABLE).transaction() as txn:
        txn.replace(facts.fact_events(events_df), _DAILY_PARTITIONING)
        if properties:
            txn.annotate(**properties, results=list(txn.versions().items()))


def refresh_facts(warehouse: Warehouse) -> None:
    """Like :func:`rebuild_facts`, but recompute only the days that have changed. No measure spans multiple days.

    The fact table's metadata records the partition versions of both tables, so changes by any writer are detected.
    """
    master = final_table(warehouse, EVENTS)
    fact_table = warehouse.table(FACT_TABLE)
    properties = fact_table.shape.notes if fact_table.exists() else {}
    if master.slicing != _DAILY_PARTITIONING or "sources" not in properties:
        rebuild_facts(warehouse)
        return
    source_versions = master.versions()
    version_pairs = (
        (properties["sources"], source_versions),
        (properties["results"], fact_table.versions()),
    )
    if changed_days := {
        day
        for recorded, current in version_pairs
        for day, _ in dict(recorded).items() ^ current.items()
    }:
        with fact_table.transaction() as txn:
            txn.replace_slices(
                facts.fact_events(master.read(changed_days)), changed_days
            )
            txn.annotate(
                sources=list(source_versions.items()),
                results=list(txn.versions().items()),
            )


def read_facts(warehouse: Warehouse, *, in_order: bool = False) -> DataFrame:
    """Read the fact table, which is partitioned by day. With ``in_order``, sort the result by day, nulls last."""
    facts_df = warehouse.table(FACT_TABLE).read()
    # Scan order is deterministic, so a retried task assigns the same IDs to its rows.
    return (
        facts.sort_by_day(facts_df, monotonically_increasing_id())
        if in_order
        else facts_df
    )


def merge_and_refresh_facts(warehouse: Warehouse) -> None:
    """Upsert the staged events delta, then recompute the facts for the affected days only."""
    merge_delta(warehouse, EVENTS)
    refresh_facts(warehouse)


def read_models(folder: str | Path) -> list[Model]:
    """Read a folder's ``.sql`` models in file name order, stripping any numeric ordering prefix from their names."""
    paths = sorted(path for path in Path(folder).iterdir() if path.suffix == ".sql")
    return [
        Model(re.sub(r"^\d+_", "", path.stem), path.read_text(encoding="utf-8"))
        for path in paths
    ]


def run_models(warehouse: Warehouse, ordered_models: Iterable[Model]) -> None:
    """Materialize the models in order, so that later ones can read earlier ones. A failure stops the run."""
    for model in ordered_models:
        warehouse.table(f"modelled.{model.name}").replace(warehouse.sql(model.sql))


def merge_account_states(
    warehouse: Warehouse, events_df: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Merge events into each account's stored state without rereading earlier events. The merge is idempotent."""
    table = warehouse.table(ACCOUNT_STATES_TABLE)
    incoming_df = accounts.account_states(events_df)
    if not table.exists():
        table.replace(incoming_df, Slicing("id", num_buckets))
        return table
    with cached(incoming_df):
        ids_df = incoming_df.select("id")
        existing_df = join_on(table.read_near(ids_df), ids_df, ["id"], "semi")
        with cached(
            accounts.get_latest_states(existing_df.unionByName(incoming_df))
        ) as merged_df:
            table.put(merged_df, ["id"])
    return table


def store_user_sketches(warehouse: Warehouse, events_df: DataFrame) -> Table:
    """Overwrite the daily user sketches used by :func:`stowline.models.sketches.unique_user_rollup`."""
    table = warehouse.table(USER_SKETCHES_TABLE)
    table.replace(sketches.daily_user_sketches(events_df), Slicing("event_day"))
    return table
