"""Repair and maintenance jobs for master tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from stowline.models.accounts import is_removal
from stowline.operators.rows import gathered
from stowline.plans.load import final_table
from stowline.scratch import cached, checkpointed
from stowline.sources import messages
from stowline.sources.warehouse import Slicing, Table, Warehouse
from stowline.spec import TableSpec

# Written in place of null by loaders that convert every value to a string.
NULL_PLACEHOLDERS = ("", "None")


def deduplicate(master: Table) -> DataFrame:
    """Convert null placeholders to null and remove duplicate rows.

    Return the distinct rows, each with its original occurrence count in ``copies``.
    """
    df = master.read()
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    normalized_df = df.withColumns(
        {
            name: when(~col(name).isin(*NULL_PLACEHOLDERS), col(name))
            for name in string_columns
        }
    )
    # Checkpoint the counts, as they cannot be recomputed once the master table is overwritten.
    counts_df = checkpointed(
        normalized_df.groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    master.replace(counts_df.drop("copies"), master.slicing, **master.shape.notes)
    return counts_df


def delete_removed_accounts(master: Table, events_df: DataFrame) -> None:
    """Delete the full history of every account that has a removal event in ``events_df``."""
    master.delete(events_df.where(is_removal()).select("id"))


def compact(table: Table, partitioning: Slicing | None = None) -> None:
    """Compact the small files left by appends and upserts, optionally applying a new ``partitioning``.

    If a partitioned table keeps its partitioning, only partitions with files from multiple writes are rewritten.
    Drain and stop the table's streams first.
    """
    metadata = table.shape
    if metadata.slicing is None or partitioning not in (None, metadata.slicing):
        table.replace(
            table.read() if partitioning else gathered(table.read()),
            partitioning,
            **metadata.notes,
        )
    elif fragmented_partitions := table.scattered_slices():
        table.replace_slices(table.read(fragmented_partitions), fragmented_partitions)


def expire_and_upsert(
    master: Table, delta_df: DataFrame, key: str, is_expired: Column, load_id: str
) -> None:
    """Delete the rows matching ``is_expired`` and upsert ``delta_df`` by ``key`` in a single transaction."""
    with master.transaction() as txn:
        txn.edit(
            lambda df: df.where(is_expired),
            lambda df: df.where(~is_expired.eqNullSafe(True)),
        )
        txn.delete(delta_df.select(key))
        txn.append(delta_df, load_id)


def retry_dead_letters(warehouse: Warehouse, spec: TableSpec) -> None:
    """Move dead letters that are valid under ``spec`` (usually widened) into its table. Stop the consumer first."""
    with warehouse.transaction() as txn:
        dead_letter_table = txn.table(spec.audit_table("dead_letters"))
        with cached(
            messages.parse_valid_events(
                dead_letter_table.read().select("message_id", "body"), spec.fields
            )
        ) as valid_df:
            final_table(txn, spec).append(valid_df)
            dead_letter_table.delete(valid_df.select("message_id"))
