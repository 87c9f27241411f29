"""Lossless schema migration for tables whose spec has changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, length, lit

from stowline.plans.load import final_table, get_partitioning
from stowline.sources.warehouse import TableMetadata, Warehouse
from stowline.spec import SpecError, TableSpec, get_max_lengths


def migrate(warehouse: Warehouse, spec: TableSpec) -> bool:
    """Migrate the target table to the spec's schema, length limits and partitioning. Return whether it changed.

    Appending columns rewrites no files, and the new columns are null in existing rows. Other schema or partitioning
    changes rewrite the table. A lossy migration is rejected before any write, and a failed one changes nothing.
    """
    table = final_table(warehouse, spec)
    metadata = table.shape
    max_lengths = get_max_lengths(spec.fields)
    current_columns, target_columns = (
        [(column.name, column.dataType) for column in schema]
        for schema in (metadata.schema, spec.schema)
    )
    partitioning = get_partitioning(spec) or (
        metadata.slicing
        if metadata.slicing and metadata.slicing.column in spec.names
        else None
    )
    if (current_columns, metadata.slicing, metadata.notes.get("limits", {})) == (
        target_columns,
        partitioning,
        max_lengths,
    ):
        return False

    df = table.read()
    _check_no_data_loss(df, metadata, spec)
    with table.transaction() as txn:
        if (
            current_columns == target_columns[: len(current_columns)]
            and partitioning == metadata.slicing
        ):
            txn.add_columns(spec.schema.fields[len(current_columns) :])
            txn.annotate(limits=max_lengths)
        else:
            cast_columns = (
                (col(name) if name in df.columns else lit(None)).cast(dtype)
                for name, dtype in target_columns
            )
            txn.replace(
                df.select(*cast_columns).toDF(*spec.names),
                partitioning,
                limits=max_lengths,
            )
    return True


def _check_no_data_loss(
    df: DataFrame, metadata: TableMetadata, spec: TableSpec
) -> None:
    """Raise ``SpecError`` if the migration would lose data. Takes one scan, or none for purely additive changes."""
    loss_conditions: dict[str, Column] = {}
    for column in metadata.schema:
        value = col(column.name)
        if column.name not in spec.names:
            loss_conditions[f"dropping {column.name}"] = value.isNotNull()
            continue
        field = spec.field(column.name)
        if field.type != column.dataType:
            round_tripped = value.try_cast(field.type).try_cast(column.dataType)
            loss_conditions[f"making {field.name} {field.type.simpleString()}"] = (
                ~round_tripped.eqNullSafe(value)
            )
        if field.limit is not None and field.limit < metadata.notes.get(
            "limits", {}
        ).get(field.name, float("inf")):
            loss_conditions[f"limiting {field.name} to {field.limit}"] = (
                length(value.cast("string")) > field.limit
            )
    if loss_conditions:
        counts = df.agg(*map(count_if, loss_conditions.values())).first()
        if errors := [
            f"{change} would lose {count} values"
            for change, count in zip(loss_conditions, counts)
            if count
        ]:
            raise SpecError(f"{spec.final_table}: {'; '.join(errors)}")
