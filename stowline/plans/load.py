"""Spec-driven batch loads from landed files into staging tables.

A load has two steps. *Staging* parses all of a dataset's files in one pass, rejects invalid files entirely and
overwrites the spec's table with the rest. *Merging* upserts that table into the master table, if the spec names one.
Each step is atomic, so an interrupted load can simply be rerun.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, current_timestamp, lit

from stowline.functions.times import parse_day
from stowline.operators.rows import gathered
from stowline.scratch import cached
from stowline.session import run_concurrently
from stowline.sources import files, landing
from stowline.sources.warehouse import Slicing, Table, Warehouse
from stowline.spec import SpecError, TableSpec, read_specs, get_max_lengths

log = logging.getLogger(__name__)

REJECTED_FILES_TABLE = "audit.rejected_files"


@dataclass(frozen=True)
class LoadReport:
    """Counts of valid and rejected files for a dataset."""

    table: str
    sound_files: int
    rejected_files: int

    def __str__(self) -> str:
        return f"{self.table}: {self.sound_files} sound and {self.rejected_files} rejected files"


def import_sources(
    warehouse: Warehouse,
    spec_folder: str | Path,
    raw_folder: str,
    day: str | date | None = None,
    *,
    single_delta: bool = False,
) -> list[LoadReport]:
    """Load every dataset that has a spec in ``spec_folder`` from its subfolder of ``raw_folder``.

    If ``day`` is given, datasets with a filter key load only the rows from that day's midnight to the next, both
    inclusive. For ``single_delta``, see :func:`merge_delta`. The day and all specs are validated before any write.
    Datasets load concurrently, unless any of them share a table.
    """
    specs = read_specs(spec_folder)
    for spec in specs:
        get_dataset_folder(spec, raw_folder)
    tasks = [
        partial(
            import_dataset, warehouse, spec, raw_folder, day, single_delta=single_delta
        )
        for spec in specs
    ]
    table_names = [
        name.lower() for spec in specs for name in {spec.table, spec.final_table}
    ]
    if len(set(table_names)) < len(table_names):
        return [task() for task in tasks]
    return run_concurrently(warehouse.spark, *tasks)


def import_dataset(
    warehouse: Warehouse,
    spec: TableSpec,
    raw_folder: str,
    day: str | date | None = None,
    *,
    single_delta: bool = False,
) -> LoadReport:
    """Load a single dataset. See :func:`import_sources` for the options."""
    day = None if day is None else parse_day(day)
    validated_df = files.validate_json_folder(
        warehouse.spark, get_dataset_folder(spec, raw_folder), spec.fields
    )
    return load_files(warehouse, spec, validated_df, day, single_delta)


def load_csv(warehouse: Warehouse, spec: TableSpec, path: str) -> LoadReport:
    """Load a CSV file or folder in the same way as the dataset's JSON files. The path must exist."""
    return load_files(warehouse, spec, _validate_csv(warehouse, spec, path))


def append_csv(warehouse: Warehouse, spec: TableSpec, path: str) -> LoadReport:
    """Append a CSV file or folder to the dataset's target table, keeping all existing rows."""
    with cached(_validate_csv(warehouse, spec, path)) as validated_df:
        report = report_rejections(warehouse, spec.final_table, validated_df)
        get_validated_target_table(warehouse, spec).append(
            files.extract_typed_records(validated_df, spec.fields)
        )
    return report


def load_files(
    warehouse: Warehouse,
    spec: TableSpec,
    validated_df: DataFrame,
    day: date | None = None,
    single_delta: bool = False,
) -> LoadReport:
    """Stage and merge a dataset's validated files. If no file is valid, its tables are left unchanged."""
    report = stage_files(warehouse, spec, validated_df, day)
    if spec.master and report.sound_files:
        merge_delta(warehouse, spec, single_delta=single_delta)
    return report


def stage_files(
    warehouse: Warehouse,
    spec: TableSpec,
    validated_df: DataFrame,
    day: date | None = None,
) -> LoadReport:
    """Overwrite the spec's table with the records from valid files. A delta keeps each row's ``file_path``."""
    with cached(files.filter_records_by_day(validated_df, spec, day)) as validated_df:
        report = _build_load_report(spec.table, validated_df)
        tasks = [partial(_record_rejections, warehouse, report, validated_df)]
        if report.sound_files:
            records_df = files.extract_typed_records(
                validated_df, spec.fields, carry=["file_path"] if spec.master else []
            )
            tasks.append(
                partial(
                    warehouse.table(spec.table).replace,
                    records_df,
                    None if spec.master else get_partitioning(spec),
                )
            )
        run_concurrently(warehouse.spark, *tasks)
    return report


def merge_delta(
    warehouse: Warehouse, spec: TableSpec, *, single_delta: bool = False
) -> set[str | None]:
    """Upsert the staged delta into the master table and return the partitions that changed.

    If a key appears in several files, only the rows from the last file by path are kept, because later files correct
    earlier ones. With ``single_delta``, the rows from all files are kept.
    """
    delta_df = warehouse.table(spec.table).read()
    rank_column = (
        "file_path" if "file_path" in delta_df.columns and not single_delta else None
    )
    return get_validated_target_table(warehouse, spec).upsert(
        delta_df, spec.key, rank=rank_column
    )


def final_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the dataset's target table (its master table, if it has one), creating it if needed."""
    return warehouse.table(spec.final_table).create(
        spec.schema, get_partitioning(spec), limits=get_max_lengths(spec.fields)
    )


def get_validated_target_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the :func:`final_table`. Its schema must match the spec, as a load would drop undeclared columns."""
    table = final_table(warehouse, spec)
    if {column.name: column.dataType for column in table.shape.schema} != {
        f.name: f.type for f in spec.fields
    }:
        raise SpecError(
            f"the columns of {table.name} differ from those of its spec; migrate it first"
        )
    return table


def get_partitioning(spec: TableSpec) -> Slicing | None:
    """Return the spec's partitioning, if any: by day for a time column, otherwise by hash bucket.

    The partition column defaults to the key, so that upserts can prune partitions.
    """
    partition_column = spec.slice_by or spec.key
    if partition_column is None:
        return None
    return (
        Slicing(partition_column)
        if spec.field(partition_column).is_time
        else Slicing(partition_column, spec.buckets)
    )


def get_dataset_folder(spec: TableSpec, raw_folder: str) -> str:
    """Return the dataset's landing folder."""
    if not spec.folder:
        raise SpecError(
            f"{spec.table}: the entry 'load_prefix' is required for a batch load"
        )
    return f"{raw_folder.rstrip('/')}/{spec.folder}"


def report_rejections(
    warehouse: Warehouse, target: str, validated_df: DataFrame
) -> LoadReport:
    """Record invalid files in :data:`REJECTED_FILES_TABLE` and return the valid and rejected file counts."""
    report = _build_load_report(target, validated_df)
    _record_rejections(warehouse, report, validated_df)
    return report


def _build_load_report(target: str, validated_df: DataFrame) -> LoadReport:
    return LoadReport(
        target,
        *validated_df.agg(
            count_if(files.is_valid()), count_if(~files.is_valid())
        ).first(),
    )


def _record_rejections(
    warehouse: Warehouse, report: LoadReport, validated_df: DataFrame
) -> None:
    if report.rejected_files:
        rejected_df = validated_df.where(~files.is_valid()).select(
            lit(report.table).alias("target"),
            *files.VALIDATION_COLUMNS,
            current_timestamp().alias("rejected_at"),
        )
        warehouse.table(REJECTED_FILES_TABLE).append(gathered(rejected_df))
        log.warning("%s; see %s", report, REJECTED_FILES_TABLE)


def _validate_csv(warehouse: Warehouse, spec: TableSpec, path: str) -> DataFrame:
    return files.validate_csv(
        landing.read_path(warehouse.spark, path), spec.fields, spec.delimiter
    )
