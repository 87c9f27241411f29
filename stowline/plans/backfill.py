"""Day-by-day backfill of a date range, with a run log for resuming after an interruption."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, LongType, StructField, StructType

from stowline.functions.times import truncate_to_day, parse_day
from stowline.operators.upsert import compute_upsert_metrics
from stowline.plans.load import get_validated_target_table, report_rejections
from stowline.scratch import cached
from stowline.session import run_concurrently
from stowline.sources import files, landing
from stowline.sources.warehouse import Slicing, Table, Warehouse
from stowline.spec import SpecError, TableSpec

_COUNT_COLUMNS = ("source_rows", "deleted_rows", "inserted_rows", "master_rows")
_RUN_LOG_SCHEMA = StructType(
    [
        StructField("load_day", DateType()),
        *(StructField(n, LongType()) for n in _COUNT_COLUMNS),
    ]
)


def backfill(
    warehouse: Warehouse,
    spec: TableSpec,
    landed_files: DataFrame,
    first_day: str | date,
    last_day: str | date,
    *,
    max_days: int | None = None,
    ledger_name: str | None = None,
) -> DataFrame:
    """Upsert each day of a range from ``landed_files``, stopping after ``max_days``, and return the run log.

    Days run from midnight (inclusive) to the next midnight (exclusive). The files are parsed once into a staging
    table partitioned by day, so each day reads only its own partition. A day's upsert and its run log entry are
    committed atomically, and days already logged are skipped. Each range has its own run log; pass a different
    ``ledger_name`` to reprocess a range.
    """
    start_date = parse_day(first_day)
    end_date = parse_day(last_day)
    if start_date > end_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    if not (spec.master and spec.filter_key):
        raise SpecError(
            f"{spec.table}: a backfill needs 'filter_key' and 'delta_params'"
        )
    run_log = warehouse.table(
        ledger_name
        or spec.audit_table(f"backfill_{start_date:%Y%m%d}_{end_date:%Y%m%d}")
    ).create(_RUN_LOG_SCHEMA)
    completed_days = {entry.load_day for entry in run_log.read().collect()}
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    pending_days = [day for day in days if day not in completed_days][:max_days]
    if not pending_days:
        return run_log.read()

    staging = _stage_days(warehouse, spec, landed_files, pending_days)
    target = get_validated_target_table(warehouse, spec)
    staged = staging.read().withColumn("_day", truncate_to_day(spec.filter_key))
    metrics = compute_upsert_metrics(
        staged, target.read_near(staged.select(spec.key)), spec.key, "_day", "file_path"
    )
    daily_metrics, target_rows = run_concurrently(
        warehouse.spark, metrics.collect, target.read().count
    )
    counts_by_day = {day: counts for day, *counts in daily_metrics}
    partitioned_by_key = spec.key == spec.filter_key and target.slicing == Slicing(
        spec.key
    )
    for day in pending_days:
        source_rows, deleted_rows, inserted_rows = counts_by_day.get(day, (0, 0, 0))
        target_rows += inserted_rows - deleted_rows
        values = (
            day.isoformat(),
            source_rows,
            deleted_rows,
            inserted_rows,
            target_rows,
        )
        entry = (
            lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(values, _RUN_LOG_SCHEMA, strict=True)
        )
        with warehouse.transaction() as txn:
            if source_rows:
                records, partitions = staging.read([day.isoformat()]), (
                    [day.isoformat()] if partitioned_by_key else None
                )
                txn.table(target.name).upsert(
                    records, spec.key, rank="file_path", slices=partitions
                )
            txn.table(run_log.name).append(
                warehouse.spark.range(1, numPartitions=1).select(*entry)
            )
    return run_log.read()


def _stage_days(
    warehouse: Warehouse, spec: TableSpec, landed_files: DataFrame, days: list[date]
) -> Table:
    staging = warehouse.table(spec.table)
    with cached(
        files.validate_json(landed_files.where(landing.is_batch_file()), spec.fields)
    ) as validated_files:
        records = files.extract_typed_records(validated_files, spec.fields).where(
            truncate_to_day(spec.filter_key).isin(days)
        )
        run_concurrently(
            warehouse.spark,
            lambda: report_rejections(warehouse, spec.table, validated_files),
            lambda: staging.replace(records, Slicing(spec.filter_key)),
        )
    return staging
