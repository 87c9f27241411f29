"""Atomic daily loads: either all of the files that landed on a day are loaded, or none are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from stowline.functions.times import truncate_to_day
from stowline.operators.joins import join_on
from stowline.operators.rows import gathered
from stowline.operators.upsert import compute_upsert_metrics
from stowline.plans.load import get_validated_target_table, report_rejections
from stowline.scratch import cached
from stowline.session import run_concurrently
from stowline.sources import files, landing
from stowline.sources.warehouse import Table, Warehouse
from stowline.spec import SpecError, TableSpec

_RUN_LOG_SCHEMA = (
    "run_day date, status string, file_count bigint, unsound_files bigint, "
    "deleted_rows bigint, inserted_rows bigint, master_rows bigint, claim_no int"
)


def load_new_files(
    warehouse: Warehouse, spec: TableSpec, landed_files: DataFrame
) -> DataFrame:
    """Incrementally load new files, as one run per landing day, and return the run log.

    A run with an invalid file fails, leaves the staging and target tables unchanged, and is not retried. Called
    daily, this performs one run. Multiple pending runs are applied in date order but share one pass over the files
    and one rewrite of the target, so the cost of catching up depends only on the data volume.

    Each call first claims its files, then updates the staging table, target table and run log atomically. If it is
    interrupted in between, the next call completes that claim before making its own.
    """
    if not spec.master:
        raise SpecError(f"{spec.table}: daily runs need 'delta_params'")
    claims = warehouse.table(spec.audit_table("run_files")).create("file_path string")
    run_log = warehouse.table(spec.audit_table("runs")).create(_RUN_LOG_SCHEMA)
    batch_files = landed_files.where(landing.is_batch_file())

    def process_claim(claim_no: int) -> bool:
        load_id = f"claim_{claim_no}"
        if not claims.has_load(load_id):
            return False
        claimed_files = join_on(
            batch_files, claims.read_load(load_id), ["file_path"], "semi"
        )
        with warehouse.transaction() as txn:
            _process_claimed_files(
                txn, spec, claimed_files, txn.table(run_log.name), claim_no
            )
        return True

    claim_no = (run_log.read().agg(F.max("claim_no")).first()[0] or 0) + 1
    while process_claim(claim_no):
        claim_no += 1
    new_files = join_on(
        batch_files.select("file_path"), claims.read(), ["file_path"], "anti"
    )
    claims.append(gathered(new_files), f"claim_{claim_no}")
    process_claim(claim_no)
    return run_log.read().drop("claim_no")


def _process_claimed_files(
    warehouse: Warehouse,
    spec: TableSpec,
    claimed_files: DataFrame,
    run_log: Table,
    claim_no: int,
) -> None:
    """Apply the runs for one claim and record them in the run log."""
    target = get_validated_target_table(warehouse, spec)
    with cached(
        files.validate_json(claimed_files, spec.fields).withColumn(
            "_day", truncate_to_day("landed_at")
        )
    ) as validated_files:
        runs = validated_files.groupBy("_day").agg(
            count("*").alias("file_count"),
            count_if(~files.is_valid()).alias("unsound_files"),
        )
        valid_days = [
            row["_day"] for row in runs.where(col("unsound_files") == 0).collect()
        ]
        records = files.extract_typed_records(
            validated_files.where(col("_day").isin(valid_days)),
            spec.fields,
            ["_day", "file_path"],
        )

        def write_run_log() -> None:
            metrics = compute_upsert_metrics(
                records,
                target.read_near(records.select(spec.key)),
                spec.key,
                "_day",
                "file_path",
            )
            run_log.append(
                _build_run_log_entries(runs, metrics, target.read().count()).withColumn(
                    "claim_no", lit(claim_no)
                )
            )

        # Write the run log first, since its metrics depend on the target rows that the upsert replaces.
        run_concurrently(
            warehouse.spark,
            write_run_log,
            lambda: report_rejections(warehouse, spec.table, validated_files),
        )
        if valid_days:
            latest_day_records = records.where(col("_day") == max(valid_days)).drop(
                "_day"
            )
            ranked = records.withColumn("_rank", struct("_day", "file_path"))
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.table(spec.table).replace(
                    gathered(latest_day_records)
                ),
                lambda: target.upsert(ranked, spec.key, rank="_rank"),
            )


def _build_run_log_entries(
    runs: DataFrame, metrics: DataFrame, initial_target_rows: int
) -> DataFrame:
    cumulative_net_rows = F.sum(col("inserted_rows") - col("deleted_rows")).over(
        Window.orderBy("_day")
    )
    return (
        join_on(runs, metrics, ["_day"], "left")
        .fillna(0)
        .select(
            col("_day").alias("run_day"),
            when(col("unsound_files") == 0, "loaded")
            .otherwise("failed")
            .alias("status"),
            "file_count",
            "unsound_files",
            "deleted_rows",
            "inserted_rows",
            (cumulative_net_rows + initial_target_rows).alias("master_rows"),
        )
    )
