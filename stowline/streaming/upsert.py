"""Streaming upsert of incoming files into a master table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.joins import join_on
from stowline.operators.rows import gathered
from stowline.operators.upsert import get_max_rank_per_key
from stowline.plans.load import get_validated_target_table, get_partitioning
from stowline.scratch import cached
from stowline.sources import files
from stowline.sources.warehouse import Warehouse
from stowline.spec import SpecError, TableSpec
from stowline.streaming.commits import Commit, Progress
from stowline.streaming.watch import WatchedFolder


def upsert_files(
    warehouse: Warehouse,
    spec: TableSpec,
    folder: str,
    config: Progress,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert the valid JSON files that land directly in ``folder``, and record every file's validation result.

    Files take precedence by landing time, then path, regardless of discovery order. An audit table tracks which
    file last wrote each key, and a lower-ranked file cannot overwrite that key. The landing time is the file's
    modification time, unless overridden by the ``arrivals`` log (``file_path``, ``landed_at``).

    Each micro-batch processes all pending files. It rewrites every affected partition, so splitting a backlog into
    fixed-size batches would make the cost quadratic in the backlog size.
    """
    if not spec.master:
        raise SpecError(f"{spec.table}: an upsert needs 'delta_params'")
    key = spec.key
    master = get_validated_target_table(warehouse, spec)
    validation_table = warehouse.table(spec.audit_table("file_verdicts"))
    rank_table = warehouse.table(spec.audit_table("key_holders"))

    def upsert_batch(batch_df: DataFrame, commit: Commit) -> None:
        validated_df = files.validate_json(batch_df, spec.fields)
        if arrivals is not None:
            arrival_times = arrivals.select(
                "file_path", col("landed_at").alias("logged_at")
            )
            validated_df = join_on(validated_df, arrival_times, ["file_path"], "left")
            validated_df = validated_df.withColumn(
                "landed_at", coalesce("logged_at", "landed_at")
            )
        with cached(
            validated_df.withColumn("_rank", struct("landed_at", "file_path"))
        ) as ranked_df:
            records = files.extract_typed_records(
                ranked_df, spec.fields, carry=["_rank"]
            )
            new_ranks = records.select(key, "_rank")
            stored_ranks = rank_table.create(
                new_ranks.schema, get_partitioning(replace(spec, slice_by=None))
            ).read_near(new_ranks)
            conflicts = join_on(
                get_max_rank_per_key(new_ranks, key, "_rank"),
                stored_ranks.withColumnRenamed("_rank", "_held"),
                [key],
            )
            # Equal ranks are not stale, so a retried batch passes this check and idempotently rewrites the same rows.
            with cached(
                conflicts.where(col("_held") > col("_rank")).select(key)
            ) as stale_keys:
                with cached(
                    join_on(records, stale_keys, [key], "anti")
                    if stale_keys.count()
                    else records
                ) as updates:
                    master.upsert(updates, key, commit.load_id, rank="_rank")
                    rank_table.put(get_max_rank_per_key(updates, key, "_rank"), [key])
            validation_table.append(
                gathered(ranked_df.select(*files.VALIDATION_COLUMNS)), commit.load_id
            )

    watched_folder = WatchedFolder(
        warehouse.spark, folder, recursive=False, files_per_batch=None
    )
    return watched_folder.for_each_commit(upsert_batch, config)
