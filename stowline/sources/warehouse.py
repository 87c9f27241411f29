"""Warehouse tables: directories of partitioned Parquet files with atomic writes.

A table is partitioned by an optional *slice* (a day or a hash bucket) and then by ``load_id``. Appended rows are
written to separate partitions under their load id, so retrying an append overwrites it without creating duplicates.
All other rows are stored under the id ``base``. A small metadata file records the schema and partitioning.

A write lists only the affected slices and rewrites only the files that contain a row it removes. See
:mod:`stowline.sources.changes` for the commit protocol. Several jobs may append to a table concurrently, but any
other write requires exclusive access.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from stowline.functions import sql_text
from stowline.functions.times import truncate_to_day
from stowline.operators.joins import join_on
from stowline.operators.upsert import (
    get_latest_records,
    get_latest_records_by_partition,
)
from stowline.session import (
    default_settings,
    get_listing_settings,
    generate_unique_name,
)
from stowline.sources import storage
from stowline.sources.changes import VISIBLE, Change, Journal

LOAD_ID = "load_id"
BASE_LOAD = "base"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE = "_table.json"
_FILE = "_file"
_PRECEDENCE = "_precedence"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

PartitionValues = Collection[str | None]
Transform = Callable[[DataFrame], DataFrame]


class MissingTableError(LookupError):
    """Raised when reading or modifying a table that does not exist."""


@dataclass(frozen=True)
class Slicing:
    """Partitions a table by the day of ``column`` or, if ``buckets`` is set, by its hash."""

    column: str
    buckets: int | None = None

    @classmethod
    def named(cls, name: str) -> Slicing | None:
        """Parse a partition column name, returning None if it does not describe a partitioning."""
        match = re.fullmatch(r"(.+)__(?:day|bucket_of_(\d+))", name)
        return cls(match[1], int(match[2]) if match[2] else None) if match else None

    @property
    def name(self) -> str:
        return (
            f"{self.column}__bucket_of_{self.buckets}"
            if self.buckets
            else f"{self.column}__day"
        )

    @property
    def value(self) -> Column:
        return (
            pmod(xxhash64(self.column), self.buckets).cast("int")
            if self.buckets
            else truncate_to_day(self.column)
        )

    def slices_of(self, rows: DataFrame) -> set[str | None]:
        """Collect the distinct partition values of ``rows`` as strings, at most one per calendar day or bucket."""
        return {
            row[0]
            for row in rows.select(self.value.cast("string")).distinct().collect()
        }


class TableMetadata(NamedTuple):
    """A table's schema, partitioning and the custom properties (``notes``) that jobs store with it."""

    schema: StructType
    slicing: Slicing | None
    notes: dict[str, Any]


class Partition(NamedTuple):
    """A partition directory. ``slice`` is None for the null day and for tables partitioned only by load id."""

    slice: str | None
    load_id: str

    @classmethod
    def of(cls, file_path: str) -> Partition:
        """Parse the partition from a data file's path."""
        slice_value, load_id = (
            part.partition("=")[2] for part in file_path.split("/")[-3:-1]
        )
        return cls(
            None if slice_value in ("", _NULL_PARTITION) else slice_value, load_id
        )


@dataclass(frozen=True)
class Warehouse:
    """Namespaces and tables under one root directory."""

    spark: SparkSession
    root: str
    change: Change | None = None

    @cached_property
    def journal(self) -> Journal:
        return (
            self.change.journal
            if self.change
            else Journal(self.spark, storage.qualify_path(self.spark, self.root))
        )

    def table(self, name: str) -> Table:
        """Return a handle to ``namespace.table``, which need not exist yet."""
        if not re.fullmatch(r"[A-Za-z]\w*\.\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not of the form namespace.table")
        return Table(self, name.lower())

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a view of the warehouse whose writes are isolated until they commit atomically on exit.

        If the block raises, all writes are rolled back. A nested transaction joins the outer one.
        """
        if self.change and self.change.is_open:
            yield self
            return
        change = Change(self.journal)
        try:
            yield replace(self, change=change)
            change.commit()
        finally:
            change.close()

    def sql(self, text: str, **dataframes: DataFrame) -> DataFrame:
        """Run a query that names tables as ``staging.raw_events``, and any given frames as ``{name}``.

        To change tables with SQL, see :func:`stowline.plans.scripts.run_script`.
        """

        def resolve_table(name: str, must_exist: bool) -> DataFrame | None:
            if "." not in name:
                return dataframes.get(name)
            return (
                self.table(name).read()
                if must_exist or self.table(name).exists()
                else None
            )

        template, tables = sql_text.bind_tables(text, resolve_table)
        return self.spark.sql(template, **tables) if tables else self.spark.sql(text)


class Table:
    """A table in a :class:`Warehouse`. DataFrames read from it must be consumed before it is next modified."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.folder = f"{warehouse.journal.root}/{name.replace('.', '/')}"

    @contextmanager
    def transaction(self) -> Iterator[Table]:
        """Yield this table within a :meth:`Warehouse.transaction`."""
        with self.warehouse.transaction() as txn:
            yield txn.table(self.name)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return bool(self._change.find(self.folder, _METADATA_FILE))

    def create(
        self, schema: StructType | str, slicing: Slicing | None = None, **notes: Any
    ) -> Table:
        """Create the table and its namespace if they do not exist. An existing table keeps its metadata."""
        with self.warehouse.journal.lock:
            if not self.exists():
                self._refuse_foreign_files(slicing)
                with self.transaction() as txn:
                    parsed_schema = (
                        StructType.fromDDL(schema)
                        if isinstance(schema, str)
                        else schema
                    )
                    txn._describe(TableMetadata(parsed_schema, slicing, notes))
        return self

    def drop(self) -> None:
        """Drop the table."""
        self._require()
        with self.transaction() as txn:
            txn._change.clear(self.folder)

    @property
    def shape(self) -> TableMetadata:
        with self.warehouse.journal.lock:
            payload = json.loads(storage.read_text(self.spark, self._require()))
        return TableMetadata(
            StructType.fromJson(payload["schema"]),
            Slicing.named(payload["slicing"]),
            payload["notes"],
        )

    @property
    def slicing(self) -> Slicing | None:
        return self.shape.slicing

    def annotate(self, **notes: Any) -> None:
        """Store small JSON values as table properties. They persist until the table is replaced."""
        metadata = self.shape
        with self.transaction() as txn:
            txn._describe(metadata._replace(notes=metadata.notes | notes))

    def add_columns(self, columns: Sequence[StructField]) -> None:
        """Add columns to the schema without rewriting data files. They are null in existing rows."""
        metadata = self.shape
        with self.transaction() as txn:
            txn._describe(
                metadata._replace(schema=StructType([*metadata.schema, *columns]))
            )

    def read(
        self, slices: PartitionValues | None = None, *, except_load: str | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning to ``slices`` or excluding the rows appended by one load."""
        with self.warehouse.journal.lock:
            metadata = self.shape
            if (
                slices is None
                and except_load is None
                and not self._change.touches(self.folder)
            ):
                return self._scan(metadata, [self.folder])
            excluded_files = (
                self._files(metadata, load_id=except_load) if except_load else ()
            )
            return self._scan(
                metadata, set(self._files(metadata, slices)).difference(excluded_files)
            )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the slices that may contain the given keys, or the whole table if partitions cannot be pruned."""
        return self.read(_get_candidate_partitions(self.slicing, keys_df))

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows appended under ``load_id``."""
        metadata = self.shape
        return self._scan(metadata, self._files(metadata, load_id=load_id))

    def has_load(self, load_id: str) -> bool:
        """Return whether any rows were appended under ``load_id``."""
        return self.exists() and bool(self._files(self.shape, load_id=load_id))

    def partitions(self) -> set[Partition]:
        """Return the table's current partitions."""
        return set(map(Partition.of, self._files(self.shape)))

    def versions(self) -> dict[str | None, str]:
        """Hash each slice's file names. Names are never reused, so the hash changes whenever the data does."""
        files_by_slice = self._file_names().items()
        return {
            key: hashlib.sha256(" ".join(sorted(files)).encode()).hexdigest()[:16]
            for key, files in files_by_slice
        }

    def scattered_slices(self) -> set[str | None]:
        """Return slices with files from multiple writes. Spark file names have the write id after the task number."""
        return {
            key
            for key, files in self._file_names().items()
            if len({name.split("-")[2] for name in files}) > 1
        }

    def replace(
        self, rows: DataFrame, slicing: Slicing | None = None, **notes: Any
    ) -> None:
        """Overwrite the table's data and schema with those of ``rows``."""
        if not self.exists():
            self._refuse_foreign_files(slicing)
        metadata = TableMetadata(rows.schema, slicing, notes)
        with self.transaction() as txn:
            staging_dir = txn._stage(metadata, _conform_to_schema(metadata, rows))
            txn._change.clear(self.folder)
            txn._describe(metadata, staging_dir)

    def replace_slices(self, rows: DataFrame, slices: PartitionValues) -> None:
        """Overwrite the given slices with ``rows``, which must all belong to those slices."""
        metadata = self.shape
        self._exchange(
            metadata, self._files(metadata, slices), _conform_to_schema(metadata, rows)
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append rows, creating the table if needed. Overwrites any previous append with the same ``load_id``."""
        metadata = self.create(rows.schema).shape
        load_id = _resolve_load_id(load_id)
        self._exchange(
            metadata,
            self._files(metadata, load_id=load_id),
            _conform_to_schema(metadata, rows, lit(load_id)),
        )

    def append_in_groups(
        self, rows: DataFrame, load_id: str, group_col: Column
    ) -> None:
        """Like :meth:`append`, but commit each group separately, ordered by its number in ``group_col``.

        A single job writes all groups. This cannot run inside a transaction.
        """
        if self.warehouse.change and self.warehouse.change.is_open:
            raise ValueError(
                "groups take effect one by one, which they cannot within a transaction"
            )
        metadata = self.shape
        journal = self.warehouse.journal
        with self.transaction() as txn:
            staging_dir = txn._stage(
                metadata,
                _conform_to_schema(
                    metadata,
                    rows,
                    concat(lit(f"{_resolve_load_id(load_id)}-"), group_col),
                ),
            )
            moves = defaultdict(list)
            for path in storage.glob_paths(
                self.spark, staging_dir, _build_partition_glob(metadata.slicing)
            ):
                moves[int(path.rpartition("-")[2])].append(
                    (f"{staging_dir}/{path}", f"{self.folder}/{path}")
                )
            self._exchange(metadata, self._files(metadata, load_id=load_id), None)
            for group_id in sorted(moves):
                journal.apply(f"{txn._change.name}_{group_id}", moves[group_id])

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns. Null keys never match."""
        self._merge(self.shape, keys_df.dropna(), None)

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        load_id: str | None = None,
        *,
        rank: str | None = None,
        slices: PartitionValues | None = None,
    ) -> set[str | None]:
        """Upsert ``rows``, replacing all existing rows with a matching ``key``, and return the modified slices.

        If a ``rank`` column is given, only the rows with the maximum rank per key are written. Null keys never
        match, so those rows are inserted again by every call that does not reuse a ``load_id``. If the slices that
        may contain the keys are known, pass them as ``slices`` to avoid computing them.
        """
        metadata = self.shape
        load_id_col = when(
            col(key).isNull(), _resolve_load_id(load_id) if load_id else BASE_LOAD
        ).otherwise(BASE_LOAD)
        stale_files = self._files(metadata, load_id=load_id) if load_id else ()
        if metadata.slicing and metadata.slicing.column == key:
            return self._upsert_by_slice(
                metadata, rows, rank, load_id_col, slices, stale_files
            )
        updates_df = _conform_to_schema(
            metadata, get_latest_records(rows, key, rank) if rank else rows, load_id_col
        )
        return self._merge(
            metadata, rows.select(key).dropna(), updates_df, slices, stale_files
        )

    def put(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert rows into a table with a unique key, using null-safe key equality."""
        metadata = self.shape
        self._merge(
            metadata, rows.select(*key_cols), _conform_to_schema(metadata, rows)
        )

    def merge(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """In a single write, :meth:`delete` the rows matching ``keys_df`` and insert ``rows``."""
        metadata = self.shape
        self._merge(metadata, keys_df.dropna(), _conform_to_schema(metadata, rows))

    def edit(self, filter_fn: Transform, update_fn: Transform) -> None:
        """Rewrite each file containing a row selected by ``filter_fn``, applying ``update_fn`` to all its rows.

        Both functions must operate row by row and pass through any extra columns.
        """
        metadata = self.shape
        files = self._files_holding(metadata, self._files(metadata), filter_fn)
        if files:
            self._exchange(
                metadata,
                files,
                _conform_to_schema(
                    metadata, update_fn(self._located(metadata, files)), col(LOAD_ID)
                ),
            )

    def _upsert_by_slice(
        self,
        metadata: TableMetadata,
        rows: DataFrame,
        rank: str | None,
        load_id_col: Column,
        slices: PartitionValues | None,
        stale_files: Collection[str],
    ) -> set[str | None]:
        """Upsert on the partitioning column, so existing and new rows are colocated in the task that writes them."""
        partitioning = metadata.slicing
        key = metadata.slicing.column
        files = self._files_to_rewrite(
            metadata, rows.select(key).dropna(), slices, stale_files, adding=True
        )
        new_precedence = struct(
            lit(True).alias("is_new"), (col(rank) if rank else lit(0)).alias("rank")
        )
        candidates_df = _conform_to_schema(
            metadata, rows, load_id_col, new_precedence.alias(_PRECEDENCE)
        )
        if files:
            existing_precedence = struct(
                lit(False).alias("is_new"), lit(None).alias("rank")
            )
            candidates_df = candidates_df.unionByName(
                self._located(metadata, files)
                .drop(_FILE)
                .withColumn(_PRECEDENCE, existing_precedence)
            )
        latest_df = get_latest_records_by_partition(
            candidates_df.withColumn(partitioning.name, partitioning.value),
            key,
            _PRECEDENCE,
            partitioning.name,
        )
        # A null rank never counts as the maximum for a key.
        is_unranked = (
            col(key).isNotNull()
            & col(_PRECEDENCE)["is_new"]
            & col(_PRECEDENCE)["rank"].isNull()
        )
        return self._exchange(
            metadata,
            [*files, *stale_files],
            latest_df.where(~is_unranked).drop(_PRECEDENCE),
        )

    def _merge(
        self,
        metadata: TableMetadata,
        keys_df: DataFrame,
        output_df: DataFrame | None,
        slices: PartitionValues | None = None,
        stale_files: Collection[str] = (),
    ) -> set[str | None]:
        files = self._files_to_rewrite(
            metadata, keys_df, slices, stale_files, adding=output_df is not None
        )
        if files:
            retained_df = _join_distinct_keys(
                self._located(metadata, files), keys_df, "anti"
            ).drop(_FILE)
            output_df = (
                retained_df if output_df is None else retained_df.unionByName(output_df)
            )
        return self._exchange(metadata, [*files, *stale_files], output_df)

    def _files_to_rewrite(
        self,
        metadata: TableMetadata,
        keys_df: DataFrame,
        slices: PartitionValues | None,
        stale_files: Collection[str],
        *,
        adding: bool,
    ) -> set[str]:
        slices = (
            _get_candidate_partitions(metadata.slicing, keys_df)
            if slices is None
            else slices
        )
        candidate_files = set(self._files(metadata, slices)).difference(stale_files)
        files = set()
        if (
            adding
            and slices is not None
            and metadata.slicing
            and not metadata.slicing.buckets
        ):
            # Rewrite single-file day partitions without checking for matching keys, so they stay compacted.
            file_counts = Counter(Partition.of(file).slice for file in candidate_files)
            files = {
                file
                for file in candidate_files
                if file_counts[Partition.of(file).slice] == 1
            }
        return files.union(
            self._files_holding(
                metadata,
                candidate_files - files,
                lambda rows: _join_distinct_keys(rows, keys_df, "semi"),
            )
        )

    def _exchange(
        self, metadata: TableMetadata, files: Collection[str], rows: DataFrame | None
    ) -> set[str | None]:
        """Replace ``files`` with rows already conformed to the schema, and return the modified slices."""
        with self.transaction() as txn:
            changed_paths = list(files)
            if rows is not None:
                staging_dir = txn._stage(metadata, rows)
                txn._change.add(self.folder, staging_dir)
                staged_partitions = storage.glob_paths(
                    self.spark, staging_dir, _build_partition_glob(metadata.slicing)
                )
                changed_paths += [
                    f"{staging_dir}/{partition}/" for partition in staged_partitions
                ]
            txn._change.retire(files)
        return {Partition.of(path).slice for path in changed_paths}

    def _stage(self, metadata: TableMetadata, rows: DataFrame) -> str:
        """Write rows to a new staging directory. Input that has the slice column is already partitioned by it."""
        staging_dir = self._change.new_folder()
        settings = {}
        partition_cols = (
            [metadata.slicing.name, LOAD_ID] if metadata.slicing else [LOAD_ID]
        )
        if metadata.slicing and metadata.slicing.name not in rows.columns:
            # File-open overhead dominates small writes, so write even tiny partitions in parallel.
            settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
            # Rebalancing produces well-sized files and splits partitions that are too large for one task.
            rows = rows.withColumn(metadata.slicing.name, metadata.slicing.value).hint(
                "rebalance", metadata.slicing.name
            )
        with default_settings(rows.sparkSession, settings):
            rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                *partition_cols
            ).parquet(staging_dir)
        return staging_dir

    def _describe(
        self, metadata: TableMetadata, staging_dir: str | None = None
    ) -> None:
        change = self._change
        partition_col = metadata.slicing.name if metadata.slicing else ""
        staging_dir = staging_dir or change.new_folder()
        payload = {
            "schema": metadata.schema.toNullable().jsonValue(),
            "slicing": partition_col,
            "notes": metadata.notes,
        }
        storage.write_text(
            self.spark, f"{staging_dir}/{_METADATA_FILE}", json.dumps(payload)
        )
        change.retire(change.find(self.folder, _METADATA_FILE))
        change.add(self.folder, staging_dir)

    @property
    def _change(self) -> Change:
        """The open transaction's change, or an empty one that exposes the table's committed state."""
        change = self.warehouse.change
        return change if change and change.is_open else Change(self.warehouse.journal)

    def _require(self) -> str:
        for path in self._change.find(self.folder, _METADATA_FILE):
            return path
        raise MissingTableError(
            f"the table {self.name} does not exist at {self.folder}"
        )

    def _refuse_foreign_files(self, slicing: Slicing | None) -> None:
        """Raise if the directory contains anything other than partitions matching the new table's layout."""
        partition_prefix = f"{self.folder}/{slicing.name if slicing else LOAD_ID}="
        if not all(
            path.startswith(partition_prefix)
            for path in self._change.find(self.folder, VISIBLE)
        ):
            raise ValueError(
                f"{self.folder} holds files that are not the warehouse table {self.name}"
            )

    def _files(
        self,
        metadata: TableMetadata,
        slices: PartitionValues | None = None,
        load_id: str | None = None,
    ) -> list[str]:
        if slices is not None and not slices:
            return []
        return self._change.find(
            self.folder,
            f"{_build_partition_glob(metadata.slicing, slices, load_id)}/{VISIBLE}",
        )

    def _file_names(self) -> dict[str | None, list[str]]:
        files_by_slice = defaultdict(list)
        for file in self._files(self.shape):
            files_by_slice[Partition.of(file).slice].append(posixpath.basename(file))
        return files_by_slice

    def _files_holding(
        self, metadata: TableMetadata, files: Collection[str], filter_fn: Transform
    ) -> list[str]:
        if not files:
            return []
        matched_suffixes = {
            row[0]
            for row in filter_fn(self._located(metadata, files))
            .select(_FILE)
            .distinct()
            .collect()
        }
        return [
            file for file in files if "/".join(file.split("/")[-3:]) in matched_suffixes
        ]

    def _located(self, metadata: TableMetadata, files: Iterable[str]) -> DataFrame:
        """Read ``files``, adding columns for each row's file path suffix and load id."""
        path_suffix = substring_index("_metadata.file_path", "/", -3)
        load_id = substring_index(substring_index(path_suffix, "=", -1), "/", 1)
        return self._scan(metadata, files).withColumns(
            {_FILE: path_suffix, LOAD_ID: load_id}
        )

    def _scan(self, metadata: TableMetadata, paths: Iterable[str]) -> DataFrame:
        patterns = sorted(map(storage.literal_glob, paths))
        if not patterns:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in metadata.schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        with default_settings(self.spark, get_listing_settings(self.spark)):
            return self.spark.read.schema(metadata.schema).parquet(
                *patterns, recursiveFileLookup=True
            )


def _resolve_load_id(load_id: str | None) -> str:
    if load_id is not None and (
        load_id == BASE_LOAD or not re.fullmatch(r"\w+", load_id, re.ASCII)
    ):
        raise ValueError(
            f"the load id {load_id!r} is reserved, or more than letters, digits and underscores"
        )
    return load_id or generate_unique_name("load")


def _build_partition_glob(
    slicing: Slicing | None,
    slices: PartitionValues | None = None,
    load_id: str | None = None,
) -> str:
    """Build a glob for partition directories. A load id also matches the groups appended under it."""
    load_glob = (
        f"{LOAD_ID}=*" if load_id is None else f"{LOAD_ID}={{{load_id},{load_id}-*}}"
    )
    if slicing is None:
        return load_glob
    slice_glob = (
        "*"
        if slices is None
        else "{" + ",".join(value or _NULL_PARTITION for value in slices) + "}"
    )
    return f"{slicing.name}={slice_glob}/{load_glob}"


def _get_candidate_partitions(
    slicing: Slicing | None, keys_df: DataFrame
) -> PartitionValues | None:
    return (
        slicing.slices_of(keys_df)
        if slicing and slicing.column in keys_df.columns
        else None
    )


def _join_distinct_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return join_on(rows, keys_df.distinct(), keys_df.columns, how, nulls_match=True)


def _conform_to_schema(
    metadata: TableMetadata,
    rows: DataFrame,
    load_id: Column | None = None,
    *extra_cols: Column,
) -> DataFrame:
    """Select the table's columns by name, cast them to its types, and add the load id and ``extra_cols``."""
    cast_cols = (
        col(f"`{field.name}`").cast(field.dataType).alias(field.name)
        for field in metadata.schema
    )
    return rows.select(
        *cast_cols,
        (lit(BASE_LOAD) if load_id is None else load_id).alias(LOAD_ID),
        *extra_cols,
    )
