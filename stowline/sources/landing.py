"""Read and write landing folders as DataFrames with one row per file.

A *file table* has the columns ``file_path`` (relative to the folder), ``landed_at`` and ``file_text``. Files are
read whole because they are accepted or rejected as a unit, and a JSON array is not splittable anyway. Loads and
audits operate on file tables, so they work the same on individual files and on files compacted into Parquet. A
file that is not valid UTF-8 has a null ``file_text`` and is treated as malformed.

Spark's reader handles most files, but silently skips empty and hidden ones, so executors list those through
PyArrow. A folder that PyArrow cannot access is therefore rejected.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    substr,
    try_validate_utf8,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from stowline.session import rebind_to_session, create_small_files_session
from stowline.sources import storage

JSON_SUFFIX = ".json"
LISTING = "file_path string, landed_at timestamp_ntz"
# Matches paths with a component that Hadoop treats as hidden, or with a colon, which it parses as a scheme separator.
_ODD_NAME = r"(?:\A|/)[_.]|:"
_BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"
# Marker and checksum files that Hadoop writers create alongside their output.
_BOOKKEEPING = r"(?:(?:\A|/)(?:_SUCCESS|\.[^/]*\.crc)|\._COPYING_)\Z"
# The first task lists up to this many folders; the rest are distributed across the next stage's tasks.
_FOLDERS_AT_FIRST = 8
_BYTES_PER_BATCH = 16 * 2**20


def is_watched_file() -> Column:
    """Return a predicate matching the files that streams ingest: JSON files at any depth."""
    return col("file_path").endswith(JSON_SUFFIX)


def is_batch_file() -> Column:
    """Return a predicate matching the files that batch loads ingest: top-level JSON files in a dataset's folder."""
    return is_watched_file() & ~col("file_path").contains("/")


def read_folder(
    spark: SparkSession, folder: str, *, suffix: str = "", recursive: bool = True
) -> DataFrame:
    """Read a folder as a file table. The result is empty if the folder does not exist."""
    if not storage.is_folder(spark, folder):
        return spark.createDataFrame([], f"{LISTING}, file_text string")
    root = storage.qualify_path(spark, folder)
    files_df = rebind_to_session(
        _read_file_table(
            create_small_files_session(spark).read, root, root, suffix, recursive
        ),
        spark,
    )
    return files_df.unionByName(
        read_file_contents(
            passed_over(spark, root, suffix=suffix, recursive=recursive), root
        )
    )


def read_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the top-level JSON files in a folder as a file table."""
    return read_folder(spark, folder, suffix=JSON_SUFFIX, recursive=False)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file or a whole folder as a file table. The path must exist."""
    if storage.is_folder(spark, path):
        return read_folder(spark, path)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    qualified_path = storage.qualify_path(spark, path)
    if re.search(_ODD_NAME, posixpath.basename(qualified_path)):
        raise ValueError(
            f"Spark cannot open {path} by its name; rename it or pass its folder"
        )
    return _read_file_table(
        spark.read,
        qualified_path,
        posixpath.dirname(qualified_path),
        "",
        recursive=False,
    )


def stream_folder(
    spark: SparkSession, folder: str, *, recursive: bool, files_per_batch: int | None
) -> DataFrame:
    """Stream the JSON files in a folder: existing files first, then new ones as they arrive."""
    storage.make_folder(spark, folder)
    root = storage.qualify_path(spark, folder)
    reader = create_small_files_session(spark).readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Moving a file preserves its modification time, and by default Spark ignores files older than a week.
    reader = reader.option("maxFileAge", "36500d")
    return rebind_to_session(
        _read_file_table(reader, root, root, JSON_SUFFIX, recursive), spark
    )


def passed_over(
    spark: SparkSession, folder: str, *, suffix: str, recursive: bool
) -> DataFrame:
    """Return a :data:`LISTING` of the files Spark skips or cannot open: empty, hidden, or with a colon in the path.

    Each task lists one folder at a time. Subfolders are traversed only if ``recursive`` is set.
    """
    fs, root = storage.for_tasks(spark, folder)
    num_partitions = spark.sparkContext.defaultParallelism

    def is_skipped_data_file(entry: pyarrow.fs.FileInfo, path: str) -> bool:
        is_skipped = entry.size == 0 or re.search(_ODD_NAME, path)
        return bool(
            entry.is_file
            and is_skipped
            and path.endswith(suffix)
            and not re.search(_BOOKKEEPING, path)
        )

    def expand_folders(
        max_folders: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Expand up to ``max_folders`` folders into their entries and pass files through. Folder paths end in ``/``."""
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            pending_folders = deque(
                batch["file_path"].filter(batch["is_folder"]).to_pylist()
            )
            while pending_folders and max_folders > 0:
                parent = pending_folders.popleft()
                skipped_files = []
                max_folders = max_folders - 1
                for entry in fs.get_file_info(
                    pyarrow.fs.FileSelector(f"{root}/{parent}", allow_not_found=True)
                ):
                    path = parent + entry.base_name
                    if recursive and entry.type == pyarrow.fs.FileType.Directory:
                        pending_folders.append(f"{path}/")
                    elif is_skipped_data_file(entry, path):
                        skipped_files.append(
                            {
                                "file_path": path,
                                "landed_at": entry.mtime,
                                "is_folder": False,
                            }
                        )
                yield pa.RecordBatch.from_pylist(skipped_files, batch.schema)
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "is_folder": True} for path in pending_folders],
                batch.schema,
            )

    schema = f"{LISTING}, is_folder boolean"
    entries_df = spark.sql(
        "SELECT '' AS file_path, CAST(NULL AS timestamp_ntz) AS landed_at, true AS is_folder"
    )
    for max_folders in (_FOLDERS_AT_FIRST, math.inf) if recursive else (1,):
        entries_df = entries_df.mapInArrow(
            partial(expand_folders, max_folders), schema
        ).repartition(num_partitions, "file_path")
    return entries_df.drop("is_folder")


def read_file_contents(listing_df: DataFrame, folder: str) -> DataFrame:
    """Convert a :data:`LISTING` to a file table by reading its files on the executors."""
    fs, root = storage.for_tasks(listing_df.sparkSession, folder)

    def read_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            buffer, buffered_bytes = [], 0
            for file_count, path in enumerate(paths.to_pylist(), 1):
                with fs.open_input_file(f"{root}/{path}") as file:
                    buffer.append(file.read())
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or file_count == len(paths):
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0

    return listing_df.withColumn(
        "file_text", _decode_utf8(arrow_udf(read_bytes, "binary")("file_path"))
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row of a file table as a file under ``folder``, skipping files that already exist.

    Each file is written to a temporary path and then renamed, so a stream on the folder never reads a partial file.
    """
    fs, root = storage.for_tasks(files_df.sparkSession, folder)
    fs.create_dir(root)

    def write_file(file_path: str, content: bytes) -> None:
        if {"", ".", ".."} & set(file_path.split("/")):
            raise ValueError(f"{file_path!r} is no path below the folder")
        target = f"{root}/{file_path}"
        if fs.get_file_info(target).is_file:
            return
        fs.create_dir(posixpath.dirname(target))
        with fs.open_output_stream(f"{target}._COPYING_", compression=None) as file:
            file.write(content)
        fs.move(f"{target}._COPYING_", target)

    _for_each_row(
        files_df.select("file_path", col("file_text").cast("binary").alias("content")),
        write_file,
    )


def archive(files_df: DataFrame, folder: str, archive_folder: str) -> None:
    """Move the listed files to an archive on the same file system, preserving their relative paths. Idempotent."""
    fs, root = storage.for_tasks(files_df.sparkSession, folder)
    _, archive_root = storage.for_tasks(files_df.sparkSession, archive_folder)

    def move_file(file_path: str) -> None:
        source, target = fs.get_file_info(
            [f"{root}/{file_path}", f"{archive_root}/{file_path}"]
        )
        if source.is_file and not target.is_file:
            fs.create_dir(posixpath.dirname(target.path))
            fs.move(source.path, target.path)

    _for_each_row(
        files_df.select("file_path").repartition(
            files_df.sparkSession.sparkContext.defaultParallelism
        ),
        move_file,
    )


def _for_each_row(rows: DataFrame, action: Callable[..., None]) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(**row)
        yield from ()

    rows.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _read_file_table(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    root: str,
    suffix: str,
    recursive: bool,
) -> DataFrame:
    """Read the files at ``path`` that :func:`passed_over` does not list, with paths relative to ``root``."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{suffix}"}
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILES)
        .options(**options)
        .load(storage.literal_glob(path))
    )
    # Filtering on the metadata column prunes files before they are opened.
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]*/){{{root.count('/') + 1}}}", ""
    )
    exclude_pattern = _ODD_NAME if recursive else f"{_ODD_NAME}|/"
    return files_df.where(~relative_path.rlike(exclude_pattern)).select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        _to_utc_timestamp("modificationTime").alias("landed_at"),
        _decode_utf8(col("content")).alias("file_text"),
    )


def _decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))


def _to_utc_timestamp(timestamp_col: str) -> Column:
    epoch_seconds = unix_micros(timestamp_col).cast("decimal(19,0)") / 1_000_000
    return lit("1970-01-01").cast("timestamp_ntz") + epoch_seconds.cast(
        "interval second"
    )
