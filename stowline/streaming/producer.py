"""Producer that publishes one message per record from incoming JSON files, then archives the files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.rows import gathered
from stowline.scratch import cached
from stowline.session import run_concurrently
from stowline.sources import landing, messages, storage
from stowline.sources.warehouse import Table
from stowline.streaming.commits import Commit, Progress
from stowline.streaming.queue import MessageQueue
from stowline.streaming.watch import WatchedFolder

log = logging.getLogger(__name__)

_RECEIPT_SCHEMA = "file_path string, file_kind string, message_count bigint"


def publish_files(
    folder: WatchedFolder,
    queue: MessageQueue,
    receipts: Table,
    archive: str,
    config: Progress,
) -> StreamingQuery:
    """Publish each incoming file, record its kind and message count in ``receipts``, and archive it.

    Each micro-batch has its own archive subfolder, so archived files are never overwritten. Malformed files are
    left in place. Files are moved only after their receipts are written; a retried batch that finds its receipts
    only completes the moves, without rereading files that may already be archived.
    """
    (source_fs, source_path), (archive_fs, archive_path) = (
        storage.for_tasks(folder.spark, p) for p in (folder.path, archive)
    )
    if archive_fs != source_fs or f"{archive_path}/".startswith(f"{source_path}/"):
        raise ValueError(
            "the archive must lie outside the watched folder, on the same file system"
        )
    receipts.create(_RECEIPT_SCHEMA)

    def publish_batch(batch_df: DataFrame, commit: Commit) -> None:
        if not receipts.has_load(commit.load_id):
            with cached(messages.split_files(batch_df)) as parsed_df:
                queue.publish(_assign_message_ids(parsed_df), commit.load_id)
                receipts.append(gathered(parsed_df.drop("bodies")), commit.load_id)
        receipts_df = receipts.read_load(commit.load_id)
        is_malformed = col("file_kind") == messages.MALFORMED
        archive_files = partial(
            landing.archive,
            receipts_df.where(~is_malformed),
            folder.path,
            f"{archive}/{commit.load_id}",
        )
        malformed_count, _ = run_concurrently(
            folder.spark, receipts_df.where(is_malformed).count, archive_files
        )
        if malformed_count:
            log.warning(
                "%d malformed files stay in %s; see %s",
                malformed_count,
                folder.path,
                receipts.name,
            )

    return folder.for_each_commit(publish_batch, config)


def _assign_message_ids(parsed_df: DataFrame) -> DataFrame:
    """Assign each message in a micro-batch a sequential ``position``, ordered by file and record number.

    The offsets have one row per file in the batch, so ``files_per_batch`` bounds the window and broadcast sizes.
    """
    message_count = col("message_count")
    file_offset = (
        F.sum(message_count).over(Window.orderBy("landed_at", "file_path"))
        - message_count
    )
    offsets = parsed_df.where(message_count > 0).select(
        col("file_path").alias("source_file"), file_offset.alias("offset")
    )
    messages_df = messages.explode_messages(parsed_df).join(
        broadcast(offsets), "source_file", "left"
    )
    return messages_df.withColumn("position", col("offset") + col("record_no"))
