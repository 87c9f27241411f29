"""Message queue between the producer and consumers, backed by an append-only folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    localtimestamp,
    monotonically_increasing_id,
)

from stowline.functions import json_text
from stowline.session import generate_unique_name
from stowline.sources import storage

MESSAGE_SCHEMA = "message_id bigint, source_file string, record_no int, published_at timestamp_ntz, body string"
# Readers consume whole files, so these two limits bound the micro-batch size and keep the work evenly distributed.
MESSAGES_PER_FILE = 50_000
FILES_PER_BATCH = 10_000
_ID_DIGITS = 19


@dataclass(frozen=True)
class MessageQueue:
    """A durable queue with one publisher at a time and any number of readers, each with its own checkpoint.

    Messages are published in named, immutable *segments*. Each segment is committed atomically by a single folder
    rename, so readers never see a partial segment.
    """

    spark: SparkSession
    folder: str

    def publish(self, messages: DataFrame, segment: str) -> None:
        """Append messages (``source_file``, ``record_no``, ``body``), unless the segment already exists.

        Each message also needs a 1-based ``position`` that is unique within the call. Its id is the highest
        existing id plus that position, so ids are unique and increase across segments.
        """
        segments = storage.glob_paths(self.spark, self.folder, "segment=*")
        if any(name.partition("_")[2] == segment for name in segments):
            return
        last_id = (
            self._read(f"{self.folder}/{segments[-1]}")
            .agg(F.max("message_id"))
            .first()[0]
            if segments
            else 0
        )
        segment_df = messages.select(
            (col("position").cast("long") + last_id).alias("message_id"),
            col("source_file").cast("string"),
            col("record_no").cast("int"),
            convert_timezone(None, lit("UTC"), localtimestamp()).alias("published_at"),
            "body",
            lit(f"{last_id:0{_ID_DIGITS}d}_{segment}").alias("segment"),
        )
        writer = segment_df.write.partitionBy("segment").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(
            self.folder, mode="overwrite"
        )

    def replay(self, df: DataFrame, source: str) -> None:
        """Publish each row of a table as a JSON object so that consumers can reprocess it."""
        messages = df.select(
            lit(source).alias("source_file"),
            lit(None).alias("record_no"),
            json_text.encode(df.columns).alias("body"),
            (monotonically_increasing_id() + 1).alias("position"),
        )
        self.publish(messages, generate_unique_name("replay"))

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        storage.make_folder(self.spark, self.folder)
        return self._read(self.folder)

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return the queue as a streaming DataFrame, starting from the earliest message."""
        storage.make_folder(self.spark, self.folder)
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(
            storage.literal_glob(self.folder), recursiveFileLookup=True
        )

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            storage.literal_glob(folder), recursiveFileLookup=True
        )
