"""End-to-end streaming ingestion pipeline: landing folder, producer, queue, consumer and target table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from stowline.sources.warehouse import Table, Warehouse
from stowline.spec import TableSpec
from stowline.streaming.commits import Progress
from stowline.streaming.consumer import Consumer
from stowline.streaming.producer import publish_files
from stowline.streaming.queue import MessageQueue
from stowline.streaming.watch import WatchedFolder

PRODUCER, CONSUMER, BATCH_CONSUMER = ROLES = ("producer", "consumer", "consumer-batch")
DEFAULT_GROUP_SIZE = 1_000_000


@dataclass(frozen=True)
class Ingest:
    """Pipeline that ingests one dataset from ``landing_folder`` into its target table.

    The queue, archive and checkpoints are stored under ``work_folder``. The roles share no other state, so they
    can run in the same application or in separate ones. The two consumer roles share a checkpoint, so either can
    resume where the other stopped.
    """

    warehouse: Warehouse
    spec: TableSpec
    landing_folder: str
    work_folder: str

    @property
    def queue(self) -> MessageQueue:
        return MessageQueue(self.warehouse.spark, f"{self.work_folder}/queue")

    @property
    def archive(self) -> str:
        return f"{self.work_folder}/archive"

    @property
    def target(self) -> Table:
        return self.warehouse.table(self.spec.final_table)

    @property
    def receipts(self) -> Table:
        return self.warehouse.table(self.spec.audit_table("receipts"))

    @property
    def dead_letters(self) -> Table:
        return self.warehouse.table(self.spec.audit_table("dead_letters"))

    def start(
        self,
        role: str,
        trigger_seconds: float | None = None,
        group_size: int = DEFAULT_GROUP_SIZE,
    ) -> StreamingQuery:
        """Start one of the :data:`ROLES`. Without ``trigger_seconds``, process the available data and stop."""
        if role not in ROLES:
            raise ValueError(f"{role!r} is not one of {', '.join(ROLES)}")
        checkpoint_name = PRODUCER if role == PRODUCER else CONSUMER
        config = Progress(
            f"{self.work_folder}/checkpoints/{checkpoint_name}", trigger_seconds
        )
        if role == PRODUCER:
            folder = WatchedFolder(self.warehouse.spark, self.landing_folder)
            return publish_files(
                folder, self.queue, self.receipts, self.archive, config
            )
        consumer = Consumer(self.spec, self.target, self.dead_letters)
        if role == CONSUMER:
            return consumer.consume(self.queue.stream(), config)
        return consumer.consume_in_groups(self.queue.stream(), config, group_size)

    def drain(self) -> None:
        """Ingest all available files into the target table, blocking until done."""
        for role in (PRODUCER, CONSUMER):
            self.start(role).awaitTermination()
