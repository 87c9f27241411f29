"""Pack tokenized documents into few training sequences, splitting only those that exceed the sequence length.

Packing is global. Layouts are planned from the length histogram (see :mod:`stowline.llm.layouts`), and each piece
is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from stowline.llm import batches
from stowline.llm.corpus import large_literal, slice_batches, sanitize_text
from stowline.llm.layouts import Layout, plan_layouts
from stowline.llm.tokens import Vocabulary, make_encoder
from stowline.scratch import materialize_as_parquet
from stowline.session import get_shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 4
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split those longer than ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length``, and ``ids`` as little-endian 32-bit integers. Null or empty
    text yields only the EOS token. Every row is treated as a document, including duplicates and rows with null ids.
    Other columns are ignored.
    """

    def tokenize_and_split(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = make_encoder(vocabulary.open())
        for batch in slice_batches(record_batches):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // capacity)
            rows = batches.owners(counts)
            piece_indices = batches.concat_ranges(np.zeros_like(counts), counts)
            ends = doc_lengths[rows] - (counts[rows] - 1 - piece_indices) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": batches.to_binary_array(
                        ids, 4 * batches.sizes_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0 within ``capacity``.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others pass through. Duplicate pieces each get a slot, and empty input produces
    no sequences.
    """
    spark = pieces.sparkSession
    payload = struct("*").alias("carried")
    row_hash = xxhash64("doc_id", "piece", monotonically_increasing_id()).alias("draw")
    staged = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").select(payload, "length", row_hash)
    )
    length_counts = dict(staged.groupBy("length").count().collect())
    slots = broadcast(_build_slots(spark, plan_layouts(length_counts, capacity)))

    rank, length = col("rank"), col("length")
    join_condition = (
        (length == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    assigned = _rank_within_length(staged, length_counts, capacity).join(
        slots, join_condition
    )
    return assigned.select(
        "carried.*",
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _rank_within_length(
    pieces: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based rank within each length, salting skewed lengths into buckets that are ranked in parallel.

    There are at most ``capacity`` buckets plus four per shuffle partition, which bounds the broadcast size.
    """
    bucket_size = max(
        1,
        sum(counts.values())
        / (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession)),
    )
    num_buckets = large_literal(
        [
            math.ceil(counts.get(length, 1) / bucket_size)
            for length in range(capacity + 1)
        ],
        "array<int>",
    )
    salted = pieces.withColumn("lane", pmod("draw", num_buckets[col("length")]))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    local_rank = row_number().over(Window.partitionBy("length", "lane").orderBy("draw"))
    return salted.join(broadcast(offsets), ["length", "lane"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _build_slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build one row per layout run with its range of piece ranks and the sequence and offset of its first piece."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, num_pieces in layout.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += num_pieces * layout.sequences
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    num_pieces,
                    first_sequence,
                    offset,
                )
            )
            offset += num_pieces * length
        first_sequence += layout.sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
