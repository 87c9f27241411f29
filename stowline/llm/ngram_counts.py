"""Word and n-gram counts for a corpus, written to sorted hash arrays without pruning.

Words are counted first, and frequent words get small IDs. N-grams are then counted with one shuffle per order, from
highest to lowest: each distinct n-gram contributes to the continuation count of its suffix and to the context
statistics of its prefix.

Every shuffle is pre-aggregated and partitioned by the hash of the full n-gram, so no word or context is a hot key.
Partial sums are shuffled as compressed payloads, one per shard, at a fifth of the size of plain rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from stowline.llm import batches
from stowline.llm.corpus import slice_batches
from stowline.llm.hash_arrays import ShardedHashTable

UNKNOWN, START, END, _FIRST_WORD = range(4)
# A vocabulary row holds the word's ID and count.
WORD_WIDTH = 2
# An n-gram row holds its count and, below the highest order, four context statistics: the sum of its successors'
# counts, and the number of successors with a count of 1, 2 and 3+.
CONTEXT_WIDTH = 5
_SLICE_BYTES = 6 * 2**20
# A row holds either a shard's payload as byte planes per column ("parcel") or a written shard's statistics ("tally").
_SHUFFLE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "parcel": pa.list_(pa.list_(pa.binary())),
        "order": pa.int32(),
        "tally": pa.list_(pa.int64()),
    }
)


class CountStats(NamedTuple):
    """Summary of the counts for one n-gram order: their sum, how many are nonzero, and how many are 1, 2, 3 and 4."""

    total: int
    distinct: int
    ones: int
    twos: int
    threes: int
    fours: int


class EncodedSentences(NamedTuple):
    """Texts as a flat array of token ``ids``, delimited by START and END tokens, with each word's training count."""

    ids: np.ndarray
    counts: np.ndarray
    tokens_per_text: np.ndarray

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each position, as ``order`` columns of token IDs."""
        return [np.roll(self.ids, lag) for lag in reversed(range(order))]


def encode_sentences(
    texts: pa.Array, order: int, vocabulary: ShardedHashTable, shard_cache: dict
) -> EncodedSentences:
    """Encode texts as token IDs, left-padding each with enough START tokens to give its first word a full context."""
    words = batches.split_on_whitespace(texts)
    vocab_rows = vocabulary.look_up(batches.hash_words(words.distinct), shard_cache)
    lengths = np.diff(words.offsets)
    offsets = batches.sizes_to_offsets(lengths + order)
    positions = batches.concat_ranges(offsets[:-1] + order - 1, lengths)
    ids = np.full(
        offsets[-1], START, np.min_scalar_type(int(vocab_rows[:, 0].max(initial=END)))
    )
    counts = np.zeros(offsets[-1], np.int64)
    ids[positions], counts[positions] = (
        vocab_rows[:, 0][words.codes],
        vocab_rows[:, 1][words.codes],
    )
    ids[offsets[1:] - 1] = END
    return EncodedSentences(ids, counts, lengths + 1)


def count_words(
    texts_df: DataFrame, vocabulary: ShardedHashTable
) -> tuple[CountStats, int]:
    """Write the vocabulary from the ``text`` column. Return the word count statistics and the number of texts."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A retried task may receive its rows in a different order, but must send the same sums to each shard.
        shard_id = TaskContext.get().partitionId() % vocabulary.shards
        for batch in slice_batches(record_batches, _SLICE_BYTES):
            words = batches.split_on_whitespace(batch["text"])
            hashes = batches.hash_words(words.distinct)
            rows = _pack_by_shard(
                vocabulary.shard_of(hashes), [hashes, np.bincount(words.codes)]
            )
            yield pa.RecordBatch.from_pylist(
                [*rows, _build_stats_row(shard_id, 0, np.array([len(batch)]))],
                _SHUFFLE_SCHEMA,
            )

    def write_shard(rows: pa.Table) -> pa.Table:
        shard_id = rows["shard"][0].as_py()
        hashes, counts = _unpack_payloads(rows, 2)
        hashes, _, (counts,) = _sum_by_hash(hashes, [], [counts])
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        vocabulary.write_shard(
            shard_id,
            hashes,
            [_FIRST_WORD + ranks * vocabulary.shards + shard_id, counts],
        )
        return _with_stats_rows(rows, [_build_stats_row(shard_id, 1, counts)])

    shuffle_df = _pad_shards(
        texts_df.mapInArrow(count_partition, from_arrow_schema(_SHUFFLE_SCHEMA)),
        vocabulary.shards,
    )
    stats_by_order = _collect_stats(
        _apply_per_shard(shuffle_df, vocabulary.shards, write_shard)
    )
    return stats_by_order[1], stats_by_order[0].total if 0 in stats_by_order else 0


def count_ngrams(
    texts_df: DataFrame,
    vocabulary: ShardedHashTable,
    tables: Sequence[ShardedHashTable],
) -> list[CountStats]:
    """Write the tables for orders 1 and up and return their statistics. All must have the same number of shards."""
    max_order = len(tables)

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in slice_batches(record_batches, _SLICE_BYTES):
            sentences = encode_sentences(
                batch["text"], max_order, vocabulary, shard_cache
            )
            ids = [
                column[sentences.ids != START] for column in sentences.ngrams(max_order)
            ]
            yield pa.RecordBatch.from_pylist(
                _aggregate_and_pack(tables[-1], ids, [np.ones(len(ids[0]), bool)]),
                _SHUFFLE_SCHEMA,
            )

    shuffle_df = _pad_shards(
        texts_df.mapInArrow(count_partition, from_arrow_schema(_SHUFFLE_SCHEMA)),
        tables[-1].shards,
    )
    for order in range(max_order, 0, -1):
        shuffle_df = _apply_per_shard(
            shuffle_df, tables[-1].shards, _make_shard_writer(tables, order)
        )
    return [stats for _, stats in sorted(_collect_stats(shuffle_df).items())]


def _make_shard_writer(
    tables: Sequence[ShardedHashTable], order: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that writes one shard for ``order`` and emits partial sums for the next lower order."""

    def write_shard(rows: pa.Table) -> pa.Table:
        shard_id = rows["shard"][0].as_py()
        table = tables[order - 1]
        columns = _unpack_payloads(rows, order + table.width)
        hashes, ids, values = _sum_by_hash(
            batches.hash_rows(columns[:order]), columns[:order], columns[order:]
        )
        table.write_shard(shard_id, hashes, values)
        output_rows = [_build_stats_row(shard_id, order, values[0])]
        if order > 1:
            is_observed = values[0] > 0
            ids, counts = [column[is_observed] for column in ids], values[0][
                is_observed
            ]
            del columns, hashes, values
            suffixes_then_prefixes = [
                np.concatenate(pair) for pair in zip(ids[1:], ids)
            ]
            context_counts = np.concatenate([np.zeros_like(counts), counts])
            increments = [
                context_counts == 0,
                context_counts,
                context_counts == 1,
                context_counts == 2,
                context_counts > 2,
            ]
            output_rows += _aggregate_and_pack(
                tables[order - 2], suffixes_then_prefixes, increments
            )
        return _with_stats_rows(rows, output_rows)

    return write_shard


def _sum_by_hash(
    hashes: np.ndarray, keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Group rows by hash and sum their values. The result is sorted by hash."""
    sort_indices = np.argsort(hashes)
    starts = batches.find_run_starts(hashes[sort_indices])
    first_indices = sort_indices[starts]
    bounds = np.append(starts, len(hashes))
    sums = [
        np.diff(batches.sizes_to_offsets(column[sort_indices])[bounds])
        for column in values
    ]
    return hashes[first_indices], [column[first_indices] for column in keys], sums


def _aggregate_and_pack(
    table: ShardedHashTable, ids: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[dict]:
    hashes, ids, values = _sum_by_hash(batches.hash_rows(ids), ids, values)
    return _pack_by_shard(table.shard_of(hashes), [*ids, *values])


def _pack_by_shard(shard_ids: np.ndarray, columns: Sequence[np.ndarray]) -> list[dict]:
    """Pack rows into one compressed payload per shard, sorted by the first column, which is delta-encoded."""
    sort_indices = np.argsort(columns[0])
    sort_indices = sort_indices[np.argsort(shard_ids[sort_indices], kind="stable")]
    compress = partial(_compress_byte_planes, zstandard.ZstdCompressor(level=1))
    payloads = []
    for run in batches.runs(shard_ids[sort_indices]):
        sort_key, *other_columns = (column[sort_indices[run]] for column in columns)
        deltas = np.diff(sort_key, prepend=sort_key.dtype.type(0))
        payloads.append(
            {
                "shard": int(shard_ids[sort_indices[run.start]]),
                "parcel": [*map(compress, [deltas, *other_columns])],
            }
        )
    return payloads


def _unpack_payloads(rows: pa.Table, num_columns: int) -> list[np.ndarray]:
    """Decode all payloads in ``rows`` and concatenate them column by column."""
    decompress = partial(_decompress_byte_planes, zstandard.ZstdDecompressor())
    decoded = [[np.empty(0, np.uint64), *[np.empty(0, np.uint8)] * (num_columns - 1)]]
    for payload in rows["parcel"].drop_null().to_pylist():
        deltas, *other_columns = map(decompress, payload)
        decoded.append([np.cumsum(deltas, dtype=np.uint64), *other_columns])
    return [np.concatenate(column) for column in zip(*decoded)]


def _compress_byte_planes(
    compressor: zstandard.ZstdCompressor, values: np.ndarray
) -> list[bytes]:
    shifts = range(0, int(values.max()).bit_length() or 1, 8)
    return [compressor.compress((values >> shift).astype(np.uint8)) for shift in shifts]


def _decompress_byte_planes(
    decompressor: zstandard.ZstdDecompressor, planes: list[bytes]
) -> np.ndarray:
    dtype = np.min_scalar_type(256 ** len(planes) - 1)
    decoded_planes = (
        np.frombuffer(decompressor.decompress(plane), np.uint8).astype(dtype)
        for plane in planes
    )
    return sum(
        plane << 8 * byte_index for byte_index, plane in enumerate(decoded_planes)
    )


def _pad_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Add a placeholder row per shard, so every shard writes a file and a missing file is always an error."""
    padding_df = df.sparkSession.range(num_shards, numPartitions=1).select(
        col("id").cast("int").alias("shard")
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def _apply_per_shard(
    df: DataFrame, num_shards: int, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``func`` to each shard in its own task; hash partitioning could put several shards in one partition."""
    return (
        df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(func, df.schema)
    )


def _build_stats_row(shard_id: int, order: int, counts: np.ndarray) -> dict:
    histogram = np.bincount(np.minimum(counts, 5), minlength=6)
    return {
        "shard": shard_id,
        "order": order,
        "tally": [counts.sum(), histogram[1:].sum(), *histogram[1:5]],
    }


def _with_stats_rows(input_rows: pa.Table, new_rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        input_rows.filter(input_rows["tally"].is_valid()).to_pylist() + new_rows,
        _SHUFFLE_SCHEMA,
    )


def _collect_stats(df: DataFrame) -> dict[int, CountStats]:
    stats_df = df.groupBy("order").agg(
        *(F.sum(col("tally")[index]) for index in range(len(CountStats._fields)))
    )
    return {order: CountStats(*stats) for order, *stats in stats_df.collect()}
