"""Count tokens per document without materializing token ids.

Subword pieces never cross pre-token boundaries, so a document's token count is the sum of frequency times piece
count over its distinct pre-tokens. Piece counts are computed once per distinct pre-token in the corpus, then joined
to the per-document frequencies.

Word frequencies make that join heavily skewed. The hot keys (the most frequent pre-tokens) are therefore broadcast
and summed map-side, and only the remaining pre-tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
)

from stowline.llm import batches
from stowline.llm.corpus import slice_batches, sanitize_text
from stowline.llm.tokens import Vocabulary
from stowline.scratch import materialize_as_parquet

_MAX_BROADCAST_TOKEN_BYTES = 32
_LEVELS_PER_DOUBLING = 8


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, max_broadcast: int = 2**19
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, matching the tokenizer's reference library.

    Up to ``max_broadcast`` pre-tokens of at most 32 bytes are broadcast; this limit does not affect the counts.
    Null and empty texts have zero bytes and tokens. Each row is counted separately, including duplicate rows and
    rows with null or duplicate ids. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    piece_counts = materialize_as_parquet(count_pieces(texts, vocabulary))
    is_common = _build_frequent_token_filter(piece_counts, max_broadcast)
    common = docs.sparkSession.sparkContext.broadcast(
        piece_counts.where(is_common).select("pre_token", "pieces").toArrow()
    )

    schema = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pre_token binary, frequency long>>"
    partial_counts = texts.mapInArrow(
        partial(_count_frequent_tokens, vocabulary, common), schema
    )
    indexed_counts = materialize_as_parquet(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_pre_tokens = indexed_counts.select("row", inline("rare")).join(
        piece_counts.where(~is_common), "pre_token"
    )
    rare_counts = rare_pre_tokens.groupBy("row").agg(
        F.sum(col("frequency") * col("pieces")).alias("rare_tokens")
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return indexed_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def count_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``occurrences``) and piece count (``pieces``)."""

    def count_occurrences(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.open()
        for batch in slice_batches(record_batches):
            pre_tokens = tokenizer.pre_tokens(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct.cast(pa.binary()),
                    "seen": np.bincount(pre_tokens.codes),
                }
            )

    def get_piece_counts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = vocabulary.open()
        for array in arrays:
            yield pa.array(
                [len(ids) // 4 for ids in tokenizer.piece_ids(batches.as_bytes(array))],
                pa.int32(),
            )

    batch_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_occurrences, "pre_token binary, seen long"
    )
    corpus_counts = batch_counts.groupBy("pre_token").agg(
        F.sum("seen").alias("occurrences")
    )
    return corpus_counts.withColumn(
        "pieces", arrow_udf(get_piece_counts, "int")("pre_token")
    )


def _build_frequent_token_filter(piece_counts: DataFrame, max_tokens: int) -> Column:
    """Build a filter for up to ``max_tokens`` frequent short pre-tokens, using a histogram to avoid a global sort."""
    is_short = length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    level = floor(log2("occurrences") * _LEVELS_PER_DOUBLING)
    histogram = dict(
        sorted(
            piece_counts.where(is_short).groupBy(level).count().collect(), reverse=True
        )
    )
    top_buckets = [
        bucket
        for bucket, total in zip(histogram, accumulate(histogram.values()))
        if total <= max_tokens
    ]
    return is_short & (level >= min(top_buckets)) if top_buckets else lit(False)


def _count_frequent_tokens(
    vocabulary: Vocabulary, common: Broadcast, record_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = vocabulary.open()
    common_pre_tokens = common.value["pre_token"].cast(pa.large_binary())
    piece_counts_or_zero = np.append(common.value["pieces"].to_numpy(), 0)
    for batch in slice_batches(record_batches):
        pre_tokens = tokenizer.pre_tokens(batch["text"])
        packed_keys, frequencies = np.unique(
            pre_tokens.owners << 32 | pre_tokens.codes, return_counts=True
        )
        row_indices = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF
        common_indices = (
            pc.index_in(pre_tokens.distinct, common_pre_tokens)
            .fill_null(-1)
            .to_numpy()[codes]
        )
        is_rare = common_indices < 0
        rare_fields = [
            pre_tokens.distinct.take(codes[is_rare]).cast(pa.binary()),
            frequencies[is_rare],
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "common_tokens": np.bincount(
                    row_indices,
                    frequencies * piece_counts_or_zero[common_indices],
                    len(batch),
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(
                        row_indices[is_rare], np.arange(len(batch) + 1)
                    ).astype(np.int32),
                    pa.StructArray.from_arrays(rare_fields, ["pre_token", "frequency"]),
                ),
            }
        )
