"""Shared operator utilities: reading texts, building Arrow UDFs, sampling and filtering documents."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    create_map,
    floor,
    from_json,
    lit,
    log2,
    make_valid_utf8,
    min_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from stowline.llm.batches import SLICE_BYTES, slice_texts
from stowline.llm.sieve import prefilter_by_id
from stowline.scratch import materialize_as_parquet

# Composite key that distinguishes rows even with null or duplicate ids. Rows with the same key count as duplicates.
ROW_KEY = ["doc_id", "text_key"]
_SAMPLE_LEVELS_PER_DOUBLING = 32
_SAMPLE_ROW_BYTES = 64
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

TextFunction = Callable[[pa.Array], pa.Array]


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the Parquet reader and Arrow batch sizes for the rest of the session. Results are unaffected.

    Spark's defaults suit short rows. A batch of thousands of documents takes tens of megabytes in each of the reader,
    the JVM's Arrow buffers and the Python worker. Values already set by the user are not overridden.
    """
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the row key and full sanitized text of each document."""
    return docs.select(
        "doc_id",
        xxhash64(sanitize_text()).alias("text_key"),
        sanitize_text().alias("text"),
    )


def row_sort_key(*leading_cols: Column) -> Column:
    """Build a struct that sorts by ``leading_cols`` and then by id, nulls last. It includes the row key fields."""
    return struct(*leading_cols, col("doc_id").isNull().alias("no_id"), *ROW_KEY)


def assign_fold(num_folds: int) -> Column:
    """Assign each document a zero-based fold from the CRC-32 of its id, or -1 (no fold) if the id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(-1))


def large_literal(value: object, data_type: str) -> Column:
    """Build a large or nested literal via JSON, using one JVM call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def map_texts(text: Column | str, compute: TextFunction, result_type: str) -> Column:
    """Apply ``compute`` as an Arrow UDF over slices of whole texts, producing one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[rows]) for rows in slice_texts(texts)])

    return arrow_udf(run, result_type)(sanitize_text(text))


def map_texts_with_setup(
    text: Column | str, setup: Callable[[], TextFunction], result_type: str
) -> Column:
    """Like :func:`map_texts`, but call ``setup`` once per task to build the function to apply."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = setup()
        for texts in batches:
            for rows in slice_texts(texts):
                yield compute(texts[rows])

    return arrow_udf(run, result_type)(sanitize_text(text))


def slice_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``target_bytes`` in their ``text`` column."""
    for batch in batches:
        for rows in slice_texts(batch["text"], target_bytes):
            yield batch[rows]


def bounded_sample(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Return a stratified training sample of distinct ``label`` and ``text`` rows, with an equal byte budget per label.

    Texts are selected in hash order, so the sample does not depend on partitioning. A label's first hash bucket is
    always included, even if it exceeds the budget, so that every label is represented.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    text_sizes = examples.select(
        "label", text_hash.alias("draw"), octet_length("text").alias("bytes")
    ).distinct()
    sizes = text_sizes.groupBy("label", _sampling_level(col("draw"))).agg(
        F.sum(col("bytes") + _SAMPLE_ROW_BYTES)
    )
    sizes_by_label = defaultdict(dict)
    for label, level, size in sorted(sizes.collect()):
        sizes_by_label[label][level] = size

    cutoffs = []
    for label, level_sizes in sizes_by_label.items():
        totals = zip(level_sizes, accumulate(level_sizes.values()))
        cutoff = max(
            (
                level
                for level, total in totals
                if total <= max_bytes / len(sizes_by_label)
            ),
            default=min(level_sizes),
        )
        cutoffs += [lit(label), lit(cutoff)]
    is_sampled = (
        _sampling_level(text_hash) <= create_map(*cutoffs)[col("label")]
        if cutoffs
        else lit(False)
    )
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    return materialize_as_parquet(
        examples.where(is_sampled)
        .select("label", "text")
        .distinct()
        .repartition(num_partitions)
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs``, preserving all columns, given each row's key and ``kept`` flag in ``decisions``.

    Kept rows are deduplicated by row key. Only keys with at least one row to drop are joined to the documents, and
    documents ruled out by the id prefilter are not shuffled.
    """
    by_key = decisions.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize_as_parquet(
        by_key.where(~col("kept") | (col("rows") > 1))
    )
    doc_id = docs["doc_id"]
    text_key = xxhash64(sanitize_text(docs["text"]))
    join_condition = doc_id.eqNullSafe(affected_keys["doc_id"]) & (
        text_key == affected_keys["text_key"]
    )
    candidates, non_candidates = prefilter_by_id(docs, affected_keys)
    unaffected = non_candidates.union(
        candidates.join(affected_keys, join_condition, "left_anti")
    )
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicates = candidates.join(duplicate_keys, join_condition, "left_semi").select(
        struct(doc_id, text_key), struct("*")
    )
    deduplicated = (
        duplicates.toDF("key", "row")
        .groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unaffected.union(deduplicated.select("row.*"))


def _sampling_level(text_hash: Column) -> Column:
    """Bucket a hash on a log scale. About 2,000 levels approximate any sampling rate to within two percent."""
    return floor(log2(text_hash.cast("double") + 1) * _SAMPLE_LEVELS_PER_DOUBLING)
