"""Document fingerprints as bottom-k sketches (Broder, 1997): the k smallest hashes of a text's word shingles.

A sketch is a sorted array of at most k distinct non-negative longs. Sketches must be built with the same k to be
compared or merged. Estimates are exact for texts with fewer than k distinct shingles, and null if an input sketch
is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    collect_set,
    flatten,
    get,
    lit,
    lower,
    lpad,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stowline.llm import batches
from stowline.llm.corpus import map_texts
from stowline.scratch import materialize_as_parquet

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASH_RANGE = 2**63


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of each text. Long texts are sketched in chunks, which are then merged.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle counts as one
    shingle, and text that is null or has no words produces an empty sketch.
    """
    return map_texts(text, partial(_compute_sketches, k, shingle_words), "array<long>")


def merge_sketches(sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge an array of sketches into a sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_distinct(flatten(sketches))), 1, k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE, *, fan_in: int = 256
) -> DataFrame:
    """Merge the ``sketch`` column per key, for example to combine the pages of a book or site.

    Tree aggregation merges about ``fan_in`` sketches at a time to avoid collecting a large group at once. Null keys
    are grouped as usual, null sketches count as empty, and duplicates have no effect. Other columns are ignored.
    """
    sketch_or_empty = coalesce("sketch", array().cast("array<long>"))
    level = materialize_as_parquet(
        df.select(
            struct(*keys).alias("key"), sketch_or_empty.alias("sketch")
        ).distinct()
    )
    num_buckets = level.groupBy("key").count().agg(F.max("count")).first()[0] or 1
    while num_buckets > 1:
        num_buckets = -(-num_buckets // fan_in)
        buckets = level.groupBy("key", pmod(xxhash64("sketch"), lit(num_buckets)))
        level = buckets.agg(merge_sketches(collect_set("sketch"), k).alias("sketch"))
    return level.select("key.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
    overlap = size(array_intersect(left, right))
    return _safe_ratio(
        overlap,
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - overlap,
        lit(1.0),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of distinct ``query`` shingles that occur in ``reference``. Returns 1 for an empty query.

    Accuracy drops as ``reference`` grows relative to ``query``, and the result is 0 if no query hash is comparable.
    """
    overlap = size(array_intersect(query, reference))
    return _safe_ratio(
        overlap,
        _count_comparable_hashes(query, reference, k),
        (size(query) == 0).cast("double"),
    )


def estimate_distinct_shingles(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from a sketch, with a relative error of about 1/sqrt(k)."""
    estimate = (
        (k - 1) * float(_HASH_RANGE) / (get(sketch_col, k - 1).cast("double") + 1)
    )
    return when(sketch_col.isNotNull(), coalesce(estimate, size(sketch_col)))


def sketch_to_hex(sketch_col: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch_col, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _count_comparable_hashes(left: Column, right: Column, k: int) -> Column:
    """Count the hashes in ``left`` small enough that ``right`` would retain them if its text had those shingles."""
    threshold = get(right, k - 1)
    num_below = array_position(sort_array(array_append(left, threshold)), threshold) - 1
    return when(threshold.isNull(), size(left)).otherwise(
        num_below + array_contains(left, threshold).cast("int")
    )


def _safe_ratio(numerator: Column, denominator: Column, default: Column) -> Column:
    return when(numerator >= 0, coalesce(try_divide(numerator, denominator), default))


def _compute_sketches(k: int, shingle_words: int, texts: pa.Array) -> pa.Array:
    sketches = []
    for text in batches.as_bytes(texts):
        bottom_k = np.empty(0, np.int64)
        for hashes in batches.hash_shingles(text, shingle_words):
            candidates = np.sort(
                np.concatenate([bottom_k, (hashes >> 1).view(np.int64)])
            )
            bottom_k = candidates[batches.find_run_starts(candidates)[:k]]
        sketches.append(bottom_k)
    return pa.array(sketches, pa.list_(pa.int64()))
