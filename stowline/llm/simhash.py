"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stowline.llm import batches
from stowline.llm.anchors import find_near_duplicate_edges
from stowline.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    map_texts,
    filter_kept_documents,
    row_sort_key,
)
from stowline.operators.graphs import connected_components
from stowline.operators.joins import join_on
from stowline.scratch import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in more than half of the shingle hashes.

    Repeated shingles count each time. Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter
    than a shingle counts as one shingle, and text that is null or has no words hashes to zero.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the minimum
    id in the connected component. Texts without words have fingerprint zero and are linked as usual. Duplicate rows
    and rows with null ids are preserved; a component with only null ids has a null ``component_id``. Other columns
    are ignored, and empty input gives an empty result.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance)
    return clustered.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component: the minimum-id row, with all its columns."""
    clustered = _with_representatives(docs, shingle_words, max_distance)
    return filter_kept_documents(
        docs, clustered.withColumn("kept", col("leader") == row_sort_key())
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Attach each row's component representative, deduplicating fingerprints before the search and graph steps."""
    hashed = materialize_as_parquet(
        select_keyed_texts(docs).select(
            *ROW_KEY, simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct = materialize_as_parquet(
        hashed.groupBy("fingerprint").agg(F.min(row_sort_key()).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    joined = distinct.join(components, "fingerprint", "left")
    clustered = materialize_as_parquet(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    return join_on(
        hashed,
        join_on(clustered, representatives, ["component"]).select(
            "fingerprint", "leader"
        ),
        ["fingerprint"],
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for votes, text in zip(bit_votes, batches.as_bytes(texts)):
        for hashes in batches.hash_shingles(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(bit_votes > 0, bitorder="little").view("<i8"))
