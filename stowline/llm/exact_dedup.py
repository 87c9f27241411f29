"""Exact deduplication of documents, ignoring ASCII whitespace.

A text's fingerprint is its length and the polynomial hash of its bytes modulo each of two primes. The hash is
composable: a chunk starting at byte ``n`` contributes its own hash times ``base ** n``. A document's first chunk is
hashed in the task that reads it, and the remaining chunks of a large document are distributed across the cluster.

Fingerprints only identify candidate groups. Each member is then compared chunk by chunk with its group's
representative (``leader``), and mismatches are regrouped, so a hash collision costs time but never merges texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from stowline.llm.batches import as_bytes
from stowline.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    map_texts,
    filter_kept_documents,
    row_sort_key,
)
from stowline.llm.sieve import prefilter_by_id
from stowline.operators.joins import join_on
from stowline.scratch import materialize_as_parquet

_WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 1_103_515_245
_SUMMARY_SCHEMA = "n_chars long, n_bytes long, text_sha256 string, values array<long>, later_chunks array<binary>"


@dataclass(frozen=True)
class PolynomialHash:
    """Chunked polynomial hash of a text. Its settings do not affect which duplicate groups are found."""

    chunk_bytes: int = 2**16
    primes: Sequence[int] = (2_147_483_647, 2_147_483_629)

    def __post_init__(self) -> None:
        if (
            not 0 < 255 * self.chunk_bytes * max(self.primes) < 2**63
            or max(self.primes) >= 2**31
        ):
            raise ValueError(
                "the value of a chunk must fit 63 bits before it is reduced"
            )

    def values(self, chunk: bytes, chunk_index: int = 0) -> list[int]:
        """Return the contribution of the chunk at ``chunk_index`` to its text's hash, modulo each prime."""
        sums = (self._powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)).tolist()
        offset = chunk_index * self.chunk_bytes
        return [
            value * pow(_BASE, offset, prime) % prime
            for value, prime in zip(sums, self.primes)
        ]

    def chunks(self, text: bytes) -> list[bytes]:
        """Remove whitespace and split the text into chunks. An empty text produces a single empty chunk."""
        text = text.translate(None, _WHITE_SPACE)
        return [
            text[start : start + self.chunk_bytes]
            for start in range(0, len(text) or 1, self.chunk_bytes)
        ]

    @cached_property
    def _powers(self) -> np.ndarray:
        primes = np.array(self.primes)[:, None]
        powers = np.ones_like(primes)
        while powers.shape[1] < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * (powers[:, -1:] * _BASE % primes) % primes]
            )
        return powers


def find_exact_duplicates(
    docs: DataFrame, hasher: PolynomialHash | None = None
) -> DataFrame:
    """Return each row's key, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Each group keeps the row with the most code points, breaking ties by lowest id, nulls last. Null, empty and
    whitespace-only texts are all equal. Rows with the same key are each counted and returned, and exactly one row per
    group is kept. The digest is computed on the text without whitespace and is informational only. Other columns are
    ignored, and empty input produces an empty result.
    """
    hasher = hasher or PolynomialHash()
    texts = select_keyed_texts(docs)
    summaries = _summarize_texts(texts, hasher)
    pending = materialize_as_parquet(_compute_fingerprints(summaries, hasher))
    verified = []
    while True:
        candidates = materialize_as_parquet(_with_representatives(pending))
        collisions = materialize_as_parquet(
            _find_hash_collisions(texts, candidates.where("contested"), hasher)
        )
        verified.append(
            join_on(candidates, collisions, ROW_KEY, "anti", nulls_match=True)
        )
        if collisions.isEmpty():
            break
        pending = join_on(
            candidates, collisions, ROW_KEY, "semi", nulls_match=True
        ).drop("leader", "contested")

    members = reduce(DataFrame.union, verified)
    members_with_size = join_on(
        members,
        members.groupBy("leader").agg(F.sum("repeats").alias("group_size")),
        ["leader"],
    )
    rows = join_on(
        summaries.select(*ROW_KEY, "row"), members_with_size, ROW_KEY, nulls_match=True
    )
    is_kept = (_is_representative() & (col("row") == col("first_row"))).alias("kept")
    return rows.select(
        *ROW_KEY,
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        is_kept,
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, hasher: PolynomialHash | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, hasher))


def _summarize_texts(texts: DataFrame, hasher: PolynomialHash) -> DataFrame:
    """Return each text's unique ``row`` id, lengths, digest, first-chunk hash ``values`` and remaining chunks."""

    def summarize_batch(batch: pa.Array) -> pa.Array:
        chunked_texts = [hasher.chunks(text) for text in as_bytes(batch)]
        fields = {
            "n_chars": pc.utf8_length(batch).cast(pa.int64()),
            "n_bytes": pa.array([sum(map(len, chunks)) for chunks in chunked_texts]),
            "text_sha256": pa.array(
                [
                    hashlib.sha256(b"".join(chunks)).hexdigest()
                    for chunks in chunked_texts
                ]
            ),
            "values": pa.array([hasher.values(chunks[0]) for chunks in chunked_texts]),
            "later_chunks": pa.array(
                [chunks[1:] for chunks in chunked_texts], pa.list_(pa.binary())
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    summary = map_texts("text", summarize_batch, _SUMMARY_SCHEMA).alias("summary")
    summaries = texts.select(*ROW_KEY, summary).select(*ROW_KEY, "summary.*")
    return materialize_as_parquet(
        summaries.withColumn("row", monotonically_increasing_id())
    )


def _compute_fingerprints(summaries: DataFrame, hasher: PolynomialHash) -> DataFrame:
    """Return one row per row key with its ``fingerprint``, row count (``repeats``) and ``first_row``."""

    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for chunks, chunk_indices in batches:
            yield pa.array(
                map(hasher.values, as_bytes(chunks), chunk_indices.to_pylist()),
                pa.list_(pa.int64()),
            )

    group_cols = [*ROW_KEY, "n_chars", "n_bytes", "text_sha256"]
    tail_chunks = summaries.select(
        *group_cols, posexplode("later_chunks").alias("place", "chunk")
    ).distinct()
    tail_hashes = arrow_udf(hash_chunks, "array<long>")("chunk", col("place") + 1)
    terms = summaries.select(*group_cols, "values", "row").union(
        tail_chunks.select(*group_cols, tail_hashes, lit(None))
    )

    is_first_chunk = col("row").isNotNull()
    residues = []
    for index, prime in enumerate(hasher.primes):
        term = col("values")[index]
        total = F.max(when(is_first_chunk, term)) + F.sum(
            when(is_first_chunk, 0).otherwise(term)
        )
        residues.append((total % prime).alias(f"residue_{index}"))
    fingerprint = struct("n_bytes", *residues).alias("fingerprint")
    return terms.groupBy(*group_cols).agg(
        fingerprint, count("row").alias("repeats"), F.min("row").alias("first_row")
    )


def _rank() -> Column:
    return row_sort_key((-col("n_chars")).alias("shortness"))


def _is_representative() -> Column:
    return col("leader") == _rank()


def _with_representatives(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min(_rank()).alias("leader"), (count("*") > 1).alias("contested")
    )
    return join_on(fingerprints, groups, ["fingerprint"])


def _find_hash_collisions(
    texts: DataFrame, members: DataFrame, hasher: PolynomialHash
) -> DataFrame:
    """Return the row key of each chunk that differs from the corresponding chunk of its group's representative.

    Equal fingerprints imply equal lengths, so every chunk has a counterpart. The pairs stream through a join, which
    Spark partitions by chunk for a large document and splits by member for a skewed group. Texts outside the
    candidate groups are prefiltered out before any shuffle.
    """

    def split_into_chunks(batch: pa.Array) -> pa.Array:
        return pa.array(map(hasher.chunks, as_bytes(batch)), pa.list_(pa.binary()))

    memberships = members.select(
        *ROW_KEY, "leader", _is_representative().alias("leads")
    )
    chunks = posexplode_outer(
        map_texts("text", split_into_chunks, "array<binary>")
    ).alias("place", "chunk")
    candidates = prefilter_by_id(texts, members).maybe_listed
    chunks = materialize_as_parquet(
        join_on(candidates, memberships, ROW_KEY, nulls_match=True).select(
            *memberships.columns, chunks
        )
    )
    reference_chunks = (
        chunks.where("leads")
        .select("leader", "place", col("chunk").alias("original"))
        .distinct()
    )
    pairs = join_on(chunks.where(~col("leads")), reference_chunks, ["leader", "place"])
    return pairs.where(col("chunk") != col("original")).select(*ROW_KEY)
