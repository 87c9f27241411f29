import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from stowline.llm import packing, queries
from stowline.llm.layouts import plan_layouts
from stowline.llm.tokens import Vocabulary, get_tokenizer_path
from tests.llm.test_tokens import library_encoder
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import bag, read_snapshot_rows


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*library_encoder(queries.BYTE_BPE)(text or ""), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def reference_best_fit_count(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(counts, capacity):
    return sum(layout.sequences for layout in plan_layouts(counts, capacity))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 6) | st.integers(0, 10**12)))
def test_plan_places_every_chunk_exactly_once(counts):
    placed_counts = Counter()
    for layout in plan_layouts(counts, 40):
        assert layout.sequences > 0 and 0 <= layout.room == 40 - sum(
            length * n for length, n in layout.runs
        )
        for length, num_chunks in layout.runs:
            placed_counts[length] += num_chunks * layout.sequences
    assert placed_counts == +Counter(counts)


@pytest.mark.parametrize(
    "lengths", [(44, 32, 24), (41, 22, 20, 17)], ids=["pair", "triple"]
)
def test_exact_complements_beat_best_fit(lengths):
    assert (
        count_planned_sequences(dict.fromkeys(lengths, 60), 100)
        == 60
        < reference_best_fit_count(lengths * 60, 100)
    )


def test_plan_size_is_bounded_for_large_chunk_counts():
    rng = random.Random(3)
    counts = {
        length: rng.randrange(10**9) * (1100 - length) for length in range(1, 1025)
    }
    assert len(plan_layouts(counts, 1024)) < 4 * 1024
    assert (
        count_planned_sequences(counts, 1024)
        < 1.001 * sum(length * n for length, n in counts.items()) / 1024
    )


def test_plan_rejects_invalid_chunk_lengths():
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="1 to 8"):
            plan_layouts({length: 1}, 8)


def test_sample_packing_is_lossless_and_no_worse_than_best_fit(spark, sample_snapshot):
    rows = queries.packed_pieces(spark, sample_snapshot).collect()
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_snapshot_rows(sample_snapshot, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(docs, 1024)
    ]
    assert bag([row[:5] for row in rows]) == bag(expected)
    assert count_gapless_sequences(rows, 1024) <= reference_best_fit_count(
        [row.length for row in rows], 1024
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    vocabulary = Vocabulary(spark, get_tokenizer_path(queries.BYTE_BPE))
    packed = packing.pack(
        packing.split_into_pieces(documents(spark, EDGE_CASE_ROWS), vocabulary, 48, 2),
        48,
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert count_gapless_sequences(rows, 48) == len(sequences)
    unpacked = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert bag(unpacked) == bag(reference_chunks(EDGE_CASE_ROWS, 48))


def test_packs_duplicate_chunks_with_skewed_lengths_and_preserves_extra_columns(spark):
    length = when(col("id") % 3 == 0, 3).otherwise(col("id") % 10 + 1).alias("length")
    constant_columns = (
        lit(7).alias(name) for name in ("doc_id", "piece", "rank", "lane", "offset")
    )
    rows = packing.pack(
        spark.range(6000).select(length, *constant_columns), 20
    ).collect()
    assert len(rows) == 6000 and {(row.rank, row.lane) for row in rows} == {(7, 7)}
    assert count_gapless_sequences(rows, 20) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 20
    )
