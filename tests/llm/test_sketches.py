"""Test bottom-k sketches and their estimates against exact shingle sets."""

import pytest
import xxhash
from pyspark.sql.functions import col, when

from stowline.llm import sketches
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, shingles
from tests.support import frame


def reference_sketch(texts, k=sketches.SKETCH_SIZE):
    return sorted(
        {
            xxhash.xxh64_intdigest(shingle.encode(), 42) >> 1
            for text in texts
            for shingle in shingles(text, 5)
        }
    )[:k]


def estimate_metrics(spark, pairs, k):
    df = frame(spark, pairs, "a string, b string").select(
        *(sketches.sketch(side, k).alias(side) for side in "ab")
    )
    a, b = col("a"), col("b")
    return df.select(
        sketches.estimate_jaccard(a, b, k),
        sketches.estimate_containment(a, b, k),
        sketches.estimate_distinct_shingles(a, k),
    )


def compute_exact_metrics(left, right):
    a = set(shingles(left, 5))
    b = set(shingles(right, 5))
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_sketch_contains_smallest_hashes_of_full_text(spark):
    sketch = sketches.sketch("text")
    for text, actual, actual_hex in (
        documents(spark, EDGE_CASE_ROWS)
        .select("text", sketch, sketches.sketch_to_hex(sketch))
        .collect()
    ):
        assert actual == reference_sketch([text]) and actual_hex == "".join(
            f"{value:016x}" for value in actual
        )
    assert documents(spark, []).select(sketch).collect() == []


def test_estimates_are_exact_for_short_texts(spark):
    texts = [
        None,
        "",
        "one",
        "ONE",
        prose(1, 40),
        prose(1, 90),
        f"{prose(2, 60)} {prose(1, 60)}",
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert [tuple(row) for row in estimate_metrics(spark, pairs, 128).collect()] == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_close_for_long_texts(spark):
    full_text = prose(1, 20_000)
    pairs = [
        (full_text, full_text),
        (prose(1, 9000), full_text),
        (full_text, prose(3, 999)),
    ]
    pairs.append((full_text, f"{prose(1, 6000)} {prose(2, 9000)}"))
    for (jaccard, containment, distinct_count), pair in zip(
        estimate_metrics(spark, pairs, 1024).collect(), pairs
    ):
        assert (jaccard, containment) == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.05
        )
        assert distinct_count == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.1)


def test_estimates_are_null_for_null_sketch(spark):
    a, b = col("a"), col("b")
    df = frame(spark, [(None, [1])], "a array<long>, b array<long>")
    estimates = df.select(
        sketches.estimate_jaccard(a, b),
        sketches.estimate_containment(b, a),
        sketches.estimate_distinct_shingles(a),
    )
    assert estimates.first() == (None, None, None)


def test_merged_sketches_match_sketch_of_shingle_union(spark):
    rows = [(1, prose(seed % 50, 60)) for seed in range(70)] + [
        (None, "a lone part"),
        (2, None),
        (None, "another"),
    ]
    parts = documents(spark, rows).withColumn(
        "sketch", when(col("text").isNotNull(), sketches.sketch("text"))
    )
    expected = {
        key: reference_sketch([text for doc_id, text in rows if doc_id == key])
        for key in (1, 2, None)
    }
    assert (
        dict(sketches.merge_sketches_by_key(parts, ["doc_id"], fan_in=4).collect())
        == expected
    )
    assert sketches.merge_sketches_by_key(parts.limit(0), ["doc_id"]).collect() == []
