"""Test exact and near-duplicate detection against reference SQL and brute-force pairwise comparison."""

import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, inline, shiftleft

from stowline.llm import anchors, exact_dedup, expected, queries, simhash
from stowline.llm.corpus import select_keyed_texts
from stowline.llm.exact_dedup import PolynomialHash
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, shingles
from tests.support import bag, run_duckdb_query, frame, read_snapshot_rows, values


def reference_simhash(text):
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 4)],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_components(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def reference_near_duplicates(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    ids_by_component = defaultdict(list)
    components = hamming_components(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids_by_component[components[fingerprint]] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            fingerprint,
            min(ids_by_component[components[fingerprint]], default=None),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_exact_duplicate_groups_match_reference_sql_on_sample(spark, sample_snapshot):
    groups = queries.exact_duplicate_groups(spark, sample_snapshot)
    assert bag(groups) == bag(
        run_duckdb_query(sample_snapshot, expected.EXACT_DUPLICATE_GROUPS)
    )


@pytest.mark.parametrize(
    "polynomial",
    [PolynomialHash(), PolynomialHash(7, (2,))],
    ids=["usual", "colliding"],
)
def test_exact_duplicate_groups_match_reference_sql_on_edge_cases(spark, polynomial):
    long_text = prose(0, 70_000)
    rows = [
        *EDGE_CASE_ROWS,
        (50, long_text.replace(" ", "\n\t")),
        (51, long_text[:-1] + "!"),
        (52, "two"),
        (53, "ten"),
    ]
    docs = documents(spark, [*rows, (54, "t en"), (55, "six"), (56, "eno")])
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected_groups = connection.sql(
            expected.EXACT_DUPLICATE_GROUPS
        ).to_arrow_table()
    assert bag(
        exact_dedup.find_exact_duplicates(docs, polynomial).drop("text_key")
    ) == bag(expected_groups)


def test_chunked_hash_matches_whole_text_hash(spark):
    texts = select_keyed_texts(documents(spark, [(1, prose(1, 300))] * 2))
    whole, chunked = (
        exact_dedup._compute_fingerprints(
            exact_dedup._summarize_texts(texts, polynomial), polynomial
        ).collect()
        for polynomial in (PolynomialHash(), PolynomialHash(13))
    )
    assert whole == chunked and whole[0].repeats == 2


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(
        spark,
        [(1, "a b"), (2, "c"), (4, None), (3, "")] + [(2, "a  b"), (None, "d")] * 2,
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert bag(deduplicated) == bag(
        documents(spark, [(2, "a  b"), (2, "c"), (None, "d"), (3, "")])
    )


def test_simhash_components_match_brute_force_on_sample(spark, sample_snapshot):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_snapshot_rows(sample_snapshot, "documents")
    ]
    expected_rows = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_near_duplicates(rows)
    ]
    assert bag(queries.simhash_components(spark, sample_snapshot)) == bag(expected_rows)


def test_simhash_components_match_brute_force_on_edge_cases(spark):
    rows = [*EDGE_CASE_ROWS, *((60 + i, f"{prose(5, 900)} edit {i}") for i in range(8))]
    expected_rows = reference_near_duplicates(rows)
    docs = documents(spark, rows)
    actual_rows = simhash.find_near_duplicates(docs).collect()
    assert bag(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual_rows
        ]
    ) == bag(expected_rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [
        None,
        -(2**62),
        0,
        3,
        4,
        4,
        *range(6, 15),
        60,
    ]


@pytest.mark.parametrize(
    ("distance", "blocks", "tile_size"),
    [(4, 2, 2048), (4, 3, 8), (4, 4, 2048), (4, 5, 8), (0, None, 8), (7, None, 50)],
)
def test_anchor_edges_preserve_components_across_configurations(
    spark, distance, blocks, tile_size
):
    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    rng = random.Random(blocks or distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    unsigned = {
        *centres,
        *(flip_random_bits(centre, distance + rng.randint(0, 1)) for centre in centres),
    }
    unsigned |= {flip_random_bits(centres[2], 3) for _ in range(200)}
    fingerprints = {value - 2**63 for value in unsigned}
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = anchors.find_near_duplicate_edges(
        fingerprints_df, distance, blocks=blocks, tile_size=tile_size
    ).collect()
    assert connected_components(fingerprints, edges) == hamming_components(
        fingerprints, distance
    )


def test_covering_code_assigns_every_word_an_anchor_within_one_bit(spark):
    code = anchors.CoveringCode(shift=3, width=9, threshold=1)
    assignments = (
        spark.range(2**9).select("id", inline(code.stays(shiftleft("id", 3)))).collect()
    )
    primary_anchors = {row.id: row.anchor for row in assignments if row.at_home}
    assert len(primary_anchors) == 2**9 and all(
        (word ^ anchor).bit_count() <= 1 for word, anchor in primary_anchors.items()
    )
    expected_probes = {
        (word, anchor)
        for word in primary_anchors
        for anchor in set(primary_anchors.values())
        if (word ^ anchor).bit_count() <= 2
    }
    assert {
        (row.id, row.anchor) for row in assignments if not row.at_home
    } == expected_probes


def test_dense_near_duplicate_cluster_is_tiled_and_yields_few_edges(spark):
    cluster = frame(
        spark,
        [(1 << a | 1 << b,) for a in range(63) for b in range(a)],
        "fingerprint long",
    )
    assignments = cluster.select(
        "fingerprint",
        inline(anchors.build_covering_codes(4, 5)[0].stays(col("fingerprint"))),
    )
    tiles = (
        anchors._split_into_tiles(assignments, 100)
        .groupBy("anchor", "resident_tile", "visitor_tile")
        .count()
    )
    assert max(values(tiles, "count")) < 300
    assert anchors.find_near_duplicate_edges(cluster, 4).count() < 5 * cluster.count()
