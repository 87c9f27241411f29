"""Compare the distributed operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id

from stowline.models import expected, queries
from stowline.operators.graphs import connected_components
from stowline.operators.sequences import ChunkedKeyedWindow, in_sequence
from stowline.operators.spelling import find_closest_matches
from stowline.quality.expected import LIFECYCLE_VIOLATIONS
from stowline.quality.queries import lifecycle_violations
from tests.support import bag, run_duckdb_query, frame, read_snapshot_rows


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def find_closest_match(text, entries):
    candidates = [
        (edit_distance(text, entry), label)
        for entry, label in entries
        if abs(len(text) - len(entry)) <= 2
    ]
    distance, label = min(candidates, default=(3, None))
    return (label, distance) if distance <= 2 else (None, None)


@pytest.fixture
def skewed(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(3)
    keys = ["hot"] * 9 + [None] * 3 + list("abcdefg")
    rows = [
        (rng.choice(keys), position or None, rng.choice([None, 1, 2, 3]))
        for position in range(300)
    ]
    return frame(spark, rows, "key string, place int, value int")


def filter_condition():
    return ~col("place").between(100, 200) | col("place").isNull()


def all_steps(sequences):
    value = col("value")
    return (
        sequences.where(filter_condition())
        .with_previous("before", value)
        .with_next("after", value)
        .with_position("number")
    )


def apply_reference_windows(df, keys):
    window = Window.partitionBy(*keys).orderBy("place")
    window_functions = (lag("value"), lead("value"), row_number())
    return df.where(filter_condition()).select(
        "*", *(function.over(window) for function in window_functions)
    )


@pytest.mark.parametrize(
    "large_key_rows", [1, 30, 1000], ids=["many large keys", "two", "none"]
)
def test_in_sequence_matches_native_window_functions(skewed, large_key_rows):
    duplicated_df = skewed.union(skewed.where("key = 'hot'"))
    actual_df = in_sequence(
        duplicated_df, "key", ["place"], all_steps, large_key_rows=large_key_rows
    )
    assert bag(actual_df) == bag(apply_reference_windows(skewed, ["key"]))


def test_chunked_window_without_keys_matches_global_window(skewed):
    assert bag(all_steps(ChunkedKeyedWindow.of(skewed, [], ["place"])).rows) == bag(
        apply_reference_windows(skewed, [])
    )


def test_hot_key_is_distributed_across_partitions(skewed):
    numbered_df = in_sequence(
        skewed,
        "key",
        ["place"],
        lambda window: window.with_position("number"),
        large_key_rows=90,
    )
    rows = numbered_df.select("key", spark_partition_id(), "number").collect()
    partition_sizes = Counter(
        partition_id for key, partition_id, _ in rows if key == "hot"
    )
    assert len(partition_sizes) > 15 and max(partition_sizes.values()) < 15


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.user_history, expected.USER_HISTORY),
        (queries.role_plan_transitions, expected.ROLE_PLAN_TRANSITIONS),
        (lifecycle_violations, LIFECYCLE_VIOLATIONS),
    ],
    ids=["history", "transitions", "lifecycle"],
)
def test_history_queries_match_reference_sql_when_chunked(
    spark, settings, monkeypatch, odd_snapshot, query, statement
):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setitem(in_sequence.__kwdefaults__, "large_key_rows", 12)
    assert bag(query(spark, odd_snapshot)) == bag(
        run_duckdb_query(odd_snapshot, statement)
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = [f"n{number}" for number in random.Random(4).sample(range(10_000), 700)]
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        ("alone", "alone"),
        (None, "x"),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        frame(spark, edges, "src string, dst string")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


def test_fuzzy_matching_equals_brute_force_on_near_duplicates(spark):
    rng = random.Random(5)

    def generate_words(count):
        return {
            "".join(rng.choices("ab🌱c", k=rng.randrange(11))) for _ in range(count)
        }

    texts = generate_words(400)
    entries = [
        (word, f"{rng.random():.6f}") for word in sorted(generate_words(150)) * 2
    ]
    dictionary_df = frame(spark, entries, "text string, label string")
    actual_df = find_closest_matches(
        frame(spark, [(text,) for text in texts], "text string"), dictionary_df
    )
    expected_rows = [(text, *find_closest_match(text, entries)) for text in texts]
    assert bag(actual_df) == bag([row for row in expected_rows if row[1] is not None])


def test_orphan_orgs_match_closest_registered_name(spark, snapshot):
    registered_orgs = {
        row["organization_name"] for row in read_snapshot_rows(snapshot, "raw_orgs")
    } - {None}
    event_counts = Counter(
        row["organization_name"] for row in read_snapshot_rows(snapshot, "raw_events")
    )
    entries = [(name.lower().strip(" "), name) for name in registered_orgs]
    orphans = [name for name in event_counts if name and name not in registered_orgs]
    expected_rows = [
        (
            name,
            event_counts[name],
            *find_closest_match(name.lower().strip(" "), entries),
        )
        for name in orphans
    ]
    assert bag(queries.orphan_org_matching(spark, snapshot)) == bag(expected_rows)


def test_org_move_rank_matches_twenty_pagerank_iterations(spark, snapshot):
    registered_orgs = {
        row["organization_name"] for row in read_snapshot_rows(snapshot, "raw_orgs")
    } - {None}
    events = sorted(
        (row["id"], row["received_at"], row["organization_name"])
        for row in read_snapshot_rows(snapshot, "raw_events")
        if row["id"]
        and row["received_at"]
        and row["organization_name"] in registered_orgs
    )
    edges = [
        (prev[2], curr[2])
        for prev, curr in pairwise(events)
        if prev[0] == curr[0] and prev[2] != curr[2]
    ]
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    scores = dict.fromkeys(out_degree | in_degree, 1 / len(out_degree | in_degree))
    for _ in range(20):
        contributions = dict.fromkeys(
            scores,
            sum(scores[name] for name in scores if not out_degree[name]) / len(scores),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            name: 0.15 / len(scores) + 0.85 * contribution
            for name, contribution in contributions.items()
        }

    rows = queries.org_move_rank(spark, snapshot).collect()
    assert bag([row[:3] for row in rows]) == bag(
        [(name, in_degree[name], out_degree[name]) for name in scores]
    )
    assert {row.organization_name: row.score for row in rows} == pytest.approx(
        scores, rel=1e-9
    )
