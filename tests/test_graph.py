"""Tests for dependency graph traversal."""

import random

from pyspark.sql.functions import col

from tallyhouse.operators.graph import longest_paths, find_reachable_nodes
from tallyhouse.operators.lineage import select_build
from tests.building import make_df, make_node
from tests.comparing import assert_rows

EDGES_SCHEMA = "source string, target string"


def reference_distances(start, edges, blocked_nodes):
    distances, queue = {start: 0}, [start]
    for current in queue:
        for source, target in edges:
            if (
                source == current
                and source not in blocked_nodes
                and target not in distances
            ):
                distances[target] = distances[current] + 1
                queue.append(target)
    return distances


def test_batched_traversal_matches_bfs_from_each_start_node(spark):
    rng = random.Random(5)
    names = [str(i) for i in range(40)]
    edges = sorted({(rng.choice(names), rng.choice(names)) for _ in range(70)})
    blocked_by_start = {start: rng.sample(names, 3) for start in names}

    schema = "walk string, node string"
    starts_df = make_df(spark, schema, [(name, name) for name in names])
    blocked_df = make_df(
        spark,
        schema,
        [(start, node) for start in names for node in blocked_by_start[start]],
    )
    distances = {
        start: reference_distances(start, edges, blocked_by_start[start])
        for start in names
    }
    expected = [
        (start, *node_distance)
        for start in names
        for node_distance in distances[start].items()
    ]
    assert_rows(
        find_reachable_nodes(
            starts_df, make_df(spark, EDGES_SCHEMA, edges), blocked_df
        ),
        expected,
    )


def test_traversal_of_long_cycle_visits_each_node_once(spark):
    cycle_df = make_df(
        spark, EDGES_SCHEMA, [(str(i), str((i + 1) % 25)) for i in range(25)]
    )
    assert_rows(
        find_reachable_nodes(make_df(spark, "node string", [("0",)]), cycle_df),
        [(str(i), i) for i in range(25)],
    )


def test_longest_paths_maximize_cost_and_exclude_cycles(spark):
    costs = {
        "root": 1,
        "slow": 9,
        "tie": 9,
        "a": 1,
        "b": 1,
        "end": 2,
        "loop": 1,
        "behind": 1,
    }
    edges = ["root slow", "root tie", "root a", "a b", "b end", "tie end", "slow end"]
    edges += ["root loop", "loop loop", "loop behind", "root behind"]
    nodes_df = make_df(spark, "node string, cost bigint", costs.items())
    assert_rows(
        longest_paths(nodes_df, make_df(spark, EDGES_SCHEMA, map(str.split, edges))),
        [
            ("root", 0, 1, None),
            ("slow", 1, 10, "root"),
            ("tie", 1, 10, "root"),
            ("a", 1, 2, "root"),
            ("b", 2, 3, "a"),
            ("end", 3, 12, "slow"),
        ],
    )


def test_build_without_ancestors_selects_only_targets_and_their_tests(spark):
    nodes = [
        make_node("base"),
        make_node("top", "base"),
        make_node("base_test", "base", resource_type="test"),
        make_node("top_test", "top", "base", resource_type="test"),
    ]
    selected_df = select_build(
        make_df(spark, "manifest_nodes", nodes),
        col("node_name") == "top",
        with_ancestors=False,
    )
    assert_rows(selected_df, [("top", "target", 0), ("top_test", "test", None)])
