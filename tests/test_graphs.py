"""Test the iterative graph operators against brute-force results on pathological graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from epitally.operators.components import connected_components
from epitally.operators.hierarchy import subtree_totals
from tests.support import assert_same_rows, create_df_from_ddl, to_tuples


def loop(nodes) -> dict[int, int]:
    return dict(pairwise([*nodes, nodes[0]]))


def sample_node_ids(n: int) -> list[int]:
    return random.Random(n).sample(range(-n, n), n)


PARENT_MAPS = {
    "deep chain": dict(pairwise([*sample_node_ids(300), None])),
    "one parent of all": {node: 0 for node in range(1, 200)} | {0: 999},
    "loops of several lengths": loop([0])
    | loop([1, 2])
    | loop(range(3, 11))
    | loop(range(20, 57)),
    "long tail into a loop": dict(pairwise(range(70))) | loop([69, 70, 71]),
    "random": {node: random.Random(node).randrange(260) for node in range(250)},
}


@pytest.mark.parametrize("shape", PARENT_MAPS)
def test_subtree_totals_match_brute_force_ancestor_traversal(spark, shape):
    parents = PARENT_MAPS[shape]
    weights = {node: node * 10**13 - 7 for node in parents}
    expected = Counter()
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            expected[node] += weights[start]
            node = parents[node]

    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    totals_df = subtree_totals(
        create_df_from_ddl(spark, "id long, up long, w long", rows), "id", "up", ["w"]
    )
    assert_same_rows(
        totals_df, [(node, weights[node], expected[node]) for node in parents]
    )


@pytest.mark.parametrize("chunk_edges", [1, 40, 10_000])
def test_connected_components_match_brute_force_set_union(spark, chunk_edges):
    rng = random.Random(3)
    graphs = {
        "path": list(pairwise(sample_node_ids(250))),
        "hub": [(2**63 - 1, node) for node in range(100)] + [(-(2**63), 5)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
        "repeats and self-links": [(1, 2), (2, 1), (1, 2), (3, 3)],
    }
    edges = [(graph, a, b) for graph, pairs in graphs.items() for a, b in pairs]
    expected_by_node = {}
    for graph, a, b in edges:
        if a != b:
            endpoints = {(graph, a), (graph, b)}
            merged = frozenset(
                endpoints.union(*(expected_by_node.get(key, ()) for key in endpoints))
            )
            expected_by_node.update(dict.fromkeys(merged, merged))

    edges_df = create_df_from_ddl(spark, "graph string, a long, b long", edges)
    labels = to_tuples(connected_components(edges_df, chunk_edges))
    actual_components = defaultdict(set)
    for graph, node, component in labels:
        actual_components[graph, component].add((graph, node))
    assert len(labels) == len(expected_by_node)
    assert set(map(frozenset, actual_components.values())) == set(
        expected_by_node.values()
    )
    assert all(label in members for label, members in actual_components.items())
