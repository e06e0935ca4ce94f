"""Test graph traversals against brute force on long chains, a star, cycles and random edges."""

from random import Random

import pytest

from plantledger.operators import graph
from plantledger.operators.graph import (
    find_connected_components,
    find_roots,
    find_nearest_source,
)
from tests.support import create_df, collect_sorted_tuples


def test_find_roots_matches_brute_force(scattered):
    rng = Random(1)
    parents = {node: node - 1 for node in range(1, 100)}
    parents |= {node: 50 for node in range(100, 200)}
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 204: None}
    parents |= {node: rng.choice([None, *range(190, 300)]) for node in range(205, 300)}

    def get_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if parents.get(node) is None:
                return node, depth
            node = parents[node]
        return None, None

    result_df = find_roots(
        create_df(scattered, "node int, parent int", parents.items())
    )
    assert collect_sorted_tuples(result_df) == [
        (node, *get_root_and_depth(node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize("block_links", [1000, 15])
def test_find_nearest_source_matches_bfs(spark, block_links):
    rng = Random(2)
    edges = [(node, node - 1) for node in range(1, 70)] + [
        (0, 69),
        (70, 70),
        (71, None),
    ]
    edges += [(rng.randrange(60, 160), rng.randrange(60, 170)) for _ in range(150)]
    sources = {3, 71, edges[-1][0], edges[-2][0]}

    visited = frontier = {node: (0, node) for node in sources}
    while frontier:
        candidates = [
            (frontier[p], node)
            for node, p in edges
            if p in frontier and node not in visited
        ]
        frontier = {
            node: (hops + 1, source)
            for (hops, source), node in sorted(candidates)[::-1]
        }
        visited = visited | frontier

    rows = [(node, parent, node in sources) for node, parent in edges * 2]
    edges_df = create_df(spark, "node int, parent int, is_source boolean", rows)
    result_df = find_nearest_source(edges_df, block_links)
    assert collect_sorted_tuples(result_df) == sorted(
        (node, *nearest) for node, nearest in visited.items()
    )


@pytest.mark.parametrize("step", [2, 5000])
def test_find_nearest_source_converges_quickly_on_long_two_parent_chain(
    spark, monkeypatch, step
):
    """The second parent is either the first parent's predecessor or an unreachable node."""
    node_ids = dict(enumerate(Random(4).sample(range(10**6), 6000), start=-5000))
    rows = [
        (node_ids[n], node_ids[n - offset], False)
        for n in range(1, 1000)
        for offset in (1, step)
    ]
    rows += [(node_ids[n], None, n == 0) for n in range(-5000, 1)]
    original_materialize = graph.materialize_with_metrics
    calls = []

    def materialize_spy(df, **metrics):
        calls.append(metrics)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(graph, "materialize_with_metrics", materialize_spy)
    result_df = find_nearest_source(
        create_df(spark, "node int, parent int, is_source boolean", rows)
    )
    expected = [(node_ids[n], n // step + n % step, node_ids[0]) for n in range(1000)]
    assert collect_sorted_tuples(result_df) == sorted(expected) and len(calls) < 50


def test_find_connected_components_matches_brute_force(spark):
    rng = Random(3)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(200, 300)),
        (600, 600),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)

    result_df = find_connected_components(create_df(spark, "a int, b int", edges))
    assert collect_sorted_tuples(result_df) == sorted(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )
