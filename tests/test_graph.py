from __future__ import annotations

import heapq
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import create_df, collect_sorted_rows
from tripledger.operators.graph import connected_components, pagerank, shortest_paths


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, 3, 2), (4, 0, 9), (4, 5, 1)],
        [(0, 1, 1), (1, 0, 2), (2, 0, 1)],
    ],
    ids=["dead ends", "no dead end"],
)
def test_pagerank_matches_power_iteration(spark, edges):
    num_nodes = 1 + max(max(edge[:2]) for edge in edges)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = pagerank(
        create_df(spark, "source int, target int, weight int", edges), 7, 0.85
    )
    assert [
        score for _, score in collect_sorted_rows(ranks_df, "node", "score")
    ] == pytest.approx(scores, 1e-12)


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(5)
    # A low-cost 12-hop chain, a direct edge that ties with part of it, and higher-cost shortcuts.
    costs = {
        (rng.randrange(20), rng.randrange(20)): rng.randrange(15, 30) for _ in range(40)
    }
    costs |= {edge: 1 for edge in pairwise(range(13))} | {(0, 2): 2, (50, 0): 1}

    distances, queue = {}, [(0, 0, 0)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if distances.setdefault(node, (cost, hops)) == (cost, hops):
            for (source, target), edge_cost in costs.items():
                if source == node and target not in distances:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))

    edges_df = create_df(
        spark, "source int, target int, cost int", [(*e, c) for e, c in costs.items()]
    )
    paths_df = shortest_paths(edges_df, create_df(spark, "node int", [(0,)]))
    assert collect_sorted_rows(paths_df) == sorted(
        (node, *distance) for node, distance in distances.items()
    )


def test_connected_components_on_long_chain_star_and_small_subgraphs(spark):
    chain = list(pairwise(range(200)))
    star = [(leaf, 1000) for leaf in range(1001, 3000)]
    edges_df = create_df(
        spark, "source int, target int", [*chain, *star, (-1, -2), (-2, -1), (-5, -5)]
    )

    components = defaultdict(set)
    for row in connected_components(edges_df).collect():
        components[row.component].add(row.node)
    expected = [{-5}, {-2, -1}, set(range(200)), set(range(1000, 3000))]
    assert sorted(components.values(), key=min) == expected
    assert all(component_id in nodes for component_id, nodes in components.items())
