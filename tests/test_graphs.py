"""Test graph algorithms against Python reference implementations."""

import random
from collections import defaultdict

import pytest

from tallyhouse.operators import graphs
from tests.support import assert_same_rows, make_df


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = list(zip(chain, chain[1:])) + [(999, spoke) for spoke in range(500, 600)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    edges += [(400, 400), (401, 402), (402, 401)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        graphs.connected_components(make_df(spark, edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("large", [False, True])
def test_pagerank_with_hub_adjacency_list_split_across_rows(
    request, spark, monkeypatch, large
):
    if large:
        request.getfixturevalue("at_scale")
    monkeypatch.setattr(graphs, "LINKS_PER_ROW", 4)
    edges = [(0, spoke, spoke) for spoke in range(1, 20)] + [
        (1, 2, 5),
        (2, 3, 7),
        (50, 51, 9),
    ]

    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    totals = {node: sum(neighbours.values()) for node, neighbours in weights.items()}
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        scores = {
            node: 0.15 / len(weights)
            + 0.85 * sum(scores[n] * neighbours[n] / totals[n] for n in neighbours)
            for node, neighbours in weights.items()
        }

    ranks_df = graphs.weighted_pagerank(
        make_df(spark, edges, "a int, b int, weight bigint"), 6
    )
    assert_same_rows(
        ranks_df, [(n, len(weights[n]), totals[n], scores[n]) for n in weights]
    )
