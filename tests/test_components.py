"""Test connected components against a naive union-find implementation."""

from __future__ import annotations

import itertools
import random

from shopscout.operators.components import connected_components


def compute_expected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst, *_ in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def test_components_of_paths_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(3).sample(range(100, 140), 40)
    edges = [
        *itertools.pairwise(range(20)),
        *itertools.pairwise(shuffled_nodes),
        *((99, leaf) for leaf in range(50, 70)),
    ]
    edges += [(200, 200), (1, 0)]
    components_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    expected = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
