"""Tests for connected components against a brute-force reference."""

import random
from itertools import pairwise

import pytest

from lexibind.operators.components import build_star_edges, with_component
from tests import brute_force
from tests.support import to_multiset, create_df

NODES = range(-5, 600)
SHUFFLED_NODES = random.Random(0).sample(NODES, len(NODES))

GRAPHS = {
    "no edges": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "ascending chain": list(pairwise(NODES)),
    "shuffled chains": [
        *pairwise(SHUFFLED_NODES[:300]),
        *pairwise(SHUFFLED_NODES[300:]),
    ],
    "star on the largest node": [(NODES[-1], node) for node in NODES[::2]],
    "sparse": list(
        zip(SHUFFLED_NODES[:400], random.Random(1).choices(NODES, k=400), strict=True)
    ),
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_labels_each_node_with_min_id_in_component(spark, graph):
    nodes = spark.range(NODES.start, NODES.stop)
    actual_df = with_component(
        nodes, "id", create_df(spark, "one bigint, other bigint", GRAPHS[graph])
    )
    expected = brute_force.connected_components(NODES, GRAPHS[graph])
    assert to_multiset(actual_df) == to_multiset(
        (node, min(component)) for node, component in expected.items()
    )


def test_large_bucket_produces_one_edge_per_member(spark):
    members = spark.range(3000).selectExpr("id", "least(id, 2000) as bucket")
    assert to_multiset(build_star_edges(members, ["bucket"], "id")) == to_multiset(
        (node, 2000) for node in range(2000, 3000)
    )
