import random
from collections import defaultdict

import pytest

from barrilake.operators.graph import (
    build_shared_attribute_edges,
    with_connected_components,
)
from barrilake.sources.tables import create_local_dataframe
from tests.support import rows

N_NODES = 1500


def make_test_edges() -> list[tuple[int, int]]:
    """Build a long chain, a star, a sparse random subgraph, a self-loop and a duplicate edge. The last nodes are isolated."""
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(600, node) for node in range(601, 1000)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    return [
        *chain_edges,
        *star_edges,
        *random_edges,
        (1450, 1450),
        (1460, 1461),
        (1461, 1460),
    ]


def compute_expected_components(edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in range(N_NODES)}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize(
    ("kind", "edges_per_task"), [("bigint", 10_000), ("string", 200)]
)
def test_connected_components_match_brute_force(spark, kind, edges_per_task):
    nodes = spark.range(N_NODES).selectExpr(f"{kind}(id) AS node")
    edges = create_local_dataframe(spark, make_test_edges(), "a int, b int").selectExpr(
        f"{kind}(a) AS node", f"{kind}(b) AS other"
    )
    labeled_nodes = rows(with_connected_components(nodes, edges, edges_per_task))
    nodes_by_component = defaultdict(set)
    for node, component in labeled_nodes:
        nodes_by_component[component].add(int(node))
    assert len(labeled_nodes) == N_NODES
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == compute_expected_components(make_test_edges())


def test_shared_attribute_produces_one_edge_per_node(spark):
    nodes = spark.range(100).selectExpr("id AS node", "if(id < 90, 0, id) AS photo")
    assert rows(build_shared_attribute_edges(nodes, ["photo"])) == [
        (node, 0) for node in range(90)
    ]
