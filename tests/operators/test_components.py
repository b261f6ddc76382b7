import random

from tallynet.operators.components import connected_components
from tests.support import assert_rows_equal, frame


def test_labels_components_with_minimum_node_id(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
        (5000, 5000),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        component_by_node |= dict.fromkeys(
            merged := component_by_node[src] | component_by_node[dst], merged
        )
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(frame(spark, edges * 2, "a INT, b INT")), expected
    )
