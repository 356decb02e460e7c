import random

import pytest

from lotwatch.llm.components import connected_components
from lotwatch.sources.literals import create_literal_df
from tests.llm.corpus import find_connected_components

pytestmark = pytest.mark.usefixtures("side_by_side")

SHUFFLED_NODES = random.Random(1).sample(range(200), 200)
GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "ordered chain": [(node, node + 1) for node in range(199)],
    "shuffled chain": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub with the largest id": [(199, node) for node in range(50, 199)],
    "sparse": [tuple(random.Random(seed).sample(range(200), 2)) for seed in range(130)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_maps_each_node_to_min_id_in_component(spark, name):
    roots = dict(
        connected_components(
            create_literal_df(spark, GRAPHS[name], "one long, other long")
        ).collect()
    )
    assert roots == {
        node: min(component)
        for node, component in enumerate(find_connected_components(200, GRAPHS[name]))
        if min(component) != node
    }
