import random

from tests.llm.brute_force import min_node_by_component
from wakeline.llm.components import connected_components
from wakeline.runtime import create_local_df
from wakeline.settings import TASK_LINKS


def test_components_match_brute_force_when_graph_exceeds_task_limit(spark, configure):
    configure(TASK_LINKS.name, 120)
    rng = random.Random(1)
    path_edges = [(node, node + 1) for node in range(100)]
    star_edges = [(500, leaf) for leaf in range(450, 550)]
    edges = (
        path_edges
        + star_edges
        + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)]
    )

    labels = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )

    assert min_node_by_component(labels, labels.items()) == min_node_by_component(
        {node for edge in edges for node in edge}, edges
    )
    assert all(labels[label] == label for label in labels.values())
