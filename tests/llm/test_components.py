"""Tests for local and distributed connected components."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from plimsoll.llm.components import connected_components, local_connected_components
from tests.llm.corpus import brute_force_components


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_components_match_brute_force(edges):
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    expected = brute_force_components(
        20, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert local_connected_components(20, left, right).tolist() == expected


def test_path_and_star_graphs_each_form_one_component(spark):
    shuffled_nodes = random.Random(1).sample(range(1_000, 1_200), 200)
    edges = [
        *((i, i + 1) for i in range(199)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_199, i) for i in range(2_000, 2_200)),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert len(actual) == 600
    assert len({component for _, component in actual}) == 3
    assert all(node // 1_000 == component // 1_000 for node, component in actual)
