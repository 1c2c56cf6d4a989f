"""Property-based tests comparing the array kernels with brute-force implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from faultloom.functions.trees import LEAF, Tree
from tests import brute_force, plant

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
SEEDS = st.integers(0, 2**32)


@deterministic_settings
@given(SEEDS, st.integers(0, 11))
def test_vectorized_leaf_values_match_per_row_traversal(seed, depth):
    rng = np.random.default_rng(seed)
    feature_names = ["a", "b", "c"]
    nodes = plant.make_random_tree(rng, feature_names, depth)
    node_fields = [
        (
            feature_names.index(node["feature"]) if "feature" in node else LEAF,
            node.get("split_value", 0.0),
            [node.get(f"{branch}_node", 0) for branch in ("yes", "no", "missing")],
            node.get("leaf_value", 0.0),
            node["cover"],
            0.0,
        )
        for node in nodes
    ]
    tree = Tree(*map(np.array, zip(*node_fields))).compacted()
    columns = rng.choice([*tree.split_value[:8], np.nan, np.inf, -np.inf], (3, 20))
    expected = [
        brute_force.expected_tree_value(
            nodes, dict(zip(feature_names, row)), feature_names
        )
        for row in columns.T
    ]
    assert tree.leaf_values(columns).tolist() == expected
