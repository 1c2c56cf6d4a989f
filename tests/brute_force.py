"""Brute-force reference implementations used to verify the library's results."""

import math
from collections.abc import Collection
from itertools import combinations

import numpy as np


def auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def expected_tree_value(
    nodes: list[dict], features: dict, subset: Collection[str], node_index: int = 0
) -> float:
    """Return the expected tree output given the features in ``subset``, weighting other splits by cover."""
    node = nodes[node_index]
    if node.get("feature") is None:
        return node["leaf_value"]
    if node["feature"] in subset:
        value = features[node["feature"]]
        branch = (
            "missing"
            if math.isnan(value)
            else "yes" if value < node["split_value"] else "no"
        )
        return expected_tree_value(nodes, features, subset, node[f"{branch}_node"])
    children = node["yes_node"], node["no_node"]
    return (
        sum(
            nodes[c]["cover"] * expected_tree_value(nodes, features, subset, c)
            for c in children
        )
        / node["cover"]
    )


def shapley_values(trees: list[list[dict]], features: dict) -> list[float]:
    """Compute each feature's exact Shapley value by enumerating all feature subsets."""
    subsets = (
        frozenset(c)
        for size in range(len(features) + 1)
        for c in combinations(features, size)
    )
    values = {
        subset: sum(expected_tree_value(nodes, features, subset) for nodes in trees)
        for subset in subsets
    }
    return [
        sum(
            (values[subset | {name}] - values[subset])
            / (len(features) * math.comb(len(features) - 1, len(subset)))
            for subset in values
            if name not in subset
        )
        for name in features
    ]


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances
