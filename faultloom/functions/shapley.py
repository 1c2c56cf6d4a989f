"""Exact Shapley values of a tree ensemble's margin.

The value of a feature coalition is the expected margin when splits on its features follow the sample and all
other splits take the cover-weighted average of their children. For one leaf, that value is a product over the
features on its path, so the Shapley sum is the integral of a polynomial, which Gauss-Legendre quadrature computes
exactly (Owen, "Multilinear Extensions of Games", 1972). The result depends only on which features route the
sample off the path, so it is precomputed per bitmask and looked up per sample (Yang, "Fast
TreeSHAP", 2021).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultloom.functions.arrays import to_list_array
from faultloom.functions.trees import LEAF, Tree, feature_columns, takes_no_branch

# Each sample's bitmask stores one bit per path feature in a 64-bit integer.
MAX_PATH_FEATURES = 62


def expected_margin(trees: Sequence[Tree], base_margin: float) -> float:
    """Return the value of the empty coalition: the base margin plus each tree's cover-weighted mean leaf value."""
    leaf_masks = ((tree, tree.feature == LEAF) for tree in trees)
    return base_margin + sum(
        float(t.leaf_value[mask] @ t.cover[mask] / t.cover[0]) for t, mask in leaf_masks
    )


def contributions(trees: Sequence[Tree], features: Column) -> Column:
    """Return an array of each feature's Shapley contribution to the margin."""
    max_features = max(
        (min(t.depth(), len(np.unique(t.feature))) for t in trees), default=0
    )
    if max_features > MAX_PATH_FEATURES:
        raise ValueError(
            f"Cannot explain paths with more than {MAX_PATH_FEATURES} features."
        )
    roots, weights = np.polynomial.legendre.leggauss(max_features // 2 + 1)
    quadrature = (roots + 1) / 2, weights / 2

    @F.arrow_udf("array<double>")
    def shapley_values(batch: pa.Array) -> pa.Array:
        columns = feature_columns(batch)
        shap_values = np.zeros_like(columns)
        for tree in trees:
            _add_tree_contributions(tree, columns, quadrature, shap_values)
        return to_list_array(shap_values.T)

    return shapley_values(features)


def _add_tree_contributions(
    tree: Tree, columns: np.ndarray, quadrature: tuple, shap_values: np.ndarray
) -> None:
    """Add every leaf's contributions, tracking a cover fraction per path feature and an off-path bitmask per sample."""
    stack = [(0, {}, np.zeros(columns.shape[1], dtype=np.int64))]
    while stack:
        node, cover_fractions, off_path_masks = stack.pop()
        feature = int(tree.feature[node])
        if feature == LEAF:
            _add_leaf_contributions(
                tree.leaf_value[node],
                cover_fractions,
                off_path_masks,
                quadrature,
                shap_values,
            )
            continue
        yes_child, no_child, missing_child = tree.children[node]
        takes_no = takes_no_branch(
            columns[feature], tree.split_value[node], missing_child == no_child
        )
        bit = 1 << [*cover_fractions, feature].index(feature)
        for child, is_off_path in ((yes_child, takes_no), (no_child, ~takes_no)):
            fraction = (
                cover_fractions.get(feature, 1.0) * tree.cover[child] / tree.cover[node]
            )
            stack.append(
                (
                    child,
                    {**cover_fractions, feature: fraction},
                    off_path_masks | is_off_path * bit,
                )
            )


def _add_leaf_contributions(
    leaf_value: float,
    cover_fractions: dict,
    off_path_masks: np.ndarray,
    quadrature: tuple,
    shap_values: np.ndarray,
) -> None:
    if 1 << len(cover_fractions) <= len(off_path_masks):
        masks = np.arange(1 << len(cover_fractions))
        mask_indices = off_path_masks
    else:
        masks, mask_indices = np.unique(off_path_masks, return_inverse=True)
    points, weights = quadrature
    fractions = np.fromiter(cover_fractions.values(), float)[:, None]
    deltas = 1 - (masks >> np.arange(len(cover_fractions))[:, None] & 1) - fractions
    factors = fractions[..., None] + deltas[..., None] * points
    lookup_table = leaf_value * deltas * (factors.prod(axis=0) / factors @ weights)
    for feature, row in zip(cover_fractions, lookup_table, strict=True):
        shap_values[feature] += row.take(mask_indices)
