"""Decision trees stored as flat arrays, for vectorized inference on Arrow batches of feature vectors."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultloom.functions.arrays import to_list_array, to_matrix

LEAF = -1


class Tree(NamedTuple):
    """A decision tree with one array entry per node; the root is first and parents precede children.

    ``feature`` is an index into the feature vector, or ``LEAF``. ``children`` holds the next node for
    a value that is below ``split_value`` (yes), not below it (no), or missing.
    """

    feature: np.ndarray
    split_value: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def compacted(self) -> "Tree":
        """Return a copy without unreachable nodes, renumbered in breadth-first order."""
        order = [0]
        for node in order:
            if self.feature[node] != LEAF:
                order.extend(self.children[node, :2])
        new_indices = np.zeros(len(self.feature), dtype=np.int32)
        new_indices[order] = np.arange(len(order))
        reachable = Tree(*(array[order] for array in self))
        return reachable._replace(children=new_indices[reachable.children])

    def depth(self) -> int:
        """Return the number of splits on the longest path."""
        level, depth = np.zeros(1, dtype=np.intp), 0
        while len(level := level[self.feature[level] != LEAF]):
            level = self.children[level, :2].ravel()
            depth = depth + 1
        return depth

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each sample; ``columns`` has one row per feature.

        All samples advance one level per iteration. Leaves point to themselves, so finished samples stay in place.
        """
        num_samples = columns.shape[1]
        is_internal = self.feature != LEAF
        next_nodes = np.where(
            is_internal[:, None], self.children, np.arange(len(is_internal))[:, None]
        )
        row_starts = self.feature.astype(np.intp) * is_internal * num_samples
        sample_indices = np.arange(num_samples)
        nodes = np.zeros(num_samples, dtype=np.intp)
        for _ in range(self.depth()):
            values = columns.take(row_starts.take(nodes) + sample_indices)
            branches = (~(values < self.split_value.take(nodes))).view(
                np.uint8
            ) + np.isnan(values)
            nodes = next_nodes.take(3 * nodes + branches)
        return nodes

    def leaf_values(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        return self.leaf_value.take(self.leaves(columns))


def takes_no_branch(
    values: np.ndarray, split_value: float, missing_takes_no: bool
) -> np.ndarray:
    """Return a boolean mask of the samples routed to a split's "no" branch."""
    return ~(values < split_value) if missing_takes_no else values >= split_value


def feature_columns(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a batch of feature vectors to the contiguous (features, samples) matrix that the trees expect."""
    return np.ascontiguousarray(to_matrix(features).T)


def staged_margins(
    trees: Sequence[Tree],
    base_margin: float,
    tree_counts: Sequence[int],
    features: pa.Array,
) -> Iterator[np.ndarray]:
    """Yield a batch's margins from the first ``n`` trees, for each ``n`` in ascending ``tree_counts``."""
    columns = feature_columns(features)
    margins = np.full(len(features), base_margin)
    num_applied = 0
    for num_trees in tree_counts:
        for tree in trees[num_applied:num_trees]:
            margins = margins + tree.leaf_values(columns)
        num_applied = num_trees
        yield margins


def staged_margins_column(
    trees: Sequence[Tree],
    base_margin: float,
    tree_counts: Sequence[int],
    features: Column,
) -> Column:
    """Return an array of the margins from the first ``n`` trees, for each ``n`` in ascending ``tree_counts``."""

    @F.arrow_udf("array<double>")
    def tree_margins(batch: pa.Array) -> pa.Array:
        return to_list_array(
            np.column_stack(
                list(staged_margins(trees, base_margin, tree_counts, batch))
            )
        )

    # Marked nondeterministic only to stop Spark from inlining the UDF into a downstream filter and scoring twice.
    return tree_margins.asNondeterministic()(features)
