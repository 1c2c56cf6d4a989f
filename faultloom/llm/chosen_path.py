"""Candidate search by chosen-path trees (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join").

Each tree node samples a few MinHash positions and partitions its sets into one child per token value at each
position. Sets with similarity ``s`` follow the same branch with probability ``s``, and ``1 / s`` branches are taken on
average, so similar sets tend to stay together while the nodes shrink. Small nodes are compared pairwise on their
sketches. A large node is split again unless it is a dense cluster of near duplicates, which splitting would never
separate. In that case all its sets become candidates, with one edge each to the node's pivot.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.llm.shingle_sets import sketches_agree, spanning_links
from faultloom.llm.workspace import MAX_LOOKUP_ROWS, Workspace, broadcast_if
from faultloom.runtime import union_all

LINK_SCHEMA = "item bigint, root bigint"
# A node is a dense cluster if at least _CROWD_SHARE of its sets are near its pivot; other large nodes are split again.
# "Near" means a similarity of at least _NEAR * threshold, which is also the fraction of such pairs surviving a level.
_CROWD_SHARE, _NEAR = 0.75, 0.6
# Limit the broadcast size, since each pivot row carries its full token array.
_MAX_BROADCAST_PIVOTS = 20_000


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair exactly at ``threshold`` is found with probability of about ``recall`` in the densest corpus, and with higher
    probability otherwise. Up to ``leaf_sets`` sets are compared at once on their sketches of ``tokens`` bytes. Full
    sets are compared in blocks of about ``block_sets`` sets or ``block_shingles`` shingles, whichever is smaller.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    tokens: int = 128
    leaf_sets: int = 512
    block_sets: int = 256
    block_shingles: int = 500_000
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1) or self.tokens % 8:
            raise ValueError(
                "The threshold must be in (0, 1], the recall in (0, 1) and the tokens a multiple of 8."
            )

    @property
    def min_agreement(self) -> int:
        """The minimum matching tokens for a candidate pair. The cutoff uses at most 1% of the false negative budget."""
        miss_prob, n, p = 0.0, self.tokens, self.threshold
        for k in range(n):
            miss_prob += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if miss_prob > (1 - self.recall) / 100:
                return k
        return n

    def trees(self, num_sets: int) -> int:
        """Return how many independent trees meet the target recall, even if all pairs are borderline candidates."""
        shrink_factor = self.tokens / max(self.min_agreement - 1, 1)
        depth = max(
            math.ceil(math.log(max(num_sets / self.leaf_sets, 1), shrink_factor)), 4
        )
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(depth):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def candidate_links(
    sets: DataFrame, settings: SimilarityJoinSettings, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return edges (``item``, ``root``) connecting all candidate pairs, and terminal node members (``node``, ``item``).

    ``sets`` has the columns ``item``, ``tokens`` and ``sketch``. Each node has fewer edges than members.
    """
    tokens = sets.select("item", "tokens")
    roots = F.array(
        *(
            F.xxhash64(F.lit(tree), F.lit(settings.seed))
            for tree in range(settings.trees(sets.count()))
        )
    )
    members = _explode_children(
        tokens.withColumn("node", F.explode(roots)).withColumn(
            "children", _child_nodes(settings)
        )
    )
    is_leaf = F.col("size") <= settings.leaf_sets
    leaves, dense_clusters, edges = [], [], []
    while True:
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("item").alias("pivot")
        )
        multi_member_nodes = workspace.lookup(node_stats.filter("size > 1"))
        staged_members, num_large_members = workspace.stage_and_count(
            members.join(multi_member_nodes, "node"), ~is_leaf
        )
        leaves.append(staged_members.filter(is_leaf).select("node", "item"))
        if not num_large_members:
            break
        large_members = staged_members.filter(~is_leaf)
        can_broadcast = num_large_members <= min(
            MAX_LOOKUP_ROWS, _MAX_BROADCAST_PIVOTS * settings.leaf_sets
        )
        if not dense_clusters:
            tokens = workspace.stage(
                tokens.join(
                    broadcast_if(large_members.select("item"), can_broadcast),
                    "item",
                    "semi",
                )
            )
        comparisons = workspace.stage(
            _compare_to_pivots(large_members, tokens, can_broadcast, settings)
        )
        near_fractions = comparisons.groupBy("node").agg(
            F.avg(F.col("near").cast("int")).alias("share")
        )
        nodes_to_split = broadcast_if(
            workspace.stage(near_fractions.filter(F.col("share") < _CROWD_SHARE)),
            can_broadcast,
        )
        dense_members = comparisons.join(nodes_to_split, "node", "anti")
        dense_clusters.append(dense_members.select("node", "item"))
        edges.append(dense_members.select("item", F.col("pivot").alias("root")))
        members = _explode_children(comparisons.join(nodes_to_split, "node", "semi"))

    leaf_sketches = (
        union_all(leaves).join(sets, "item").select("node", "item", "sketch")
    )
    find_edges = partial(
        spanning_links, compare=partial(sketches_agree, at_least=settings.min_agreement)
    )
    edges.append(
        leaf_sketches.repartition("node")
        .sortWithinPartitions("node", "item")
        .mapInArrow(find_edges, LINK_SCHEMA)
    )
    return union_all(edges), union_all(leaves + dense_clusters)


def _child_nodes(settings: SimilarityJoinSettings) -> Column:
    """Return the children of ``node`` that a set is assigned to by its ``tokens``, with null for skipped branches."""

    def hash_child(branch: int) -> Column:
        branch_hash = F.xxhash64("node", F.lit(branch))
        is_taken = (
            F.pmod(F.xxhash64(branch_hash), F.lit(2**20))
            < (1 / settings.threshold - branch) * 2**20
        )
        return F.when(
            is_taken,
            F.xxhash64(
                branch_hash,
                F.col("tokens")[F.pmod(branch_hash, F.lit(settings.tokens))],
            ),
        )

    return F.array(*map(hash_child, range(math.ceil(1 / settings.threshold))))


def _explode_children(members: DataFrame) -> DataFrame:
    return members.select(F.explode_outer("children").alias("node"), "item").filter(
        F.col("node").isNotNull()
    )


def _compare_to_pivots(
    members: DataFrame,
    tokens: DataFrame,
    can_broadcast: bool,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Flag whether each member of a large node is ``near`` the node's pivot, and compute its ``children``."""
    pivot_members = broadcast_if(members.filter("item = pivot"), can_broadcast)
    pivots = tokens.join(pivot_members, "item", "semi").toDF("pivot", "pivot_tokens")
    num_matches = F.size(
        F.array_remove(F.zip_with("tokens", "pivot_tokens", lambda x, y: x == y), False)
    )
    return (
        tokens.join(broadcast_if(members, can_broadcast), "item")
        .join(broadcast_if(pivots, can_broadcast), "pivot")
        .withColumns(
            {
                "near": num_matches >= _NEAR * settings.threshold * settings.tokens,
                "children": _child_nodes(settings),
            }
        )
        .select("node", "item", "pivot", "near", "children")
    )
