"""Near-duplicate detection using a chosen-path set similarity join.

1. Compute MinHash signatures in one pass, and collapse documents with identical shingle sets into one item.
2. Group the items into candidate clusters using chosen-path trees.
3. Reread the candidates' texts and verify links on full shingle sets, in bounded-size tiles (block pairs). Items that
   are already connected are not compared again, so the cost of a near-duplicate group is linear in its size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.llm.chosen_path import (
    LINK_SCHEMA,
    SimilarityJoinSettings,
    candidate_links,
)
from faultloom.llm.components import connected_components
from faultloom.llm.corpus import filter_kept_documents, text_key
from faultloom.llm.shingle_sets import (
    minhash_signatures,
    sets_similar,
    shingle_sets,
    spanning_links,
)
from faultloom.llm.words import mix64, slice_by_bytes
from faultloom.llm.workspace import Workspace, configure_arrow_batch_size
from faultloom.runtime import materialize


def find_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` for each document.

    Comparison ignores ASCII case. Documents are linked if the Jaccard similarity of their shingle sets meets the
    threshold, and ``component_id`` is the smallest id in the connected component. Text shorter than a shingle counts as
    one shingle; text that is null or has no words is never linked. Exactly one row per component is kept, even if rows
    repeat. A row with a null id is kept only if all ids in its component are null. Other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    with Workspace(docs.sparkSession, "near-copies") as workspace:
        signatures = workspace.stage(_compute_signatures(docs, settings))
        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "text_key"
        )
        signature_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "tokens", "sketch")
        )
        distinct_sets = workspace.stage(
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("row").alias("item"),
                F.min(sort_key).alias("leader"),
                F.count("*").alias("copies"),
                *signature_aggs
            )
        )
        links, nodes = candidate_links(distinct_sets, settings, workspace)
        clusters = connected_components(links, workspace).withColumnRenamed(
            "root", "cluster"
        )
        candidates = workspace.stage(
            _candidate_shingle_sets(
                docs, distinct_sets.join(clusters, "item"), settings, workspace
            )
        )
        components = _verified_components(candidates, nodes, settings, workspace)

        duplicate_sets = workspace.stage(
            distinct_sets.join(components, "item", "left")
            .filter("copies > 1 OR root IS NOT NULL")
            .select("digest", "leader", F.coalesce("root", "item").alias("root"))
        )
        canonical_by_root = workspace.lookup(
            duplicate_sets.groupBy("root").agg(F.min("leader").alias("leader"))
        )
        canonical_by_digest = workspace.lookup(
            duplicate_sets.drop("leader").join(canonical_by_root, "root").drop("root")
        )
        return materialize(
            signatures.join(canonical_by_digest, "digest", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
                F.coalesce(F.col("leader.row") == F.col("row"), F.lit(True)).alias(
                    "kept"
                ),
                "text_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, settings))


def _compute_signatures(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], 2**19)
        ):
            sets = shingle_sets(rows["text"], settings.shingle_words)
            minhashes = minhash_signatures(sets, settings.tokens, settings.seed)
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * settings.tokens
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text_key": rows["text_key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "tokens": pa.ListArray.from_arrays(
                        offsets, minhashes.view(np.int32).ravel()
                    ),
                    "sketch": [
                        row.tobytes()
                        for row in mix64(minhashes.astype(np.uint64)).astype(np.uint8)
                    ],
                }
            )

    schema = "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, tokens array<int>, sketch binary"
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text"
    )
    return texts.mapInArrow(compute_batch_signatures, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _candidate_shingle_sets(
    docs: DataFrame,
    candidates: DataFrame,
    settings: SimilarityJoinSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return each candidate's ``item``, ``cluster``, ``shingles`` and ``weight`` (fraction of a block's capacity)."""

    @F.arrow_udf("binary")
    def encode_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = (
            shingles
            for chunk in slice_by_bytes(texts)
            for shingles in shingle_sets(texts[chunk], settings.shingle_words)
        )
        return pa.array([shingles.tobytes() for shingles in sets], pa.binary())

    weight = F.greatest(
        F.col("n_shingles") / settings.block_shingles, F.lit(1 / settings.block_sets)
    )
    keyed_candidates = candidates.select(
        F.struct("leader.doc_id", "leader.text_key").alias("identity"),
        "item",
        "cluster",
        weight.alias("weight"),
    )
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key")
    )
    texts = docs.select(join_key.alias("identity"), "text").join(
        workspace.lookup(keyed_candidates), "identity"
    )
    return texts.dropDuplicates(["item"]).select(
        "item", "cluster", "weight", encode_shingle_sets("text").alias("shingles")
    )


def _verified_components(
    candidates: DataFrame,
    nodes: DataFrame,
    settings: SimilarityJoinSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components (``item``, ``root``) of the verified links within each cluster.

    The first pass compares every block with its cluster's first block, resolving small clusters and most of each large
    one. The second pass compares items outside a large cluster's largest component with all their remaining candidates.
    """
    block_counts = candidates.groupBy("cluster").agg(
        F.ceil(F.sum("weight")).alias("blocks")
    )
    large_clusters = workspace.lookup(block_counts.filter("blocks > 1"))
    blocked_items = candidates.join(large_clusters, "cluster", "left").fillna(
        {"blocks": 1}
    )
    blocked_items = blocked_items.withColumns(
        {
            "group": F.col("cluster"),
            "leading": F.lit(1),
            "block": _hash_block_id(F.col("blocks")),
        }
    )
    initial_components = connected_components(
        _compare_block_pairs(blocked_items, settings), workspace
    )
    if large_clusters.isEmpty():
        return initial_components

    candidates = candidates.join(large_clusters, "cluster", "semi")
    large_cluster_items = candidates.select("item", "cluster", "weight").join(
        initial_components, "item", "left"
    )
    large_cluster_items = workspace.stage(
        large_cluster_items.withColumn("part", F.coalesce("root", "item")).drop("root")
    )
    assignments = _assign_blocks(large_cluster_items, nodes, workspace).select(
        "item", "group", "leading", "block", "blocks"
    )
    blocked_items = candidates.select("item", "shingles").join(
        workspace.lookup(assignments), "item"
    )
    return connected_components(
        initial_components.union(_compare_block_pairs(blocked_items, settings)),
        workspace,
    )


def _assign_blocks(
    items: DataFrame, nodes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign each group's items to blocks, placing those outside its largest component in the leading blocks.

    Items are grouped by cluster, or by cluster and tree node if that requires fewer tiles (e.g. for a long chain).
    """
    by_cluster = items.withColumns({"group": F.col("cluster"), "by_node": F.lit(False)})
    by_node = items.join(nodes, "item").withColumns(
        {"group": F.xxhash64("cluster", "node"), "by_node": F.lit(True)}
    )
    grouped_items = workspace.stage(by_cluster.unionByName(by_node.drop("node")))
    group_cols = ["cluster", "by_node", "group"]
    group_stats = workspace.stage(
        grouped_items.groupBy(*group_cols, "part")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*group_cols)
        .agg(
            F.max(F.struct("weight", "part")).alias("main"),
            F.sum("weight").alias("total"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .withColumn("leading", F.ceil(F.col("total") - F.col("main.weight")))
    )
    costs = group_stats.groupBy("cluster", "by_node").agg(
        F.sum(F.col("leading") * F.col("total")).alias("cost")
    )
    best_strategy = costs.groupBy("cluster").agg(
        F.min_by("by_node", F.struct("cost", "by_node")).alias("by_node")
    )

    n_trailing_blocks = F.ceil("main.weight")
    block = F.when(
        F.col("part") == F.col("main.part"),
        F.col("leading") + _hash_block_id(n_trailing_blocks),
    )
    return grouped_items.join(
        workspace.lookup(group_stats.join(best_strategy, ["cluster", "by_node"])),
        group_cols,
    ).withColumns(
        {
            "block": block.otherwise(_hash_block_id(F.col("leading"))),
            "blocks": F.col("leading") + n_trailing_blocks,
        }
    )


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("item"), n_blocks)


def _compare_block_pairs(
    blocked_items: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Compare each ``group``'s ``leading`` blocks with all of its ``blocks`` and return the verified links."""
    block = F.col("block")
    other_block = F.col("other")
    n_paired_blocks = F.when(block < F.col("leading"), F.col("blocks")).otherwise(
        F.col("leading")
    )
    tiled_items = (
        blocked_items.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
        )
        .filter((other_block != block) | (F.col("blocks") == 1))
        .select(
            F.xxhash64(
                "group", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "item",
            "shingles",
        )
    )
    compare_tiles = partial(
        spanning_links,
        compare=partial(sets_similar, threshold=Fraction(str(settings.threshold))),
    )
    return (
        tiled_items.repartition("tile")
        .sortWithinPartitions("tile", "item")
        .mapInArrow(compare_tiles, LINK_SCHEMA)
    )
