"""Tests that sharding preserves every row, balances shards by bytes and shuffles documents only once."""

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from faultloom.llm.sharding import find_range_boundaries, shard_by_bytes, write_shards
from faultloom.runtime import materialize, create_small_table
from tests.llm.texts import (
    documents,
    make_edge_case_documents,
    collect_sorted_rows,
    text,
)


def group_by_shard(sharded) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_balances_shard_sizes_despite_heavily_duplicated_text(spark):
    docs = documents(
        spark,
        [(i, text(i, 5 + i % 40) if i % 3 else text(0, 30)) for i in range(3_000)],
    )
    shards = group_by_shard(shard_by_bytes(docs, 16))
    sizes = [
        sum(len(row.text.encode()) + 1 for row in shards[shard]) for shard in range(16)
    ]
    max_doc_bytes = max(
        len(row.text.encode()) + 1 for rows in shards.values() for row in rows
    )
    assert all(abs(size - sum(sizes) / 16) <= max_doc_bytes for size in sizes)
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(3_000)
    )


def test_preserves_edge_case_rows_and_assigns_contiguous_slots_across_ranges(spark):
    docs = make_edge_case_documents(spark, [(i, text(i, 300)) for i in range(100, 300)])
    sharded = shard_by_bytes(docs, 2)
    assert set(group_by_shard(sharded)) == {0, 1}
    assert collect_sorted_rows(sharded.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    columns = "doc_id", "text", "shard", "slot"
    assert collect_sorted_rows(sharded, *columns) == collect_sorted_rows(
        shard_by_bytes(docs.repartition(5), 2), *columns
    )


def test_range_boundaries_are_exact_for_skewed_key_distribution(spark):
    keys = [-(2**63), *range(97), 2**62, 2**63 - 1]
    key_sizes = create_small_table(
        spark, [(key, 10) for key in keys], "key bigint, size bigint"
    )
    assert find_range_boundaries(key_sizes, [0, 0, 0]) == [
        (keys[offset], 10 * offset, offset) for offset in (25, 50, 75)
    ]


def test_assigns_rows_with_same_key_to_same_shard(spark):
    docs = documents(spark, [(i, "same") for i in range(20)])
    assert len(group_by_shard(shard_by_bytes(docs, 4, key=F.lit(None)))) == 1


def test_shuffles_once_and_writes_shards_in_slot_order(spark, tmp_path):
    sharded = shard_by_bytes(
        materialize(documents(spark, [(i, text(i, 9)) for i in range(200)])), 2
    )
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))
