"""Tests for exact deduplication against a brute-force reference."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faultloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lowercase,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_rows,
)

EXTRA_ROWS = [(20, "ONE"), (21, "one "), (22, "É Ab"), (23, "é ab"), (24, "É aB")] + [
    (i, "Hot") for i in range(100, 200)
]


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_duplicate_groups_match_brute_force_over_multiple_rounds(
    spark, keep, choose, fan_in
):
    groups = defaultdict(list)
    for doc_id, content, *_ in EDGE_CASE_ROWS + EXTRA_ROWS:
        groups[hashlib.sha256(ascii_lowercase(content).encode()).digest()].append(
            doc_id
        )
    keep_ids = {
        digest: choose(set(ids) - {None}, default=None)
        for digest, ids in groups.items()
    }
    actual = find_exact_duplicates(
        make_edge_case_documents(spark, EXTRA_ROWS).repartition(11), keep, fan_in=fan_in
    )
    expected = [
        (doc_id, keep_ids[digest], len(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert collect_sorted_rows(
        actual, "doc_id", "keep_id", "group_size", "digest"
    ) == sort_rows(expected)
    assert collect_sorted_rows(actual.filter("kept"), "digest", "doc_id") == sort_rows(
        keep_ids.items()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    actual = find_exact_duplicates(
        documents(spark, enumerate(["ab", "ba", "AB", "abc"])),
        digest=lambda _: F.lit(b"same"),
    )
    assert collect_sorted_rows(actual, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
    ]


def test_keeps_one_full_row_per_distinct_text(spark):
    docs = make_edge_case_documents(spark, EXTRA_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        ascii_lowercase(row.text) for row in deduplicated.collect()
    ) == Counter({ascii_lowercase(row[1]) for row in EDGE_CASE_ROWS + EXTRA_ROWS})
