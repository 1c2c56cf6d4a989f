"""Tests that source mixing meets its budgets with whole documents and interleaves the sources."""

from collections import Counter

import pytest

from faultloom.llm.jobs import build_training_mix
from faultloom.llm.mixing import mix_sources, allocate_source_budgets
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    collect_sorted_rows,
    text,
    split_words,
)

SOURCES = ("web", "web", "web", "books", "Zines", None)
ROWS = [(i, text(i, 10 + i % 30), "en", SOURCES[i % 6]) for i in range(100, 1_300)]


def test_redistributes_unused_budget_from_small_sources():
    sizes = {"a": 10, "b": 40, "c": 1_000, "d": 1_000, "empty": 0, "unwanted": 50}
    weights = {"a": 5, "b": 2, "c": 1, "d": 3, "empty": 4}
    assert allocate_source_budgets(sizes, weights, 400, 2) == {
        "a": 20,
        "b": 80,
        "c": 75,
        "d": 225,
        "empty": 0,
        "unwanted": 0,
    }
    assert allocate_source_budgets({"a": 10}, {"a": 1}, 400, 2) == {"a": 20}


def test_sampled_sizes_approximate_targets_regardless_of_input_order(spark):
    ledger = build_training_mix(documents(spark, ROWS)).ledger()
    sizes = Counter()
    sampled_sizes = Counter()
    rows = ledger.collect()
    for _, content, _, source in ROWS:
        sizes[source] += len(split_words(content))
    targets = allocate_source_budgets(
        sizes, {"Zines": 5, "books": 2, "web": 1, None: 5}, 1.5 * sizes.total(), 2
    )
    for row in rows:
        assert (row.source_size, row.target) == (sizes[row.source], targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert len(rows) == len(ROWS) and sampled_sizes.total() <= 1.5 * sizes.total()
    assert all(
        abs(sampled_sizes[source] - target) < 40 for source, target in targets.items()
    )
    assert collect_sorted_rows(ledger) == collect_sorted_rows(
        build_training_mix(documents(spark, ROWS[::-1], 7)).ledger()
    )


def test_interleaves_sources_in_target_proportions(spark):
    mixed_rows = (
        mix_sources(documents(spark, ROWS), {"web": 1, "books": 3}, 0.4, max_epochs=2)
        .documents()
        .collect()
    )
    for chunk in (mixed_rows[:100], mixed_rows[200:300], mixed_rows[-100:]):
        word_counts = Counter(
            source
            for row in chunk
            for source in [row.source] * len(split_words(row.text))
        )
        assert set(word_counts) == {"web", "books"} and word_counts[
            "books"
        ] / word_counts.total() == pytest.approx(0.75, abs=0.03)


def test_ledger_matches_mixed_output_for_edge_cases(spark):
    docs = make_edge_case_documents(
        spark, [(9, "one row many times", "en", "copies")] * 50
    )
    mix = build_training_mix(docs)
    ledger = mix.ledger().collect()
    mixed = mix.documents()
    assert (
        len(ledger) == len(EDGE_CASE_ROWS) + 50
        and mixed.schema.simpleString() == docs.schema.simpleString()
    )
    expected = Counter(
        key
        for row in ledger
        if row.size
        for key in [(row.doc_id, row.size)] * (row.taken // row.size)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed.collect())
        == expected
    )
    assert expected[9, 4] == 100
