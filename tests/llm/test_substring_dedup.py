"""Tests for compact windows and substring deduplication against brute-force references."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from faultloom.llm.compact_windows import (
    PassageSettings,
    compact_windows,
    find_similar_windows,
)
from faultloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    random_words,
    collect_sorted_rows,
    text,
    split_words,
)


def find_repeated_word_positions(rows) -> dict[int, set[int]]:
    """Find each document's repeated word positions by brute force.

    A 50-word window is repeated if a window in an earlier document starts with the same shingle,
    contains its last shingle and shares at least 41 distinct shingles with it.
    """
    by_shingle = defaultdict(set)
    by_first_shingle = defaultdict(set)
    repeated = {}
    for doc_id, content in sorted(rows):
        words = split_words(content)
        shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        windows = [shingles[start : start + 46] for start in range(len(words) - 49)]
        repeated[doc_id] = set()
        for start, window in enumerate(windows):
            overlap_counts = Counter(
                window_id
                for shingle in set(window)
                for window_id in by_shingle[shingle]
            )
            if any(
                overlap_counts[window_id] >= 41
                for window_id in by_first_shingle[window[0]] & by_shingle[window[-1]]
            ):
                repeated[doc_id].update(range(start, start + 50))
        for start, window in enumerate(windows):
            by_first_shingle[window[0]].add((doc_id, start))
            for shingle in window:
                by_shingle[shingle].add((doc_id, start))
    return repeated


def removed_words(
    spark, rows, config: PassageSettings = PassageSettings()
) -> dict[int, set[int]]:
    deduplicated = remove_repeated_passages(documents(spark, rows), config).collect()
    return {
        row.doc_id: {
            pos for span in row.passages for pos in range(span.start, span.end)
        }
        for row in deduplicated
    }


def replace_words(words: list[str], *positions: int, word: str = "other") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(words)
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_compact_windows_return_min_hash_per_window(texts, span):
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = np.array([value for values in texts for value in values], np.uint64)
    run_starts, min_hashes = compact_windows(hashes, bounds[:-1], bounds[1:], span)
    for start in (
        start
        for left, right in zip(bounds, bounds[1:])
        for start in range(left, right - span + 1)
    ):
        assert (
            min_hashes[np.searchsorted(run_starts, start, "right") - 1]
            == hashes[start : start + span].min()
        )


def test_removes_all_exact_duplicates_despite_signature_collisions(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 70))))
        for i in range(150)
    ]
    seen, expected = set(), []
    for doc_id, content in rows:
        words = split_words(content)
        windows = [tuple(words[start : start + 12]) for start in range(len(words) - 11)]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(12)
        }
        expected.append(
            (
                doc_id,
                len(removed),
                [word for index, word in enumerate(words) if index not in removed],
            )
        )
        seen.update(windows)
    actual = remove_repeated_passages(
        documents(spark, rows), PassageSettings(min_words=12, similarity=1)
    ).collect()
    assert (
        sorted((row.doc_id, row.removed_words, split_words(row.text)) for row in actual)
        == expected
    )


def test_removes_passages_from_later_documents_only(spark):
    passage = random_words(1, 200)
    edited = random_words(1, 200)
    edited[30::45] = ["other"] * 4

    def embed_passage(seed: int, words: list[str]) -> tuple[int, str]:
        return (
            seed,
            f"  {text(seed, 30)}{seed}\n{' '.join(words)}\n\n{seed}{text(seed + 10_000, 30)}",
        )

    rows = [
        embed_passage(100, passage[:49]),
        embed_passage(101, passage),
        embed_passage(102, passage[:50]),
        embed_passage(103, passage[5:54]),
    ]
    rows += [
        embed_passage(104, edited),
        *(embed_passage(seed, passage[100:]) for seed in range(200, 300)),
    ]
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert all(
        actual[doc_id].text == dict(rows)[doc_id] and not actual[doc_id].passages
        for doc_id in (100, 101, 103)
    )
    assert [tuple(passage) for passage in actual[102].passages] == [(30, 80, 101)]
    assert actual[102].text == f"  {text(102, 30)}102\n102{text(10_102, 30)}"
    assert actual[104].removed_words > 150
    assert {
        (actual[seed].removed_words, *actual[seed].source_doc_ids)
        for seed in range(200, 300)
    } == {(100, 101)}


def test_earlier_partial_matches_do_not_mask_near_duplicates(spark):
    rows = []
    for base_id in range(0, 240, 4):
        passage = random_words(base_id, 55)
        rows += [(base_id, " ".join(passage[:49] + random_words(base_id + 1, 20)))]
        rows += [
            (
                base_id + 1,
                " ".join(
                    random_words(base_id + 2, 20)
                    + passage[:40]
                    + random_words(base_id + 3, 20)
                ),
            )
        ]
        rows += [
            (base_id + 2, replace_words(passage)),
            (base_id + 3, replace_words(passage, 45)),
        ]
    expected = find_repeated_word_positions(rows)
    assert sum(map(bool, expected.values())) == 60
    # Use enough bands that every copy shares a signature with its original.
    assert removed_words(spark, rows, PassageSettings(bands=8)) == expected


def test_detects_variants_and_chained_duplicates_despite_false_candidates(spark):
    template = random_words(1, 50)
    chain = random_words(2, 50)
    rows = [(1, replace_words(template, 49)), (2, replace_words(template, 0))]
    rows += [
        (doc_id, replace_words(template, 25, word=f"name{doc_id}"))
        for doc_id in range(10, 210)
    ]
    rows += [
        (300, replace_words(chain)),
        (301, replace_words(chain, 15)),
        (302, replace_words(chain, 15, 30)),
    ]
    expected = find_repeated_word_positions(rows)
    assert all(expected[doc_id] for doc_id in (*range(11, 210), 301, 302))
    assert removed_words(spark, rows, PassageSettings(bands=8)) == expected


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 9), min_size=6, max_size=25)] * 2)
def test_window_is_compared_at_every_source_occurrence_of_its_first_token(
    tokens, source
):
    config = PassageSettings(min_words=6, shingle_words=1, similarity=0.5)
    windows = [tokens[start : start + 6] for start in range(len(tokens) - 5)]
    source_windows = [source[start : start + 6] for start in range(len(source))]
    expected = [
        start
        for start, window in enumerate(windows)
        if window[-1] in source
        and any(
            other[0] == window[0] and len({*window} & {*other}) >= 4
            for other in source_windows
        )
    ]
    assert (
        find_similar_windows(
            np.array(tokens), np.array(source), np.arange(len(windows)), config
        ).tolist()
        == expected
    )


def test_band_count_is_derived_from_recall_and_similarity():
    assert [PassageSettings(recall=recall).bands for recall in (0.8, 0.99, 0.999)] == [
        2,
        5,
        7,
    ]
    assert PassageSettings(similarity=0.5).bands == 25


def test_detects_short_passages_with_one_changed_word(spark):
    rows = []
    for seed, length in enumerate([50, 60, 80] * 100):
        rows += [
            (2 * seed, text(seed, length)),
            (2 * seed + 1, replace_words(random_words(seed, length), length // 2)),
        ]
    expected = find_repeated_word_positions(rows)
    actual = removed_words(spark, rows)
    assert sum(map(bool, expected.values())) == 300
    assert all(actual[doc_id] <= positions for doc_id, positions in expected.items())
    assert (
        sum(actual[doc_id] != positions for doc_id, positions in expected.items()) <= 2
    )


def test_handles_edge_case_rows(spark):
    extra_rows = [(20, "again " * 5_000), (21, "AGAIN " * 60), (22, text(6, 15_000))]
    emptied_rows = {(8, text(7, 80)), (None, text(7, 80)), *extra_rows[1:]}
    expected = [
        (row[0], "" if row[:2] in emptied_rows else row[1])
        for row in EDGE_CASE_ROWS + extra_rows
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(make_edge_case_documents(spark, extra_rows)),
        "doc_id",
        "text",
    ) == sort_rows(expected)
