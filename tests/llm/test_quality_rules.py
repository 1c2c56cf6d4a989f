"""Tests for quality rule counts against a brute-force reference, and for adaptive thresholds."""

import random
from collections import Counter

from faultloom.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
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


def counted(content: str | None) -> tuple:
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in content or "")
    base_failed = len(words) < 10 or 100 * repeated_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#b\r\n", " \n", "😀 "]
    extra_rows = [
        (i, "".join(rng.choices(fragments, [9, 9, 2, 1, 1, 1], k=i % 60)))
        for i in range(100, 400)
    ]
    extra_rows += [
        (20, "a " * 5),
        (21, "a " * 6),
        (22, f"{text(1, 5)} {text(2, 40)} {text(1, 5)}"),
    ]
    actual = evaluate_quality_rules(make_edge_case_documents(spark, extra_rows))
    expected = [(row[0], *counted(row[1])) for row in EDGE_CASE_ROWS + extra_rows]
    assert collect_sorted_rows(
        actual, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert actual.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_adapt_to_each_group(spark):
    def make_code_text(seed: int) -> str:
        return "* ".join(random_words(seed, 50))

    rows = [(i, text(i, 40 + i % 20), "en", None) for i in range(200)]
    rows += [(i, make_code_text(i), "en", "code") for i in range(200, 240)]
    rows += [
        (1_000, make_code_text(1), "en", None),
        (1_001, make_code_text(1), "en", "rare"),
        (1_002, make_code_text(1), None, "rare"),
    ]
    rows += [(1_003, text(1, 50), None, "rare"), (1_004, "too short", "en", "code")]
    docs = documents(spark, rows)
    rejected = {
        row.doc_id: row.broken_rules
        for row in evaluate_quality_rules(docs).filter("not kept").collect()
    }
    assert rejected == {
        1_000: ["symbols"],
        1_001: ["symbols"],
        1_002: ["symbols"],
        1_004: [],
    }
    assert collect_sorted_rows(filter_by_quality_rules(docs)) == sort_rows(
        row for row in rows if row[0] not in rejected
    )
