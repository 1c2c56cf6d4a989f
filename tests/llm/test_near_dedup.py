"""Tests for the similarity join and connected components against a brute-force reference."""

import random
from itertools import combinations

from faultloom.llm.chosen_path import SimilarityJoinSettings
from faultloom.llm.components import connected_components
from faultloom.llm.near_dedup import find_near_duplicates
from faultloom.llm.workspace import Workspace
from faultloom.runtime import create_small_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lowercase,
    sort_rows,
    make_edge_case_documents,
    random_words,
    collect_sorted_rows,
    text,
    split_words,
)


def brute_force_components(rows, width: int) -> tuple[list[tuple], int]:
    """Return each row's id, distinct shingle count and component id, plus the number of components."""
    tokenized = [split_words(ascii_lowercase(row[1])) for row in rows]
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip((row[0] for row in rows), map(len, shingles), component_ids)
    ), len(set(map(min, components)))


def assert_matches_brute_force(docs, rows, settings: SimilarityJoinSettings) -> None:
    actual, (expected, num_components) = find_near_duplicates(
        docs, settings
    ), brute_force_components(rows, settings.shingle_words)
    assert (
        collect_sorted_rows(actual, "doc_id", "n_shingles", "component_id") == expected
    )
    assert (
        actual.filter("kept").count()
        == actual.filter("kept AND doc_id <=> component_id").count()
        == num_components
    )


def mutate_words(words: list[str], seed: int, num_edits: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            random_words(-seed, num_edits),
        )
    )
    return " ".join(replacements.get(index, word) for index, word in enumerate(words))


def test_handles_edge_cases_and_pairs_near_similarity_threshold(spark):
    extra_rows = [
        (20, "ONE"),
        (21, "one two"),
        (22, "One\n\ttwo "),
        (23, mutate_words(random_words(6, 15_000), 1, 100)),
    ]
    for seed in range(100, 160, 2):
        extra_rows += [
            (seed, text(seed, 104)),
            (seed + 1, text(seed, 84 if seed % 4 else 83)),
        ]
    assert_matches_brute_force(
        make_edge_case_documents(spark, extra_rows),
        EDGE_CASE_ROWS + extra_rows,
        SimilarityJoinSettings(),
    )


def test_handles_clusters_and_chains_exceeding_leaf_and_block_sizes(spark):
    base_words = random_words(1, 120)
    chain_words = random_words(2, 900)
    cluster = [mutate_words(base_words, seed, 1 + seed % 5) for seed in range(100, 220)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)]
    shared_prefix_texts = [
        f"{text(3, 40)} {text(seed, 40)}" for seed in range(300, 360)
    ]
    texts = cluster + chain + shared_prefix_texts
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        documents(spark, rows),
        rows,
        SimilarityJoinSettings(shingle_words=4, leaf_sets=24, block_sets=6),
    )


def test_tree_count_increases_with_recall_and_corpus_size():
    assert (
        SimilarityJoinSettings(recall=0.9).trees(1_000)
        < SimilarityJoinSettings().trees(1_000)
        < SimilarityJoinSettings().trees(10**10)
        < 50
    )
    assert SimilarityJoinSettings(threshold=1).trees(10**10) == 1


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (100, 999),
        (7, 7),
    ]
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_rows(
            connected_components(
                create_small_table(spark, edges, "a bigint, b bigint"), workspace
            )
        )
    assert actual == sort_rows(
        [
            *((node, 0) for node in path),
            *((node, 100) for node in [*range(100, 150), 999]),
        ]
    )
