"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultloom.llm import jobs
from faultloom.llm.packing import (
    pack_documents,
    padded_sequences,
    assign_pieces_to_sequences,
    tokenize_into_pieces,
)
from faultloom.llm.packing_plan import enumerate_patterns, fit_repeats, plan_windows
from faultloom.llm.token_counts import count_tokens
from faultloom.llm.tokenizer import (
    MergeTransducer,
    TokenCounter,
    TokenEncoder,
    read_tokenizer_definition,
)
from faultloom.runtime import create_small_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    random_words,
    collect_sorted_rows,
)

FRAGMENTS = (
    "'",
    "s",
    "t",
    "re",
    "ve",
    "l",
    "ll",
    "e",
    "r",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "a",
    "aaaa",
    "ing",
    "the",
    "é",
    "́",
    "漢",
    "😀",
    "1",
    "²",
    "!",
    "====",
    "<|",
    "<|endoftext|>",
    "\x00",
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda content: tokenizer.encode(content or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def compiled() -> tuple[TokenCounter, TokenEncoder]:
    return TokenCounter(read_tokenizer_definition()), TokenEncoder(
        read_tokenizer_definition(), end_id=1, max_known_pieces=200
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_transducers_match_reference_tokenizer(encode, compiled, texts):
    counter, encoder = compiled
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode(content)) for content in texts
    ]
    ids, sizes = encoder.encode(pa.array(texts))
    ids_by_text = np.split(ids, sizes.cumsum()[:-1])
    assert [text_ids.tolist() for text_ids in ids_by_text] == [
        encode(content) + [1] for content in texts
    ]


def test_merges_apply_by_rank_despite_transition_cache_eviction():
    transducer = MergeTransducer(
        [(b"b", b"c"), (b"a", b"b"), (b"a", b"a"), (b"a", b"bc")], max_transitions=2
    )
    assert transducer.count(
        [b"", b"ab", b"abc", b"aabc", b"aaa", b"aaaa", b"aab"]
    ).tolist() == [0, 1, 1, 2, 2, 2, 2]


def test_rejects_non_byte_level_tokenizer(tmp_path):
    (tmp_path / "other.json").write_text(
        read_tokenizer_definition().replace('"ByteLevel"', '"Whitespace"')
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(tmp_path / "other.json")


@pytest.mark.parametrize("chunk_chars", [7, 2**16])
def test_edge_case_token_counts_are_independent_of_chunk_size(
    spark, encode, chunk_chars
):
    extra_rows = [
        (20, "x" * 500),
        (21, " " * 99 + "we'll"),
        (22, "😀漢" * 30),
        (23, " ".join(FRAGMENTS) * 3),
    ]
    expected = [
        (row[0], len((row[1] or "").encode()), len(encode(row[1])))
        for row in EDGE_CASE_ROWS + extra_rows
    ]
    assert collect_sorted_rows(
        count_tokens(
            make_edge_case_documents(spark, extra_rows), chunk_chars=chunk_chars
        )
    ) == sort_rows(expected)


def test_packed_sequences_contain_every_token_exactly_once(spark, encode):
    pieces_df = tokenize_into_pieces(
        make_edge_case_documents(spark), end_id=1, window=64
    )
    packed_df = assign_pieces_to_sequences(
        pieces_df.withColumns({"size": F.lit("extra"), "offset": F.lit("old")}),
        window=64,
        granule=2,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in padded_sequences(packed_df, pad_id=7, window=64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    def get_token_ids(row) -> list[int]:
        return np.frombuffer(sequences[row.sequence_id].ids, "<u4")[
            row.offset : row.offset + row.length
        ].tolist()

    encoded = [(row[0], encode(row[1]) + [1]) for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert sort_rows(
        (row.doc_id, row.start, row.doc_tokens, get_token_ids(row)) for row in rows
    ) == sort_rows(expected)
    assert {row.size for row in rows} == {"extra"}
    for sequence in sequences.values():
        token_count = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[token_count:].tolist() == [7] * (
            64 - token_count
        )


def test_padding_stays_low_with_skewed_piece_lengths(spark):
    lengths = [
        *np.random.default_rng(1).lognormal(6, 1, 4_000).astype(int) % 2048 + 1,
        *[100] * 2_000,
    ]
    sequences = defaultdict(list)
    for row in assign_pieces_to_sequences(
        create_small_table(spark, zip(lengths), "length bigint")
    ).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        ends = np.cumsum([length for _, length in pieces])
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(lengths) / (2048 * len(sequences)) > 0.98


@pytest.mark.parametrize(
    "tokens, lengths",
    [
        (128, [128]),
        (136, [128, 8]),
        (96, [64, 32]),
        (256 + 136, [256, 128, 8]),
        (512, [256, 256]),
    ],
)
def test_remainders_are_split_only_as_needed_to_limit_padding(
    spark, encode, tokens, lengths
):
    content = " the" * (tokens - 1)
    packed_rows = pack_documents(
        documents(spark, [(i, content) for i in range(96)]), end_id=1, window=256
    ).collect()
    assert 96 * tokens / (256 * len({row.sequence_id for row in packed_rows})) >= 0.95
    assert all(row.offset + row.length <= 256 for row in packed_rows)
    for doc_id in range(96):
        pieces = sorted(
            (row.start, row.length, row.ids)
            for row in packed_rows
            if row.doc_id == doc_id
        )
        assert [piece[:2] for piece in pieces] == list(
            zip(np.cumsum([0, *lengths]), lengths)
        )
        assert np.frombuffer(
            b"".join(ids for *_, ids in pieces), "<u4"
        ).tolist() == encode(content) + [1]


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="length"):
        assign_pieces_to_sequences(
            create_small_table(spark, [(length,)], "length bigint")
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 24), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 4),
)
def test_packing_plan_matches_length_histogram(histogram, depth):
    planned_counts = Counter()
    for pattern, repeats in plan_windows(histogram, 24, depth).items():
        assert 0 < sum(pattern) <= 24 and repeats > 0
        planned_counts.update(
            {length: repeats * pattern.count(length) for length in pattern}
        )
    assert planned_counts == histogram


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    assert plan_windows({4: 100, 3: 200}, 10, 3) == {(4, 3, 3): 100}


def test_fitted_repeats_are_optimal():
    patterns = np.array(
        [(*pattern, 0, 0)[:3] for pattern in enumerate_patterns(20, 3, 20)]
    )
    histogram = np.random.default_rng(2).integers(0, 100, 21)
    matrix = np.array([np.bincount(pattern, minlength=21)[1:] for pattern in patterns])
    repeats = np.zeros(len(patterns))
    for index, fitted in fit_repeats(patterns, histogram).items():
        repeats[index] = fitted
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


def test_training_sequences_shuffle_under_two_bytes_per_token(spark, monkeypatch):
    captured_dfs = []

    def spy_padded_sequences(packed_df, *args, **kwargs):
        captured_dfs.append(packed_df)
        return padded_sequences(packed_df, *args, **kwargs)

    monkeypatch.setattr(jobs, "padded_sequences", spy_padded_sequences)
    jobs.build_training_sequences(
        documents(
            spark, [(seed, " ".join(random_words(seed, 900))) for seed in range(6)]
        )
    )
    assert (
        captured_dfs[0].selectExpr("sum(octet_length(ids)) / sum(length)").first()[0]
        < 2
    )


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_id_compression_preserves_sequences(spark, end_id):
    def build_sequences(compressed: bool) -> list[tuple]:
        packed_df = pack_documents(
            make_edge_case_documents(spark), end_id, window=64, compressed=compressed
        )
        return collect_sorted_rows(
            padded_sequences(packed_df, 7, 64, ("doc_id", "start"), compressed)
        )

    assert build_sequences(True) == build_sequences(False)
