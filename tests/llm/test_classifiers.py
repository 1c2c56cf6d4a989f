"""Tests for the quality and toxicity classifiers, including accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultloom.llm import jobs
from faultloom.llm.corpus import is_held_out, read_labels
from faultloom.llm.labelled import SampleLimits, sample_labelled_documents
from faultloom.llm.lexicon import Lexicon, LexiconLearner, normalise_words
from faultloom.llm.quality_classifier import (
    EmbeddingSettings,
    FeatureBags,
    QualityClassifier,
    train_embeddings,
    train_log_odds,
)
from faultloom.llm.toxicity import FEATURES, ToxicityClassifier, extract_dense_features
from faultloom.runtime import create_small_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_words,
    text,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [(None, 1), (4, None), (5, 9), (7, 0), (7, 1), (123_456, 1)]


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    words = random_words(seed, 60)
    return (" ### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 60))[
        seed % 3
    ]


def make_toxic_text(seed: int) -> str:
    """Generate synthetic toxic text containing made-up insults."""
    words = random_words(seed, 60) + [
        f"grobz{suffix}" for suffix in random_words(-seed, 2)
    ]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_quality_classifier_handles_unseen_texts_and_edge_cases(spark):
    docs = make_edge_case_documents(
        spark,
        [
            (i, text(i, 60) if i % 4 else make_corrupted_text(i))
            for i in range(100, 400)
        ],
    )
    labels = create_small_table(
        spark,
        [(i, int(i % 4 > 0)) for i in range(100, 300)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    model = QualityClassifier.fit(docs, labels, EmbeddingSettings(steps=3_000))
    scored = model.score(docs)
    assert scored.columns == docs.columns
    rows = scored.collect()
    assert len(rows) == 300 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 4 > 0)
        for row in rows
        if (row.doc_id or 0) >= 300
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert len({row.score for row in rows if row.text == text(7, 80)}) == 1
    assert model.keep_good(docs).count() == sum(row.score >= 0.5 for row in rows)


def test_scoring_matches_softmax_of_mean_embeddings():
    settings = EmbeddingSettings(buckets=512, steps=200)
    texts = pa.array([text(1, 30), make_corrupted_text(2), "a", "é é é"])
    labels = np.array([1, 0, 1, 0])
    embeddings, output_weights = train_embeddings(texts, labels, settings)
    bags = FeatureBags(texts, settings)
    logits = np.array(
        [
            output_weights @ (n @ embeddings[buckets] / n.sum())
            for buckets, n in bags.counted()
        ]
    )
    mean_log_odds = bags.means(train_log_odds(texts, labels, settings))
    np.testing.assert_allclose(mean_log_odds, logits[:, 1] - logits[:, 0], rtol=1e-4)


def test_trains_16_dimensions_and_stores_one_weight_per_bucket(spark):
    docs = documents(spark, [(1, text(1, 30)), (2, make_corrupted_text(2))])
    model = QualityClassifier.fit(
        docs, create_small_table(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    )
    assert model.settings.dimensions == 16
    assert model.log_odds.shape == (model.settings.buckets,)
    assert [row.doc_id for row in model.keep_good(docs).collect()] == [1]


def test_toxicity_classifier_handles_unseen_texts_and_edge_cases(spark):
    docs = make_edge_case_documents(
        spark,
        [(i, text(i, 60) if i % 5 else make_toxic_text(i)) for i in range(100, 500)],
    )
    labels = create_small_table(
        spark,
        [(i, int(i % 5 == 0)) for i in range(100, 400)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    scored = ToxicityClassifier.fit(docs, labels).score(docs)
    assert sorted(scored.columns) == sorted(docs.columns)
    rows = scored.collect()
    assert len(rows) == 400 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 5 == 0)
        for row in rows
        if (row.doc_id or 0) >= 400
    )
    assert all(
        row.score < 0.1 and row.features == "extra"
        for row in rows
        if (row.doc_id or 0) < 100
    )


def test_dense_features_match_hand_computed_values():
    # Synthetic abusive texts. The pronoun ending the second must not count as near the insult in the third.
    texts = pa.array(["YOU are an 1d1ot! a b c d e grobzig", "thank you", "fool", None])
    first, _, third, empty = (
        dict(zip(FEATURES, row))
        for row in extract_dense_features(texts, Lexicon(("grobz",)))
    )
    assert first == {
        "abusive_words": 2,
        "abuse_density": 0.2,
        "insult_density": 0.1,
        "learned_density": 0.1,
        "second_person_rate": 0.1,
        "addressed_share": 0.5,
        "capitals_rate": 0.1,
        "exclamation_rate": 0.1,
        "symbol_rate": 0,
        "obfuscation_rate": 0.1,
    }
    assert (third["abusive_words"], third["addressed_share"]) == (1, 0)
    assert not any(empty.values())


def test_normalises_and_flags_obfuscated_words():
    normalised, is_obfuscated = normalise_words(
        pa.array(["L0ser,", "s.c.u.m", "stuuuupid", "(Well-made)", "2024"])
    )
    assert normalised.to_pylist() == ["loser", "scum", "stupid", "well-made", "2024"]
    assert is_obfuscated.tolist() == [True, True, True, False, False]


def test_lexicon_excludes_benign_words_from_duplicated_toxic_text():
    toxic_texts = [make_toxic_text(seed) for seed in range(1, 20)] + [
        f"{make_toxic_text(1)} {i}" for i in range(8)
    ]
    texts = pa.array(toxic_texts + [text(seed, 60) for seed in range(100, 400)])
    lexicon = LexiconLearner(texts, np.arange(len(texts)) < len(toxic_texts)).learn(
        np.ones(len(texts), bool)
    )
    assert lexicon.terms[0] == "grobz" and len(lexicon.terms) <= 4


@pytest.mark.parametrize(
    "classifier, labelled, score, wordless_score",
    [
        (QualityClassifier, [], 0.5, 0),
        (ToxicityClassifier, [], 0, 0),
        (ToxicityClassifier, [(4, 1)], 1, 1),
    ],
)
def test_insufficient_labels_produce_constant_score(
    spark, classifier, labelled, score, wordless_score
):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = classifier.fit(docs, create_small_table(spark, labelled, LABEL_SCHEMA))
    scores = {
        (bool(split_words(row.text)), row.score) for row in model.score(docs).collect()
    }
    assert scores == {(True, score), (False, wordless_score)}


def test_sampling_respects_limits_without_truncating_texts(spark):
    rows = [(i, text(i, 20)) for i in range(100, 160)]
    labels = create_small_table(
        spark, [(i, i % 2) for i, _ in rows] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )

    def collect_sample(docs, max_bytes: int) -> list:
        return (
            sample_labelled_documents(docs, labels, SampleLimits(25, max_bytes), 1)
            .orderBy("turn")
            .drop("turn")
            .collect()
        )

    row_limited = collect_sample(documents(spark, rows), 10**6)
    byte_limited = collect_sample(documents(spark, rows[::-1], 5), 1_000)
    assert len(row_limited) == 25 and set(row_limited) <= {
        (content, i % 2) for i, content in rows
    }
    assert (
        800 < sum(len(row.text.encode()) for row in byte_limited) <= 1_000
        and byte_limited == row_limited[: len(byte_limited)]
    )


def test_read_labels_excludes_held_out_rows(spark, sample_dir):
    assert read_labels(spark, sample_dir, "quality").filter(is_held_out()).isEmpty()


@pytest.mark.parametrize(
    "job, label, least",
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.9)],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, job, label, least):
    predictions = (
        job(spark, sample_dir)
        .filter("held_out")
        .join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
    )
    assert (
        predictions.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= least
    )
