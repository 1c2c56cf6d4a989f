"""Jobs that run each operator on all documents in a data directory with production settings."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.llm.chosen_path import SimilarityJoinSettings
from faultloom.llm.corpus import is_held_out, read_documents, read_labels, text_or_empty
from faultloom.llm.exact_dedup import find_exact_duplicates
from faultloom.llm.mixing import Mix, Source, Weights, mix_sources
from faultloom.llm.near_dedup import find_near_duplicates
from faultloom.llm.packing import pack_documents, padded_sequences
from faultloom.llm.quality_classifier import QualityClassifier
from faultloom.llm.quality_rules import COUNT_COLUMNS, evaluate_quality_rules
from faultloom.llm.sharding import shard_by_bytes, stored_size
from faultloom.llm.substring_dedup import remove_repeated_passages
from faultloom.llm.token_counts import count_tokens
from faultloom.llm.toxicity import ToxicityClassifier

GOOD_FROM = 0.5
TOXIC_FROM = 0.7
SHARDS = 16
TOKEN_LIMIT = 1024
END_ID = 1
# Weights are assigned round-robin to the sorted sources. The budget is a multiple of the corpus word count.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's score, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        QualityClassifier.fit(docs, read_labels(spark, data_dir, "quality")).score(
            docs
        ),
        GOOD_FROM,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and return each document's score, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        ToxicityClassifier.fit(docs, read_labels(spark, data_dir, "toxic")).score(docs),
        TOXIC_FROM,
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and flag outliers for its language and source."""
    rule_results = evaluate_quality_rules(read_documents(spark, data_dir))
    return rule_results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    dedup_results = find_exact_duplicates(
        read_documents(spark, data_dir), keep="largest"
    )
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.8 on four-word shingles."""
    dedup_results = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityJoinSettings(shingle_words=4)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return dedup_results.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    return count_tokens(read_documents(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a training mix with the production weights and budget."""

    def assign_round_robin_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs, assign_round_robin_weights, BUDGET_SHARE, MAX_EPOCHS)


def mix_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    return build_training_mix(read_documents(spark, data_dir)).ledger()


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack token ids into sequences padded with ``END_ID``, recording each chunk's source document and offset."""
    packed = pack_documents(docs, END_ID, compressed=True)
    return padded_sequences(packed, END_ID, origin=("doc_id", "start"), compressed=True)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""

    def with_checksum(chunks: DataFrame) -> DataFrame:
        return chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )

    return pack_documents(docs, END_ID, carried=with_checksum)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum computed after sharding.

    Shards are balanced by bytes, so changing the shard count would move every boundary; ``grown_shard`` is thus null.
    """
    return shard_by_bytes(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
