"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the data directory. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession

from faultloom.llm import jobs
from faultloom.llm.corpus import read_documents, read_labels
from faultloom.llm.exact_dedup import drop_exact_duplicates
from faultloom.llm.near_dedup import drop_near_duplicates
from faultloom.llm.quality_classifier import QualityClassifier
from faultloom.runtime import new_work_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, only documents with no words are dropped."""
    return QualityClassifier.fit(docs, read_labels(spark, sf_dir, "quality")).keep_good(
        docs, jobs.GOOD_FROM
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingle similarity of at least 0.8).

    Documents with no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the source weights, dropping those with no words. Null counts as its own source."""
    return jobs.build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids, one row per padded sequence. Upsampled documents are packed once per copy."""
    return jobs.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output. Empty input yields no rows.

    Each stage writes Parquet to a directory named after it, which the next stage reads. These directories are created
    in ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
