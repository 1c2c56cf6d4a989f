"""Shared helpers for reading documents, tokenising text, identifying rows and preserving input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.runtime import prepare_join_side, materialize, repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) for the training split."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_key() -> Column:
    """Return a hash of the text, used to distinguish documents with duplicate or null ids."""
    return F.xxhash64(text_or_empty())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def boxed(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``boxed`` struct and add ``columns``, avoiding name collisions with the input columns."""
    return df.select(
        F.struct("*").alias("boxed"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``boxed`` struct and append ``result_cols``, which replace any input columns of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["boxed"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col("boxed")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents kept by deduplication, preserving all columns.

    ``dedup_results`` has ``doc_id``, ``text_key`` and ``kept`` for each row of ``docs``. Rows with the same id and text
    are reduced to at most one unless all of them were kept. Only keys with a dropped row are on the join's lookup side.
    """
    keys_with_drops = materialize(
        dedup_results.groupBy(F.struct("doc_id", "text_key").alias("identity"))
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    keyed_docs = boxed(docs, identity=F.struct("doc_id", text_key().alias("text_key")))
    joined = keyed_docs.join(prepare_join_side(keys_with_drops), "identity", "left")
    kept_docs = joined.filter(F.col("one_stays").isNull())
    if not keys_with_drops.filter("one_stays").isEmpty():
        kept_docs = kept_docs.unionByName(
            joined.filter("one_stays").dropDuplicates(["identity"])
        )
    return unpack_rows(kept_docs)
