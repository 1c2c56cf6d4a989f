"""Exact deduplication by a tree merge of sorted digest runs, using only Spark built-in functions.

Each input partition starts as one run of digests. Each round shuffles and merges up to ``fan_in`` consecutive runs,
as in a binomial reduction tree, and retains only the top-ranked identifier among duplicates. A merge task therefore
receives at most ``fan_in`` entries per text, however many duplicates it has. Merged runs stay partitioned by digest,
so the last round has the same parallelism as the first. Document text is never shuffled.
"""

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.llm.corpus import filter_kept_documents, text_key, text_or_empty
from faultloom.llm.workspace import MAX_LOOKUP_ROWS
from faultloom.runtime import collect_row, prepare_join_side, materialize

# Include the length and an independent checksum to guard against digest collisions.
_DEDUP_KEY = ("digest", "length", "checksum")


def fold_ascii_case(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = fold_ascii_case,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_key`` for each document.

    Texts are duplicates if they are equal after normalisation; null text is treated as empty. Exactly one row per group
    is kept, even if rows repeat: one with the smallest or largest id, depending on ``keep``. A row with a null id is
    kept only if all ids in its group are null. Other columns are ignored.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "Keep the 'smallest' or 'largest' id, and merge at least two runs at a time."
        )
    normalised_text = F.col("normal")
    fingerprints = materialize(
        docs.select(
            "doc_id",
            text_key().alias("text_key"),
            normalise(text_or_empty()).alias("normal"),
        ).select(
            "doc_id",
            "text_key",
            digest(normalised_text).alias("digest"),
            F.octet_length(normalised_text).alias("length"),
            F.xxhash64(normalised_text).alias("checksum"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), rank.alias("rank"), "row", "doc_id"
    )

    runs = fingerprints.select(
        "run",
        *_DEDUP_KEY,
        sort_key.alias("best"),
        F.lit(1).cast("bigint").alias("copies")
    )
    max_run_id = collect_row(fingerprints.agg(F.max("run").alias("last")))["last"] or 1
    while max_run_id:
        runs = _merge_round(runs, fan_in)
        max_run_id = max_run_id // fan_in

    duplicate_groups = prepare_join_side(
        runs.filter(F.col("copies") > 1).drop("run"), MAX_LOOKUP_ROWS
    )
    return fingerprints.join(duplicate_groups, list(_DEDUP_KEY), "left").select(
        "doc_id",
        F.coalesce("best.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, **options))


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    # min() on a struct is a sort-based aggregate: it sorts and deduplicates each run, shuffles, then merges in order.
    grouped = runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *_DEDUP_KEY)
    return grouped.agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
