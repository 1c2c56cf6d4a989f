"""Size-limited sampling of labelled documents for classifier training."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultloom.llm.corpus import text_key, text_or_empty
from faultloom.llm.workspace import release_memory
from faultloom.runtime import collect_row, materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    max_docs: int = 6_000
    max_bytes: int = 16 * 2**20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> DataFrame:
    """Sample untruncated ``text`` with its ``label`` and ``turn``, a random sort key determined by the seed and data.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, labels with no matching document and
    conflicting labels are ignored. Identical texts are deduplicated.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label")
        .limit(limits.max_docs)
    )
    labelled_texts = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64(text_key(), F.lit(seed)).alias("turn"))
        .agg(
            F.first(F.make_valid_utf8(text_or_empty())).alias("text"),
            F.avg("label").alias("label"),
        )
        .filter(
            F.col("label").isin(0, 1) & (F.octet_length("text") <= limits.max_bytes)
        )
    )
    within_limits = (
        labelled_texts.select("turn", F.octet_length("text").alias("size"))
        .orderBy("turn")
        .limit(limits.max_docs)
        .withColumn("spent", F.sum("size").over(Window.orderBy("turn")))
        .filter(F.col("spent") <= limits.max_bytes)
    )
    return labelled_texts.join(F.broadcast(within_limits), "turn", "semi")


def fit_on_sample[T](
    sample: DataFrame, fit_fn: Callable[[pa.Array, np.ndarray], T]
) -> T:
    """Run ``fit_fn`` in a single task on the texts and labels sorted by ``turn``. It must return picklable data."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches)).sort_by("turn")
        release_memory()
        model = fit_fn(rows["text"], rows["label"].to_numpy().astype(np.int64))
        release_memory()
        yield pa.record_batch({"learned": [pickle.dumps(model)]})

    if result := collect_row(
        sample.coalesce(1).mapInArrow(fit_partition, "learned binary")
    ):
        return pickle.loads(result["learned"])
    return fit_fn(pa.array([], pa.string()), np.empty(0, np.int64))
