"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, randomly reordered every epoch. A document's virtual finish time is its source's
cumulative word count up to and including it, divided by the source's target. Sorting by that time interleaves the
sources so that every segment of the stream has the target proportions; the stream is truncated at the budget (Demers,
Keshav and Shenker, "Analysis and Simulation of a Fair Queueing Algorithm", 1989). Scheduling uses only ids and sizes,
and is bucketed so that a dominant source does not cause partition skew.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.llm.corpus import WORD_PATTERN, boxed, unpack_rows, text_or_empty
from faultloom.llm.ranges import with_prefix_sum
from faultloom.llm.workspace import MAX_LOOKUP_ROWS
from faultloom.runtime import (
    collect_summary,
    prepare_join_side,
    materialize,
    create_small_table,
    task_count,
)

type Source = str | None
type Weights = Mapping[Source, float]

_ROW_KEY = ("identity", "copy")


@dataclass(frozen=True)
class Mix:
    """A scheduled mix: ``rows`` holds metadata for each input row, and ``stream`` the positions of the sampled rows."""

    docs: DataFrame
    rows: DataFrame
    stream: DataFrame

    def ledger(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words) and ``source`` per document."""
        sample_counts = self.stream.groupBy(*_ROW_KEY).agg(F.count("*").alias("times"))
        sampled_words = F.coalesce("times", F.lit(0)) * F.col("size")
        return self.rows.join(sample_counts, list(_ROW_KEY), "left").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus in stream order with the input columns. A document sampled twice appears twice."""
        keyed_docs = boxed(self.docs, identity=_row_identity(self.docs))
        if not self.rows.filter(F.col("copy") > 1).isEmpty():
            keyed_docs = keyed_docs.dropDuplicates(["identity"])
        positions = prepare_join_side(
            self.stream.select("identity", "position"), MAX_LOOKUP_ROWS
        )
        return unpack_rows(keyed_docs.join(positions, "identity").orderBy("position"))


def allocate_source_budgets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: int
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` times its size and reallocating the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_budget * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - active_weights[source],
        )
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 42,
) -> Mix:
    """Schedule ``budget_share`` times the corpus word count, sampling whole documents up to ``max_epochs`` times each.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources in code point order.
    Null is a separate source and sorts last; sources without a weight are excluded. More than 100,000 sources raises an
    error. The mix never exceeds the budget, and no source falls short of its target by more than one document.

    Documents without words are skipped. Duplicate rows are treated as separate documents. The result depends only on
    the rows and the seed, not on row order or partitioning.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            _row_identity(docs).alias("identity"),
            F.col("source").cast("string"),
            word_count.alias("size"),
        )
        .groupBy("identity", "source", "size")
        .count()
        .select(
            "identity",
            "source",
            "size",
            F.explode(F.sequence(F.lit(1), "count")).alias("copy"),
        )
    )
    totals = collect_summary(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    )
    sizes = {row["source"]: row["size"] for row in totals}
    sources = sorted(sizes, key=lambda source: (source is None, source))
    budget = budget_share * sum(sizes.values())
    targets = allocate_source_budgets(
        sizes, weights(sources) if callable(weights) else weights, budget, max_epochs
    )

    n_ranges = task_count(spark)
    words_per_range = max(sum(sizes.values()) / n_ranges, 1)
    queues = create_small_table(
        spark,
        (
            (
                source,
                queue_id,
                sizes[source],
                targets[source],
                math.ceil(sizes[source] / words_per_range),
            )
            for queue_id, source in enumerate(sources)
        ),
        "name string, queue int, source_size bigint, target double, buckets int",
    )
    doc_metadata = doc_sizes.join(
        F.broadcast(queues), F.col("source").eqNullSafe(F.col("name"))
    )
    return Mix(
        docs,
        doc_metadata,
        _schedule_within_budget(
            _compute_finish_times(doc_metadata, max_epochs, seed), budget, n_ranges
        ),
    )


def _row_identity(docs: DataFrame) -> Column:
    """Build a key from ``doc_id`` and a hash of all columns, so rows with the same key are interchangeable."""
    values = [F.struct("*")[name].cast("string") for name in docs.columns]
    return F.struct("doc_id", F.xxhash64(*map(F.xxhash64, values)).alias("content"))


def _compute_finish_times(
    doc_metadata: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    )
    queued = (
        doc_metadata.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64(*_ROW_KEY, "epoch", F.lit(seed)))
        .withColumn("bucket", F.floor((F.col("turn") / 2.0**64) * F.col("buckets")))
    )
    queue_offsets = with_prefix_sum(
        queued,
        "before",
        F.col("size"),
        ["queue", "epoch"],
        "bucket",
        ["turn", *_ROW_KEY],
    )
    finish_time = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size")
    ) / F.col("target")
    return materialize(
        queue_offsets.select(*_ROW_KEY, "queue", "size", finish_time.alias("finish"))
    )


def _schedule_within_budget(
    finish_times: DataFrame, budget: float, n_ranges: int
) -> DataFrame:
    # Words are uniform over virtual time, so range bounds need no sampling. Ranges widen past 1, where queues drain.
    bucketed = finish_times.withColumn(
        "range", F.floor(F.log2(1 + F.col("finish")) * 4 * n_ranges)
    )
    scheduled = with_prefix_sum(
        bucketed, "position", F.col("size"), [], "range", ["finish", "queue"]
    )
    return scheduled.filter(F.col("position") + F.col("size") <= budget).select(
        *_ROW_KEY, "position"
    )
