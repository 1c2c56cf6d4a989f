"""Quality rules whose limits adapt to each language and source, in built-in functions only.

One pass measures every text. Mergeable quantile sketches then give each language and source the usual range of each
measure, and a document fails if it lies far outside its own group's range. Unlike a fixed tail share, such fences
reject nothing in a group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.llm.corpus import (
    WORD_PATTERN,
    bind,
    boxed,
    text_key,
    unpack_rows,
    text_or_empty,
    split_words,
)
from faultloom.runtime import prepare_join_side, materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# Rules that hold in every group.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A row of limits is wide, so fewer of them than usual are broadcast.
_MAX_BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class Rule:
    """A measure, as SQL over ``COUNTS``, and on which sides of its usual range it is limited.

    The range counts as at least ``min_spread`` wide, since many measures are 0 in nearly all documents.
    """

    name: str
    measure: str
    min_spread: float
    limit_low: bool = False
    limit_high: bool = True


RULES = (
    Rule("length", "ln(n_words)", 0.5, limit_low=True, limit_high=False),
    Rule("word_length", "word_chars / n_words", 0.5, limit_low=True),
    Rule("symbols", "n_symbols / n_words", 0.03),
    Rule("duplicate_lines", "n_dup_lines / n_words", 0.005),
    Rule("repetition", "n_repeat_words / n_words", 0.05),
)


@dataclass(frozen=True)
class OutlierSettings:
    """Limits lie ``reach`` interquartile ranges beyond the quartiles, whose rank error is 1/``accuracy``.

    A source with fewer than ``min_docs`` documents in a language takes the language's limits, and such a language
    takes those of the corpus.
    """

    rules: Sequence[Rule] = RULES
    reach: float = 3.0
    min_docs: int = 30
    accuracy: int = 1_000


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``text_key``, the ``COUNTS`` and ``base_failed`` of each document."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    of_words = bind(
        split_words(text),
        lambda words: F.array(
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count_repeated_words(words),
        ),
    )
    counts = (
        F.col("of_words")[0],
        F.col("of_words")[1],
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        bind(lines, _count_duplicates),
        F.col("of_words")[2],
    )
    measured = docs.select(
        "doc_id", "lang", "source", "text", of_words.alias("of_words")
    ).select(
        "doc_id",
        "lang",
        "source",
        text_key().alias("text_key"),
        *(
            count.cast("bigint").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts, strict=True)
        ),
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return measured.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Hashes spare most texts the sorting of their windows."""

    def window_at(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(ordered, index - 1)["words"], F.get(ordered, index + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        added = F.transform(
            found,
            lambda start, index: F.least(
                start - F.get(found, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*window_at(start)))
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *window_at(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(bind(hashes, _count_duplicates) == 0, 0)
        .otherwise(bind(bind(F.sort_array(windows), repeated_starts), covered))
    )


def _group_key(level: int) -> Column:
    """A document's group: the corpus (0), its language (1), or its language and source (2). Null is a value."""
    named = (
        F.when(F.lit(level > index), F.col(name)).alias(name)
        for index, name in enumerate(("lang", "source"))
    )
    return F.struct(F.lit(level).alias("level"), *named)


def compute_adaptive_limits(
    measured: DataFrame, fences: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """``group`` and ``limits`` (each rule's ``low`` and ``high``), from all documents that pass the base rules."""

    def limits(rule: Rule) -> Column:
        lower = F.col(rule.name)[0]
        upper = F.col(rule.name)[1]
        margin = fences.reach * F.greatest(upper - lower, F.lit(rule.min_spread))
        low = F.when(F.lit(rule.limit_low), lower - margin)
        high = F.when(F.lit(rule.limit_high), upper + margin)
        return F.struct(low.alias("low"), high.alias("high")).alias(rule.name)

    quartiles = (
        F.percentile_approx(F.expr(rule.measure), [0.25, 0.75], fences.accuracy).alias(
            rule.name
        )
        for rule in fences.rules
    )
    return (
        measured.filter(~F.col("base_failed"))
        .withColumn("group", F.explode(F.array(*map(_group_key, range(3)))))
        .groupBy("group")
        .agg(F.count("*").alias("n_docs"), *quartiles)
        .filter((F.col("n_docs") >= fences.min_docs) | (F.col("group.level") == 0))
        .select("group", F.struct(*map(limits, fences.rules)).alias("limits"))
    )


def evaluate_quality_rules(
    docs: DataFrame, fences: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """One row per document: what ``measure_texts`` gives, ``kept``, and the names of the ``broken_rules``.

    A null or empty text has no words and fails the base rules; adaptive rules judge only what passes those. A null
    language or source is a group like any other. A value equal to a limit passes. Repeated rows each count and are
    judged alike. Other columns are ignored.
    """
    judged = measured = materialize(compute_text_metrics(docs))
    limits = prepare_join_side(
        compute_adaptive_limits(measured, fences), _MAX_BROADCAST_GROUPS
    )
    for level in (1, 2):
        side = limits.toDF(f"group_{level}", f"limits_{level}")
        judged = judged.join(side, _group_key(level) == F.col(f"group_{level}"), "left")
    of_corpus = limits.filter("group.level = 0").select("limits").scalar()
    judged = judged.withColumn("limits", F.coalesce("limits_2", "limits_1", of_corpus))

    def if_broken(rule: Rule) -> Column:
        value = F.when(~F.col("base_failed"), F.expr(rule.measure))
        own = F.col("limits")[rule.name]
        return F.when((value < own["low"]) | (value > own["high"]), rule.name)

    broken = F.array_compact(F.array(*map(if_broken, fences.rules)))
    kept = ~F.col("base_failed") & (F.size(broken) == 0)
    return judged.select(
        *measured.columns, kept.alias("kept"), broken.alias("broken_rules")
    )


def filter_by_quality_rules(
    docs: DataFrame, fences: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    identity = ("doc_id", "lang", "source")
    rejected = (
        evaluate_quality_rules(docs, fences)
        .filter("not kept")
        .select(F.struct(*identity, "text_key").alias("identity"))
    )
    identified = boxed(docs, identity=F.struct(*identity, text_key().alias("text_key")))
    return unpack_rows(
        identified.join(prepare_join_side(rejected.distinct()), "identity", "anti")
    )
