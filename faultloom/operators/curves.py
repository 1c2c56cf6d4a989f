"""Ranking metrics for defect scores: ROC and precision-recall curves and the areas under them.

``keys`` lists the grouping columns, such as the model. Tied scores are aggregated before any
shuffle, and running totals are partitioned by score range, so all rows may belong to one model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.functions.arrays import INFINITY, double_array
from faultloom.functions.metrics import quality, ratio
from faultloom.functions.verdicts import has_valid_probability
from faultloom.operators.ordering import RANGE, range_bounds, running_totals, with_range
from faultloom.runtime import MAX_BROADCAST_ROWS, prepare_join_side
from faultloom.settings import LABEL

# Approximate curves summarise each group's defect scores with 2 ** SUMMARY_BITS quantiles.
SUMMARY_BITS = 9


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a valid probability and a label of 0 or 1."""
    return scores_df.filter(has_valid_probability() & F.col(LABEL).isin(0, 1))


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("defects"),
        F.count_if(F.col(LABEL) == 0).alias("good"),
    ]


def _to_operating_points(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals_df.selectExpr(
        *keys,
        "threshold",
        "defects AS tied_defects",
        "good AS tied_good",
        "good_total - good_so_far AS tn",
        "good_so_far AS fp",
        "defects_total - defects_so_far AS fn",
        "defects_so_far AS tp",
    )


def operating_points(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix counts with each distinct score as the ``threshold``.

    ``tied_defects`` and ``tied_good`` count the rows exactly at the threshold. ``scores_df`` is scanned twice.
    """
    counts_df = scores_df.groupBy(*keys, F.col("probability").alias("threshold")).agg(
        *_class_counts()
    )
    bounds = range_bounds(scores_df, "probability")
    totals_df = running_totals(
        counts_df,
        keys,
        "threshold",
        ["defects", "good"],
        descending=True,
        bounds=bounds,
    )
    return _to_operating_points(totals_df, keys)


def approximate_points(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``operating_points`` only at quantiles of the defect scores, without sorting the scores.

    Scores equal to a quantile form one bin, and scores between two quantiles another. Counts at
    every returned threshold are exact. Only the order within a bin is lost, and a bin with differing
    scores holds under 0.3 % of the defects, which bounds the error of the AUC and the best F1.
    """
    num_quantiles = 2**SUMMARY_BITS
    levels = double_array(
        step / (num_quantiles - 2) for step in range(num_quantiles - 1)
    )
    edges_df = (
        scores_df.filter(F.col(LABEL) == 1)
        .groupBy(*keys)
        .agg(
            F.percentile_approx("probability", levels, 8 * num_quantiles).alias("edges")
        )
    )
    edges_df = prepare_join_side(edges_df, MAX_BROADCAST_ROWS // num_quantiles)
    binned_df = scores_df.join(edges_df, list(keys), "left").withColumn(
        "passed", F.lit(0)
    )
    for step in (2**bit for bit in reversed(range(SUMMARY_BITS))):
        bisect_sql = f"if(get(edges, passed + {step - 1}) <= probability, passed + {step}, passed)"
        binned_df = binned_df.withColumn("passed", F.expr(bisect_sql))
    on_edge = F.expr("get(edges, passed - 1) <=> probability")
    counts_df = binned_df.groupBy(*keys, "passed", on_edge).agg(
        F.min("probability").alias("threshold"), *_class_counts()
    )

    # A group has at most two bins per quantile.
    group_window = Window.partitionBy(*keys)
    windows = {
        "so_far": group_window.orderBy(F.desc("threshold")),
        "total": group_window,
    }
    sums = {
        f"{c}_{suffix}": F.sum(c).over(w)
        for c in ("defects", "good")
        for suffix, w in windows.items()
    }
    return _to_operating_points(counts_df.withColumns(sums), keys)


def with_origin(points_df: DataFrame) -> DataFrame:
    """Add each group's operating point at threshold infinity, where nothing is predicted positive."""
    fields = ["threshold", "tied_defects", "tied_good", "tn", "fp", "fn", "tp"]
    values = dict.fromkeys(fields, F.lit(0).cast("bigint"))
    values |= {
        "threshold": F.lit(INFINITY),
        "tn": F.expr("tn + fp"),
        "fn": F.expr("fn + tp"),
    }
    origin = F.struct(*(values[name].alias(name) for name in fields))
    point = F.struct(*fields)
    is_max_threshold = F.expr("tp = tied_defects AND fp = tied_good")
    point_array = F.when(is_max_threshold, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return points_df.select(
        *(name for name in points_df.columns if name not in fields),
        F.inline(point_array),
    )


def ranking_metric_aggregates() -> list[Column]:
    """Return aggregate expressions over operating points: class counts, ``auc`` and ``average_precision``.

    Tied pairs count half towards the AUC, which is null if a class is absent.
    """
    positives = F.sum("tied_defects")
    negatives = F.sum("tied_good")
    concordant_pairs = F.sum(
        F.col("tied_defects") * (F.col("tn") + F.col("tied_good") / 2)
    )
    precision_sum = F.sum(F.col("tied_defects") * quality()["precision"])
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "auc"
        ),
        ratio(precision_sum, positives).alias("average_precision"),
    ]


def compute_ranking_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``ranking_metric_aggregates`` for each group."""
    return (
        operating_points(scores_df, keys)
        .groupBy(*keys)
        .agg(*ranking_metric_aggregates())
    )


def area_under_roc(
    scores_df: DataFrame, keys: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute each group's class counts and exact ``auc`` more cheaply than building the full curve.

    Concordant pair counts are merged in stages: over tied scores, within each range, then across ranges.
    """

    def merge_counts(
        partials_df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        concordant_pairs = F.col("defects").cast("double") * F.coalesce(
            F.sum("good").over(preceding), F.lit(0)
        )
        counts_df = partials_df.withColumn("pairs", F.col("pairs") + concordant_pairs)
        return counts_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in ("defects", "good", "pairs"))
        )

    ties_df = (
        scores_df.groupBy(*keys, score_col)
        .agg(*_class_counts())
        .withColumn("pairs", F.expr("defects / 2 * good"))
    )
    ranges_df = merge_counts(
        with_range(ties_df, score_col, range_bounds(scores_df, score_col)),
        [*keys, RANGE],
        score_col,
    )
    return merge_counts(ranges_df, keys, RANGE).selectExpr(
        *keys,
        "defects AS positives",
        "good AS negatives",
        "try_divide(pairs, double(defects) * good) AS auc",
    )
