"""Jobs that compute performance metrics and misclassification costs from the saved models' holdout scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultloom.functions.metrics import (
    business_value,
    class_report,
    error_costs,
    matthews_correlation,
    quality,
)
from faultloom.operators.curves import (
    approximate_points,
    area_under_roc,
    operating_points,
    ranking_metric_aggregates,
    compute_ranking_metrics,
    filter_valid_scores,
    with_origin,
)
from faultloom.operators.thresholds import (
    find_best_threshold,
    confusion,
    min_by_loss,
    sweep_thresholds,
    with_prediction,
)
from faultloom.runtime import collect_row, materialize
from faultloom.settings import DEFAULT_COSTS, THRESHOLD_GRID, ErrorCosts
from faultloom.sources.tables import read_table

_MODEL = ["model_id"]


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def _confusion_at_stored_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    configs = read_table(spark, data_dir, "model_configs")
    return confusion(
        with_prediction(_read_holdout_scores(spark, data_dir), configs),
        ["model_id", "threshold"],
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and derived metrics at its stored threshold."""
    return _confusion_at_stored_threshold(spark, data_dir).withColumn(
        "mcc", matthews_correlation()
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with accuracy and averages."""
    return _confusion_at_stored_threshold(spark, data_dir).select(
        "model_id", F.inline(class_report())
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return area_under_roc(_read_holdout_scores(spark, data_dir), _MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and best-F1 threshold without shuffling its scores."""
    points = approximate_points(_read_holdout_scores(spark, data_dir), _MODEL)
    summary = points.groupBy(_MODEL).agg(
        *ranking_metric_aggregates(), min_by_loss(-quality()["f1"]).alias("best")
    )
    threshold = F.when(F.col("auc").isNotNull(), F.col("best.threshold")).alias(
        "threshold"
    )
    return summary.select("model_id", "positives", "negatives", "auc", threshold)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision and the defect prevalence (the random-classifier baseline)."""
    return compute_ranking_metrics(
        _read_holdout_scores(spark, data_dir), _MODEL
    ).selectExpr(
        "model_id",
        "average_precision",
        "positives / (positives + negatives) AS prevalence",
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return with_origin(
        operating_points(_read_holdout_scores(spark, data_dir), _MODEL)
    ).selectExpr(
        "model_id",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
    )


def precision_recall_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's precision-recall curve. Precision is 1 when no units are flagged."""
    return with_origin(
        operating_points(_read_holdout_scores(spark, data_dir), _MODEL)
    ).select(
        "model_id",
        "threshold",
        F.expr("tp + fp").alias("flagged"),
        F.expr("coalesce(try_divide(tp, tp + fp), 1)").alias("precision"),
        quality()["recall"].alias("recall"),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's metrics against the baseline, which is the earliest saved model."""
    metric_names = ["precision", "recall", "f1", "auc"]
    auc_df = area_under_roc(_read_holdout_scores(spark, data_dir), _MODEL)
    metrics_df = materialize(
        _confusion_at_stored_threshold(spark, data_dir).join(auc_df, _MODEL)
    )

    configs = read_table(spark, data_dir, "model_configs")
    baseline_id_df = configs.orderBy("saved_at", "model_id").limit(1).select("model_id")
    baseline = collect_row(metrics_df.join(baseline_id_df, _MODEL, "semi"))
    metric_structs = (
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(baseline.get(name)).cast("double").alias("baseline_value"),
            F.col(name).alias("model_value"),
        )
        for name in metric_names
    )
    return (
        metrics_df.join(baseline_id_df, _MODEL, "anti")
        .select("model_id", F.inline(F.array(*metric_structs)))
        .withColumn("change", F.expr("model_value - baseline_value"))
        .withColumn("change_pct", F.expr("try_divide(100 * change, baseline_value)"))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Compute each model's confusion counts, precision, recall and F1 over a grid of thresholds."""
    return sweep_thresholds(_read_holdout_scores(spark, data_dir), _MODEL, thresholds)


def best_f1_grid_threshold(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Find the grid threshold that maximizes each model's F1."""
    points = threshold_sweep(spark, data_dir, thresholds)
    return find_best_threshold(
        points, _MODEL, -F.col("f1"), "precision", "recall", "f1"
    )


def best_f1_exact_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1, using every distinct score as a candidate."""
    points = operating_points(
        _read_holdout_scores(spark, data_dir), _MODEL
    ).withColumns(quality())
    return find_best_threshold(
        points, _MODEL, -F.col("f1"), "tp", "fp", "precision", "recall", "f1"
    )


def cost_savings(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compare each model's misclassification cost with the cost of shipping every unit uninspected."""
    metric_columns = (
        value.alias(name) for name, value in business_value(costs).items()
    )
    return _confusion_at_stored_threshold(spark, data_dir).select(
        "model_id", *metric_columns
    )


def cost_sweep(
    spark: SparkSession,
    data_dir: str,
    costs: ErrorCosts = DEFAULT_COSTS,
    thresholds: Sequence[float] = THRESHOLD_GRID,
) -> DataFrame:
    """Compute each model's misclassification cost over a grid of thresholds and mark the minimum."""
    costs_df = threshold_sweep(spark, data_dir, thresholds).withColumns(
        error_costs(costs)
    )
    cost_window = Window.partitionBy("model_id").orderBy("total_cost", "threshold")
    return costs_df.select(
        "model_id",
        "threshold",
        "fp",
        "fn",
        "fp_cost",
        "fn_cost",
        "total_cost",
        "recall",
        "precision",
        (F.row_number().over(cost_window) == 1).alias("is_cheapest"),
    )


def cheapest_exact_threshold(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Find each model's exact minimum-cost threshold and the savings relative to its stored threshold."""
    cost = error_costs(costs)["total_cost"]
    points = with_origin(
        operating_points(_read_holdout_scores(spark, data_dir), _MODEL)
    )
    optimal_df = find_best_threshold(points, _MODEL, cost, "fp", "fn").withColumn(
        "total_cost", cost
    )
    current_df = _confusion_at_stored_threshold(spark, data_dir).select(
        "model_id", cost.alias("current_cost")
    )
    return optimal_df.join(current_df, _MODEL).withColumn(
        "extra_savings", F.expr("current_cost - total_cost")
    )
