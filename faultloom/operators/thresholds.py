"""Apply, evaluate and tune classification thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.functions.metrics import confusion_counts, quality
from faultloom.functions.verdicts import prediction_at, threshold_or_default
from faultloom.settings import LABEL, THRESHOLD_GRID
from faultloom.sources.files import input_bytes

# A few models produce most scores, so joins on model_id are skewed. Broadcast configs within these limits.
MAX_CONFIG_BYTES = 16 * 2**20
MAX_CONFIG_FILES = 1_000


def with_model_threshold(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Add each row's model ``threshold``, using the default if the model has no threshold or no config."""
    thresholds = configs.select("model_id", "threshold")
    if input_bytes(configs, MAX_CONFIG_FILES) <= MAX_CONFIG_BYTES:
        thresholds = F.broadcast(thresholds)
    return df.join(thresholds, "model_id", "left").withColumn(
        "threshold", threshold_or_default(F.col("threshold"))
    )


def with_prediction(scores: DataFrame, configs: DataFrame) -> DataFrame:
    """Add the model's ``threshold`` and the resulting ``prediction`` to each score."""
    scores_with_threshold = with_model_threshold(scores, configs)
    return scores_with_threshold.withColumn(
        "prediction", prediction_at(F.col("threshold"))
    )


def confusion(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group from the ``prediction`` column."""
    counts = predictions.groupBy(*keys).agg(*confusion_counts(F.col("prediction") == 1))
    return counts.withColumns(quality())


def sweep_thresholds(
    scores: DataFrame, keys: Sequence[str], thresholds: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group at each threshold.

    All thresholds are evaluated in a single aggregation to avoid duplicating score rows per threshold.
    """
    count_exprs = (
        f"""struct({value} AS threshold,
            count_if({LABEL} = 0 AND probability >= {value}) AS fp,
            count_if({LABEL} = 1 AND probability >= {value}) AS tp)"""
        for value in (f"double('{float(threshold)!r}')" for threshold in thresholds)
    )
    counts = scores.groupBy(*keys).agg(
        F.expr(f"array({', '.join(count_exprs)})").alias("flagged"),
        F.count_if(F.col(LABEL) == 0).alias("good"),
        F.count_if(F.col(LABEL) == 1).alias("defects"),
    )
    return (
        counts.select(*keys, "good", "defects", F.inline_outer("flagged"))
        .selectExpr(
            *keys, "threshold", "good - fp AS tn", "fp", "defects - tp AS fn", "tp"
        )
        .withColumns(quality())
    )


def min_by_loss(loss: Column, *columns: str) -> Column:
    """Build an aggregate selecting ``threshold`` and ``columns`` at minimum loss; ties use the lowest threshold."""
    return F.min(F.struct(loss.alias("_loss"), "threshold", *columns)).dropFields(
        "_loss"
    )


def find_best_threshold(
    points: DataFrame, keys: Sequence[str], loss: Column, *columns: str
) -> DataFrame:
    """Return the ``threshold`` that minimizes the loss for each group, with the corresponding ``columns``."""
    return (
        points.groupBy(*keys)
        .agg(min_by_loss(loss, *columns).alias("best"))
        .select(*keys, "best.*")
    )
