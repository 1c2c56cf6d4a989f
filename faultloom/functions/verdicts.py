"""Convert defect probabilities into the predictions and labels shown to line operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultloom.settings import DEFAULT_THRESHOLD

# Display labels for defective and non-defective units.
FAULTY, SOUND = "HATALI", "SAGLAM"
# Lower probability bounds of the yellow and red risk bands.
YELLOW_FROM, RED_FROM = 0.35, 0.70
# Allowed range for user-supplied thresholds.
LOWEST_USER_THRESHOLD = 0.1
HIGHEST_USER_THRESHOLD = 0.9


def has_valid_probability() -> Column:
    """Return whether ``probability`` is in [0, 1]. Logs can also contain nulls, NaN and error codes."""
    return F.col("probability").between(0.0, 1.0)


def threshold_or_default(
    threshold: Column, default: float = DEFAULT_THRESHOLD
) -> Column:
    """Return ``threshold``, or ``default`` where it is null or NaN."""
    return F.coalesce(F.nanvl(threshold, F.lit(default)), F.lit(default))


def validate_threshold(threshold: float) -> float:
    """Return a user-supplied threshold, or raise ``ValueError`` if it is out of range."""
    if not LOWEST_USER_THRESHOLD <= threshold <= HIGHEST_USER_THRESHOLD:
        raise ValueError(
            f"A threshold must lie between {LOWEST_USER_THRESHOLD} and {HIGHEST_USER_THRESHOLD}, "
            f"not {threshold}."
        )
    return threshold


def prediction_at(threshold: Column | float) -> Column:
    """Return 1 if ``probability`` is at or above the threshold, else 0."""
    return (F.col("probability") >= threshold).cast("int")


def most_likely_class() -> Column:
    """Return 1 if ``probability`` is strictly above 0.5, else 0, matching the scoring service."""
    return (F.col("probability") > 0.5).cast("int")


def verdict(prediction: Column) -> Column:
    """Map a prediction to its display label."""
    return F.when(prediction == 1, FAULTY).when(prediction == 0, SOUND)


def verdict_counts() -> list[Column]:
    """Build aggregates that count the non-null, defective and non-defective values of ``prediction``."""
    return [
        F.count("prediction").alias("total"),
        F.count_if(F.col("prediction") == 1).alias("faulty"),
        F.count_if(F.col("prediction") == 0).alias("sound"),
    ]


def risk_score() -> Column:
    """Scale ``probability`` to a score from 0 to 100 that saturates at a probability of 2/3."""
    return F.least(F.col("probability") * 150, F.lit(100.0))


def confidence(threshold: Column | float) -> Column:
    """Return the distance between ``probability`` and the threshold, in percentage points."""
    return F.abs(F.col("probability") - threshold) * 100


def risk_band() -> Column:
    """Bucket ``probability`` into a green, yellow or red risk band."""
    probability = F.col("probability")
    return (
        F.when(probability < YELLOW_FROM, "green")
        .when(probability < RED_FROM, "yellow")
        .otherwise("red")
    )


def outcome(prediction: Column, actual: Column, unknown_label: str) -> Column:
    """Classify a prediction as 'tp', 'fp', 'fn' or 'tn', or as ``unknown_label`` if either input is null."""
    return (
        F.when(prediction.isNull() | actual.isNull(), unknown_label)
        .when(prediction == 1, F.when(actual == 1, "tp").otherwise("fp"))
        .otherwise(F.when(actual == 1, "fn").otherwise("tn"))
    )
