"""Threshold-based quality rules on a unit's row statistics, which an operator can check without a model."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.settings import ID

# Round statistics before comparing, so floating-point error cannot push them across a threshold.
DECIMALS = 9


class Factor(NamedTuple):
    """A statistic, its pass condition and the warning to report if the check fails."""

    statistic: str
    in_order: str
    warning: str


# The five factor checks.
FACTORS = {
    "row_mean": Factor("row_mean", "<= 0.25", "Readings run high."),
    "row_std": Factor("row_std", "<= 0.15", "Readings disagree."),
    "row_range": Factor("row_range", "<= 0.50", "Readings span a wide range."),
    "active_sensors": Factor("row_active", ">= 100", "Few sensors responded."),
    "filled_share": Factor(
        "try_divide(row_present, row_present + row_missing)", ">= 0.20", "Many gaps."
    ),
}


class RangeRule(NamedTuple):
    """A statistic and the conditions under which it is normal or risky."""

    statistic: str
    normal: str
    risky: str | None


# The documented normal and risky ranges of the row statistics.
RANGE_RULES = {
    "mean_class": RangeRule("row_mean", "BETWEEN 0.10 AND 0.25", "> 0.40"),
    "std_class": RangeRule("row_std", "BETWEEN 0.05 AND 0.15", "> 0.30"),
    "min_class": RangeRule("row_min", "= 0", None),
    "max_class": RangeRule("row_max", "BETWEEN 0.30 AND 0.50", "> 0.80"),
    "active_class": RangeRule("row_active", "> 100", "< 70"),
    "missing_class": RangeRule("missing_ratio", "BETWEEN 0.70 AND 0.80", "> 0.90"),
}


def _meets_condition(statistic: str, condition: str | None) -> Column:
    return F.expr(
        f"(round({statistic}, {DECIMALS}) {condition}) IS TRUE"
        if condition
        else "false"
    )


def check_factors(statistics_df: DataFrame) -> DataFrame:
    """Return one row per unit and factor, with its value, whether the check passed, and a warning if not."""
    checks = (
        F.struct(
            F.lit(factor).alias("factor"),
            F.expr(statistic).cast("double").alias("factor_value"),
            _meets_condition(statistic, condition).alias("ok"),
            F.lit(warning).alias("warning"),
        )
        for factor, (statistic, condition, warning) in FACTORS.items()
    )
    return statistics_df.select(ID, F.inline(F.array(*checks))).withColumn(
        "warning", F.when(~F.col("ok"), F.col("warning"))
    )


def classify_ranges(statistics_df: DataFrame) -> DataFrame:
    """Classify each unit's statistics as 'normal', 'risky' or 'other', and count the risky ones."""
    class_exprs = (
        F.when(_meets_condition(statistic, normal), "normal")
        .when(_meets_condition(statistic, risky), "risky")
        .when(F.col(statistic).isNotNull(), "other")
        .alias(name)
        for name, (statistic, normal, risky) in RANGE_RULES.items()
    )
    risky_count = sum(
        F.col(name).eqNullSafe("risky").cast("int") for name in RANGE_RULES
    )
    return statistics_df.select(ID, *class_exprs).withColumn("risky_count", risky_count)
