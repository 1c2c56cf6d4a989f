"""Feature engineering and rule check jobs over per-unit sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.arrays import pack, array_to_columns
from faultloom.models.registry import ModelRegistry
from faultloom.operators.features import (
    ROW_FEATURES,
    cumulative_statistics,
    line_statistics,
    station_mean_columns,
    station_means,
    unit_statistics,
)
from faultloom.operators.recipes import engineer_features
from faultloom.operators.rules import check_factors, classify_ranges
from faultloom.plans.inputs import read_clean_labelled
from faultloom.settings import ID, LABEL
from faultloom.sources.store import OutputFolder
from faultloom.sources.tables import read_labelled, read_unlabelled


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row statistics and missing-value counts across all sensors for each labelled unit."""
    stats_df = unit_statistics(read_labelled(spark, data_dir))
    return stats_df.select(ID, *ROW_FEATURES, "missing_count", "missing_ratio")


def row_features_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative row features (each includes the earlier ones) and their training-serving skew."""
    return cumulative_statistics(read_clean_labelled(spark, data_dir))


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per labelled unit and production line."""
    return line_statistics(read_labelled(spark, data_dir))


def station_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean readings in long format, with one row per labelled unit and visited station."""
    return station_means(read_labelled(spark, data_dir))


def station_mean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled unit's mean readings with one column per station, for joining to a feature set."""
    return station_mean_columns(read_labelled(spark, data_dir))


def engineered_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training matrix of sensor, row and line features, with a sentinel for missing or infinite values.

    Writes ``engineered_features`` with one column per feature, and the ``feature_list`` report.
    """
    output = OutputFolder(spark, output_dir)
    engineered = engineer_features(read_labelled(spark, data_dir))
    wide_df = array_to_columns(
        engineered.examples, F.col("features"), engineered.recipe.features, [ID, LABEL]
    )
    table = output.table("engineered_features")
    table.replace(wide_df)
    output.report("feature_list", engineered.summary())
    return table.read().select(
        ID, LABEL, pack(engineered.recipe.features).alias("features")
    )


def prepare_scoring_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Transform the unlabelled units into the ordered feature arrays that the live model expects."""
    return (
        ModelRegistry(spark, model_dir or data_dir)
        .live_recipe()
        .apply(read_unlabelled(spark, data_dir))
    )


def factor_checks(
    spark: SparkSession, data_dir: str, warnings: bool = False
) -> DataFrame:
    """Evaluate five quality rules for each unlabelled unit, optionally including warning messages."""
    checks_df = check_factors(unit_statistics(read_unlabelled(spark, data_dir)))
    return checks_df if warnings else checks_df.drop("warning")


def normal_range_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled unit's statistics against their normal and risky ranges."""
    return classify_ranges(unit_statistics(read_unlabelled(spark, data_dir)))
