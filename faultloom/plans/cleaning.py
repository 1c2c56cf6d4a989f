"""Jobs that clean the raw exports by handling missing values and dropping redundant sensors."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.arrays import pack, present_count, quote
from faultloom.functions.layout import sensor_columns
from faultloom.operators.cleaning import (
    MIN_COMPLETE_ROWS,
    SensorSelection,
    select_sensors,
    drop_incomplete_units,
    completeness_by_chunk,
    loss_by_missing_count,
    available_sensors,
)
from faultloom.operators.correlation import (
    CORRELATION_THRESHOLD,
    find_correlated_pairs,
    find_redundant_sensors,
)
from faultloom.operators.distributions import sensor_medians
from faultloom.operators.missing import FOR_TRAINING, GapProfile
from faultloom.operators.recipes import FeatureRecipe
from faultloom.operators.sampling import ClassCounts
from faultloom.plans.inputs import kept_sensors
from faultloom.runtime import run_concurrently, create_small_table
from faultloom.settings import ID, LABEL
from faultloom.sources.store import OutputFolder
from faultloom.sources.tables import read_export, read_labelled, read_unlabelled

log = logging.getLogger(__name__)

CLEAN_UNLABELLED = "clean_unlabelled"
CLEAN_LABELLED = "clean_labelled"


def write_clean_unlabelled(
    units: DataFrame,
    output: OutputFolder,
    min_complete_rows: int | None = MIN_COMPLETE_ROWS,
) -> SensorSelection:
    """Select sensors from an unlabelled export, drop incomplete units and write the result as CSV."""
    profile = GapProfile.of(units, sensor_columns(units))
    selection = select_sensors(units, profile, min_complete_rows)
    observation = Observation()
    clean_df = drop_incomplete_units(units, selection.sensors).observe(
        observation, F.count("*").alias("rows_kept")
    )
    output.table(CLEAN_UNLABELLED, "csv").replace(clean_df)
    metrics = {"rows_read": profile.units, **observation.get, **selection._asdict()}
    output.report(
        f"{CLEAN_UNLABELLED}_report",
        metrics | {"never_missing": profile.never_missing()},
    )
    return selection


def write_clean_labelled(units: DataFrame, output: OutputFolder) -> DataFrame:
    """Restrict a labelled export to the saved clean unlabelled table's sensors and write complete units as CSV."""
    unlabelled_df = read_export(
        output.spark, output.child(CLEAN_UNLABELLED), parse_once=False
    )
    clean_df = drop_incomplete_units(
        units, available_sensors(sensor_columns(unlabelled_df), units)
    )
    observation = Observation()
    table = output.table(CLEAN_LABELLED, "csv")
    # Count input rows from file footers; observing them would prevent predicate pushdown.
    observed_df = clean_df.observe(observation, *ClassCounts.aggregates())
    rows_read, _ = run_concurrently(
        output.spark, units.count, lambda: table.replace(observed_df)
    )
    counts = ClassCounts(**observation.get)
    if not any(counts):
        log.warning(
            "None of the %d labelled units has all of the kept sensors.", rows_read
        )
    metrics = {"rows_read": rows_read, "rows_kept": sum(counts), **counts.summary()}
    output.report(f"{CLEAN_LABELLED}_report", metrics)
    return clean_df


def clean_test_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the unlabelled units with no missing values in the selected sensors.

    Uses all sensors if enough units are complete; otherwise uses only sensors with a low missing rate.
    """
    units = read_unlabelled(spark, data_dir)
    strategy, sensors = write_clean_unlabelled(units, OutputFolder(spark, output_dir))
    return drop_incomplete_units(units, sensors).select(
        ID,
        F.lit(strategy).alias("strategy"),
        F.lit(len(sensors)).alias("sensor_count"),
        pack(sensors).alias("readings"),
    )


def clean_train_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the labelled units with values for all sensors that have a low missing rate in the unlabelled data.

    A model trained on these units depends only on sensors that are available at inference time.
    """
    output = OutputFolder(spark, output_dir)
    write_clean_unlabelled(
        read_unlabelled(spark, data_dir), output, min_complete_rows=None
    )
    clean_df = write_clean_labelled(read_labelled(spark, data_dir), output)
    return clean_df.select(ID, LABEL, pack(sensor_columns(clean_df)).alias("readings"))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units and defects dropped by cleaning, grouped by how many selected sensors are missing."""
    units = read_labelled(spark, data_dir)
    return loss_by_missing_count(units, kept_sensors(spark, data_dir, units))


def chunk_completeness_report(
    spark: SparkSession, data_dir: str, chunk_rows: int = 50_000
) -> DataFrame:
    """Count total and complete units per chunk of the labelled export to show where data is lost."""
    units = read_labelled(spark, data_dir)
    return completeness_by_chunk(
        units, kept_sensors(spark, data_dir, units), chunk_rows
    )


def median_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop nearly empty sensors from the labelled units and impute remaining missing values with exact medians.

    Pass the ``medians`` report to ``FeatureRecipe.median_filled`` to apply the same imputation to other tables.
    """
    units = read_labelled(spark, data_dir)
    medians = sensor_medians(units, sensor_columns(units), FOR_TRAINING)
    OutputFolder(spark, output_dir).report("medians", medians)
    recipe = FeatureRecipe.median_filled(medians)
    missing_count = len(medians) - present_count("readings")
    return recipe.pack(units).select(
        ID,
        LABEL,
        missing_count.alias("filled_count"),
        recipe.vector().alias("readings"),
    )


def prune_correlated_sensors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Report which sensors are highly correlated with an earlier one and write ``pruned_units`` without them."""
    units = read_labelled(spark, data_dir)
    sensors = sensor_columns(units)
    duplicate_of = find_redundant_sensors(
        find_correlated_pairs(units, sensors, limit), sensors
    )
    retained_columns = (
        quote(sensor) for sensor, original in duplicate_of.items() if original is None
    )
    OutputFolder(spark, output_dir).table("pruned_units").replace(
        units.selectExpr(ID, *retained_columns, LABEL)
    )
    rows = (
        (sensor, original is None, original)
        for sensor, original in duplicate_of.items()
    )
    return create_small_table(
        spark, rows, "sensor string, kept boolean, duplicate_of string"
    )
