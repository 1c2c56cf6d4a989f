"""Helpers for loading the cleaned labelled dataset shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from faultloom.operators.cleaning import (
    drop_incomplete_units,
    available_sensors,
    low_missing_sensors,
)
from faultloom.sources.tables import read_labelled, read_unlabelled


def kept_sensors(spark: SparkSession, data_dir: str, units_df: DataFrame) -> list[str]:
    """Return the sensors in ``units_df`` that have a low missing rate in the unlabelled export."""
    return available_sensors(
        low_missing_sensors(read_unlabelled(spark, data_dir)), units_df
    )


def read_clean_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled units, select the retained sensors and drop rows missing any of them."""
    units_df = read_labelled(spark, data_dir)
    return drop_incomplete_units(units_df, kept_sensors(spark, data_dir, units_df))
