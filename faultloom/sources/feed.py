"""Validate the live feed of sensor readings and aggregate it into one row per unit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultloom.functions.arrays import is_missing, names_at
from faultloom.operators.cells import sensor_table
from faultloom.operators.ordering import get_latest_records
from faultloom.settings import ID
from faultloom.sources.store import KeyedTable

# Maps each reading field to its array column in the aggregated unit row.
_ARRAY_COLUMNS = {
    "sensor": "sensors",
    "reading": "readings",
    "measured_at": "measuring_times",
    "reading_id": "reading_ids",
}


def get_invalid_readings(readings_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return the readings that fail validation, with the rejection ``reason``."""
    return (
        _validate_readings(readings_df, sensors)
        .filter("reason IS NOT NULL")
        .select(*readings_df.columns, "reason")
    )


def aggregate_latest_readings(
    readings_df: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Return each unit's latest valid reading per sensor, as parallel arrays in the order of ``sensors``.

    Rows are first deduplicated map-side by unit and sensor, so even a frequently measured unit
    contributes at most one entry per sensor to its group.
    """
    fields = ("measured_at", "reading_id", "reading")
    valid_df = (
        _validate_readings(readings_df, sensors)
        .filter("reason IS NULL")
        .select(ID, "position", *fields)
    )
    units = (
        get_latest_records(valid_df, [ID, "position"], ["measured_at", "reading_id"])
        .groupBy(ID)
        .agg(F.sort_array(F.collect_list(F.struct("position", *fields))).alias("cells"))
    )
    return units.select(
        ID,
        F.col("cells.position").alias("positions"),
        names_at(sensors, F.col("cells.position")).alias("sensors"),
        *(F.col(f"cells.{name}").alias(_ARRAY_COLUMNS[name]) for name in fields),
    )


def merge_latest_readings(
    units_table: KeyedTable, batch_df: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Merge a batch with the stored readings of the same units, keeping the latest per unit and sensor."""
    readings_df = batch_df.select(ID, *_ARRAY_COLUMNS)
    if units_table.exists():
        exploded_readings = F.inline(F.arrays_zip(*_ARRAY_COLUMNS.values())).alias(
            *_ARRAY_COLUMNS
        )
        readings_df = readings_df.unionByName(
            units_table.lookup(batch_df).select(ID, exploded_readings)
        )
    return aggregate_latest_readings(readings_df, sensors)


def _validate_readings(readings_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add the sensor's ``position`` and a rejection ``reason``, which is null for valid readings."""
    reason = (
        F.when(F.col(ID).isNull(), "no_unit")
        .when(F.col("measured_at").isNull(), "no_time")
        .when(is_missing(F.col("reading")), "no_reading")
        .when(F.col("position").isNull(), "unknown_sensor")
    )
    # Safe to broadcast: the lookup table has only one row per sensor column.
    sensor_lookup_df = F.broadcast(sensor_table(readings_df.sparkSession, sensors))
    return readings_df.join(sensor_lookup_df, "sensor", "left").withColumn(
        "reason", reason
    )
