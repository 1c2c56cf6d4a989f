"""Sensor counts, traffic and defect rates per station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.arrays import any_present
from faultloom.functions.layout import (
    Station,
    sensor_columns,
    sensors_by_line,
    sensors_by_station,
    with_station,
)
from faultloom.operators.cells import group_readings
from faultloom.runtime import create_small_table
from faultloom.settings import ID, LABEL

# Distinct counts are exact up to 2 ** 12 units and have a standard error of 1.6% above that.
SKETCH_BITS = 12


def stations_by_size(sensors: Sequence[str]) -> list[tuple[Station, int]]:
    """Return (station, sensor count) pairs by descending count, breaking ties by column order."""
    sizes = (
        (station, len(station_sensors))
        for station, station_sensors in sensors_by_station(sensors).items()
    )
    return sorted(sizes, key=lambda entry: -entry[1])


def station_layout(spark: SparkSession, sensors: Sequence[str]) -> DataFrame:
    """Return one row per station with its sensor count, its line's sensor count and its size rank."""
    line_sensors = sensors_by_line(sensors)
    rows = (
        (*station, size, len(line_sensors[station.line]), rank)
        for rank, (station, size) in enumerate(stations_by_size(sensors), 1)
    )
    schema = (
        "line int, station int, sensor_count int, line_sensor_count int, size_rank int"
    )
    return create_small_table(spark, rows, schema)


def station_traffic(units: DataFrame) -> DataFrame:
    """Compute each station's unit count, defect count, defect rate and lift over the overall defect rate."""
    stations = sensors_by_station(sensor_columns(units))
    visits = group_readings(units, stations, ["line", "station"], [LABEL])
    visits = visits.withColumn("visited", any_present("readings"))
    unit_count = F.count_if("visited")
    defect_count = F.count_if(F.col("visited") & (F.col(LABEL) == 1))
    defect_rate = F.try_divide(defect_count, unit_count)
    return visits.groupBy("line", "station").agg(
        unit_count.alias("units"),
        defect_count.alias("defects"),
        defect_rate.alias("defect_rate"),
        F.try_divide(defect_rate, F.avg(LABEL)).alias("lift"),
    )


def daily_throughput(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct units per station and day.

    The theta sketch keeps the smallest id hashes, so duplicates and row order do not affect the result.
    """
    valid_readings = with_station(readings.dropna(subset=[ID, "measured_at"]), "sensor")
    return valid_readings.groupBy(
        "line", "station", F.col("measured_at").cast("date").alias("day")
    ).agg(F.theta_sketch_estimate(F.theta_sketch_agg(ID, SKETCH_BITS)).alias("units"))
