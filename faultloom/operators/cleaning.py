"""Filter sensors and units to remove missing values, and measure the resulting data loss."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.functions.arrays import sensor_array_sql, present_count, quote
from faultloom.functions.layout import sensor_columns
from faultloom.operators.missing import FOR_CLEANING, GapProfile
from faultloom.operators.ordering import with_row_number
from faultloom.settings import ID, LABEL

MIN_COMPLETE_ROWS = 100


class SensorSelection(NamedTuple):
    """The sensors retained by cleaning and the name of the strategy that selected them."""

    strategy: str
    sensors: list[str]


def low_missing_sensors(units: DataFrame) -> list[str]:
    """Return the sensors with a missing rate below 50%."""
    return GapProfile.of(units, sensor_columns(units)).kept(FOR_CLEANING)


def available_sensors(sensors: Sequence[str], units: DataFrame) -> list[str]:
    """Return the ``sensors`` that exist in ``units``, preserving their order."""
    available = set(sensor_columns(units))
    return [sensor for sensor in sensors if sensor in available]


def missing_sensor_count(sensors: Sequence[str]) -> Column:
    """Count the missing values across ``sensors`` for each unit."""
    return len(sensors) - present_count(sensor_array_sql(sensors))


def drop_incomplete_units(units: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Drop units missing any of ``sensors``, keeping the id, those sensors and the label if present."""
    quoted_cols = [quote(sensor) for sensor in sensors]
    projected_df = units.selectExpr(
        ID, *quoted_cols, *([LABEL] if LABEL in units.columns else [])
    )
    return projected_df.dropna(subset=quoted_cols) if quoted_cols else projected_df


def count_complete_rows(units: DataFrame, profile: GapProfile) -> int:
    """Count rows with no missing values. Scans only incomplete columns, and only if complete rows are possible."""
    if profile.most_complete_rows() == 0:
        return 0
    return drop_incomplete_units(
        units,
        [name for name, missing_count in profile.missing.items() if missing_count],
    ).count()


def select_sensors(
    units: DataFrame,
    profile: GapProfile,
    min_complete_rows: int | None = MIN_COMPLETE_ROWS,
) -> SensorSelection:
    """Select all sensors if ``min_complete_rows`` is set and met; otherwise select those with a low missing rate."""
    if (
        min_complete_rows is not None
        and profile.most_complete_rows() >= min_complete_rows
        and count_complete_rows(units, profile) >= min_complete_rows
    ):
        return SensorSelection("all_sensors", list(profile.missing))
    return SensorSelection("low_missing", profile.kept(FOR_CLEANING))


def loss_by_missing_count(units: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Count units and defects by number of missing sensors, with cumulative totals."""
    counts = units.select(missing_sensor_count(sensors).alias("gaps"), LABEL).groupBy(
        "gaps"
    )
    counts = counts.agg(
        F.count("*").alias("units"), F.count_if(F.col(LABEL) == 1).alias("defects")
    )
    # An unpartitioned window is safe here: the row count is bounded by the number of sensors.
    cumulative_window = Window.orderBy("gaps")
    return counts.withColumns(
        {
            "defect_rate": F.col("defects") / F.col("units"),
            "units_up_to": F.sum("units").over(cumulative_window),
            "defects_up_to": F.sum("defects").over(cumulative_window),
        }
    )


def completeness_by_chunk(
    units: DataFrame, sensors: Sequence[str], chunk_size: int
) -> DataFrame:
    """Count total and complete rows for each chunk of ``chunk_size`` units in id order."""
    flagged_df = units.select(ID, (missing_sensor_count(sensors) == 0).alias("clean"))
    return (
        with_row_number(flagged_df, ID, "position")
        .groupBy(F.expr(f"(position - 1) div {int(chunk_size)} + 1").alias("chunk_no"))
        .agg(
            F.min(ID).alias("first_id"),
            F.max(ID).alias("last_id"),
            F.count("*").alias("row_count"),
            F.count_if("clean").alias("clean_rows"),
        )
    )
