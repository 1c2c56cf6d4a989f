"""Parse the plant layout from sensor names of the form ``l<line>_s<station>_f<number>``."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.settings import ID, LABEL

SENSOR_NAME = r"l([0-9]{1,9})_s([0-9]{1,9})_f[0-9]{1,9}"


class Station(NamedTuple):
    """A measuring station on a production line."""

    line: int
    number: int

    @property
    def name(self) -> str:
        """The column name prefix shared by the station's sensors."""
        return f"l{self.line}_s{self.number}"


def sensor_columns(df: DataFrame) -> list[str]:
    """Return the sensor column names (all but the id and label), in schema order."""
    return [name for name in df.columns if name not in (ID, LABEL)]


def parse_station(sensor: str) -> Station | None:
    """Parse the station from a sensor name, or return None if the name does not match the pattern."""
    match = re.fullmatch(SENSOR_NAME, sensor)
    return Station(int(match[1]), int(match[2])) if match else None


def sensors_by_station(sensors: Iterable[str]) -> dict[Station, list[str]]:
    """Group sensors by station, with stations in order of first appearance."""
    stations: dict[Station, list[str]] = {}
    for sensor in sensors:
        if station := parse_station(sensor):
            stations.setdefault(station, []).append(sensor)
    return stations


def sensors_by_line(sensors: Iterable[str]) -> dict[int, list[str]]:
    """Group sensors by production line, with lines in ascending order."""
    lines: dict[int, list[str]] = {}
    for station, station_sensors in sensors_by_station(sensors).items():
        lines.setdefault(station.line, []).extend(station_sensors)
    return dict(sorted(lines.items()))


def with_station(df: DataFrame, sensor_col: str) -> DataFrame:
    """Filter to rows with a valid sensor name in ``sensor_col`` and add ``line`` and ``station`` columns."""

    def parse_number(part: int) -> Column:
        return F.substr(
            F.split_part(sensor_col, F.lit("_"), F.lit(part)), F.lit(2)
        ).try_cast("int")

    valid_df = df.filter(F.col(sensor_col).rlike(rf"\A{SENSOR_NAME}\z"))
    return valid_df.withColumns({"line": parse_number(1), "station": parse_number(2)})
