"""Unpivot a wide export to one row per cell for per-sensor statistics.

The unpivoted rows exist only between the scan and a partial aggregate in the same stage; they are
never shuffled or stored. The export is scanned in column slices. A columnar file is still read once
in total, but by more tasks, each with fewer column readers open.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.arrays import sensor_array_sql
from faultloom.runtime import create_small_table, repartition_if_small
from faultloom.settings import ID

# Sketch aggregates fall back to sort-based aggregation at 128 groups per task, so keep slices below that.
SLICE_WIDTH = 126
# Counts have no such limit, and wider slices open each file less often. Much wider rows cost more per cell.
COUNTING_SLICE_WIDTH = 500

# Position of the sentinel cell emitted for every unit, regardless of its readings, to count units.
UNIT_COUNT_POSITION = -1


def cells(
    units: DataFrame,
    sensors: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    tally: bool = False,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Unpivot to one row per non-missing ``value``, with the sensor's ``position`` in ``sensors``.

    If ``tally`` is set, emit an extra cell per unit at ``UNIT_COUNT_POSITION`` so the same pass can count units.
    """
    array_exprs = _slice_arrays(units, sensors, slice_width)
    if tally:
        array_exprs[UNIT_COUNT_POSITION] = f"concat(array(0D), {array_exprs.pop(0)})"
    return explode_non_missing(
        _scan_in_slices(units, _slice_projections(array_exprs, passthrough_cols)),
        "cells",
        "start",
        passthrough_cols,
    )


def explode_non_missing(
    df: DataFrame, array_sql: str, start_sql: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode ``array_sql``, dropping nulls and NaNs, with positions offset by ``start_sql``."""
    return (
        df.selectExpr(
            *passthrough_cols,
            f"{start_sql} AS start",
            f"posexplode_outer({array_sql}) AS (index, value)",
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .selectExpr(*passthrough_cols, "start + index AS position", "value")
    )


def sensor_table(spark: SparkSession, sensors: Sequence[str]) -> DataFrame:
    """Create a ``position`` to ``sensor`` lookup table. Its size is bounded by the schema's column count."""
    return create_small_table(spark, enumerate(sensors), "position int, sensor string")


def unit_readings(
    units: DataFrame,
    sensors: Sequence[str],
    passthrough_cols: Sequence[str],
    fill_values: Sequence[float] = (),
) -> DataFrame:
    """Select ``passthrough_cols``, which must include the id, and a ``readings`` array imputed with ``fill_values``."""
    return repartition_if_small(
        units.selectExpr(
            *passthrough_cols,
            f"{sensor_array_sql(sensors, units.columns, fill_values)} AS readings",
        ),
        ID,
    )


def group_readings(
    units: DataFrame,
    groups: Mapping[tuple[int, ...], Sequence[str]],
    key_names: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return one row per unit and sensor group, with the group's key columns and its values as ``readings``."""
    slices: list[list[str]] = []
    width = SLICE_WIDTH
    for key, sensors in groups.items() or [((0,) * len(key_names), [])]:
        if width >= SLICE_WIDTH:
            slices.append([])
            width = 0
        key_fields_sql = ", ".join(
            f"{value} AS {name}" for value, name in zip(key, key_names, strict=True)
        )
        slices[-1].append(
            f"struct({key_fields_sql}, {sensor_array_sql(sensors)} AS readings)"
        )
        width += len(sensors)
    nested_df = _scan_in_slices(
        units, ([*passthrough_cols, f"array({', '.join(s)}) AS parts"] for s in slices)
    )
    return nested_df.select(*passthrough_cols, F.inline_outer("parts")).filter(
        F.lit(bool(groups))
    )


def _slice_arrays(
    units: DataFrame, sensors: Sequence[str], slice_width: int
) -> dict[int, str]:
    slice_count = max(1, math.ceil(len(sensors) / slice_width))
    width = max(1, math.ceil(len(sensors) / slice_count))
    starts = range(0, slice_count * width, width)
    return {
        start: sensor_array_sql(sensors[start : start + width], units.columns)
        for start in starts
    }


def _slice_projections(
    array_exprs: Mapping[int, str], passthrough_cols: Sequence[str]
) -> list[list[str]]:
    return [
        [*passthrough_cols, f"{start} AS start", f"{sql} AS cells"]
        for start, sql in array_exprs.items()
    ]


def _scan_in_slices(
    units: DataFrame, projections: Iterable[Sequence[str]]
) -> DataFrame:
    # Use a single SQL statement so Spark analyses the union once instead of once per added slice.
    selects = (f"SELECT {', '.join(columns)} FROM" for columns in projections)
    escaped = (select.replace("{", "{{").replace("}", "}}") for select in selects)
    return units.sparkSession.sql(
        " UNION ALL ".join(f"{s} {{units}}" for s in escaped), units=units
    )
