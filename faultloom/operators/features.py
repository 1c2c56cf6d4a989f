"""Row-wise statistics over a unit's sensors: overall, per line and per station."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultloom.functions.arrays import (
    any_present,
    has_no_missing,
    select_elements_sql,
    present_sql,
    quote,
)
from faultloom.functions.layout import (
    sensor_columns,
    sensors_by_line,
    sensors_by_station,
)
from faultloom.operators.cells import group_readings, unit_readings
from faultloom.runtime import repartition_if_small
from faultloom.settings import ID

ROW_STATISTICS = ("row_mean", "row_std", "row_min", "row_max", "row_range")
ROW_FEATURES = (*ROW_STATISTICS, "row_nonzero")
LINE_STATISTICS = ("mean", "std", "missing", "nonzero")

# Derived values this close to 0 are rounding noise and count as 0.
ZERO_TOLERANCE = 1e-12


def _finite_or_null(value_sql: str) -> str:
    """Return SQL that nulls a non-finite value, evaluating it once: ``x % inf`` equals x only for finite x."""
    return f"nanvl(({value_sql}) % double('inf'), NULL)"


# SQL templates for a sensor group's statistics, given its non-missing {values}, their {mean} and its {width}.
_MEAN = _finite_or_null(
    "try_divide(aggregate({values}, 0D, (total, x) -> total + x), size({values}))"
)
# Keep the mean outside the lambdas; inside, a pushed-down filter would recompute it for every element.
_DEVIATIONS = (
    "zip_with({values}, array_repeat({mean}, size({values})), (x, mean) -> x - mean)"
)
_SUM_OF_SQUARES = _finite_or_null(
    f"aggregate({_DEVIATIONS}, 0D, (total, x) -> total + x * x)"
)
_STATISTICS = {
    "mean": "{mean}",
    "std": f"if(size({{values}}) > 1, sqrt({_SUM_OF_SQUARES} / (size({{values}}) - 1)), NULL)",
    "min": _finite_or_null("array_min({values})"),
    "max": _finite_or_null("array_max({values})"),
    "range": _finite_or_null("array_max({values}) - array_min({values})"),
    "present": "size({values})",
    "missing": "{width} - size({values})",
    "active": "size(array_remove({values}, 0D))",
    "nonzero": "{width} - size({values}) + size(array_remove({values}, 0D))",
}


def with_statistics(
    df: DataFrame, groups: Mapping[str, str], output_cols: Collection[str] | None = None
) -> DataFrame:
    """Add all ``<group>_<statistic>`` columns, or only ``output_cols``; ``groups`` maps names to SQL arrays.

    ``mean``, ``std`` (sample), ``min``, ``max`` and ``range`` ignore missing values and are null
    if undefined or not finite. ``present`` and ``missing`` count sensors, ``active`` counts non-missing
    values other than 0, and ``nonzero`` is ``active`` plus ``missing``. The non-missing values and
    their mean are computed in separate projections to avoid re-evaluating them for each use.
    """
    array_exprs, mean_exprs, statistics = [], [], {}
    for group, readings in groups.items():
        temp_cols = {part: f"_{group}_{part}" for part in ("values", "width", "mean")}
        non_missing = F.expr(present_sql(readings))
        if readings in df.columns:
            non_missing = F.when(
                has_no_missing(F.col(readings)), F.col(readings)
            ).otherwise(non_missing)
        array_exprs.append(non_missing.alias(temp_cols["values"]))
        array_exprs.append(F.expr(f"size({readings}) AS {temp_cols['width']}"))
        mean_exprs.append(f"{_MEAN.format(**temp_cols)} AS {temp_cols['mean']}")
        statistics |= {
            f"{group}_{name}": sql.format(**temp_cols)
            for name, sql in _STATISTICS.items()
        }
    output_exprs = [
        f"{sql} AS {name}"
        for name, sql in statistics.items()
        if output_cols is None or name in output_cols
    ]
    passthrough_cols = (quote(name) for name in df.columns if name not in statistics)
    return (
        df.select("*", *array_exprs)
        .selectExpr("*", *mean_exprs)
        .selectExpr(*passthrough_cols, *output_exprs)
    )


def with_row_statistics(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Add the ``row_*`` statistics of an array, plus ``missing_count`` and ``missing_ratio``."""
    missing_ratio = F.expr("try_divide(row_missing, row_missing + row_present)")
    return with_statistics(df, {"row": readings}).withColumns(
        {"missing_count": F.col("row_missing"), "missing_ratio": missing_ratio}
    )


def with_group_statistics(
    packed_df: DataFrame, sensors: Sequence[str], output_cols: Collection[str]
) -> DataFrame:
    """Add the line and station statistics named in ``output_cols``, such as ``l0_s3_mean``."""
    sensor_index = {sensor: index for index, sensor in enumerate(sensors)}
    group_sensors = {
        f"l{line}": names for line, names in sensors_by_line(sensors).items()
    }
    group_sensors |= {
        station.name: names for station, names in sensors_by_station(sensors).items()
    }
    prefixes = {
        name.rpartition("_")[0] for name in output_cols if name not in sensor_index
    }
    groups = {
        group: select_elements_sql("readings", [sensor_index[name] for name in names])
        for group, names in group_sensors.items()
        if group in prefixes
    }
    if not groups:
        return packed_df
    # Project each group's readings into a column so they are extracted once rather than once per expression.
    temp_cols = {group: f"_{group}_readings" for group in groups}
    projected_df = packed_df.selectExpr(
        "*", *(f"{groups[group]} AS {column}" for group, column in temp_cols.items())
    )
    return with_statistics(projected_df, temp_cols, set(output_cols)).drop(
        *temp_cols.values()
    )


def unit_statistics(units: DataFrame) -> DataFrame:
    """Return each unit's id and row statistics over all sensors of an export."""
    return with_row_statistics(unit_readings(units, sensor_columns(units), [ID])).drop(
        "readings"
    )


def cumulative_statistics(clean_df: DataFrame) -> DataFrame:
    """Compute row features of units with no missing values, including each feature in the input to the next.

    This reproduces a script that assigns the features to its table one after another. Appending the
    mean leaves the sum of squared deviations unchanged, so all can be derived from the base statistics.
    ``std_skew`` is the difference between the resulting ``row_std`` and the one used in serving.
    """
    count = F.col("row_present")
    mean = F.col("row_mean")
    base_std = F.col("row_std")
    std = base_std * F.sqrt(F.try_divide(count - 1, count))
    minimum = F.least("row_min", mean, std)
    maximum = F.greatest("row_max", mean, std)
    features = dict(
        zip(
            ROW_STATISTICS,
            (mean, std, minimum, maximum, maximum - minimum),
            strict=True,
        )
    )
    extra_nonzero = sum(
        (F.abs(value) > ZERO_TOLERANCE).cast("int") for value in features.values()
    )
    features |= {
        "row_nonzero": F.col("row_nonzero") + extra_nonzero,
        "std_skew": std - base_std,
    }
    return unit_statistics(clean_df).select(
        ID,
        *(
            F.when(base_std.isNotNull(), value).alias(name)
            for name, value in features.items()
        ),
    )


def multi_sensor_lines(sensors: Sequence[str]) -> dict[int, list[str]]:
    """Map each line with multiple sensors to its sensors; only these lines get their own statistics."""
    return {
        line: names
        for line, names in sensors_by_line(sensors).items()
        if len(names) > 1
    }


def line_statistics(units: DataFrame) -> DataFrame:
    """Return one row of statistics per unit and multi-sensor line."""
    lines = {
        (line,): names
        for line, names in multi_sensor_lines(sensor_columns(units)).items()
    }
    per_line_df = repartition_if_small(group_readings(units, lines, ["line"], [ID]), ID)
    return with_statistics(per_line_df, {"line": "readings"}).select(
        ID, "line", *(f"line_{name}" for name in LINE_STATISTICS)
    )


def station_means(units: DataFrame) -> DataFrame:
    """Return one row per unit and visited station, with the count and mean of its non-missing readings."""
    stations = sensors_by_station(sensor_columns(units))
    per_station_df = group_readings(units, stations, ["line", "station"], [ID])
    visits_df = per_station_df.filter(any_present("readings"))
    return with_statistics(visits_df, {"station": "readings"}).selectExpr(
        ID, "line", "station", "station_present AS present_count", "station_mean"
    )


def station_mean_columns(units: DataFrame) -> DataFrame:
    """Return one row per unit with a ``l<line>_s<station>_mean`` column per station, null if unvisited."""
    sensors = sensor_columns(units)
    mean_cols = [
        f"{station.name}_mean" for station in sorted(sensors_by_station(sensors))
    ]
    return with_group_statistics(
        unit_readings(units, sensors, [ID]), sensors, mean_cols
    ).select(ID, *mean_cols)
