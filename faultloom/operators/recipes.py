"""Feature recipes that transform a unit's readings into a model's feature vector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.functions.arrays import (
    INFINITY,
    double_array,
    is_finite,
    has_no_missing,
    pack,
    select_elements_sql,
)
from faultloom.functions.layout import sensor_columns, sensors_by_station
from faultloom.operators.cells import COUNTING_SLICE_WIDTH, unit_readings
from faultloom.operators.features import (
    LINE_STATISTICS,
    ROW_FEATURES,
    ROW_STATISTICS,
    multi_sensor_lines,
    with_group_statistics,
    with_row_statistics,
)
from faultloom.operators.missing import FOR_TUNING, GapProfile, MissingRateRule
from faultloom.runtime import small_read_batches, stage
from faultloom.settings import FILL_VALUE, ID, LABEL


@dataclass(frozen=True)
class FeatureRecipe:
    """Specification for building model features from a unit's readings, shared by training and serving.

    ``features`` lists the model inputs in order: sensors, row statistics, ``missing_count``,
    ``missing_ratio``, and line or station statistics such as ``l0_std`` or ``l0_s3_mean``. All
    statistics are computed over ``sensors`` before imputation. Missing inputs, and infinite ones if
    ``fill_infinite``, are then imputed from ``fill``: one value for all, one per feature, or empty to skip.
    """

    sensors: tuple[str, ...]
    features: tuple[str, ...]
    fill: tuple[float, ...] = (0.0,)
    fill_infinite: bool = False

    @classmethod
    def serving(cls, features: Sequence[str]) -> "FeatureRecipe":
        """Create a recipe for the listed sensors and row features, filling missing values with 0."""
        return cls(
            tuple(name for name in features if name not in ROW_FEATURES),
            tuple(features),
        )

    @classmethod
    def with_row_features(cls, sensors: Sequence[str]) -> "FeatureRecipe":
        """Create the serving recipe for the sensors and all six row features."""
        return cls.serving([*sensors, *ROW_FEATURES])

    @classmethod
    def marked(
        cls, sensors: Sequence[str], features: Sequence[str] | None = None
    ) -> "FeatureRecipe":
        """Create a recipe that fills missing and infinite features (by default the sensors) with a sentinel."""
        return cls(
            tuple(sensors),
            tuple(sensors if features is None else features),
            (FILL_VALUE,),
            True,
        )

    @classmethod
    def median_filled(cls, medians: Mapping[str, float]) -> "FeatureRecipe":
        """Create a recipe that imputes missing sensor values with the given medians."""
        return cls(tuple(medians), tuple(medians), tuple(medians.values()))

    def apply(
        self, units: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the id, the label if present, ``passthrough_cols`` and the ``features`` vector."""
        if (
            self.features == self.sensors
            and len(self.fill) == len(self.sensors)
            and not self.fill_infinite
        ):
            # Per-column fills use code generation, whereas Spark interprets a lambda over the packed array.
            return self.pack(units, passthrough_cols, self.fill).withColumnRenamed(
                "readings", "features"
            )
        return self.from_readings(self.pack(units, passthrough_cols))

    def from_readings(self, packed_df: DataFrame) -> DataFrame:
        """Replace ``readings``, packed in the order of ``sensors``, with ``features``."""
        passthrough_cols = [name for name in packed_df.columns if name != "readings"]
        derived_df = (
            packed_df
            if set(self.features) <= set(self.sensors)
            else self.derive(packed_df)
        )
        return derived_df.select(*passthrough_cols, self.vector().alias("features"))

    def pack(
        self,
        units: DataFrame,
        passthrough_cols: Sequence[str] = (),
        fill: Sequence[float] = (),
    ) -> DataFrame:
        """Project an export to its keys, ``passthrough_cols`` and ``readings``; absent sensors count as missing."""
        keys = [name for name in (ID, LABEL) if name in units.columns]
        return unit_readings(units, self.sensors, [*keys, *passthrough_cols], fill)

    def derive(self, packed_df: DataFrame) -> DataFrame:
        """Add the row statistics, and the line and station statistics listed in ``features``."""
        return with_group_statistics(
            with_row_statistics(packed_df), self.sensors, self.features
        )

    def vector(self) -> Column:
        """Assemble the ordered, imputed feature vector from ``readings`` and the columns that ``derive`` adds."""
        sensor_index = {sensor: index for index, sensor in enumerate(self.sensors)}
        segments = []
        for are_sensors, names in groupby(self.features, key=sensor_index.__contains__):
            if are_sensors:
                segments.append(
                    F.expr(
                        select_elements_sql(
                            "readings", [sensor_index[name] for name in names]
                        )
                    )
                )
            else:
                segments.append(pack(list(names)))
        values = F.concat(*segments or [double_array([])])
        fill_values = double_array(self.fill)

        def impute(value: Column, index: Column) -> Column:
            is_valid = is_finite(value) if self.fill_infinite else value <= INFINITY
            return F.when(is_valid, value).otherwise(
                F.get(fill_values, index if len(self.fill) > 1 else 0)
            )

        if not self.fill:
            return values
        imputed = F.transform(values, impute)
        # Sentinel and median fills are used for sparse sensors, where a fast path for complete rows would not pay off.
        if self.fill_infinite or len(self.fill) > 1:
            return imputed
        return F.when(has_no_missing(values), values).otherwise(imputed)


def sentinel_filled_recipe(
    units: DataFrame, rule: MissingRateRule = FOR_TUNING
) -> FeatureRecipe:
    """Create a recipe for the sensors that pass ``rule``, filling missing and infinite values with a sentinel."""
    return FeatureRecipe.marked(GapProfile.of(units, sensor_columns(units)).kept(rule))


def station_recipe(sensors: Sequence[str], num_stations: int = 10) -> FeatureRecipe:
    """Create a recipe for the sensors, their row statistics and the means of the lowest-numbered stations."""
    mean_cols = (
        f"{station.name}_mean"
        for station in sorted(sensors_by_station(sensors))[:num_stations]
    )
    return FeatureRecipe(tuple(sensors), (*sensors, *ROW_STATISTICS, *mean_cols))


class EngineeredFeatures(NamedTuple):
    """Examples with all usable sensor, row and line features, their recipe and the dropped feature names."""

    examples: DataFrame
    recipe: FeatureRecipe
    dropped: list[str]

    def summary(self) -> dict:
        """Return the metadata needed to reproduce the feature matrix, for reporting."""
        return {
            "features": self.recipe.features,
            "dropped": self.dropped,
            "fill_value": FILL_VALUE,
        }


def engineer_features(
    units: DataFrame, rule: MissingRateRule = FOR_TUNING
) -> EngineeredFeatures:
    """Add row and line features, drop nearly empty columns and fill missing and infinite values with a sentinel.

    ``rule`` is applied to sensors first and derived features afterwards, so the latter are computed only once.
    """
    sensors = sensor_columns(units)
    derived = [*ROW_STATISTICS, "missing_count", "missing_ratio", "row_nonzero"]
    derived += [
        f"l{line}_{name}"
        for line in multi_sensor_lines(sensors)
        for name in LINE_STATISTICS
    ]
    # Both passes read hundreds of columns at once, and a task holds a batch of each in memory.
    with small_read_batches(units.sparkSession):
        selected = GapProfile.of(units, sensors, COUNTING_SLICE_WIDTH).kept(rule)
        candidates = (*selected, *derived)
        unfilled_df = stage(
            FeatureRecipe(tuple(sensors), candidates, fill=()).apply(units)
        )

    derived_sql = select_elements_sql("features", range(len(selected), len(candidates)))
    selected += GapProfile.of_vectors(unfilled_df, derived_sql, derived).kept(rule)
    packed_df = unfilled_df.withColumnRenamed("features", "readings")
    return EngineeredFeatures(
        FeatureRecipe.marked(candidates, selected).from_readings(packed_df),
        FeatureRecipe.marked(sensors, selected),
        [name for name in (*sensors, *derived) if name not in selected],
    )
