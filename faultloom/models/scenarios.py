"""What-if analysis: build model inputs with a unit's row-level features overridden."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.operators.features import ROW_FEATURES
from faultloom.operators.recipes import FeatureRecipe
from faultloom.operators.sampling import uniform
from faultloom.settings import ID, SEED

ACTUAL = "actual"
_SCENARIO_FEATURES = (*ROW_FEATURES, "missing_ratio")


class ScenarioProfile(NamedTuple):
    """Row-level feature overrides applied to every unit. If ``missing_ratio`` is None, units keep their own value."""

    row_mean: float
    row_std: float
    row_min: float
    row_max: float
    row_nonzero: int
    missing_ratio: float | None = None

    @property
    def row_range(self) -> float:
        """The difference between the maximum and minimum reading."""
        return self.row_max - self.row_min


# Built-in scenarios.
SCENARIOS = {
    "normal": ScenarioProfile(0.15, 0.08, 0.0, 0.40, 125, 0.75),
    "suspicious": ScenarioProfile(0.32, 0.22, 0.0, 0.85, 90, 0.82),
    "risky": ScenarioProfile(0.55, 0.40, 0.0, 1.0, 55, 0.93),
}

# Sampling ranges for synthetic units.
SYNTHETIC_SENSOR_RANGE = (-0.5, 0.5)
SYNTHETIC_FEATURE_RANGES = {
    "row_mean": (0.1, 0.4),
    "row_std": (0.05, 0.2),
    "row_min": (0.0, 0.0),
    "row_max": (0.3, 0.8),
    "row_nonzero": (80, 140),
    "missing_ratio": (0.7, 0.9),
}


def scenario_features(
    units: DataFrame, recipe: FeatureRecipe, scenarios: Mapping[str, ScenarioProfile]
) -> DataFrame:
    """Return ``features`` for each unit and ``scenario``, including the unmodified baseline ('actual')."""
    if ACTUAL in scenarios:
        raise ValueError(
            f"The scenario name {ACTUAL!r} is reserved for the unchanged units."
        )
    scenario_exprs = {ACTUAL: [F.col(name) for name in _SCENARIO_FEATURES]}
    for scenario, profile in scenarios.items():
        scenario_exprs[scenario] = [
            F.coalesce(F.lit(getattr(profile, name)), F.col(name))
            for name in _SCENARIO_FEATURES
        ]
    scenario_structs = (
        F.struct(
            F.lit(scenario).alias("scenario"),
            *(
                value.cast("double").alias(name)
                for name, value in zip(_SCENARIO_FEATURES, values)
            ),
        )
        for scenario, values in scenario_exprs.items()
    )
    derived_df = recipe.derive(recipe.pack(units))
    passthrough_cols = (
        name for name in derived_df.columns if name not in _SCENARIO_FEATURES
    )
    scenarios_df = derived_df.select(
        *passthrough_cols, F.inline(F.array(*scenario_structs))
    )
    return scenarios_df.select(ID, "scenario", recipe.vector().alias("features"))


def generate_synthetic_features(
    spark: SparkSession, recipe: FeatureRecipe, row_count: int, seed: int = SEED
) -> DataFrame:
    """Generate random but plausible ``features`` for testing a model when no export is available."""
    low, high = SYNTHETIC_SENSOR_RANGE
    uniform_sql = (
        f"shiftrightunsigned(xxhash64({int(seed)}, {ID}, position), 11) / {2**53}D"
    )
    readings = F.expr(
        f"transform(array_repeat(0, {len(recipe.sensors)}), (_, position) -> {low} + {high - low} * {uniform_sql})"
    )
    sampled_features = {
        name: a + (b - a) * uniform(seed, name)
        for name, (a, b) in SYNTHETIC_FEATURE_RANGES.items()
    }
    sampled_features["row_nonzero"] = F.floor(sampled_features["row_nonzero"])
    sampled_features["row_range"] = (
        sampled_features["row_max"] - sampled_features["row_min"]
    )
    units = recipe.derive(spark.range(row_count).withColumn("readings", readings))
    return units.withColumns(sampled_features).select(
        ID, recipe.vector().alias("features")
    )
