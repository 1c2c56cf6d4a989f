"""Check that training feature preparation skips slow element-wise operations for rows that do not need them."""

import pytest
from pyspark.sql import functions as F

from faultloom.functions.arrays import INFINITY, NAN
from faultloom.operators.recipes import FeatureRecipe
from tests import plant

SENSORS = plant.SENSORS[:3]
RAISE_ON_EVAL_EXPR = "cast(raise_error('gone through value by value') AS array<double>)"


def test_only_units_with_missing_values_are_filtered_and_imputed(spark, monkeypatch):
    def compute_features(*readings):
        packed_df = spark.createDataFrame([(list(readings),)], "readings array<double>")
        return (
            FeatureRecipe.with_row_features(SENSORS)
            .from_readings(packed_df)
            .collect()[0]
            .features
        )

    for missing_value in (None, NAN):
        assert compute_features(1.0, missing_value, 3.0) == pytest.approx(
            [1, 0, 3, 2, 2**0.5, 1, 3, 2, 3]
        )
    assert compute_features(1.0, INFINITY, 3.0) == [1, INFINITY, 3, 0, 0, 1, 0, 0, 3]
    monkeypatch.setattr(F, "transform", lambda *_: F.expr(RAISE_ON_EVAL_EXPR))
    monkeypatch.setattr(
        "faultloom.operators.features.present_sql", lambda _: RAISE_ON_EVAL_EXPR
    )
    assert compute_features(0.0, 2.0, 4.0) == [0, 2, 4, 2, 2, 0, 4, 4, 2]


def test_median_imputation_matches_for_wide_columns_and_packed_arrays(
    spark, monkeypatch
):
    sensor_a, sensor_b, missing_sensor = SENSORS
    rows = [(1, None, NAN), (2, INFINITY, -INFINITY), (3, 0.0, 2.5)]
    units_df = spark.createDataFrame(
        rows, f"id bigint, {sensor_a} double, {sensor_b} double"
    )
    recipe = FeatureRecipe.median_filled(
        {sensor_b: 0.1 + 0.2, missing_sensor: 7.0, sensor_a: -1e-300}
    )
    expected = [
        (1, [0.1 + 0.2, 7, -1e-300]),
        (2, [-INFINITY, 7, INFINITY]),
        (3, [2.5, 7, 0]),
    ]
    assert sorted(recipe.from_readings(recipe.pack(units_df)).collect()) == expected
    monkeypatch.setattr(F, "transform", lambda *_: F.expr(RAISE_ON_EVAL_EXPR))
    assert sorted(recipe.apply(units_df).collect()) == expected
