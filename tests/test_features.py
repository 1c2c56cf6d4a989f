"""Tests for row statistics against hand-computed values and for the feature recipes that use them."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultloom.models.registry import ModelRegistry
from faultloom.models.scenarios import (
    SCENARIOS,
    ScenarioProfile,
    scenario_features,
    generate_synthetic_features,
)
from faultloom.operators import missing
from faultloom.operators.features import ROW_FEATURES, unit_statistics
from faultloom.operators.recipes import FeatureRecipe, station_recipe
from faultloom.plans.features import (
    engineered_feature_table,
    factor_checks,
    station_mean_features,
    station_mean_table,
)
from faultloom.plans.scoring import what_if_scenarios
from faultloom.sources.tables import read_labelled
from tests import plant
from tests.comparing import assert_tables_equal
from tests.plant import INF, NAN

HAND_COMPUTED_CASES = [
    ((1.0, None, 3.0), (2, math.sqrt(2), 1, 3, 2, 3)),
    ((5.0, None, None), (5, None, 5, 5, 0, 3)),
    ((None, None, None), (None, None, None, None, None, 3)),
    ((0.0, NAN, 2.0), (1, math.sqrt(2), 0, 2, 2, 2)),
    ((0.0, -0.0, 0.0), (0, 0, 0, 0, 0, 0)),
    ((INF, 1.0, -INF), (None, None, None, None, None, 3)),
    ((INF, 1.0, 2.0), (None, None, 1, None, None, 3)),
    ((1e9 + 1, 1e9 + 2, 1e9 + 3), (1e9 + 2, 1, 1e9 + 1, 1e9 + 3, 2, 3)),
]


def test_row_statistics_handle_edge_cases(spark):
    rows = [
        (unit_id, *readings)
        for unit_id, (readings, _) in enumerate(HAND_COMPUTED_CASES)
    ]
    units_df = spark.createDataFrame(
        rows, "id bigint, a double, `b.c` double, `d e` double"
    )
    actual = unit_statistics(units_df).orderBy("id").select(*ROW_FEATURES).collect()
    for row, (_, expected) in zip(actual, HAND_COMPUTED_CASES, strict=True):
        assert tuple(row) == pytest.approx(expected, abs=1e-12)


def test_serving_computes_statistics_before_imputation_and_ignores_unlisted_columns(
    spark,
):
    units_df = spark.createDataFrame(
        [(1, 4.0, None, 2.0, 99.0)], "id bigint, a double, b double, c double, x double"
    )
    recipe = FeatureRecipe.serving(
        ["c", "row_mean", "retired", "b", "a", "row_nonzero"]
    )
    assert recipe.apply(units_df).first().features == [2, 3, 0, 0, 4, 4]


def test_station_recipe_orders_stations_by_number():
    assert station_recipe(plant.SENSORS, 4).features[-4:] == (
        "l0_s0_mean",
        "l0_s1_mean",
        "l0_s10_mean",
        "l1_s1_mean",
    )


def test_station_means_match_in_wide_and_long_format(spark, plant_dir):
    wide_means = (
        station_mean_table(spark, plant_dir)
        .toPandas()
        .set_index("id")
        .stack()
        .dropna()
        .to_dict()
    )
    long_rows = station_mean_features(spark, plant_dir).dropna().collect()
    assert wide_means == pytest.approx(
        {
            (row.id, f"l{row.line}_s{row.station}_mean"): row.station_mean
            for row in long_rows
        }
    )


def test_engineered_table_is_written_with_its_feature_list(spark, plant_dir, output):
    result = (
        engineered_feature_table(spark, plant_dir, output.path).orderBy("id").toPandas()
    )
    report = output.read_report("feature_list")
    written_df = output.table("engineered_features").read()
    assert written_df.columns == ["id", "response", *report["features"]]
    assert (
        plant.SENSORS[9] in report["dropped"] and plant.SENSORS[5] in report["features"]
    )
    np.testing.assert_array_equal(
        written_df.orderBy("id").toPandas()[report["features"]],
        np.stack(result.features),
    )


def test_feature_engineering_profiles_wide_export_in_two_scans(
    spark, sample_dir, capsys, monkeypatch
):
    captured_dfs = []
    original_collect = missing.collect_summary
    monkeypatch.setattr(
        missing,
        "collect_summary",
        lambda df, rows: captured_dfs.append(df) or original_collect(df, rows),
    )
    engineered_feature_table(spark, sample_dir)
    captured_dfs[0].explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_engineered_table_preserves_edge_case_rows(spark, tmp_path):
    # Synthetic units: a duplicate, one with a null ID and no readings, and one with an infinite reading.
    units = {
        "id": [1, 1, None, 2],
        "l0_s0_f0": [1.0, 1.0, None, INF],
        "l0_s0_f1": [3.0, 3.0, NAN, 0.0],
        "l1_s1_f2": [None, None, None, NAN],
        "response": pa.array([0, 0, 1, None], pa.int32()),
    }
    actual_df = engineered_feature_table(
        spark, plant.write(tmp_path, {"train_numeric": pa.table(units)})
    )
    sentinel, std = -999, math.sqrt(2)
    assert actual_df.orderBy("id").collect() == [
        (
            None,
            1,
            [
                sentinel,
                sentinel,
                sentinel,
                sentinel,
                sentinel,
                sentinel,
                sentinel,
                3,
                1,
                3,
                sentinel,
                sentinel,
                2,
                2,
            ],
        ),
        *[(1, 0, [1, 3, 2, std, 1, 3, 2, 1, 1 / 3, 3, 2, std, 0, 2])] * 2,
        (
            2,
            None,
            [
                sentinel,
                0,
                sentinel,
                sentinel,
                0,
                sentinel,
                sentinel,
                1,
                1 / 3,
                2,
                sentinel,
                sentinel,
                0,
                1,
            ],
        ),
    ]


def test_only_failed_factor_checks_have_warnings(spark, plant_dir):
    checks = factor_checks(spark, plant_dir, warnings=True).toPandas()
    assert checks.ok.any() and (checks.ok == checks.warning.isna()).all()


def test_wide_export_statistics_are_independent_of_file_count(
    spark, sample_dir, tmp_path
):
    units = pq.read_table(f"{sample_dir}/train_numeric.parquet")[:39]
    units_with_duplicate = pa.concat_tables([units, units[:1]])
    plant.write_input_file(tmp_path / "one", "train_numeric", units_with_duplicate)
    for start in range(0, 40, 10):
        plant.write_input_file(
            tmp_path / "many", "train_numeric", units_with_duplicate[start : start + 10]
        )
    single_file_stats, multi_file_stats = (
        unit_statistics(read_labelled(spark, f"{tmp_path}/{name}")).toArrow()
        for name in ("one", "many")
    )
    assert len(single_file_stats) == 40
    assert_tables_equal(single_file_stats, multi_file_stats)


def test_scenario_overrides_missing_ratio_when_specified(spark, plant_dir):
    recipe = FeatureRecipe(tuple(plant.SENSORS), ("missing_ratio",))
    empty_unit_df = read_labelled(spark, plant_dir).where(
        f"id = {plant.tables()['train_numeric']['id'][0]}"
    )
    scenarios_df = scenario_features(
        empty_unit_df, recipe, SCENARIOS | {"own": ScenarioProfile(0, 0, 0, 0, 0)}
    )
    ratios = {row.scenario: row.features[0] for row in scenarios_df.collect()}
    assert ratios == {
        "actual": 1,
        "normal": 0.75,
        "suspicious": 0.82,
        "risky": 0.93,
        "own": 1,
    }


def test_supports_custom_scenarios(spark, plant_dir):
    scores = what_if_scenarios(
        spark, plant_dir, {"again": (0.55, 0.40, 0, 1.0, 55)}
    ).toPandas()
    by_scenario = scores.pivot(index="id", columns="scenario", values="probability")
    assert by_scenario["again"].equals(by_scenario["risky"])
    with pytest.raises(ValueError, match="reserved"):
        what_if_scenarios(spark, plant_dir, {"actual": (0, 0, 0, 0, 0)})


def test_synthetic_features_are_in_range_and_can_be_scored(spark, plant_dir):
    model = ModelRegistry(spark, plant_dir).live()
    synthetic_df = generate_synthetic_features(spark, model.recipe, 500)
    values = dict(
        zip(
            plant.LIVE_FEATURES,
            np.stack(synthetic_df.toPandas().features).T,
            strict=True,
        )
    )
    for name, (low, high) in {
        plant.A: (-0.5, 0.5),
        "row_std": (0.05, 0.2),
        "row_nonzero": (80, 139),
    }.items():
        assert (
            low <= values[name].min() < values[name].mean() < values[name].max() <= high
        )
    assert (
        model.predict(synthetic_df).where("probability BETWEEN 0 AND 1").count() == 500
    )
