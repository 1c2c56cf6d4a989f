"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from faultloom.models.registry import ModelRegistry
from faultloom.operators.recipes import FeatureRecipe
from faultloom.operators.sampling import split_by_class
from faultloom.plans import evaluation, explanation, features, scoring
from faultloom.sources.tables import read_labelled, read_table
from faultloom.sources.uploads import parse_sparse_lines
from tests import plant


@pytest.fixture(scope="module")
def many_files_dir(tmp_path_factory):
    """Write the plant dataset with its exports split into enough files to use every core."""
    data_dir = tmp_path_factory.mktemp("many")
    export_names = ("train_numeric", "test_numeric")
    for name in export_names:
        for start in range(0, 160, 20):
            plant.write_input_file(
                data_dir, name, plant.tables()[name][start : start + 20]
            )
    return plant.write(
        data_dir,
        {n: table for n, table in plant.tables().items() if n not in export_names},
    )


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        features.row_features,
        features.line_features,
        features.station_mean_features,
        features.factor_checks,
        scoring.what_if_scenarios,
        explanation.shapley_contributions,
    ],
)
def test_per_unit_jobs_do_not_shuffle(spark, many_files_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, many_files_dir))


def test_production_line_readings_are_sliced_once(spark, plant_dir, plan_of):
    recipe = FeatureRecipe(
        tuple(plant.SENSORS), ("l3_mean", "l3_std", "l3_missing"), fill=()
    )
    assert (
        plan_of(recipe.apply(read_labelled(spark, plant_dir))).count("slice(readings#")
        == 1
    )


def test_materialized_features_do_not_repeat_sentinel_fill(spark, plant_dir, plan_of):
    assert "lambdafunction" not in plan_of(
        features.engineered_feature_table(spark, plant_dir)
    )


def test_stratified_split_does_not_shuffle(spark, many_files_dir, plan_of):
    assert "Exchange" not in plan_of(
        split_by_class(read_labelled(spark, many_files_dir)).only("test")
    )


def test_scoring_prunes_unused_sensors_and_evaluates_udf_once(
    spark, many_files_dir, plan_of
):
    scores_df = (
        ModelRegistry(spark, many_files_dir)
        .live()
        .score(read_labelled(spark, many_files_dir))
    )
    plan = plan_of(scores_df.filter("probability > 0.5"))
    scanned_columns = set(
        re.findall(r"(\w+):double", re.search(r"ReadSchema: .*", plan)[0])
    )
    assert scanned_columns == set(plant.LIVE_FEATURES) & set(plant.SENSORS)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize("job", [evaluation.roc_auc, evaluation.roc_curve_points])
def test_score_windows_are_partitioned_by_range(spark, plant_dir, plan_of, job):
    plan = plan_of(job(spark, plant_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_range" in window for window in windows)
    assert "GreaterThanOrEqual(probability,0.0)" in plan


def test_two_level_running_total_reuses_score_count_exchange(spark, plant_dir, plan_of):
    average_precision_df = evaluation.average_precision(spark, plant_dir)
    average_precision_df.collect()
    assert "ReusedExchange" in plan_of(average_precision_df)


def test_lookup_pushes_down_id_range_filters(spark, output, plan_of):
    table = output.keyed_table("units", "id")
    table.upsert(spark.range(10_000))
    matched_df = table.lookup(
        spark.createDataFrame([(7,), (None,), (9_990,), (9_995,)], "id bigint")
    )
    assert "And(GreaterThanOrEqual(id,9990),LessThanOrEqual(id,9995))" in plan_of(
        matched_df
    )
    assert sorted(matched_df.collect()) == [(7,), (9_990,), (9_995,)]


def test_uploaded_line_is_split_once(spark, plant_dir, plan_of):
    plan = plan_of(
        parse_sparse_lines(read_table(spark, plant_dir, "csv_uploads"), plant.SENSORS)
    )
    assert plan.count("split(line#") == plan.count("split(csv_text#") == 1
