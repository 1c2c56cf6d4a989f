"""Tests for running jobs on empty input tables."""

import pytest

from faultloom.cli import jobs
from faultloom.models.registry import ModelNotFoundError
from tests import plant

EMPTY_INPUT_ROW_COUNTS = {
    "explore_training_data": 2,
    "missing_summary": 1,
    "final_quality_report": 1,
    "approx_sensor_medians": len(plant.SENSORS),
    "prune_correlated_sensors": len(plant.SENSORS),
    "sensor_drift_report": len(plant.SENSORS),
    "station_layout_and_defects": 8,
    "gain_feature_importance": 25,
    "station_maintenance_priority": 4,
}
_TRAINING = ("training", "lifecycle", "rollout")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {
        name: table if name.startswith("model_") else table[:0]
        for name, table in plant.tables().items()
    }
    return plant.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(
    "name", [n for n, job in jobs().items() if not job.__module__.endswith(_TRAINING)]
)
def test_job_handles_empty_input(spark, empty_dir, name):
    assert jobs()[name](
        spark, empty_dir
    ).toArrow().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", ["batch_score_units", "score_batch_requests"])
def test_scoring_raises_when_model_is_missing(spark, tmp_path, name):
    tables = {
        table_name: table
        for table_name, table in plant.tables().items()
        if not table_name.startswith("model_")
    }
    with pytest.raises(ModelNotFoundError, match="saved model"):
        jobs()[name](spark, plant.write(tmp_path, tables))
