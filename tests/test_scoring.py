"""Tests for export scoring and the outputs of the scoring jobs."""

import numpy as np

from faultloom.models.registry import ModelRegistry
from faultloom.plans.scoring import (
    batch_score_units,
    rescore_after_model_change,
    score_export,
    spot_check_sample,
    what_if_scenarios,
)
from faultloom.sources.tables import read_labelled
from tests import plant
from tests.comparing import assert_tables_equal


def test_csv_export_scores_are_independent_of_column_order(
    spark, plant_dir, tmp_path, output
):
    units_pdf = (
        plant.tables()["test_numeric"].to_pandas().assign(response=1, unlisted=9.0)
    )
    units_pdf[units_pdf.columns[::-1]].to_csv(tmp_path / "export.csv", index=False)
    scores_df = score_export(
        spark, plant_dir, str(tmp_path / "export.csv"), output.path
    )
    assert_tables_equal(scores_df, batch_score_units(spark, plant_dir))
    assert_tables_equal(
        spark.read.csv(
            output.table("predictions").folders(), scores_df.schema, header=True
        ),
        scores_df,
    )


def test_spot_check_sample_matches_live_model_predictions(spark, plant_dir):
    sample_pdf = spot_check_sample(spark, plant_dir).toPandas()
    scores_pdf = (
        ModelRegistry(spark, plant_dir)
        .live()
        .score(read_labelled(spark, plant_dir))
        .toPandas()
    )
    assert sample_pdf.id.nunique() == len(sample_pdf) == 1_000
    np.testing.assert_array_equal(
        scores_pdf.set_index("id").probability[sample_pdf.id], sample_pdf.probability
    )
    assert (
        sample_pdf.correct == ((sample_pdf.probability >= 0.3) == sample_pdf.response)
    ).all()


def test_custom_threshold_applies_to_spot_checks_and_scenarios(spark, plant_dir):
    sample_pdf, scenarios_pdf = (
        job(spark, plant_dir, threshold=0.8).toPandas()
        for job in (spot_check_sample, what_if_scenarios)
    )
    for pdf in (sample_pdf, scenarios_pdf):
        assert (
            pdf.probability.between(0.3, 0.8).any()
            and (pdf.prediction == (pdf.probability >= 0.8)).all()
        )
    np.testing.assert_allclose(
        scenarios_pdf.confidence, 100 * abs(scenarios_pdf.probability - 0.8)
    )


def test_rescoring_upserts_one_row_per_unit(spark, plant_dir, tmp_path, output):
    first_model = {
        "model_configs": plant.tables()["model_configs"][:1],
        "model_trees": plant.tables()["model_trees"],
    }
    model_dir = plant.write(tmp_path / "models", first_model)
    initial_pdf = rescore_after_model_change(
        spark, plant_dir, output.path, model_dir
    ).toPandas()
    assert initial_pdf.old_probability.isna().all() and set(initial_pdf.change) <= {
        "newly_flagged",
        "still_clear",
    }

    rescored_df = rescore_after_model_change(spark, plant_dir, output.path)
    stored_df = output.keyed_table("unit_scores", "id").read().drop("prediction")
    assert_tables_equal(
        stored_df,
        rescored_df.selectExpr(
            "id", f"{plant.LIVE_MODEL}L AS model_id", "new_probability AS probability"
        ),
    )
