"""Tests for Shapley contributions against a brute-force implementation of the definition."""

import numpy as np
import pytest

from faultloom.plans.explanation import (
    flagged_unit_reasons,
    shapley_contributions,
    shapley_top_features,
)
from faultloom.plans.features import prepare_scoring_features
from tests import brute_force, plant


@pytest.fixture(scope="module")
def explained(spark, plant_dir):
    features_df = prepare_scoring_features(spark, plant_dir)
    return (
        shapley_contributions(spark, plant_dir)
        .join(features_df, "id")
        .orderBy("id")
        .toPandas()
    )


def test_contributions_match_brute_force_shapley_values(explained):
    tree_rows = plant.tables()["model_trees"].to_pylist()
    trees = [row["nodes"] for row in tree_rows if row["model_id"] == plant.LIVE_MODEL]
    units_with_inf = explained[np.isinf(np.stack(explained.features)).any(axis=1)]
    for unit in (*explained[:4].itertuples(), *units_with_inf[:2].itertuples()):
        expected = brute_force.shapley_values(
            trees, dict(zip(plant.LIVE_FEATURES, unit.features, strict=True))
        )
        np.testing.assert_allclose(unit.contributions, expected, atol=1e-12)


def test_contributions_sum_to_margin_for_full_size_model(spark, sample_dir):
    result = shapley_contributions(spark, sample_dir).toPandas()
    assert result.base_value.nunique() == 1
    np.testing.assert_allclose(
        result.base_value + np.stack(result.contributions).sum(axis=1),
        result.margin,
        atol=1e-11,
    )


def test_top_features_summarise_contributions(spark, plant_dir, explained):
    values = np.stack(explained.features)
    shap_matrix = np.stack(explained.contributions)
    actual = shapley_top_features(spark, plant_dir, count=7).orderBy("rank").collect()
    for row, column in zip(
        actual, np.argsort(-np.abs(shap_matrix).mean(axis=0))[:7], strict=True
    ):
        is_finite = np.isfinite(values[:, column])
        shap_values = shap_matrix[:, column]
        pair = values[is_finite, column], shap_values[is_finite]
        correlation = np.corrcoef(*pair)[0, 1] if all(map(np.ptp, pair)) else None
        assert row.feature == plant.LIVE_FEATURES[column]
        assert row[2:] == pytest.approx(
            (
                np.abs(shap_values).mean(),
                *np.quantile(shap_values, [0, 0.5, 1]),
                correlation,
            )
        )


def test_reasons_are_top_positive_contributions_of_flagged_units(
    spark, plant_dir, explained
):
    expected = [
        (unit.id, rank, plant.LIVE_FEATURES[column], unit.features[column])
        for unit in explained[1 / (1 + np.exp(-explained.margin)) >= 0.3].itertuples()
        for rank, column in enumerate(np.argsort(-np.array(unit.contributions))[:3], 1)
        if unit.contributions[column] > 0
    ]
    actual_df = flagged_unit_reasons(spark, plant_dir).select(
        "id", "rank", "feature", "value"
    )
    assert expected and sorted(actual_df.collect()) == expected
