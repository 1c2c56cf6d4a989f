"""Tests for nearest-neighbour search and SMOTE oversampling of defects."""

import numpy as np
import pytest
from faultloom.operators.sampling import ClassCounts
from faultloom.plans.sampling import (
    approx_defect_neighbours,
    defect_nearest_neighbours,
    oversample_defects,
)
from tests import brute_force, plant


def make_route_vectors(num_vectors: int, num_duplicates: int = 0) -> np.ndarray:
    """Generate sensor vectors for units on a few production routes.

    Off-route and randomly missing readings are filled with -999. The first `num_duplicates` vectors are identical.
    """
    rng = np.random.default_rng(3)
    vectors = rng.uniform(0, 0.4, (num_vectors, 30)).round(2)
    vectors[
        (rng.random((6, 30)) < 0.4)[
            rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 5], num_vectors)
        ]
    ] = -999
    vectors[rng.random(vectors.shape) < 0.003] = -999
    vectors[:num_duplicates] = vectors[0]
    return vectors


def vectors_to_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, features array<double>"
    )


def get_actual_and_expected_distances(neighbours_df, vectors, ids=None):
    """Return the actual and brute-force neighbour distances, each with one row per vector.

    Also assert that ranks are complete, neighbours are distinct and the reported distances are correct.
    """
    ids = np.arange(len(vectors)) if ids is None else ids
    pdf = neighbours_df.toPandas().sort_values(["id", "rank"])
    distance_matrix = brute_force.pairwise_distances(vectors)
    k = min(5, len(vectors) - 1)
    assert pdf["rank"].tolist() == [*range(1, k + 1)] * len(vectors)
    assert not pdf.duplicated(["id", "neighbour_id"]).any()
    pair_indices = np.searchsorted(ids, pdf["id"]), np.searchsorted(
        ids, pdf["neighbour_id"]
    )
    np.testing.assert_allclose(
        pdf["distance"].astype(float), distance_matrix[pair_indices], rtol=1e-12
    )
    return (
        pdf["distance"].to_numpy(float).reshape(len(vectors), k),
        np.sort(distance_matrix)[:, :k],
    )


def get_defect_features():
    units_pdf = plant.tables()["train_numeric"].to_pandas().set_index("id").sort_index()
    sensors = [name for name in plant.SENSORS if units_pdf[name].isna().mean() <= 0.9]
    return (
        units_pdf.loc[units_pdf.response == 1, sensors]
        .replace([np.inf, -np.inf], np.nan)
        .fillna(-999)
    )


def test_exact_neighbours_match_brute_force_on_sentinel_filled_defects(
    spark, plant_dir
):
    defects = get_defect_features()
    neighbours_df = defect_nearest_neighbours(spark, plant_dir)
    np.testing.assert_allclose(
        *get_actual_and_expected_distances(neighbours_df, defects.values, defects.index)
    )


def test_approx_neighbours_reach_90_percent_recall_within_distance_tolerance(
    spark, plant_dir
):
    defects = get_defect_features()
    actual, expected = get_actual_and_expected_distances(
        approx_defect_neighbours(spark, plant_dir), defects.values, defects.index
    )
    assert (actual <= 1.1 * expected[:, [-1]]).mean() >= 0.9


def test_synthetic_defects_are_interpolated_between_neighbours(
    spark, plant_dir, output
):
    defects = get_defect_features()
    samples = oversample_defects(spark, plant_dir, output.path).toPandas()
    target_count = 3 * (2_000 - len(defects)) // 10
    assert sorted(samples.sample_no) == [*range(1, target_count - len(defects) + 1)]

    base = defects.loc[samples.base_id].values
    neighbour = defects.loc[samples.neighbour_id].values
    np.testing.assert_allclose(
        np.stack(samples.features),
        base + samples.gap.values[:, None] * (neighbour - base),
    )
    kth_distance = np.sort(brute_force.pairwise_distances(defects.values))[
        defects.index.get_indexer(samples.base_id), 4
    ]
    assert (np.linalg.norm(neighbour - base, axis=1) <= kth_distance + 1e-9).all()
    assert (
        samples.gap.between(0, 1, inclusive="left").all()
        and 0.4 < samples.gap.mean() < 0.6
    )

    assert ClassCounts.of(output.table("balanced_units").read()) == (
        2_000 - len(defects),
        target_count,
    )
    assert output.read_report("class_counts")["after"]["defects"] == target_count
