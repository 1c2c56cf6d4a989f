"""Tests for correlations, sketches and edge cases in missing-value profiling."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from faultloom.operators.correlation import (
    find_correlated_pairs,
    find_redundant_sensors,
)
from faultloom.operators.missing import GapProfile, missing_rate_histogram
from faultloom.operators.stations import daily_throughput
from faultloom.plans.cleaning import prune_correlated_sensors
from faultloom.plans.monitoring import approx_station_throughput
from faultloom.plans.profiling import explore_training_data, sampled_missing_ratios
from tests import plant
from tests.comparing import assert_tables_equal, connect


def test_correlation_handles_large_offsets_and_skips_constant_overlaps(spark):
    rng = np.random.default_rng(0)
    is_early = np.arange(2_000) < 100
    signal = rng.normal(size=2_000)
    is_late = np.arange(2_000) >= 1_000
    columns = {
        "plain": signal,
        "offset": 1e9 - signal + rng.normal(0, 0.1, 2_000),
        "flat_then_early": np.where(
            is_early, 0.1, np.where(is_late, np.nan, rng.random(2_000))
        ),
        "flat_then_late": np.where(
            is_early, 0.7, np.where(is_late, rng.random(2_000), np.inf)
        ),
        "29_rows": np.where(np.arange(2_000) < 29, signal, np.nan),
    }
    units_df = spark.createDataFrame(
        pa.table({"id": range(2_000), **columns})
    ).repartition(3)
    (pair,) = find_correlated_pairs(units_df, list(columns)).collect()
    expected = np.corrcoef(signal, columns["offset"] - 1e9)[0, 1]
    assert tuple(pair) == ("plain", "offset", 2_000, pytest.approx(expected, abs=1e-10))


def test_dropping_redundant_sensor_does_not_cascade(spark):
    pairs_df = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")],
        "sensor_a string, sensor_b string",
    )
    assert find_redundant_sensors(pairs_df, "abcde") == {
        "a": None,
        "b": "a",
        "c": None,
        "d": "a",
        "e": None,
    }


def test_pruning_writes_table_without_redundant_sensor(spark, plant_dir, output):
    dropped_rows = (
        prune_correlated_sensors(spark, plant_dir, output.path)
        .where("NOT kept")
        .collect()
    )
    assert [tuple(row) for row in dropped_rows] == [
        (plant.SENSORS[8], False, plant.SENSORS[7])
    ]
    retained_sensors = [name for name in plant.SENSORS if name != plant.SENSORS[8]]
    assert output.table("pruned_units").read().columns == [
        "id",
        *retained_sensors,
        "response",
    ]


def test_sampled_missing_ratios_approximate_exact_ratios(spark, plant_dir):
    expected = plant.tables()["train_numeric"].to_pandas()[plant.SENSORS].isna().mean()
    for sample_size, tolerance in ((100_000, 1e-12), (1_000, 0.05)):
        actual = (
            sampled_missing_ratios(spark, plant_dir, sample_size)
            .toPandas()
            .set_index("sensor")
        )
        np.testing.assert_allclose(
            actual.missing_ratio[expected.index], expected, atol=tolerance
        )


def test_histogram_of_equal_missing_rates_spans_one_percentage_point(spark):
    bins = missing_rate_histogram(
        GapProfile(10, {"a": 2, "b": 2}).table(spark)
    ).toPandas()
    assert (bins.lower_pct.min(), bins.upper_pct.max()) == (19.5, 20.5)
    assert bins.set_index("bin").column_count.to_dict() == dict.fromkeys(
        range(50), 0
    ) | {25: 2}


def test_exploration_reports_class_imbalance_and_sensor_layout(
    spark, plant_dir, output
):
    explore_training_data(spark, plant_dir, output.path)
    raw_profile = output.read_report("exploration")["raw"]
    assert (
        raw_profile["good_per_defect"] == raw_profile["good"] / raw_profile["defects"]
    )
    assert raw_profile["missing_share"][plant.SENSORS[5]] == 0.9
    assert raw_profile["sensors_per_line"] == {"0": 5, "1": 2, "2": 1, "3": 4}
    assert list(raw_profile["largest_stations"].items())[:2] == [
        ("l0_s0", 3),
        ("l3_s30", 2),
    ]


def test_throughput_is_exact_at_low_cardinality_and_skips_invalid_sensor_names(
    spark, plant_dir
):
    exact_sql = r"""
        SELECT split_part(sensor, '_', 1)[2:]::INT AS line, split_part(sensor, '_', 2)[2:]::INT AS station,
            measured_at::DATE AS day, count(DISTINCT id) AS units
        FROM sensor_readings
        WHERE id IS NOT NULL AND measured_at IS NOT NULL AND regexp_full_match(sensor, 'l\d+_s\d+_f\d+')
        GROUP BY ALL"""
    assert_tables_equal(
        approx_station_throughput(spark, plant_dir),
        connect(plant_dir).sql(exact_sql).to_arrow_table(),
    )


def test_throughput_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    readings_df = spark.range(200_000).selectExpr(
        "id", "'l1_s2_f3' AS sensor", "DATE '2024-03-04' AS measured_at"
    )
    baseline_pdf = daily_throughput(readings_df).toPandas()
    assert baseline_pdf.units[0] == pytest.approx(200_000, rel=0.06)
    duplicated_df = readings_df.where("id > 150000").union(readings_df).repartition(7)
    pd.testing.assert_frame_equal(
        daily_throughput(duplicated_df).toPandas(), baseline_pdf
    )
