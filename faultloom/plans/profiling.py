"""Data profiling jobs for the exports: missing values, class balance, stations and sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.layout import (
    sensor_columns,
    sensors_by_line,
    sensors_by_station,
)
from faultloom.operators.cleaning import (
    drop_incomplete_units,
    count_complete_rows,
    available_sensors,
    low_missing_sensors,
)
from faultloom.operators.correlation import CORRELATION_THRESHOLD, find_correlated_pairs
from faultloom.operators.distributions import approximate_quartiles
from faultloom.operators.missing import (
    FOR_CLEANING,
    FOR_TRAINING,
    FOR_TUNING,
    GapProfile,
    missing_rate_histogram,
    passes_rule,
    summarise_missing,
)
from faultloom.operators.ordering import first_rows
from faultloom.operators.sampling import ClassCounts, approximate_sample
from faultloom.operators.stations import (
    station_layout,
    station_traffic,
    stations_by_size,
)
from faultloom.runtime import run_concurrently, create_small_table, union_all
from faultloom.settings import ID, SEED
from faultloom.sources.store import OutputFolder
from faultloom.sources.tables import read_labelled, read_unlabelled

_OVERVIEW = """dataset string, total_rows bigint, total_columns int, feature_columns int,
    target_0_count bigint, target_1_count bigint, failure_rate double, missing_ratio double,
    unique_lines array<int>, unique_stations int"""


def explore_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise size, class balance, missing values and plant layout for the raw and cleaned labelled data.

    The ``exploration`` report adds the class imbalance, per-column missing rates and the largest stations.
    """
    units_df = read_labelled(spark, data_dir)
    selected_sensors, profile, raw_counts = run_concurrently(
        spark,
        lambda: available_sensors(
            low_missing_sensors(read_unlabelled(spark, data_dir)), units_df
        ),
        lambda: GapProfile.of(units_df, sensor_columns(units_df)),
        lambda: ClassCounts.of(units_df),
    )
    datasets = {
        "raw": (raw_counts, profile.missing),
        "clean": (
            ClassCounts.of(drop_incomplete_units(units_df, selected_sensors)),
            dict.fromkeys(selected_sensors, 0),
        ),
    }
    details = {name: _build_profile_details(*stats) for name, stats in datasets.items()}
    OutputFolder(spark, output_dir).report("exploration", details)
    return create_small_table(
        spark,
        (_build_overview_row(name, *stats) for name, stats in datasets.items()),
        _OVERVIEW,
    )


def _build_overview_row(
    name: str, class_counts: ClassCounts, missing_counts: dict[str, int]
) -> tuple:
    row_count = sum(class_counts)
    column_count = len(missing_counts) + 2
    return (
        name,
        row_count,
        column_count,
        len(missing_counts),
        *class_counts,
        100 * class_counts.defects / row_count if row_count else None,
        (
            100 * sum(missing_counts.values()) / (row_count * column_count)
            if row_count
            else None
        ),
        list(sensors_by_line(missing_counts)),
        len({station.number for station in sensors_by_station(missing_counts)}),
    )


def _build_profile_details(
    class_counts: ClassCounts, missing_counts: dict[str, int]
) -> dict:
    return {
        **class_counts.summary(),
        "missing_share": {
            sensor: count / max(sum(class_counts), 1)
            for sensor, count in missing_counts.items()
        },
        "sensors_per_line": {
            line: len(sensors)
            for line, sensors in sensors_by_line(missing_counts).items()
        },
        "largest_stations": {
            station.name: size
            for station, size in stations_by_size(missing_counts)[:20]
        },
    }


def _profile_missing_values(units: DataFrame) -> DataFrame:
    return GapProfile.of(units, sensor_columns(units)).table(units.sparkSession)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's missing values in both exports and which column selection rules it passes."""
    profiles = run_concurrently(
        spark,
        lambda: _profile_missing_values(read_labelled(spark, data_dir)).withColumn(
            "dataset", F.lit("train")
        ),
        lambda: _profile_missing_values(read_unlabelled(spark, data_dir)).withColumn(
            "dataset", F.lit("test")
        ),
    )
    return union_all(profiles).select(
        "dataset",
        "sensor",
        "missing_count",
        "missing_ratio",
        (F.col("missing_count") == 0).alias("is_complete"),
        passes_rule(FOR_CLEANING).alias("kept_for_cleaning"),
        passes_rule(FOR_TRAINING).alias("kept_for_training"),
        passes_rule(FOR_TUNING).alias("kept_for_tuning"),
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of missing values in the labelled export."""
    units_df = read_labelled(spark, data_dir)
    profile = GapProfile.of(units_df, units_df.columns)
    rows = [
        (profile.units, missing_count) for missing_count in profile.missing.values()
    ]
    summary_df = summarise_missing(
        create_small_table(spark, rows, "units bigint, missing_count bigint")
    )
    return summary_df.withColumn(
        "complete_rows", F.lit(count_complete_rows(units_df, profile)).cast("bigint")
    )


def missing_ratio_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build a histogram of per-column missing rates in the labelled export."""
    units_df = read_labelled(spark, data_dir)
    return missing_rate_histogram(
        GapProfile.of(units_df, units_df.columns).table(spark), bins
    )


def first_rows_missing_estimate(
    spark: SparkSession, data_dir: str, head_rows: int = 5_000
) -> DataFrame:
    """Compare missing rates and sensor selection between the first rows and the full unlabelled export."""
    units_df = read_unlabelled(spark, data_dir)

    def build_profile(df: DataFrame, name: str) -> DataFrame:
        return _profile_missing_values(df).select(
            "sensor",
            F.col("missing_ratio").alias(f"{name}_ratio"),
            passes_rule(FOR_CLEANING).alias(f"kept_by_{name}"),
        )

    head_profile_df, full_profile_df = run_concurrently(
        spark,
        lambda: build_profile(first_rows(units_df, F.col(ID), head_rows), "head"),
        lambda: build_profile(units_df, "full"),
    )
    joined_df = head_profile_df.join(full_profile_df, "sensor")
    return joined_df.select(
        "sensor", "head_ratio", "full_ratio", "kept_by_head", "kept_by_full"
    )


def sampled_missing_ratios(
    spark: SparkSession, data_dir: str, sample_rows: int = 100_000, seed: int = SEED
) -> DataFrame:
    """Estimate each sensor's missing rate from a random sample of the labelled units."""
    sample_df = approximate_sample(read_labelled(spark, data_dir), sample_rows, seed)
    return _profile_missing_values(sample_df).selectExpr(
        "sensor", "units AS sample_rows", "missing_ratio"
    )


def approx_sensor_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and quartiles with single-pass quantile sketches, for very large exports."""
    units_df = read_labelled(spark, data_dir)
    return approximate_quartiles(units_df, sensor_columns(units_df))


def station_layout_and_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensor count, unit count and defect rate for each station parsed from the sensor names."""
    units_df = read_labelled(spark, data_dir)
    layout_df = station_layout(spark, sensor_columns(units_df))
    station_stats_df = layout_df.join(
        station_traffic(units_df), ["line", "station"], "left"
    )
    return station_stats_df.fillna(0, ["units", "defects"])


def correlated_sensor_pairs(
    spark: SparkSession, data_dir: str, limit: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Find sensor pairs whose absolute correlation exceeds ``limit``."""
    units_df = read_labelled(spark, data_dir)
    return find_correlated_pairs(units_df, sensor_columns(units_df), limit)
