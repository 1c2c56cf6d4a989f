"""Jobs that monitor production models and the plant, and update labels from inspection results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.arrays import present_count, array_to_columns
from faultloom.functions.layout import sensor_columns
from faultloom.functions.metrics import confusion_counts, error_costs, quality
from faultloom.functions.verdicts import (
    validate_threshold,
    confidence,
    has_valid_probability,
    outcome,
    prediction_at,
    risk_band,
    risk_score,
    verdict,
    verdict_counts,
)
from faultloom.operators.cells import unit_readings
from faultloom.operators.curves import area_under_roc
from faultloom.operators.distributions import drift
from faultloom.operators.outcomes import (
    LABEL_HISTORY,
    apply_findings,
    label_action,
    latest_findings,
    verdicts_with_findings,
    with_label_history,
)
from faultloom.operators.stations import daily_throughput
from faultloom.operators.thresholds import with_model_threshold
from faultloom.runtime import collect_row, prepare_join_side, materialize
from faultloom.settings import DEFAULT_COSTS, ID, LABEL, ErrorCosts
from faultloom.sources.store import KeyedTable, OutputFolder
from faultloom.sources.tables import read_labelled, read_table, read_unlabelled


def verdicts_and_risk_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Derive the verdict, risk score, confidence and risk band for each logged score.

    If set, ``threshold`` overrides the per-model thresholds. Writes totals to the ``verdict_counts`` report.
    """
    score_log_df = read_table(spark, data_dir, "score_log").filter(
        has_valid_probability()
    )
    scores_df = score_log_df.select(
        "score_id", ID, "model_id", "probability"
    ).distinct()
    if threshold is None:
        scores_df = with_model_threshold(
            scores_df, read_table(spark, data_dir, "model_configs")
        )
    else:
        scores_df = scores_df.withColumn(
            "threshold", F.lit(validate_threshold(threshold))
        )
    prediction = prediction_at(F.col("threshold"))
    verdicts_df = materialize(
        scores_df.select(
            "score_id",
            ID,
            "threshold",
            prediction.alias("prediction"),
            verdict(prediction).alias("verdict"),
            risk_score().alias("risk_score"),
            confidence(F.col("threshold")).alias("confidence"),
            risk_band().alias("band"),
        )
    )
    OutputFolder(spark, output_dir).report(
        "verdict_counts", collect_row(verdicts_df.agg(*verdict_counts()))
    )
    return verdicts_df


def _read_verdicts_with_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("score_log", "inspections", "model_configs")
    )
    return verdicts_with_findings(*tables)


def scores_beside_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scored unit's latest prediction with its inspection result."""
    outcome_col = outcome(F.col("prediction"), F.col(LABEL), "open").alias("outcome")
    units_df = _read_verdicts_with_inspections(spark, data_dir)
    return units_df.select(
        ID, "model_id", "probability", "prediction", LABEL, outcome_col
    )


def weekly_model_monitoring(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute weekly production metrics and misclassification cost per model to detect degradation."""
    group_cols = ["week_start", "model_id"]
    week_start = F.trunc(F.col("scored_at").cast("date"), "week").alias("week_start")
    units_df = _read_verdicts_with_inspections(spark, data_dir)
    units_df = materialize(
        units_df.select(week_start, "model_id", "probability", "prediction", LABEL)
    )

    is_flagged = F.col("prediction") == 1
    counts_df = units_df.groupBy(*group_cols).agg(
        F.count("*").alias("units"),
        F.count_if(is_flagged).alias("flagged"),
        F.count(LABEL).alias("inspected"),
        *confusion_counts(is_flagged),
    )
    auc_df = area_under_roc(units_df.filter(F.col(LABEL).isNotNull()), group_cols)
    metrics_df = counts_df.withColumns(quality() | error_costs(costs)).join(
        auc_df, group_cols, "left"
    )
    return metrics_df.select(
        *group_cols,
        "units",
        "flagged",
        "inspected",
        "tp",
        "fp",
        "fn",
        "recall",
        "precision",
        "total_cost",
        "auc",
    )


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each sensor's missing rate and distribution between labelled and unlabelled units."""
    train_df = read_labelled(spark, data_dir)
    return drift(train_df, read_unlabelled(spark, data_dir), sensor_columns(train_df))


def approx_station_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of units measured per station and day."""
    return daily_throughput(read_table(spark, data_dir, "sensor_readings"))


def upsert_inspections(
    target: KeyedTable,
    labelled: DataFrame,
    unlabelled: DataFrame,
    inspections: DataFrame,
) -> None:
    """Upsert a batch of inspections into the stored labelled table in one atomic write.

    The first run initialises the table from the ``labelled`` export. Later runs write only changed units.
    """
    findings_df = prepare_join_side(latest_findings(inspections))
    sensors = sensor_columns(labelled)
    is_initial_load = not target.exists()
    if is_initial_load:
        current_df = with_label_history(unit_readings(labelled, sensors, [ID, LABEL]))
    else:
        current_df = unit_readings(
            target.lookup(findings_df), sensors, [ID, LABEL, *LABEL_HISTORY]
        )
    merged_df = apply_findings(
        current_df, unit_readings(unlabelled, sensors, [ID]), findings_df, ["readings"]
    )
    reading_count = present_count("readings")
    updates_df = (
        merged_df if is_initial_load else merged_df.filter("changed")
    ).withColumn("present_count", reading_count)
    passthrough_cols = [ID, LABEL, *LABEL_HISTORY, "present_count"]
    target.upsert(
        array_to_columns(updates_df, F.col("readings"), sensors, passthrough_cols)
    )


def merge_inspection_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert inspection results into ``labelled_units``, correcting labels and adding newly labelled units."""
    target = OutputFolder(spark, output_dir).keyed_table("labelled_units", ID)
    labelled_df = read_labelled(spark, data_dir)
    unlabelled_df = read_unlabelled(spark, data_dir)
    upsert_inspections(
        target, labelled_df, unlabelled_df, read_table(spark, data_dir, "inspections")
    )
    action = label_action().alias("action")
    return target.read().select(ID, LABEL, action, "inspection_id", "present_count")
