"""Tests for evaluation metrics on worked examples and for the accuracy of the approximate ROC curve."""

import numpy as np
import pyarrow as pa
import pytest

from faultloom.functions.metrics import business_value, matthews_correlation, quality
from faultloom.plans import evaluation
from faultloom.plans.monitoring import verdicts_and_risk_bands
from faultloom.plans.scoring import final_quality_report
from faultloom.settings import ErrorCosts
from tests import plant


def compute_metrics(spark, *counts):
    confusion_df = spark.createDataFrame(
        [counts], "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    return confusion_df.withColumns(
        quality() | business_value() | {"mcc": matthews_correlation()}
    ).first()


def test_metrics_match_worked_example(spark):
    row = compute_metrics(spark, 19_829, 57, 106, 8)
    assert (row.precision, row.recall, row.f1) == pytest.approx(
        (0.123077, 0.070175, 0.089385), abs=1e-6
    )
    assert (row.total_cost, row.cost_without_model, row.savings) == (
        53_570,
        57_000,
        3_430,
    )


def test_savings_are_negative_with_too_many_false_positives(spark):
    assert compute_metrics(spark, 65_168, 24_557, 184, 194).savings == -148_570


def test_ratios_are_zero_when_denominator_is_zero(spark):
    row = compute_metrics(spark, 5, 0, 0, 0)
    assert (
        row.precision,
        row.recall,
        row.f1,
        row.mcc,
        row.savings_pct,
        row.caught_pct,
    ) == (0,) * 6


def test_matthews_correlation_does_not_overflow_on_large_counts(spark):
    assert compute_metrics(
        spark, *(n * 10**12 for n in (4, 1, 1, 4))
    ).mcc == pytest.approx(0.6)


def test_approx_roc_is_accurate_even_for_nearly_constant_scores(spark, tmp_path):
    rng = np.random.default_rng(5)
    response = (rng.random(60_000) < 0.05).astype(np.int32)
    base_scores = 1 / (1 + np.exp(2 - response - rng.normal(size=60_000)))
    scores_by_model = [
        base_scores,
        0.5 + base_scores * 1e-9,
        np.where(base_scores < 0.3, 0.3, base_scores),
    ]
    columns = {
        "id": np.arange(180_000),
        "model_id": np.repeat([1, 2, 3], 60_000),
        "probability": np.concatenate(scores_by_model),
        "response": np.tile(response, 3),
    }
    data_dir = plant.write(tmp_path, {"holdout_scores": pa.table(columns)})
    jobs = (
        evaluation.approx_roc_auc,
        evaluation.roc_auc,
        evaluation.best_f1_exact_threshold,
    )
    results = (sorted(job(spark, data_dir).collect()) for job in jobs)
    for scores, approx, exact, best in zip(scores_by_model, *results, strict=True):
        flagged = scores >= approx.threshold
        assert approx[:3] == exact[:3] and approx.auc == pytest.approx(
            exact.auc, abs=0.002
        )
        assert (
            2 * response[flagged].sum() / (flagged.sum() + response.sum())
            > best.f1 - 0.006
        )


def test_approx_roc_returns_nulls_for_single_class(spark, plant_dir):
    row = evaluation.approx_roc_auc(spark, plant_dir).where("model_id = 8").first()
    assert (row.positives, row.auc, row.threshold) == (0, None, None)


def test_error_costs_are_configurable(spark, plant_dir):
    for row in evaluation.cost_savings(spark, plant_dir, ErrorCosts(1, 3)).collect():
        assert row.total_cost == row.false_alarms + 3 * row.missed


def test_custom_threshold_overrides_model_threshold(spark, plant_dir, output):
    verdicts = verdicts_and_risk_bands(
        spark, plant_dir, output.path, threshold=0.7
    ).toPandas()
    assert ((verdicts.prediction == 1) == (verdicts.band == "red")).all()
    num_faulty = verdicts.prediction.sum()
    assert output.read_report("verdict_counts") == {
        "total": len(verdicts),
        "faulty": num_faulty,
        "sound": len(verdicts) - num_faulty,
    }
    with pytest.raises(ValueError, match="between 0.1 and 0.9"):
        verdicts_and_risk_bands(spark, plant_dir, threshold=0.95)


def test_final_report_is_saved_with_all_sections(spark, plant_dir, output):
    row = final_quality_report(spark, plant_dir, output.path).first()
    report = output.read_report("final_report")
    assert report["confusion"] == {name: row[name] for name in ("tn", "fp", "fn", "tp")}
    assert (report["metrics"]["auc"], report["costs"]["savings"]) == (
        row.auc_roc,
        row.savings,
    )
    assert (len(report["thresholds"]), len(report["top_features"])) == (
        16,
        len(plant.LIVE_FEATURES),
    )
    assert f"{row.tp} of {row.tp + row.fn} defects" in report["recommendations"][0]
