"""Jobs that score the units in an export with a saved model."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.metrics import business_value
from faultloom.functions.verdicts import (
    confidence,
    most_likely_class,
    prediction_at,
    risk_score,
)
from faultloom.models.explain import top_features
from faultloom.models.registry import ModelRegistry
from faultloom.models.scenarios import SCENARIOS, ScenarioProfile, scenario_features
from faultloom.models.stopping import (
    PATIENCE,
    auc_tree_by_tree,
    rounded_margin,
    stopping_curve,
)
from faultloom.operators.curves import area_under_roc
from faultloom.operators.sampling import ClassCounts, exact_sample
from faultloom.operators.thresholds import sweep_thresholds
from faultloom.runtime import (
    collect_row,
    collect_summary,
    run_concurrently,
    materialize,
    create_small_table,
)
from faultloom.settings import (
    DEFAULT_COSTS,
    ID,
    LABEL,
    SEED,
    THRESHOLD_GRID,
    ErrorCosts,
)
from faultloom.sources.schemas import UNLABELLED_EXPORT
from faultloom.sources.store import OutputFolder
from faultloom.sources.tables import (
    read_export,
    read_labelled,
    read_unlabelled,
    table_path,
)


def score_export(
    spark: SparkSession, model_dir: str, export_path: str, output_dir: str | None = None
) -> DataFrame:
    """Score a Parquet or CSV export with the live model in ``model_dir`` and write ``predictions`` as CSV."""
    model = ModelRegistry(spark, model_dir).live()
    scored_df = model.score(read_export(spark, export_path, parse_once=False))
    probability = F.col("probability").alias("failure_probability")
    predictions_df = materialize(
        scored_df.select(ID, most_likely_class().alias("prediction"), probability)
    )
    OutputFolder(spark, output_dir).table("predictions", "csv").replace(predictions_df)
    return predictions_df


def batch_score_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every unlabelled unit with the live model."""
    return score_export(
        spark,
        model_dir or data_dir,
        table_path(spark, data_dir, UNLABELLED_EXPORT),
        output_dir,
    )


def spot_check_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 1_000,
    seed: int = SEED,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Compare the live model's predictions with the true labels on a random sample of labelled units.

    ``threshold`` overrides the model's decision threshold.
    """
    model = ModelRegistry(spark, model_dir or data_dir).live()
    prediction = prediction_at(model.threshold if threshold is None else threshold)
    return model.score(exact_sample(read_labelled(spark, data_dir), size, seed)).select(
        ID,
        LABEL,
        "probability",
        prediction.alias("prediction"),
        (prediction == F.col(LABEL)).alias("correct"),
    )


def what_if_scenarios(
    spark: SparkSession,
    data_dir: str,
    more_scenarios: Mapping[str, ScenarioProfile] | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score every unlabelled unit on its actual features and under the normal, suspicious and risky scenarios.

    ``threshold`` overrides the model's decision threshold.
    """
    model = ModelRegistry(spark, model_dir or data_dir).live()
    threshold = model.threshold if threshold is None else threshold
    scenarios = SCENARIOS | {
        name: ScenarioProfile(*p) for name, p in (more_scenarios or {}).items()
    }
    features_df = scenario_features(
        read_unlabelled(spark, data_dir), model.recipe, scenarios
    )
    return model.predict(features_df).select(
        ID,
        "scenario",
        "probability",
        prediction_at(threshold).alias("prediction"),
        risk_score().alias("risk_score"),
        confidence(threshold).alias("confidence"),
    )


def rescore_after_model_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the predictions of the previous and live models, and upsert the new scores into ``unit_scores``."""
    live_model, *previous_models = ModelRegistry(spark, model_dir or data_dir).newest(2)
    units = read_unlabelled(spark, data_dir)
    if previous_models:
        scored_df = live_model.score_beside(
            previous_models[0], units, "old_probability"
        )
        was_flagged = F.col("old_probability") >= previous_models[0].threshold
    else:
        scored_df = live_model.score(units).withColumn(
            "old_probability", F.lit(None).cast("double")
        )
        was_flagged = F.lit(False)
    scored_df = materialize(
        scored_df.withColumn("prediction", prediction_at(live_model.threshold))
    )

    model_id = F.lit(live_model.model_id).cast("bigint").alias("model_id")
    scores_table = OutputFolder(spark, output_dir).keyed_table("unit_scores", ID)
    scores_table.upsert(scored_df.select(ID, model_id, "probability", "prediction"))

    change = F.when(
        F.col("prediction") == 1,
        F.when(was_flagged, "still_flagged").otherwise("newly_flagged"),
    ).otherwise(F.when(was_flagged, "cleared").otherwise("still_clear"))
    probability = F.col("probability").alias("new_probability")
    return scored_df.select(ID, "old_probability", probability, change.alias("change"))


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    patience: int = PATIENCE,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the live model's AUC on the labelled units per boosting round, up to the early stopping round."""
    model = ModelRegistry(spark, model_dir or data_dir).live()
    units = read_labelled(spark, data_dir)
    aucs = auc_tree_by_tree(model, model.recipe.apply(units), ClassCounts.of(units))
    return create_small_table(
        spark,
        stopping_curve(aucs, patience),
        "round_no int, auc double, best_round int",
    )


def final_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: ErrorCosts = DEFAULT_COSTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return one row with the live model's metrics, error costs and savings on all labelled units.

    Also writes ``final_report``, which adds the cost at each threshold, the top features and recommendations.
    """
    registry = ModelRegistry(spark, model_dir or data_dir)
    model = registry.live()
    scored_df = model.score(read_labelled(spark, data_dir))
    scored_df = materialize(
        scored_df.select(LABEL, "probability", rounded_margin().alias("margin"))
    )
    sweep_df = sweep_thresholds(
        scored_df, [], sorted({model.threshold, *THRESHOLD_GRID})
    )
    sweep_rows, auc_row, features = run_concurrently(
        spark,
        lambda: collect_summary(sweep_df.withColumns(business_value(costs))),
        lambda: collect_row(area_under_roc(scored_df, [], "margin")),
        lambda: top_features(registry, model.model_id, 20),
    )
    metrics_by_threshold = {row["threshold"]: row for row in sweep_rows}
    best_threshold = min(
        THRESHOLD_GRID,
        key=lambda threshold: metrics_by_threshold[threshold]["total_cost"],
    )
    current_metrics = metrics_by_threshold[model.threshold] | {"auc": auc_row["auc"]}

    def select(metrics: dict, names: str) -> dict:
        return {name: metrics[name] for name in names.split()}

    report = {
        "model_id": model.model_id,
        "metrics": select(current_metrics, "threshold auc precision recall f1"),
        "confusion": select(current_metrics, "tn fp fn tp"),
        "unit_costs": asdict(costs),
        "costs": select(
            current_metrics,
            "fp_cost fn_cost total_cost cost_without_model savings savings_pct",
        ),
        "thresholds": [
            select(metrics_by_threshold[t], "threshold total_cost precision recall")
            for t in THRESHOLD_GRID
        ],
        "top_features": features,
        "recommendations": _build_recommendations(
            current_metrics, metrics_by_threshold[best_threshold], features
        ),
    }
    OutputFolder(spark, output_dir).report("final_report", report)

    summary = select(
        current_metrics,
        "threshold tn fp fn tp precision recall f1 auc total_cost savings savings_pct",
    )
    return create_small_table(
        spark,
        [(model.model_id, *summary.values(), best_threshold)],
        """model_id bigint, threshold double, tn bigint, fp bigint, fn bigint, tp bigint,
        precision double, recall double, f1_score double, auc_roc double, total_cost bigint,
        savings bigint, savings_pct double, cheapest_threshold double""",
    )


def _build_recommendations(
    current_metrics: dict, best_metrics: dict, features: list[dict]
) -> list[str]:
    recommendations = [
        f"The model catches {current_metrics['caught']:,} of {current_metrics['defects']:,} defects "
        f"({current_metrics['caught_pct']:.1f} %) for {current_metrics['false_alarms']:,} needless inspections."
    ]
    if current_metrics["savings"] > 0:
        recommendations.append(
            f"It saves ${current_metrics['savings']:,} over shipping unchecked: pilot it on one line."
        )
    else:
        recommendations.append(
            "It saves nothing over shipping unchecked: do not roll it out as it is."
        )
    if (
        cost_reduction := current_metrics["total_cost"] - best_metrics["total_cost"]
    ) > 0:
        recommendations.append(
            f"A threshold of {best_metrics['threshold']:.2f} would cost ${cost_reduction:,} less."
        )
    if important_features := [
        row["feature"] for row in features if row["importance"] > 0
    ]:
        recommendations.append(
            f"Maintenance should look first at what drives {', '.join(important_features[:3])}."
        )
    return recommendations
