"""DuckDB reference queries for the evaluation jobs."""

from faultloom.plans.common_sql import (
    HAS_VALID_PROBABILITY,
    MODELS,
    CLASSIFICATION_METRICS,
    auc,
    confusion,
)

_SCORE_CTES = f"""
WITH {MODELS},
scores AS (SELECT * FROM holdout_scores WHERE {HAS_VALID_PROBABILITY} AND response IN (0, 1)),
stored AS (
    SELECT model_id, coalesce(models.threshold, 0.35) AS threshold,
        {confusion("probability >= coalesce(models.threshold, 0.35)")}, {CLASSIFICATION_METRICS}
    FROM scores LEFT JOIN models USING (model_id) GROUP BY model_id, models.threshold
),
grid AS (
    SELECT model_id, step / 20 AS threshold, {confusion("probability >= step / 20")}, {CLASSIFICATION_METRICS}
    FROM scores, range(2, 18) AS steps(step) GROUP BY model_id, step
),
points AS (
    SELECT DISTINCT model_id, probability AS threshold,
        sum(response) OVER above::BIGINT AS tp, sum(1 - response) OVER above::BIGINT AS fp,
        (sum(response) OVER model - tp)::BIGINT AS fn, (sum(1 - response) OVER model - fp)::BIGINT AS tn
    FROM scores
    WINDOW model AS (PARTITION BY model_id), above AS (PARTITION BY model_id ORDER BY probability DESC)
),
curve AS (
    SELECT * FROM points
    UNION ALL SELECT model_id, 'infinity'::DOUBLE, 0, 0, tp + fn, fp + tn FROM stored
),
areas AS {auc("scores", "model_id")}"""

CONFUSION_METRICS = f"""{_SCORE_CTES}
SELECT *, coalesce(
    (tp::HUGEINT * tn - fp::HUGEINT * fn)
    / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0
) AS mcc
FROM stored"""

CLASSIFICATION_REPORT = f"""{_SCORE_CTES},
classes AS (
    SELECT model_id, label, {CLASSIFICATION_METRICS}, tp + fn AS support
    FROM (
        SELECT model_id, '1' AS label, tp, fp, fn FROM stored
        UNION ALL SELECT model_id, '0', tn, fn, fp FROM stored
    )
)
SELECT * FROM classes
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, (tp + tn) / (tp + tn + fp + fn), tp + tn + fp + fn FROM stored"""

ROC_AUC = f"{_SCORE_CTES} SELECT * FROM areas"

AVERAGE_PRECISION = f"""{_SCORE_CTES}
SELECT model_id, sum(precision * rise) AS average_precision,
    max((tp + fn) / (tp + fn + fp + tn)) AS prevalence
FROM (
    SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY model_id ORDER BY threshold DESC) AS rise
    FROM (SELECT *, {CLASSIFICATION_METRICS} FROM points)
) GROUP BY model_id"""

ROC_CURVE_POINTS = f"""{_SCORE_CTES}
SELECT model_id, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM curve"""

PRECISION_RECALL_CURVE_POINTS = f"""{_SCORE_CTES}
SELECT model_id, threshold, tp + fp AS flagged, if(flagged = 0, 1, tp / flagged) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM curve"""

MODEL_COMPARISON = f"""{_SCORE_CTES},
measures AS (
    SELECT model_id, unnest(['precision', 'recall', 'f1', 'auc']) AS metric,
        unnest([precision, recall, f1, auc]) AS value,
        model_id IN (SELECT model_id FROM models ORDER BY saved_at, model_id LIMIT 1) AS is_baseline
    FROM stored JOIN areas USING (model_id)
)
SELECT other.model_id, other.metric, baseline.value AS baseline_value, other.value AS model_value,
    model_value - baseline_value AS change, 100 * change / nullif(baseline_value, 0) AS change_pct
FROM measures AS other
LEFT JOIN measures AS baseline ON baseline.metric = other.metric AND baseline.is_baseline
WHERE NOT other.is_baseline"""

THRESHOLD_SWEEP = f"{_SCORE_CTES} SELECT * FROM grid"

BEST_F1_GRID_THRESHOLD = f"""{_SCORE_CTES}
SELECT model_id, threshold, precision, recall, f1 FROM grid
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold) = 1"""

BEST_F1_EXACT_THRESHOLD = f"""{_SCORE_CTES}
SELECT model_id, threshold, tp, fp, {CLASSIFICATION_METRICS} FROM points
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold) = 1"""

COST_SAVINGS = f"""{_SCORE_CTES}
SELECT model_id, tp + fn AS defects, tp AS caught, fn AS missed, 100 * recall AS caught_pct,
    fp AS false_alarms, 10 * fp AS fp_cost, 500 * fn AS fn_cost, fp_cost + fn_cost AS total_cost,
    500 * defects AS cost_without_model, cost_without_model - total_cost AS savings,
    coalesce(100 * savings / nullif(cost_without_model, 0), 0) AS savings_pct
FROM stored"""

COST_SWEEP = f"""{_SCORE_CTES}
SELECT model_id, threshold, fp, fn, 10 * fp AS fp_cost, 500 * fn AS fn_cost,
    fp_cost + fn_cost AS total_cost, recall, precision,
    row_number() OVER (PARTITION BY model_id ORDER BY 10 * fp + 500 * fn, threshold) = 1 AS is_cheapest
FROM grid"""

CHEAPEST_EXACT_THRESHOLD = f"""{_SCORE_CTES}
SELECT model_id, threshold, fp, fn, 10 * fp + 500 * fn AS total_cost, current_cost,
    current_cost - total_cost AS extra_savings
FROM curve JOIN (SELECT model_id, 10 * fp + 500 * fn AS current_cost FROM stored) USING (model_id)
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY total_cost, threshold) = 1"""
