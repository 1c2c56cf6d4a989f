"""DuckDB SQL equivalents of the scoring jobs."""

from faultloom.plans.common_sql import (
    EXPORTS,
    MODELS,
    CLASSIFICATION_METRICS,
    auc,
    confusion,
    scored,
    serving_features_sql,
)

_UNLABELLED_FEATURES = serving_features_sql("test_numeric", "test_cells")
SCORED_UNLABELLED_CTES = (
    f"WITH RECURSIVE {EXPORTS}, {MODELS}, {scored('scored', _UNLABELLED_FEATURES)}"
)
_SCORED_LABELLED_CTES = f"""
WITH RECURSIVE {EXPORTS}, {MODELS}, {scored("scored", serving_features_sql("train_numeric", "train_cells"))},
labels AS (SELECT id, response FROM train_numeric)"""

BATCH_SCORE_UNITS = f"""{SCORED_UNLABELLED_CTES}
SELECT id, (probability > 0.5)::INT AS prediction, probability AS failure_probability FROM scored"""

_SCENARIO_FEATURES = f"""(
    SELECT {{'unit': id, 'scenario': scenario}} AS id, feature, coalesce(
        CASE feature WHEN 'row_mean' THEN mean WHEN 'row_std' THEN std WHEN 'row_min' THEN low
            WHEN 'row_max' THEN high WHEN 'row_range' THEN high - low WHEN 'row_nonzero' THEN nonzero END,
        value
    ) AS value
    FROM {_UNLABELLED_FEATURES}, (VALUES
        ('actual', NULL, NULL, NULL, NULL, NULL),
        ('normal', 0.15, 0.08, 0, 0.40, 125),
        ('suspicious', 0.32, 0.22, 0, 0.85, 90),
        ('risky', 0.55, 0.40, 0, 1.0, 55)
    ) AS scenarios(scenario, mean, std, low, high, nonzero))"""

WHAT_IF_SCENARIOS = f"""
WITH RECURSIVE {EXPORTS}, {MODELS}, {scored("scored", _SCENARIO_FEATURES)}
SELECT id.unit AS id, scored.id.scenario, probability, prediction,
    least(150 * probability, 100) AS risk_score, 100 * abs(probability - threshold) AS confidence
FROM scored"""

RESCORE_AFTER_MODEL_CHANGE = f"""{SCORED_UNLABELLED_CTES},
{scored("earlier", serving_features_sql("test_numeric", "test_cells", age=2), age=2)}
SELECT id, earlier.probability AS old_probability, scored.probability AS new_probability,
    ['still_clear', 'newly_flagged', 'cleared', 'still_flagged'][
        1 + scored.prediction + 2 * coalesce(earlier.prediction, 0)
    ] AS change
FROM scored LEFT JOIN earlier USING (id)"""

EARLY_STOPPING_CURVE = f"""{_SCORED_LABELLED_CTES},
stages AS (
    SELECT response, row_number() OVER so_far::INT AS round_no,
        round(base_margin + sum(leaf_value) OVER so_far, 9) AS margin
    FROM scored_leaves JOIN labels USING (id) JOIN live USING (model_id)
    WINDOW so_far AS (PARTITION BY id ORDER BY tree_no, tree_id)
),
curve AS (
    SELECT round_no, auc, arg_max(round_no, (auc, -round_no)) OVER (ORDER BY round_no) AS best_round
    FROM {auc("stages", "round_no", "margin")} WHERE auc IS NOT NULL
)
SELECT * FROM curve
WHERE round_no <= ALL (SELECT round_no FROM curve WHERE round_no - best_round >= 30)"""

FINAL_QUALITY_REPORT = f"""{_SCORED_LABELLED_CTES},
units AS (SELECT * FROM scored JOIN labels USING (id)),
counts AS (
    SELECT model_id, threshold, {confusion("prediction = 1")}, {CLASSIFICATION_METRICS}
    FROM units GROUP BY model_id, threshold
),
grid AS (
    SELECT step / 20 AS threshold, {confusion("probability >= step / 20")}
    FROM units, range(2, 18) AS steps(step) GROUP BY step
)
SELECT model_id, threshold, tn, fp, fn, tp, precision, recall, f1 AS f1_score, auc AS auc_roc,
    10 * fp + 500 * fn AS total_cost, 500 * (tp + fn) - total_cost AS savings,
    coalesce(100 * savings / nullif(500 * (tp + fn), 0), 0) AS savings_pct,
    (SELECT threshold FROM grid ORDER BY 10 * fp + 500 * fn, threshold LIMIT 1) AS cheapest_threshold
FROM counts JOIN {auc("units", "model_id", "round(margin, 9)")} USING (model_id)"""
