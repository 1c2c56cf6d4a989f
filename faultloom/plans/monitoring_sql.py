"""DuckDB SQL reference queries for the monitoring jobs."""

from faultloom.plans.common_sql import (
    EXPORTS,
    HAS_VALID_PROBABILITY,
    MODELS,
    CLASSIFICATION_METRICS,
    auc,
    confusion,
)

LOG_CTES = f"""
WITH {MODELS},
logged AS (
    SELECT DISTINCT score_id, id, model_id, scored_at, probability,
        coalesce(models.threshold, 0.35) AS threshold,
        (probability >= coalesce(models.threshold, 0.35))::INT AS prediction
    FROM score_log LEFT JOIN models USING (model_id) WHERE {HAS_VALID_PROBABILITY}
),
verdicts AS (
    SELECT * FROM logged WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, score_id DESC) = 1
),
decided AS (SELECT DISTINCT * FROM inspections WHERE id IS NOT NULL AND response IN (0, 1)),
findings AS (
    SELECT * FROM decided
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY inspected_at DESC, inspection_id DESC) = 1
)"""

OUTCOME = "['tn', 'fp', 'fn', 'tp'][1 + prediction + 2 * response]"

VERDICTS_AND_RISK_BANDS = f"""{LOG_CTES}
SELECT score_id, id, threshold, prediction, if(prediction = 1, 'HATALI', 'SAGLAM') AS verdict,
    least(150 * probability, 100) AS risk_score, 100 * abs(probability - threshold) AS confidence,
    CASE WHEN probability >= 0.70 THEN 'red' WHEN probability >= 0.35 THEN 'yellow' ELSE 'green' END
        AS band
FROM logged"""

SCORES_BESIDE_ACTUALS = f"""{LOG_CTES}
SELECT id, model_id, probability, prediction, response, coalesce({OUTCOME}, 'open') AS outcome
FROM verdicts LEFT JOIN findings USING (id)"""

WEEKLY_MODEL_MONITORING = f"""{LOG_CTES},
units AS (
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start
    FROM verdicts LEFT JOIN findings USING (id)
),
weeks AS (
    SELECT week_start, model_id, count(*) AS units, sum(prediction)::BIGINT AS flagged,
        count(response) AS inspected, {confusion("prediction = 1")}, {CLASSIFICATION_METRICS}
    FROM units GROUP BY week_start, model_id
)
SELECT week_start, model_id, units, flagged, inspected, tp, fp, fn, recall, precision,
    10 * fp + 500 * fn AS total_cost, auc
FROM weeks
LEFT JOIN {auc("units WHERE response IS NOT NULL", "week_start, model_id")} USING (week_start, model_id)"""

SENSOR_DRIFT_REPORT = f"""
WITH {EXPORTS},
cells AS (
    SELECT sensor, value, 1 AS train, 0 AS test FROM train_cells
    UNION ALL SELECT sensor, value, 0, 1 FROM test_cells
),
distances AS (
    SELECT sensor, max(gap) AS max_gap FROM (
        SELECT sensor, abs(
            sum(train) OVER below / nullif(sum(train) OVER every, 0)
            - sum(test) OVER below / nullif(sum(test) OVER every, 0)
        ) AS gap
        FROM cells WHERE isfinite(value)
        WINDOW every AS (PARTITION BY sensor), below AS (PARTITION BY sensor ORDER BY value)
    ) GROUP BY sensor
)
SELECT sensor, avg((value IS NULL)::INT) FILTER (train = 1) AS train_missing_ratio,
    avg((value IS NULL)::INT) FILTER (test = 1) AS test_missing_ratio,
    avg(value) FILTER (train = 1 AND isfinite(value)) AS train_mean,
    avg(value) FILTER (test = 1 AND isfinite(value)) AS test_mean, max(max_gap) AS max_gap
FROM cells LEFT JOIN distances USING (sensor) GROUP BY sensor"""

MERGE_INSPECTION_LABELS = f"""{LOG_CTES}, {EXPORTS},
units AS (
    SELECT id, response AS exported, count(value)::INT AS present_count FROM train_cells GROUP BY ALL
    UNION ALL
    SELECT id, NULL, count(value)::INT FROM test_cells
    WHERE id IN (SELECT id FROM findings EXCEPT SELECT id FROM train_numeric) GROUP BY id
)
SELECT id, coalesce(findings.response, exported) AS response,
    CASE WHEN exported IS NULL THEN 'added' WHEN exported <> findings.response THEN 'corrected'
        ELSE 'kept' END AS action,
    inspection_id, present_count
FROM units LEFT JOIN findings USING (id)"""
