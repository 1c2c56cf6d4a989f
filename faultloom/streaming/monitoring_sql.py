"""DuckDB reference queries for the monitoring streams' output after all input is processed."""

from faultloom.plans.common_sql import EXPORTS
from faultloom.plans.monitoring_sql import LOG_CTES, OUTCOME

STREAM_MISSING_PROFILE = f"""
WITH {EXPORTS}
SELECT sensor, units, gaps AS missing_count, gaps / units AS missing_ratio, 2 * gaps < units AS kept
FROM train_gaps"""

STREAM_HOURLY_VERDICT_COUNTS = f"""{LOG_CTES}
SELECT date_trunc('hour', scored_at) AS hour_start, model_id, count(*) AS total,
    sum(prediction)::BIGINT AS faulty, total - faulty AS sound, avg(probability) AS mean_probability
FROM logged GROUP BY hour_start, model_id"""

STREAM_LATEST_VERDICTS = f"""{LOG_CTES}
SELECT id, score_id, model_id, scored_at, probability, prediction FROM verdicts"""

STREAM_INSPECTION_OUTCOMES = f"""{LOG_CTES}
SELECT inspection_id, decided.id, score_id, coalesce({OUTCOME}, 'unscored') AS outcome,
    CASE outcome WHEN 'fp' THEN 10 WHEN 'fn' THEN 500 ELSE 0 END AS cost
FROM decided LEFT JOIN logged ON logged.id = decided.id AND scored_at <= inspected_at
QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY scored_at DESC, score_id DESC) = 1"""
