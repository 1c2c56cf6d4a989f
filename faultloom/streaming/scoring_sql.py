"""DuckDB reference queries for the scoring streams' output after all input is processed."""

from faultloom.plans.common_sql import MODELS, scored, serving_features_sql
from faultloom.plans.intake_sql import SCORED_REQUEST_CTES, LATEST_READINGS_CTE
from faultloom.plans.scoring_sql import SCORED_UNLABELLED_CTES

STREAM_SCORE_ARRIVING_UNITS = f"""{SCORED_UNLABELLED_CTES}
SELECT id, model_id, probability, prediction, if(prediction = 1, 'HATALI', 'SAGLAM') AS verdict
FROM scored"""

STREAM_SCORE_REQUESTS = f"{SCORED_REQUEST_CTES} SELECT * FROM answers"

STREAM_SCORE_FEED_UNITS = f"""
WITH RECURSIVE {MODELS}, {LATEST_READINGS_CTE},
units AS (
    SELECT id, count(*)::INT AS sensor_count FROM latest_readings JOIN needed USING (sensor) GROUP BY id
),
{scored("scored", serving_features_sql("units", "latest_readings"))}
SELECT id, sensor_count, probability, prediction FROM units JOIN scored USING (id)"""
