"""DuckDB reference queries for the feature importance jobs."""

from faultloom.plans.common_sql import MODELS

_IMPORTANCE_CTES = f"""
WITH {MODELS},
gains AS (
    SELECT model_id, age, feature, place, count(tree_id) AS splits, coalesce(avg(gain), 0) AS gain
    FROM listed LEFT JOIN nodes USING (model_id, feature) GROUP BY model_id, age, feature, place
),
shares AS (
    SELECT *, coalesce(gain / nullif(sum(gain) OVER (PARTITION BY model_id), 0), 0) AS share FROM gains
)"""

GAIN_FEATURE_IMPORTANCE = f"""{_IMPORTANCE_CTES}
SELECT model_id, feature, splits, share AS importance,
    row_number() OVER (PARTITION BY model_id ORDER BY share DESC, place)::INT AS rank
FROM shares"""

STATION_MAINTENANCE_PRIORITY = rf"""{_IMPORTANCE_CTES}
SELECT regexp_extract(feature, '^l(\d+)', 1)::INT AS line,
    regexp_extract(feature, '_s(\d+)', 1)::INT AS station, count(*)::INT AS sensor_count,
    sum(share) AS importance, first(feature ORDER BY share DESC, place) AS top_sensor,
    row_number() OVER (ORDER BY importance DESC, line, station)::INT AS priority
FROM shares WHERE age = 1 AND regexp_full_match(feature, 'l\d+_s\d+_f\d+') GROUP BY line, station"""
