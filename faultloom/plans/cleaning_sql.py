"""DuckDB reference queries for the cleaning jobs."""

from faultloom.plans.common_sql import EXPORTS

CLEAN_TEST_EXTRACT = f"""
WITH {EXPORTS},
choice AS (
    SELECT if(count(*) >= 100, 'all_sensors', 'low_missing') AS strategy FROM test_numeric
    WHERE id NOT IN (SELECT id FROM test_cells WHERE value IS NULL)
),
chosen AS (
    SELECT *, strategy = 'all_sensors' OR sensor IN (SELECT sensor FROM kept) AS wanted
    FROM sensors, choice
)
SELECT id, strategy, count(*) FILTER (wanted)::INT AS sensor_count,
    coalesce(list(value ORDER BY position) FILTER (wanted), []) AS readings
FROM test_cells JOIN chosen USING (sensor)
GROUP BY id, strategy HAVING NOT bool_or(wanted AND value IS NULL)"""

CLEAN_TRAIN_EXTRACT = f"""
WITH {EXPORTS}
SELECT id, response, coalesce(readings, []) AS readings
FROM unit_gaps
LEFT JOIN (SELECT id, list(value ORDER BY position) AS readings FROM clean_cells GROUP BY id) USING (id)
WHERE gaps = 0"""

CLEANING_LOSS_REPORT = f"""
WITH {EXPORTS}
SELECT gaps, count(*) AS units, sum(response)::BIGINT AS defects, avg(response) AS defect_rate,
    sum(count(*)) OVER (ORDER BY gaps)::BIGINT AS units_up_to,
    sum(sum(response)) OVER (ORDER BY gaps)::BIGINT AS defects_up_to
FROM unit_gaps GROUP BY gaps"""

CHUNK_COMPLETENESS_REPORT = f"""
WITH {EXPORTS}
SELECT chunk_no, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count,
    count(*) FILTER (gaps = 0) AS clean_rows
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 50000 + 1 AS chunk_no FROM unit_gaps)
GROUP BY chunk_no"""

MEDIAN_FILL = f"""
WITH {EXPORTS},
medians AS (
    SELECT sensor, coalesce(median(value) FILTER (isfinite(value)), 0) AS median
    FROM train_cells GROUP BY sensor HAVING 10 * count(value) > count(*)
)
SELECT id, response, (count(*) - count(value))::INT AS filled_count,
    list(coalesce(value, median) ORDER BY position) AS readings
FROM train_cells JOIN medians USING (sensor) JOIN sensors USING (sensor) GROUP BY id, response"""
