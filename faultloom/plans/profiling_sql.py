"""DuckDB SQL queries that define the expected output of the profiling jobs."""

from faultloom.plans.common_sql import EXPORTS

EXPLORE_TRAINING_DATA = f"""
WITH {EXPORTS},
classes AS (
    SELECT dataset, count(id) AS total_rows, count(*) FILTER (response = 0) AS good,
        count(*) FILTER (response = 1) AS defects
    FROM (VALUES ('raw'), ('clean')) AS names(dataset)
    LEFT JOIN unit_gaps ON dataset = 'raw' OR gaps = 0 GROUP BY dataset
),
layouts AS (
    SELECT dataset, count(*)::INT AS width, sum(gaps) AS gaps, list_sort(list(DISTINCT line)) AS lines,
        count(DISTINCT station)::INT AS stations
    FROM (
        SELECT 'raw' AS dataset, line, station, gaps FROM sensors LEFT JOIN train_gaps USING (sensor)
        UNION ALL SELECT 'clean', line, station, 0 FROM kept
    ) GROUP BY dataset
)
SELECT dataset, total_rows, width + 2 AS total_columns, width AS feature_columns,
    good AS target_0_count, defects AS target_1_count,
    100 * defects / nullif(total_rows, 0) AS failure_rate,
    100 * gaps / nullif(total_rows * total_columns, 0) AS missing_ratio,
    lines AS unique_lines, stations AS unique_stations
FROM classes JOIN layouts USING (dataset)"""

MISSING_BY_COLUMN = f"""
WITH {EXPORTS}
SELECT dataset, sensor, gaps AS missing_count, gaps / units AS missing_ratio, gaps = 0 AS is_complete,
    2 * gaps < units AS kept_for_cleaning, 10 * gaps < 9 * units AS kept_for_training,
    10 * gaps <= 9 * units AS kept_for_tuning
FROM (SELECT 'train' AS dataset, * FROM train_gaps UNION ALL SELECT 'test', * FROM test_gaps)"""

_ALL_COLUMNS_CTE = """
all_columns AS (
    SELECT units, gaps FROM train_gaps
    UNION ALL SELECT count(*), unnest([0, 0]) FROM train_numeric
)"""

MISSING_SUMMARY = f"""
WITH {EXPORTS}, {_ALL_COLUMNS_CTE}
SELECT sum(units)::BIGINT AS total_cells, sum(gaps)::BIGINT AS missing_cells,
    100 * missing_cells / total_cells AS missing_pct, min(100 * gaps / units) AS min_column_pct,
    max(100 * gaps / units) AS max_column_pct, avg(100 * gaps / units) AS mean_column_pct,
    count(*) FILTER (gaps = 0)::INT AS complete_columns,
    count(*) FILTER (10 * gaps > 9 * units)::INT AS columns_over_90,
    (SELECT count(*) FROM train_numeric WHERE id NOT IN (SELECT id FROM train_cells WHERE value IS NULL))
        AS complete_rows
FROM all_columns"""

MISSING_RATIO_HISTOGRAM = f"""
WITH {EXPORTS}, {_ALL_COLUMNS_CTE},
span AS (SELECT min(gaps) AS low, max(gaps) - min(gaps) AS width, max(units) AS total FROM all_columns),
bins AS (
    SELECT bin::INT AS bin, 50 * low + bin * width AS lower, lower + width AS upper, total
    FROM span, range(50) AS numbers(bin)
)
SELECT bin, 2 * lower / total AS lower_pct, 2 * upper / total AS upper_pct,
    count(gaps)::INT AS column_count
FROM bins LEFT JOIN all_columns ON 50 * gaps >= lower AND (50 * gaps < upper OR bin = 49)
GROUP BY ALL"""

FIRST_ROWS_MISSING_ESTIMATE = f"""
WITH {EXPORTS}
SELECT sensor,
    avg((value IS NULL)::INT) FILTER (id IN (SELECT id FROM test_numeric ORDER BY id LIMIT 5000))
        AS head_ratio,
    avg((value IS NULL)::INT) AS full_ratio,
    head_ratio < 0.5 AS kept_by_head, full_ratio < 0.5 AS kept_by_full
FROM test_cells GROUP BY sensor"""

STATION_LAYOUT_AND_DEFECTS = f"""
WITH {EXPORTS},
layout AS (
    SELECT line, station, count(*)::INT AS sensor_count,
        sum(count(*)) OVER (PARTITION BY line)::INT AS line_sensor_count,
        row_number() OVER (ORDER BY count(*) DESC, min(position))::INT AS size_rank
    FROM sensors GROUP BY line, station
),
visits AS (
    SELECT DISTINCT id, response, line, station FROM train_cells JOIN sensors USING (sensor)
    WHERE value IS NOT NULL
)
SELECT layout.*, count(id) AS units, count(*) FILTER (response = 1) AS defects,
    avg(response) AS defect_rate,
    avg(response) / (SELECT nullif(avg(response), 0) FROM train_numeric) AS lift
FROM layout LEFT JOIN visits USING (line, station) GROUP BY ALL"""

CORRELATED_SENSOR_PAIRS = f"""
WITH {EXPORTS},
finite AS (SELECT id, position, value FROM train_cells JOIN sensors USING (sensor) WHERE isfinite(value)),
pairs AS (
    SELECT a.position AS first, b.position AS second, count(*) AS shared_rows,
        corr(a.value, b.value) AS correlation
    FROM finite AS a JOIN finite AS b ON a.id = b.id AND a.position < b.position
    GROUP BY a.position, b.position
    HAVING count(*) >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, shared_rows, correlation
FROM pairs JOIN sensors AS a ON a.position = first JOIN sensors AS b ON b.position = second
WHERE abs(correlation) > 0.95"""
