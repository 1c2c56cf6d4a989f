"""DuckDB SQL equivalents of the class weighting and split balance jobs."""

CLASS_BALANCE_WEIGHTS = """
WITH totals AS (SELECT count(*) AS total, count(*) FILTER (response = 0) AS good FROM train_numeric)
SELECT response, count(*) AS units, 100 * units / total AS share_pct,
    if(response = 0, 1, good / units) AS ratio_weight, total / (2 * units) AS balanced_weight
FROM train_numeric, totals GROUP BY response, total, good"""

SPLIT_BALANCE_REPORT = """
WITH classes AS (SELECT response, count(*) AS total, round(total / 5) AS fifth FROM train_numeric GROUP BY response),
parts AS (
    SELECT response, unnest(['test', 'validation', 'train']) AS split,
        unnest([fifth, fifth, total - 2 * fifth]) AS size
    FROM classes
)
SELECT split, sum(size)::BIGINT AS units, sum(size * response)::BIGINT AS defects, defects / units AS defect_rate
FROM parts WHERE size > 0 GROUP BY split"""
