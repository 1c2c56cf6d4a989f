"""DuckDB SQL reference queries for the feature jobs."""

from faultloom.plans.common_sql import (
    EXPORTS,
    MODELS,
    serving_features_sql,
    row_statistics_sql,
)

_CELLS_WITH_SENSOR_METADATA = "train_cells JOIN sensors USING (sensor)"

ROW_FEATURES = f"""
WITH {EXPORTS}
SELECT id, row_mean, row_std, row_min, row_max, row_range, row_nonzero,
    width - present AS missing_count, missing_count / width AS missing_ratio
FROM {row_statistics_sql("train_cells")}"""

ROW_FEATURES_CUMULATIVE = f"""
WITH {EXPORTS},
grown AS (
    SELECT id, list_avg(readings) AS row_mean,
        list_stddev_samp(readings || [row_mean]) AS row_std,
        list_min(readings || [row_mean, row_std]) AS row_min,
        list_max(readings || [row_mean, row_std, row_min]) AS row_max,
        row_max - row_min AS row_range, row_std - list_stddev_samp(readings) AS std_skew, nonzero
    FROM (
        SELECT id, list(value) FILTER (isfinite(value)) AS readings,
            count(*) FILTER (value <> 0) AS nonzero
        FROM clean_cells GROUP BY id HAVING bool_and(isfinite(value)) AND count(*) > 1
    )
)
SELECT id, row_mean, row_std, row_min, row_max, row_range,
    (nonzero + len(list_filter(
        [row_mean, row_std, row_min, row_max, row_range], lambda x: abs(x) > 1e-12
    )))::INT AS row_nonzero,
    std_skew
FROM unit_gaps LEFT JOIN grown USING (id) WHERE gaps = 0"""

LINE_FEATURES = f"""
WITH {EXPORTS}
SELECT id, line, row_mean AS line_mean, row_std AS line_std, width - present AS line_missing,
    row_nonzero AS line_nonzero
FROM {row_statistics_sql(_CELLS_WITH_SENSOR_METADATA, "id, line")} WHERE width > 1"""

STATION_MEAN_FEATURES = f"""
WITH {EXPORTS}
SELECT id, line, station, present AS present_count, row_mean AS station_mean
FROM {row_statistics_sql(_CELLS_WITH_SENSOR_METADATA, "id, line, station")} WHERE present > 0"""

ENGINEERED_FEATURE_TABLE = f"""
WITH {EXPORTS},
candidates AS (
    SELECT id, -2 AS part, position AS place, value FROM {_CELLS_WITH_SENSOR_METADATA}
    UNION ALL
    SELECT id, -1, unnest(range(8)), unnest([
        row_mean, row_std, row_min, row_max, row_range,
        width - present, (width - present) / width, row_nonzero
    ]) FROM {row_statistics_sql("train_cells")}
    UNION ALL
    SELECT id, line, unnest(range(4)), unnest([row_mean, row_std, width - present, row_nonzero])
    FROM {row_statistics_sql(_CELLS_WITH_SENSOR_METADATA, "id, line")} WHERE width > 1
),
filled AS (SELECT part, place FROM candidates GROUP BY part, place HAVING 10 * count(value) >= count(*))
SELECT id, response, list(if(isfinite(value), value, -999) ORDER BY part, place) AS features
FROM candidates JOIN filled USING (part, place) JOIN unit_gaps USING (id) GROUP BY id, response"""

PREPARE_SCORING_FEATURES = f"""
WITH {EXPORTS}, {MODELS}
SELECT id, list(value ORDER BY place) AS features
FROM {serving_features_sql("test_numeric", "test_cells")} GROUP BY id"""

FACTOR_CHECKS = f"""
WITH {EXPORTS},
checks AS (
    SELECT id, unnest(['row_mean', 'row_std', 'row_range', 'active_sensors', 'filled_share']) AS factor,
        unnest([row_mean, row_std, row_range, active, present / width]) AS factor_value,
        unnest([0.25, 0.15, 0.50, NULL, NULL]) AS at_most,
        unnest([NULL, NULL, NULL, 100, 0.20]) AS at_least
    FROM {row_statistics_sql("test_cells")}
)
SELECT id, factor, factor_value,
    coalesce(round(factor_value, 9) <= at_most, round(factor_value, 9) >= at_least, false) AS ok
FROM checks"""


def _range_class_sql(
    stat_expr: str, normal_predicate: str, risky_predicate: str
) -> str:
    value = f"round({stat_expr}, 9)"
    return f"""CASE WHEN {value} {normal_predicate} THEN 'normal' WHEN {value} {risky_predicate} THEN 'risky'
        WHEN {value} IS NOT NULL THEN 'other' END"""


NORMAL_RANGE_CLASSES = f"""
WITH {EXPORTS},
classes AS (
    SELECT id,
        {_range_class_sql("row_mean", "BETWEEN 0.10 AND 0.25", "> 0.40")} AS mean_class,
        {_range_class_sql("row_std", "BETWEEN 0.05 AND 0.15", "> 0.30")} AS std_class,
        {_range_class_sql("row_min", "= 0", "= NULL")} AS min_class,
        {_range_class_sql("row_max", "BETWEEN 0.30 AND 0.50", "> 0.80")} AS max_class,
        {_range_class_sql("active", "> 100", "< 70")} AS active_class,
        {_range_class_sql("1 - present / width", "BETWEEN 0.70 AND 0.80", "> 0.90")} AS missing_class
    FROM {row_statistics_sql("test_cells")}
)
SELECT *, len(list_filter(
    [mean_class, std_class, max_class, active_class, missing_class], lambda name: name = 'risky'
))::INT AS risky_count
FROM classes"""
