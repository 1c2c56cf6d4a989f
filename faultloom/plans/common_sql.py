"""Common table expressions that the DuckDB statements of the jobs' results share.

The statements favour the plainest formulation over speed, so that they check the jobs independently.
"""

ROW_FEATURES = (
    "('row_mean', 'row_std', 'row_min', 'row_max', 'row_range', 'row_nonzero')"
)

EXPORTS = r"""
sensors AS (
    SELECT column_name AS sensor, row_number() OVER () AS position,
        regexp_extract(column_name, '^l(\d+)_', 1)::INT AS line,
        regexp_extract(column_name, '_s(\d+)_', 1)::INT AS station
    FROM (DESCRIBE test_numeric) WHERE column_name <> 'id'
),
train_cells AS (
    SELECT id, response, sensor, if(isnan(value), NULL, value) AS value
    FROM train_numeric UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS(* EXCLUDE (id, response))))
),
test_cells AS (
    SELECT id, sensor, if(isnan(value), NULL, value) AS value
    FROM test_numeric UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS(* EXCLUDE (id))))
),
train_gaps AS (
    SELECT sensor, count(*) AS units, count(*) - count(value) AS gaps FROM train_cells GROUP BY sensor
),
test_gaps AS (
    SELECT sensor, count(*) AS units, count(*) - count(value) AS gaps FROM test_cells GROUP BY sensor
),
kept AS (SELECT sensors.* FROM sensors JOIN test_gaps USING (sensor) WHERE 2 * gaps < units),
unit_gaps AS (
    SELECT id, response, count(*) FILTER (value IS NULL AND position IS NOT NULL)::INT AS gaps
    FROM train_cells LEFT JOIN kept USING (sensor) GROUP BY id, response
),
clean_cells AS (
    SELECT * FROM train_cells JOIN kept USING (sensor)
    WHERE id IN (SELECT id FROM unit_gaps WHERE gaps = 0)
)"""

MODELS = f"""
models AS (
    SELECT model_id, saved_at, base_margin, feature_names,
        if(threshold IS NULL OR isnan(threshold), 0.35, threshold) AS threshold,
        row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age
    FROM model_configs
),
live AS (SELECT * FROM models WHERE age = 1),
listed AS (
    SELECT model_id, age, unnest(feature_names) AS feature,
        generate_subscripts(feature_names, 1) AS place
    FROM models
),
needed AS (SELECT feature AS sensor, place FROM listed WHERE age = 1 AND feature NOT IN {ROW_FEATURES}),
nodes AS (
    SELECT model_id, tree_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node_no,
        unnest(nodes, recursive := true)
    FROM model_trees
)"""

# Parquet statistics leave out NaN, and DuckDB drops a comparison that they seem to settle.
HAS_VALID_PROBABILITY = "probability BETWEEN 0 AND 1 AND NOT isnan(probability)"

CLASSIFICATION_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def confusion(flagged: str) -> str:
    """The four confusion counts for a condition."""
    return f"""
    count(*) FILTER (response = 0 AND NOT ({flagged})) AS tn,
    count(*) FILTER (response = 0 AND {flagged}) AS fp,
    count(*) FILTER (response = 1 AND NOT ({flagged})) AS fn,
    count(*) FILTER (response = 1 AND {flagged}) AS tp"""


def auc(rows: str, keys: str, score: str = "probability") -> str:
    """A subquery with each group's class counts and AUC, by the rank-sum formula."""
    return f"""(
    SELECT {keys}, count(*) FILTER (response = 1) AS positives,
        count(*) FILTER (response = 0) AS negatives,
        (sum(midrank * response) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {score})
            + (count(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2 AS midrank
        FROM {rows}
    ) GROUP BY {keys})"""


def row_statistics_sql(cells: str, keys: str = "id") -> str:
    """A subquery with the row statistics of each group of cells, whose gaps are null."""
    return f"""(
    SELECT {keys}, count(*)::INT AS width, count(value)::INT AS present,
        count(*) FILTER (value <> 0)::INT AS active,
        if(bool_and(isfinite(value)), avg(value), NULL) AS row_mean,
        if(bool_and(isfinite(value)), stddev_samp(value) FILTER (isfinite(value)), NULL) AS row_std,
        if(isfinite(min(value)), min(value), NULL) AS row_min,
        if(isfinite(max(value)), max(value), NULL) AS row_max,
        row_max - row_min AS row_range,
        count(*) FILTER (value IS DISTINCT FROM 0)::INT AS row_nonzero
    FROM {cells} GROUP BY {keys})"""


def row_feature_values_sql(cells: str) -> str:
    """A subquery with one row per id and row feature."""
    return f"""(
    SELECT id, unnest(list_value{ROW_FEATURES}) AS feature,
        unnest([row_mean, row_std, row_min, row_max, row_range, row_nonzero]) AS value
    FROM {row_statistics_sql(cells)})"""


def serving_features_sql(units: str, cells: str, age: int = 1) -> str:
    """A subquery with one row per unit and listed feature of the model of that age."""
    listed = f"(SELECT id, feature, place FROM {units}, listed WHERE age = {age})"
    readings = f"""(
    SELECT wanted.id, feature, value FROM {listed} AS wanted
    LEFT JOIN {cells} AS given ON given.id = wanted.id AND sensor = feature
    WHERE feature NOT IN {ROW_FEATURES})"""
    return f"""(
    SELECT id, feature, place, coalesce(value, 0) AS value
    FROM {listed} LEFT JOIN ({readings} UNION ALL {row_feature_values_sql(readings)}) USING (id, feature))"""


def scored(name: str, inputs: str, age: int = 1) -> str:
    """Recursive table expressions that walk the trees: ``<name>_leaves`` and ``<name>``."""
    return f"""
{name}_inputs AS MATERIALIZED {inputs},
{name}_walk(id, tree_id, node_no) AS (
    SELECT id, tree_id, 0 FROM (SELECT DISTINCT id FROM {name}_inputs),
        (SELECT tree_id FROM model_trees JOIN models USING (model_id) WHERE age = {age})
    UNION ALL
    SELECT id, tree_id,
        CASE WHEN value IS NULL THEN missing_node WHEN value < split_value THEN yes_node ELSE no_node END
    FROM {name}_walk JOIN nodes USING (tree_id, node_no) JOIN {name}_inputs USING (id, feature)
),
{name}_leaves AS (SELECT * FROM {name}_walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL),
{name} AS (
    SELECT id, model_id, threshold, base_margin + sum(leaf_value) AS margin,
        1 / (1 + exp(-margin)) AS probability, (probability >= threshold)::INT AS prediction
    FROM {name}_leaves JOIN models USING (model_id) GROUP BY id, model_id, threshold, base_margin
)"""
