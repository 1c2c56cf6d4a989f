"""DuckDB SQL reference queries for the request, upload and sensor feed jobs."""

from faultloom.plans.common_sql import (
    EXPORTS,
    MODELS,
    row_feature_values_sql,
    scored,
    serving_features_sql,
)

_REQUEST_CTES = """
calls AS (
    SELECT request_id, endpoint, try_cast(payload AS JSON) AS body,
        CASE WHEN endpoint = '/predict' THEN [body -> '$.features']
            WHEN json_type(body, '$.samples') = 'ARRAY' THEN body -> '$.samples[*]' END AS records
    FROM (SELECT DISTINCT * FROM predict_requests) WHERE endpoint IN ('/predict', '/predict/batch')
),
records AS (
    SELECT request_id, generate_subscripts(records, 1)::INT AS sample_no, unnest(records) AS record
    FROM calls
),
members AS (
    SELECT request_id, sample_no, member.key AS sensor,
        arg_max(member.type, member.id) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS is_number,
        try_cast(arg_max(member.value, member.id) AS DOUBLE) AS value
    FROM records, json_each(record) AS member GROUP BY request_id, sample_no, member.key
),
invalid AS (
    SELECT request_id FROM calls WHERE records IS NULL
    UNION SELECT request_id FROM records WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
    UNION SELECT request_id FROM members WHERE NOT is_number
),
valid AS (SELECT request_id, sample_no FROM records ANTI JOIN invalid USING (request_id))"""

_RECORD_KEY = "{'request_id': request_id, 'sample_no': sample_no} AS id"
_RECORD_FEATURES = serving_features_sql(
    f"(SELECT {_RECORD_KEY} FROM valid)",
    f"(SELECT {_RECORD_KEY}, sensor, value FROM members)",
)
SCORED_REQUEST_CTES = f"""
WITH RECURSIVE {MODELS}, {_REQUEST_CTES}, {scored("scored", _RECORD_FEATURES)},
answers AS (
    SELECT id.request_id, id.sample_no, 'success' AS status, (probability > 0.5)::INT AS prediction,
        probability
    FROM scored
    UNION ALL SELECT request_id, 0, 'invalid', NULL, NULL FROM invalid
)"""

SCORE_SINGLE_REQUESTS = f"""{SCORED_REQUEST_CTES}
SELECT answers.* EXCLUDE (sample_no) FROM answers JOIN calls USING (request_id)
WHERE endpoint = '/predict'"""

SCORE_BATCH_REQUESTS = f"""{SCORED_REQUEST_CTES}
SELECT answers.* FROM answers JOIN calls USING (request_id) WHERE endpoint = '/predict/batch'"""

REQUEST_RECORDS_TO_TABLE = f"""
WITH {EXPORTS}, {_REQUEST_CTES}
SELECT request_id, sample_no,
    coalesce(list(sensor ORDER BY position) FILTER (position IS NOT NULL), []) AS sensors,
    coalesce(list(value ORDER BY position) FILTER (position IS NOT NULL), []) AS readings,
    (count(sensor) - count(position))::INT AS unknown_names
FROM valid LEFT JOIN members USING (request_id, sample_no) LEFT JOIN sensors USING (sensor)
GROUP BY request_id, sample_no"""

_UPLOAD_CTES = r"""
files AS (
    SELECT upload_id, threshold AS chosen, regexp_split_to_array(csv_text, '\r?\n') AS lines,
        split(lines[1], ',') AS header
    FROM csv_uploads
),
columns AS (
    SELECT upload_id, sensor, min(column_no) AS column_no
    FROM (
        SELECT upload_id, unnest(header) AS sensor, generate_subscripts(header, 1) AS column_no FROM files
    ) GROUP BY upload_id, sensor
),
data_lines AS (
    SELECT upload_id, line_no, split(line, ',') AS cells,
        CASE WHEN len(cells) <> width THEN 'wrong_cell_count'
            WHEN list_bool_and(list_transform(cells, lambda cell: regexp_full_match(
                cell, '|NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
            ))) THEN 'ok' ELSE 'bad_number' END AS status
    FROM (
        SELECT upload_id, len(header) AS width, unnest(lines) AS line,
            generate_subscripts(lines, 1)::INT AS line_no
        FROM files
    ) WHERE line_no > 1 AND line <> ''
),
upload_cells AS (
    SELECT upload_id, line_no, sensor, cell,
        if(cell IN ('', 'NaN'), NULL, try_cast(cell AS DOUBLE)) AS value
    FROM (
        SELECT upload_id, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
        FROM data_lines WHERE status = 'ok'
    ) JOIN columns USING (upload_id, column_no)
)"""

UPLOAD_SCHEMA_CHECK = f"""
WITH {MODELS}, {_UPLOAD_CTES},
headers AS (SELECT upload_id, if(lines[1] <> '', list_distinct(header), []) AS names FROM files),
wanted AS (SELECT list(sensor ORDER BY place) AS sensors FROM needed)
SELECT upload_id, 'id' IN names AS has_id, 'response' IN names AS has_response,
    len(list_filter(sensors, lambda name: name IN names))::INT AS common_count,
    list_filter(sensors, lambda name: name NOT IN names) AS absent_sensors,
    len(list_filter(names, lambda name: NOT list_contains(sensors || ['id', 'response'], name)))::INT
        AS extra_count
FROM headers, wanted"""

_LINE_KEY = "{'upload_id': upload_id, 'line_no': line_no} AS id"
_UPLOAD_LINE_FEATURES = f"""(
    SELECT {_LINE_KEY}, sensor AS feature, if(cell IS NULL, 0, value) AS value
    FROM (SELECT upload_id, line_no, sensor FROM data_lines, needed WHERE status = 'ok')
    LEFT JOIN upload_cells USING (upload_id, line_no, sensor)
    UNION ALL
    SELECT id, feature, if(feature = 'row_nonzero', coalesce(value, 0), value)
    FROM (
        SELECT {_LINE_KEY}, feature FROM data_lines, listed
        WHERE status = 'ok' AND age = 1 AND feature NOT IN (SELECT sensor FROM needed)
    ) LEFT JOIN {row_feature_values_sql("measured")} USING (id, feature))"""

_SCORED_LINE_CTES = f"""
WITH RECURSIVE {MODELS}, {_UPLOAD_CTES},
measured AS (SELECT {_LINE_KEY}, value FROM upload_cells WHERE sensor NOT IN ('id', 'response')),
{scored("scored", _UPLOAD_LINE_FEATURES)},
decided AS (
    SELECT upload_id, id.line_no, probability,
        probability >= if(chosen IS NULL OR isnan(chosen), threshold, chosen) AS flagged
    FROM scored JOIN files ON upload_id = id.upload_id
)"""

SCORE_UPLOADED_FILES = f"""{_SCORED_LINE_CTES}
SELECT upload_id, line_no, probability, flagged::INT AS prediction,
    if(flagged, 'HATALI', 'SAGLAM') AS verdict
FROM decided"""

UPLOAD_VERDICT_SUMMARY = f"""{_SCORED_LINE_CTES}
SELECT upload_id, file_name, count(flagged) AS total, count(*) FILTER (flagged) AS faulty,
    total - faulty AS sound, count(status) - total AS rejected
FROM csv_uploads LEFT JOIN data_lines USING (upload_id) LEFT JOIN decided USING (upload_id, line_no)
GROUP BY upload_id, file_name"""

INGEST_UPLOADED_FILES = f"""
WITH {EXPORTS}, {_UPLOAD_CTES},
parsed AS (
    SELECT upload_id, line_no,
        max(try_cast(cell AS BIGINT)) FILTER (sensor = 'id' AND regexp_full_match(cell, '[0-9]+')) AS id,
        coalesce(list(sensor ORDER BY position) FILTER (position + value IS NOT NULL), []) AS sensors,
        coalesce(list(value ORDER BY position) FILTER (position + value IS NOT NULL), []) AS readings
    FROM upload_cells LEFT JOIN sensors USING (sensor) GROUP BY upload_id, line_no
)
SELECT upload_id, line_no, status, id, sensors, readings
FROM data_lines LEFT JOIN parsed USING (upload_id, line_no)"""

LATEST_READINGS_CTE = """
latest_readings AS (
    SELECT id, sensor, reading AS value, measured_at FROM sensor_readings
    WHERE id IS NOT NULL AND measured_at IS NOT NULL AND NOT isnan(reading)
    QUALIFY row_number() OVER (PARTITION BY id, sensor ORDER BY measured_at DESC, reading_id DESC) = 1
)"""

READINGS_TO_UNIT_TABLE = f"""
WITH {EXPORTS}, {LATEST_READINGS_CTE}
SELECT id, max(measured_at) AS last_measured_at, list(sensor ORDER BY position) AS sensors,
    list(value ORDER BY position) AS readings
FROM latest_readings JOIN sensors USING (sensor) GROUP BY id"""
