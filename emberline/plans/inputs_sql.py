"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules. Timestamps are timezone-naive UTC."""

VALID = "temperature > 0 AND temperature < 400"
FEATURES = "temperature, temp_change, moving_avg_temp, max_recent_temp, min_recent_temp"
DERIVED = "prev_temp, temp_change, moving_avg_temp, max_recent_temp, min_recent_temp"
STATISTICS = """count(temperature) AS n_readings, avg(temperature) AS avg_temp,
    max(temperature) AS max_temp, min(temperature) AS min_temp"""

_TREE_DEPTH = 8


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp(text: str) -> str:
    offset_pattern = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
    time_pattern = (
        rf"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|{offset_pattern})?"
    )
    return rf"""CASE WHEN regexp_full_match({text}, ' *\d{{4}}-\d\d-\d\d({time_pattern})? *') THEN
        try_cast(regexp_replace(trim({text}), '(Z|{offset_pattern})$', '') AS TIMESTAMP)
        - coalesce(try_cast(ltrim(regexp_extract({text}, '{offset_pattern}'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
    END"""


def json_number(document: str, field: str) -> str:
    value = f"({document} -> '$.{field}')"
    return f"CASE WHEN json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value}::DOUBLE END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def round_to_hundredths(value: str) -> str:
    return f"printf('%.2f', {finite_or_null(value)})::DOUBLE"


def format_iso_timestamp(column: str) -> str:
    return f"replace(strftime({utc(column)}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def severity(score: str) -> str:
    return f"""CASE WHEN {score} < -0.2 THEN 'HIGH' WHEN {score} < -0.05 THEN 'MEDIUM'
        WHEN {score} < 0 THEN 'LOW' WHEN {score} >= 0 THEN 'OK' END"""


def build_feature_ctes(source: str, tie_breakers: str) -> str:
    """Build the ``features`` and ``matrix`` CTEs."""
    return f"""
features AS (
    SELECT *, lag(temperature) OVER series AS prev_temp, temperature - lag(temperature) OVER series AS temp_change,
        avg(temperature) OVER recent AS moving_avg_temp,
        max(temperature) OVER recent AS max_recent_temp, min(temperature) OVER recent AS min_recent_temp
    FROM {source} WHERE {VALID}
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time NULLS FIRST, {tie_breakers}),
        recent AS (series ROWS 2 PRECEDING)
),
matrix AS (FROM features WHERE prev_temp IS NOT NULL)"""


def build_score_ctes(models_sql: str) -> str:
    """Build the CTEs for ``scored``, which scores every ``matrix`` row by traversing each selected model's trees."""
    traversal_sql = "SELECT point_no, model_id, z, tree_id, 0 AS node FROM points JOIN model_trees USING (model_id)"
    for _ in range(_TREE_DEPTH):
        traversal_sql = f"""SELECT point_no, model_id, z, tree_id,
            CASE WHEN feature < 0 THEN node WHEN z[feature + 1] <= cut THEN left_node ELSE right_node END AS node
            FROM ({traversal_sql}) JOIN nodes USING (tree_id, node)"""

    def expected_path_length(n: str) -> str:
        return f"CASE WHEN {n} <= 2 THEN {n} - 1 ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"

    return f"""
models AS ({models_sql}),
nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(node_size, 1) - 1 AS node, unnest(split_feature) AS feature,
        unnest(split_value) AS cut, unnest(left_child) AS left_node, unnest(right_child) AS right_node,
        unnest(node_size) AS size
    FROM model_trees
),
depths AS (
    WITH RECURSIVE below AS (
        SELECT tree_id, 0 AS node, 0 AS depth FROM model_trees
        UNION ALL
        SELECT tree_id, unnest([left_node, right_node]), depth + 1
        FROM below JOIN nodes USING (tree_id, node) WHERE feature >= 0
    ) FROM below
),
numbered AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY {FEATURES}) AS point_no FROM matrix),
points AS MATERIALIZED (
    SELECT point_no, model_id, [(point[i] - scaler_mean[i]) / scaler_scale[i] FOR i IN [1, 2, 3, 4, 5]] AS z
    FROM (SELECT DISTINCT point_no, [{FEATURES}] AS point FROM numbered), models
),
lengths AS (
    SELECT point_no, model_id, favg(depth + {expected_path_length("size")}) AS length
    FROM ({traversal_sql}) JOIN nodes USING (tree_id, node) JOIN depths USING (tree_id, node) GROUP BY ALL
),
scored AS MATERIALIZED (
    SELECT numbered.*, model_id, -pow(2, -length / {expected_path_length("sample_size")}) AS raw_score,
        raw_score - score_offset AS anomaly_score, anomaly_score < 0 AS is_ml_anomaly,
        CASE WHEN is_ml_anomaly THEN -1 ELSE 1 END AS ml_prediction, {severity("anomaly_score")} AS severity
    FROM numbered JOIN lengths USING (point_no) JOIN models USING (model_id)
)"""


NEWEST_FIRST = "FROM model_params ORDER BY trained_at DESC, model_id DESC"
NEWEST_MODEL = f"{NEWEST_FIRST} LIMIT 1"

READINGS = f"readings AS (SELECT *, {parse_timestamp('timestamp_text')} AS event_time FROM sensor_readings)"
READING_FEATURES = f"{READINGS}, {build_feature_ctes('readings', 'reading_id')}"
READING_SCORES = f"{READING_FEATURES}, {build_score_ctes(NEWEST_MODEL)}"

CSV_READINGS = rf"""
cells AS (
    SELECT line_id, file_name,
        [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1)] AS cell
    FROM csv_lines WHERE trim(line_text, ' ') <> '' AND line_text <> 'sensor_id,temperature,timestamp'
),
csv_readings AS (
    SELECT line_id, file_name, cell[1] AS sensor_id,
        CASE WHEN regexp_full_match(cell[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN {finite_or_null("try_cast(cell[2] AS DOUBLE)")} END AS temperature,
        {parse_timestamp("cell[3]")} AS event_time, len(cell) = 3 AS well_formed
    FROM cells
)"""

MESSAGES = f"""
bodies AS MATERIALIZED (
    SELECT msg_partition, msg_offset, {utc("received_at")} AS received_at, try(decode(payload)::JSON) AS body
    FROM (SELECT DISTINCT * FROM topic_messages)
),
messages AS (
    SELECT msg_partition, msg_offset, received_at, coalesce(json_type(body) = 'OBJECT', false) AS well_formed,
        body ->> '$.sensor_id' AS sensor_id, {json_number("body", "temperature")} AS temperature,
        {parse_timestamp("(body ->> '$.timestamp')")} AS event_time, body ->> '$.unit' AS unit
    FROM bodies
),
delayed AS (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds FROM messages),
accepted AS (FROM delayed WHERE {VALID} AND abs(delay_seconds) <= 600)"""

FILES = f"""
texts AS MATERIALIZED (
    SELECT file_path, strlen(file_text) AS size_bytes, {utc("modified_at")} AS modified_at,
        try(file_text::JSON) AS document
    FROM landed_files
),
files AS MATERIALIZED (
    SELECT file_path, size_bytes, modified_at,
        CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]') END AS elements
    FROM texts
)"""

RECORDS = f"""{FILES},
records AS (
    SELECT file_path, record_pos,
        CASE WHEN json_type(element, '$.record_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> '$.record_id' AS BIGINT) END AS record_id,
        element ->> '$.sensor_id' AS sensor_id, {parse_timestamp("(element ->> '$.timestamp')")} AS event_time,
        coalesce({json_number("element", "temperature")}, {json_number("element", "temperature_celsius")})
            AS temperature,
        coalesce({json_number("element", "humidity")}, {json_number("element", "humidity_percent")}) AS humidity,
        {json_number("element", "pressure_hpa")} AS pressure_hpa,
        element ->> '$.location' AS location, element ->> '$.device_status' AS device_status
    FROM (SELECT file_path, generate_subscripts(elements, 1)::INT AS record_pos, unnest(elements) AS element FROM files)
)"""
