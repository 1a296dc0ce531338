"""DuckDB reference SQL for the ``ingestion`` queries."""

from mealmill.queries import common_sql as sql
from mealmill.schemas import NUMBER_FIELDS, ORDER_FIELDS

_REQUIRED_COLUMNS = str(list(ORDER_FIELDS))
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)'
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

_SPLIT_LINES = f"""(
    SELECT file_id, line_no,
        NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS cut_off,
        list_transform(
            regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM order_csv_lines
    WHERE line_text <> '')"""

_FILE_HEADERS = f"""(
    SELECT file_id, coalesce(fields, []) AS names, list_has_all(names, {_REQUIRED_COLUMNS}) AS is_valid
    FROM (SELECT DISTINCT file_id FROM order_csv_lines)
    LEFT JOIN (SELECT * FROM {_SPLIT_LINES} WHERE line_no = 1) USING (file_id))"""


def _extract_field(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"""CASE WHEN {field_expr} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan')
        THEN {field_expr} END AS {name}"""


def _cast_field(name: str) -> str:
    value_expr = f"try_cast({name} AS DOUBLE)" if name in NUMBER_FIELDS else name
    return f"CASE WHEN NOT malformed THEN {value_expr} END AS {name}"


CSV_RECORDS = f"""
SELECT file_id, line_no,
    broken OR NOT regexp_full_match(coalesce(price, '0'), '{_NUMBER_PATTERN}')
        OR NOT regexp_full_match(coalesce(rating, '0'), '{_NUMBER_PATTERN}') AS malformed,
    {", ".join(map(_cast_field, ORDER_FIELDS))}
FROM (
    SELECT file_id, line_no, cut_off OR len(fields) > len(names) AS broken,
        {", ".join(map(_extract_field, ORDER_FIELDS))}
    FROM {_SPLIT_LINES} JOIN {_FILE_HEADERS} USING (file_id)
    WHERE is_valid AND line_no <> 1)
"""

HEADER_CHECK = f"""
SELECT file_id, is_valid,
    array_to_string(list_filter({_REQUIRED_COLUMNS}, lambda n: NOT list_contains(names, n)), ',')
        AS missing_columns,
    array_to_string(list_filter(names, lambda n: NOT list_contains({_REQUIRED_COLUMNS}, n)), ',')
        AS extra_columns,
    (SELECT count(*) FROM order_csv_lines l
        WHERE l.file_id = f.file_id AND line_no <> 1 AND line_text <> '') AS data_lines
FROM {_FILE_HEADERS} AS f
"""

INGESTED_FILES = f"""
SELECT file_id, CASE WHEN is_valid THEN 'landed' ELSE 'refused' END AS outcome,
    count(line_no) AS total_records,
    count(line_no) FILTER ({sql.REASONS_EXPR} = '') AS clean_records,
    total_records - clean_records AS quarantined_records,
    {sql.dirty_share("quarantined_records", "total_records")}
FROM {_FILE_HEADERS} LEFT JOIN ({CSV_RECORDS}) USING (file_id)
GROUP BY file_id, is_valid
"""

QUARANTINED_LINES = f"""
SELECT file_id, order_id, CASE WHEN malformed THEN 'malformed' ELSE {sql.REASONS_EXPR} END AS reasons,
    line_text AS original_text
FROM ({CSV_RECORDS}) JOIN order_csv_lines USING (file_id, line_no)
WHERE reasons <> ''
"""

LATEST_BATCH = """
SELECT * FROM landed_orders WHERE batch_id = (SELECT max(batch_id) FROM landed_orders)
"""


def _csv_round_trip(name: str) -> str:
    if name in NUMBER_FIELDS:
        return f"{sql.nan_to_null(name)} AS {name}"
    return f"""CASE WHEN {name} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan')
        THEN {name} END AS {name}"""


LANDED_AS_CSV = f"""
SELECT arrival_seq, batch_id, {", ".join(map(_csv_round_trip, ORDER_FIELDS))}
FROM {sql.VALID_RAW_ORDERS}
"""

ROUTED_RECORDS = f"""
SELECT arrival_seq, batch_id, order_id, {sql.ZONE_EXPR} AS zone, reasons FROM {sql.RAW_ORDERS_WITH_REASONS}
"""

BATCH_QUALITY = f"""
SELECT batch_id, count(*) AS total_records, count(*) FILTER (reasons = '') AS clean_records,
    count(*) FILTER (reasons <> '') AS quarantined_records,
    {sql.dirty_share("quarantined_records", "total_records")}
FROM {sql.RAW_ORDERS_WITH_REASONS}
GROUP BY batch_id
"""

REJECTION_REASONS = f"""
SELECT batch_id, reason, count(*) AS rejected_rows,
    count(*) FILTER (reason = reasons) AS sole_reason_rows,
    count(*) FILTER (order_id IN (SELECT order_id FROM {sql.VALID_RAW_ORDERS})) AS covered_rows,
    count(*) / max(batch_rows) AS batch_share
FROM (
    SELECT *, unnest(string_split(reasons, ',')) AS reason
    FROM (
        SELECT *, count(*) OVER (PARTITION BY batch_id) AS batch_rows
        FROM {sql.RAW_ORDERS_WITH_REASONS}))
WHERE reason <> ''
GROUP BY batch_id, reason
"""

REJECTION_SAMPLE = f"""
SELECT arrival_seq, batch_id, reasons, order_id, order_status,
    count(*) OVER stratum AS stratum_rows, stratum_rows / least(stratum_rows, 20) AS weight
FROM {sql.RAW_ORDERS_WITH_REASONS}
WHERE reasons <> ''
WINDOW stratum AS (PARTITION BY batch_id, reasons)
QUALIFY row_number() OVER (stratum ORDER BY sha256(arrival_seq::VARCHAR)) <= 20
"""

REPLAY_DISPOSITIONS = f"""
WITH standardised AS (
    SELECT * REPLACE ({sql.lower_case(sql.strip_whitespace("order_status"))} AS order_status)
    FROM raw_orders
    WHERE {sql.REASONS_EXPR} <> ''
), judged AS (SELECT *, {sql.REASONS_EXPR} = '' AS repaired FROM standardised)
SELECT arrival_seq, order_id, order_status,
    CASE WHEN NOT repaired THEN 'still_invalid'
        WHEN arrival_seq > min(arrival_seq) OVER (PARTITION BY order_id, repaired)
            OR EXISTS (SELECT 1 FROM {sql.VALID_RAW_ORDERS} v
                WHERE v.order_id IS NOT DISTINCT FROM judged.order_id) THEN 'superseded'
        ELSE 'recovered' END AS disposition
FROM judged
"""


def _profile_column(name: str) -> str:
    is_numeric = name in NUMBER_FIELDS
    value_expr = sql.nan_to_null(name) if is_numeric else name
    return f"""
    SELECT batch_id, '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({value_expr}) AS missing_rows,
        count(*) FILTER ({"false" if is_numeric else f"{sql.strip_whitespace(name)} = ''"}) AS blank_rows,
        count(DISTINCT {value_expr}) AS distinct_values,
        {"NULL" if is_numeric else f"max(length({name}))"}::INT AS max_length
    FROM raw_orders
    GROUP BY batch_id"""


COLUMN_PROFILE = " UNION ALL ".join(map(_profile_column, ORDER_FIELDS))

ARRIVAL_LATENCY = f"""
SELECT batch_id, count(lag) AS timed_rows, count(*) - count(lag) AS untimed_rows,
    count(*) FILTER (moment::DATE < received_at::DATE) AS late_rows,
    count(*) FILTER (lag < 0) AS future_rows,
    list(lag ORDER BY lag)[(timed_rows + 1) // 2] AS p50_lag_seconds,
    list(lag ORDER BY lag)[(95 * timed_rows + 99) // 100] AS p95_lag_seconds,
    max(lag) AS max_lag_seconds
FROM (
    SELECT batch_id, received_at, {sql.parse_timestamp("order_timestamp")} AS moment,
        date_diff('second', moment, date_trunc('second', received_at)) AS lag
    FROM raw_orders)
GROUP BY batch_id
"""

FEED_DRIFT = f"""
WITH cells AS (
    SELECT batch_id, feature, coalesce(level, 'missing') AS level, count(*) AS orders
    FROM (
        SELECT batch_id,
            unnest(['order_status', 'price_bucket', 'order_hour', 'rating']) AS feature,
            unnest([order_status, price_bucket, order_hour::VARCHAR, floor(rating)::INT::VARCHAR])
                AS level
        FROM {sql.transform_orders(sql.VALID_RAW_ORDERS)})
    GROUP BY ALL
), gains AS (
    SELECT *, (sum(orders) OVER (PARTITION BY batch_id, feature))::BIGINT AS batch_rows,
        (SELECT sum(orders)::BIGINT FROM cells e
            WHERE e.feature = c.feature AND e.batch_id < c.batch_id) AS baseline_rows,
        (SELECT coalesce(sum(orders), 0) FROM cells e
            WHERE e.feature = c.feature AND e.batch_id < c.batch_id AND e.level = c.level) AS usual
    FROM cells c
)
SELECT batch_id, feature, batch_rows, baseline_rows, sum(greatest(gain, 0)) AS shift,
    first(level ORDER BY gain DESC, level) AS most_grown
FROM (SELECT *, orders / batch_rows - usual / baseline_rows AS gain FROM gains)
WHERE baseline_rows > 0
GROUP BY ALL
"""
