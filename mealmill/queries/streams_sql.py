"""DuckDB reference SQL for the final results of the jobs in ``streams``."""

from mealmill.queries import common_sql as sql
from mealmill.queries.reporting_sql import cancellation_rates, build_reports_sql
from mealmill.schemas import NUMBER_FIELDS, ORDER_FIELDS


def _is_well_typed(name: str) -> str:
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'" if name in NUMBER_FIELDS else "'VARCHAR'"
    )
    return f"coalesce(json_type(body, '$.{name}'), 'NULL') IN ('NULL', {allowed_types})"


def _extract_json_field(name: str) -> str:
    sql_type = "DOUBLE" if name in NUMBER_FIELDS else "VARCHAR"
    return f"CASE WHEN readable THEN try_cast(body ->> '$.{name}' AS {sql_type}) END AS {name}"


_DELIVERIES = f"""(
    SELECT *, CASE WHEN readable THEN {sql.REASONS_EXPR} ELSE 'malformed' END AS reasons
    FROM (
        SELECT message_id, publish_time,
            json_type(body) = 'OBJECT' AND {" AND ".join(map(_is_well_typed, ORDER_FIELDS))}
                AS readable,
            {", ".join(map(_extract_json_field, ORDER_FIELDS))}
        FROM (
            SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS body
            FROM order_messages)))"""

_MESSAGES = f"(SELECT DISTINCT * FROM {_DELIVERIES})"
_VALID_MESSAGES = f"(SELECT * FROM {_MESSAGES} WHERE reasons = '')"

ROUTED_MESSAGES = f"""
SELECT message_id, {sql.ZONE_EXPR} AS zone, reasons, {sql.ORDER_COLUMNS} FROM {_DELIVERIES}
"""

CURATED_MESSAGES = f"SELECT message_id, {sql.CURATED_COLUMNS} FROM {sql.transform_orders(_VALID_MESSAGES)}"

DAILY_REVENUE = f"""
SELECT order_date, restaurant_name, {sql.SALES_MEASURES}
FROM {sql.transform_orders(sql.first_row_per_key(_VALID_MESSAGES, "order_id", "publish_time, message_id"))}
WHERE order_status = 'completed' AND order_date IS NOT NULL
GROUP BY order_date, restaurant_name
"""

HOURLY_QUALITY = f"""
SELECT date_trunc('hour', publish_time) AS window_start, count(*) AS total_messages,
    count(*) FILTER (reasons <> '') AS quarantined_messages,
    count(*) FILTER (reasons = 'malformed') AS malformed_messages,
    {sql.dirty_share("quarantined_messages", "total_messages")}
FROM {_MESSAGES}
GROUP BY window_start
"""

HOURLY_DELIVERIES = f"""
SELECT date_trunc('hour', publish_time) AS window_start, sum(copies)::BIGINT AS deliveries,
    count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries, count(lag) AS timed_messages,
    avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM (
    SELECT message_id, publish_time, count(*) AS copies,
        date_diff('second', {sql.parse_timestamp("order_timestamp")},
            date_trunc('second', publish_time)) AS lag
    FROM {_DELIVERIES}
    GROUP BY ALL)
GROUP BY window_start
"""

FIRST_DELIVERIES = (
    f"SELECT * FROM {sql.first_row_per_key('raw_orders', 'order_id', 'arrival_seq')}"
)

CLOSED_DAYS = f"""
SELECT order_date, restaurant_name, count(order_id) AS total_orders,
    {sql.total("price")} AS total_revenue
FROM {sql.transform_orders(sql.first_row_per_key(sql.VALID_RAW_ORDERS, "order_id", "received_at, arrival_seq"))}
WHERE order_status = 'completed'
    AND received_at < order_date + INTERVAL 48 HOURS
    AND order_date + INTERVAL 48 HOURS <= (SELECT max(received_at) FROM raw_orders)
GROUP BY order_date, restaurant_name
"""

LIVE_CANCELLATION_RATES = cancellation_rates(
    sql.transform_orders(
        sql.first_row_per_key("landed_orders", "order_id", "arrival_seq")
    )
)

STREAMED_ORDERS = f"""
SELECT {sql.STORED_COLUMNS} FROM {sql.select_new_orders(sql.curated(sql.VALID_RAW_ORDERS))}
"""

_BATCHED_MESSAGES = f"""(
    SELECT *, (publish_time + INTERVAL 1 HOUR)::DATE AS batch_id,
        row_number() OVER (ORDER BY publish_time, message_id) AS arrival_seq
    FROM {_VALID_MESSAGES})"""

REPORTS_FROM_QUEUE = build_reports_sql(
    f"""
    SELECT {sql.STORED_COLUMNS} FROM warehouse_orders
    UNION ALL
    SELECT {sql.STORED_COLUMNS} FROM {sql.select_new_orders(sql.curated(_BATCHED_MESSAGES))}"""
)
