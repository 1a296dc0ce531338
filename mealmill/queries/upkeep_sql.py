"""DuckDB reference SQL for the queries in ``upkeep``."""

from mealmill.queries import common_sql as sql
from mealmill.queries.upkeep import EXAMPLE_TOKEN_KEY

_MASKED_STORES = """
    SELECT 'curated' AS store, * EXCLUDE (is_weekend, order_timestamp) FROM curated_orders
    UNION ALL BY NAME
    SELECT 'warehouse' AS store, * EXCLUDE (is_weekend, order_timestamp) FROM warehouse_orders"""

ERASED_STORES = f"""
WITH phones AS (SELECT phone FROM erasure_requests WHERE regexp_matches(phone, '[1-9]')),
stored AS (
    SELECT *, phone IN (FROM phones) AS erased
    FROM (
        SELECT 'landing' AS store, * FROM landed_orders
        UNION ALL BY NAME
        SELECT 'quarantine' AS store, * FROM raw_orders WHERE {sql.REASONS_EXPR} <> '')
    UNION ALL BY NAME
    SELECT *, phone IN (SELECT {sql.phone_token("phone")} FROM phones) AS erased FROM ({_MASKED_STORES})
)
SELECT store, batch_id, arrival_seq, order_id, if(erased, NULL, customer_name) AS customer_name,
    if(erased, NULL, phone) AS phone, if(erased, NULL, address) AS address,
    if(erased AND regexp_matches(city, '[0-9]'), NULL, city) AS city,
    restaurant_name, price, order_status, loaded_at
FROM stored
"""


def _padded_key(pad: int) -> str:
    padded = bytes(byte ^ pad for byte in EXAMPLE_TOKEN_KEY.encode().ljust(64, b"\0"))
    return f"unhex('{padded.hex()}')"


KEYED_STORES = f"""
SELECT store, batch_id, order_id, customer_name,
    sha256({_padded_key(0x5C)} || unhex(sha256({_padded_key(0x36)} || encode(phone))))[:16]
        AS phone,
    price, order_date, loaded_at
FROM ({_MASKED_STORES})
"""

_TIME_PATTERNS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%d/%m/%Y %H:%M")
_TIME_PARSE_EXPRS = ", ".join(
    f"""CASE
        WHEN strftime(try_strptime(order_timestamp, '{pattern}'), '{pattern}') = order_timestamp
            AND year(try_strptime(order_timestamp, '{pattern}')) > 0
        THEN try_strptime(order_timestamp, '{pattern}') END"""
    for pattern in _TIME_PATTERNS
)

RELEASED_ORDERS = f"""
WITH nightly AS {sql.curated(sql.VALID_RAW_ORDERS)},
held_back AS (
    SELECT * EXCLUDE (reading) REPLACE (strftime(reading, '%Y-%m-%d %H:%M:%S') AS order_timestamp),
        CASE WHEN reading IS NOT NULL THEN list_position([{_TIME_PARSE_EXPRS}], reading)
            WHEN order_timestamp IS NOT NULL THEN 0 END AS time_format
    FROM (SELECT *, coalesce({_TIME_PARSE_EXPRS}) AS reading FROM {sql.VALID_RAW_ORDERS})
    WHERE batch_id IN (SELECT batch_id FROM nightly WHERE failed)
),
known AS (
    SELECT order_id, '' AS batch_id FROM warehouse_orders
    UNION ALL
    SELECT order_id, if(failed, batch_id, '') FROM nightly
)
SELECT arrival_seq, batch_id, received_at, order_id, time_format, order_timestamp, order_hour,
    order_date, is_weekend, rating,
    if(EXISTS (
        SELECT 1 FROM known k
        WHERE k.order_id IS NOT DISTINCT FROM r.order_id AND k.batch_id < r.batch_id
    ), 'skipped', 'inserted') AS outcome
FROM {sql.curated("held_back")} AS r
"""

COMPACTED_ORDERS = f"""
SELECT {sql.STORED_COLUMNS}, loaded_at,
    count(DISTINCT loaded_at) OVER (PARTITION BY order_date) AS files_before,
    1::BIGINT AS files_after
FROM warehouse_orders
"""

ROW_COUNTS_BEFORE_AFTER_LOAD = f"""
SELECT order_date, count(loaded_at) AS rows_before, count(*) AS rows_after
FROM (
    SELECT order_date, loaded_at FROM warehouse_orders
    UNION ALL
    SELECT order_date, NULL FROM {sql.select_new_orders("curated_orders")})
GROUP BY order_date
"""

ROW_COUNTS_AFTER_ROLLBACK = f"""
SELECT order_date, count(*) FILTER (NOT stays) AS rows_removed,
    count(*) FILTER (stays) AS rows_left,
    count(DISTINCT [restaurant_name]) FILTER (is_summed) AS summary_rows,
    {sql.total("if(is_summed, price, NULL)")} AS total_revenue
FROM (
    SELECT *, loaded_at < max(loaded_at) OVER () AS stays,
        stays AND order_status = 'completed' AS is_summed
    FROM warehouse_orders)
GROUP BY order_date
"""
