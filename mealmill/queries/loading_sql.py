"""DuckDB reference SQL for the ``loading`` queries."""

from mealmill.operators.keys import COMPARED_FIELDS
from mealmill.queries import common_sql as sql

BATCH_LOADS = """
WITH RECURSIVE batches AS (
    SELECT batch_id, count(*) AS batch_rows, row_number() OVER (ORDER BY batch_id) AS turn
    FROM curated_orders
    GROUP BY batch_id
), clashes AS (
    SELECT c.batch_id, c.order_id, known.source
    FROM curated_orders c
    JOIN (
        SELECT order_id, '' AS source FROM warehouse_orders
        UNION ALL
        SELECT order_id, batch_id FROM curated_orders
    ) known ON known.order_id = c.order_id AND known.source < c.batch_id
), turns AS (
    SELECT 0::BIGINT AS turn, [''] AS sources, 0::BIGINT AS conflicting_rows
    UNION ALL
    SELECT turn, CASE WHEN conflicts = 0 THEN list_append(sources, batch_id) ELSE sources END,
        conflicts
    FROM (
        SELECT b.turn, b.batch_id, t.sources,
            (SELECT count(DISTINCT order_id) FROM clashes c
                WHERE c.batch_id = b.batch_id AND list_contains(t.sources, c.source)) AS conflicts
        FROM turns t JOIN batches b ON b.turn = t.turn + 1)
), loads AS (
    SELECT *, CASE WHEN conflicting_rows = 0 THEN batch_rows ELSE 0 END AS rows_inserted,
        (SELECT count(*) FROM warehouse_orders)
            + (sum(rows_inserted) OVER (ORDER BY turn))::BIGINT AS rows_after
    FROM batches JOIN turns USING (turn)
)
SELECT batch_id, CASE WHEN conflicting_rows = 0 THEN 'loaded' ELSE 'rejected' END AS outcome,
    batch_rows, conflicting_rows, rows_after - rows_inserted AS rows_before, rows_inserted,
    rows_after
FROM loads
"""

APPENDED_ORDERS = (
    f"SELECT {sql.STORED_COLUMNS} FROM {sql.select_new_orders('curated_orders')}"
)

_ALL_VERSIONS = f"""(
    SELECT {sql.STORED_COLUMNS}, batch_id FROM curated_orders
    UNION ALL
    SELECT {sql.STORED_COLUMNS}, NULL FROM warehouse_orders)"""

UPSERTED_TABLE = f"""
SELECT {sql.STORED_COLUMNS}
FROM {sql.first_row_per_key(_ALL_VERSIONS, "order_id", "batch_id DESC NULLS LAST")}
WHERE order_id IS NOT NULL
"""

NIGHTLY_RECONCILIATION = f"""
WITH kept AS {sql.curated(sql.VALID_RAW_ORDERS)},
fates AS (
    SELECT batch_id, CASE WHEN reasons = '' THEN 'valid' ELSE 'quarantined' END AS fate
    FROM {sql.RAW_ORDERS_WITH_REASONS}
    UNION ALL
    SELECT batch_id, CASE WHEN failed THEN 'held back' ELSE 'offered' END FROM kept
    UNION ALL
    SELECT batch_id, 'inserted' FROM {sql.select_new_orders("(SELECT * FROM kept WHERE NOT failed)")}
)
SELECT batch_id, CASE WHEN bool_or(fate = 'held back') THEN 'failed' ELSE 'loaded' END AS outcome,
    count(*) FILTER (fate IN ('valid', 'quarantined')) AS received,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'valid') - count(*) FILTER (fate IN ('held back', 'offered'))
        AS duplicates,
    count(*) FILTER (fate = 'held back') AS held_back,
    count(*) FILTER (fate = 'offered') - count(*) FILTER (fate = 'inserted') AS skipped,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM fates
GROUP BY batch_id
"""

REPROCESSED_ORDERS = f"""
SELECT {sql.STORED_COLUMNS} FROM {sql.select_new_orders(sql.curate_strict("landed_orders"))}
"""

_FIELD_DIFF_EXPRS = [
    f"CASE WHEN c.{name} IS DISTINCT FROM k.{name} THEN '{name}' END"
    for name in COMPARED_FIELDS
]

KEY_CONFLICTS = f"""
SELECT c.batch_id, c.order_id, coalesce(k.batch_id, 'warehouse') AS known_in,
    concat_ws(',', {", ".join(_FIELD_DIFF_EXPRS)}) AS differing_fields
FROM curated_orders c
JOIN {sql.first_row_per_key(_ALL_VERSIONS, "order_id", "batch_id NULLS FIRST")} k
    ON k.order_id = c.order_id AND k.batch_id IS DISTINCT FROM c.batch_id
"""

PARTITION_PROFILE = f"""
SELECT order_date, count(*) AS row_count, count(DISTINCT restaurant_name) AS restaurants,
    min(restaurant_name) AS first_restaurant, max(restaurant_name) AS last_restaurant,
    {sql.total("price")} AS price_sum
FROM warehouse_orders
GROUP BY order_date
"""

TABLE_PROFILE = f"""
SELECT count(*) AS total_orders, count(DISTINCT restaurant_name) AS unique_restaurants,
    {sql.rounded_mean("price")} AS avg_order_value,
    min(order_date) AS earliest_date, max(order_date) AS latest_date
FROM warehouse_orders
"""

MASKING_LEAKS = """
SELECT loaded_at, count(*) AS total_rows, count(*) FILTER (in_name) AS name_leaks,
    count(*) FILTER (in_phone) AS phone_leaks, count(*) FILTER (in_city) AS address_leaks,
    count(*) FILTER (in_name OR in_phone OR in_city) AS leaking_rows
FROM (
    SELECT loaded_at,
        regexp_matches(customer_name, '[0-9@]') OR customer_name NOT LIKE '% ***' AS in_name,
        NOT regexp_full_match(phone, '[0-9a-f]{16}') AS in_phone,
        regexp_matches(city, '[0-9]') AS in_city
    FROM warehouse_orders)
GROUP BY loaded_at
"""

REMASKED_ORDERS = f"""
SELECT order_id, order_date,
    CASE WHEN regexp_full_match(customer_name, '[^0-9@]* [*][*][*]') THEN customer_name
        WHEN regexp_matches(word, '[0-9@]') THEN ' ***'
        ELSE word || ' ***' END AS customer_name,
    CASE WHEN regexp_full_match(phone, '[0-9a-f]{{16}}') THEN phone
        ELSE {sql.phone_token("phone")} END AS phone,
    CASE WHEN regexp_matches(city, '[0-9]') THEN 'Unknown' ELSE city END AS city
FROM (SELECT *, {sql.first_word("customer_name")} AS word FROM warehouse_orders)
"""

REIDENTIFICATION_RISK = """
SELECT CASE WHEN NOT regexp_matches(city, '[0-9]') THEN city END AS city, count(*) AS profiles,
    count(*) FILTER (crowd = 1) AS unique_profiles, count(*) FILTER (crowd < 5) AS exposed_profiles,
    exposed_profiles / profiles AS exposed_share
FROM (
    SELECT city, count(*) OVER (PARTITION BY city, customer_name) AS crowd
    FROM (SELECT DISTINCT city, customer_name, phone FROM warehouse_orders))
GROUP BY 1
"""

INTEGRITY_FINDINGS = f"""
SELECT loaded_at, count(*) AS total_rows, count(*) - count(order_id) AS missing_ids,
    count(*) FILTER (price < 0 OR isinf(price) OR rating NOT BETWEEN 1 AND 5
        OR order_status NOT IN ('completed', 'cancelled', 'refunded')) AS invalid_values,
    count(*) FILTER (order_hour IS DISTINCT FROM hour(order_timestamp)
        OR order_date IS DISTINCT FROM order_timestamp::DATE
        OR is_weekend <> coalesce(isodow(order_timestamp) > 5, false)::INT) AS wrong_calendar,
    count(*) FILTER (price_bucket IS DISTINCT FROM {sql.PRICE_BUCKET_EXPR}) AS wrong_bucket,
    count(*) FILTER (order_timestamp > loaded_at) AS future_orders,
    sum(CASE WHEN age = 1 THEN greatest(copies - 1, 0) ELSE 0 END)::BIGINT AS repeated_ids
FROM (
    SELECT *, count(order_id) OVER (PARTITION BY order_id) AS copies,
        row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS age
    FROM warehouse_orders)
GROUP BY loaded_at
"""

RESTATEMENTS = f"""
SELECT order_date, count(*) FILTER (days = 0) AS on_time_orders,
    count(*) FILTER (days > 0) AS late_orders,
    coalesce(sum(cents) FILTER (days = 0), 0) / 100 AS reported_revenue,
    sum(cents) / 100 AS final_revenue,
    coalesce(sum(cents) FILTER (days > 0), 0) / nullif(sum(cents), 0) AS late_share,
    max(days)::INT AS max_days_late
FROM (
    SELECT order_date, greatest(loaded_at::DATE - order_date, 0) AS days,
        coalesce({sql.to_cents("price")}, 0) AS cents
    FROM {sql.COMPLETED_ORDERS})
WHERE order_date IS NOT NULL
GROUP BY order_date
"""

_DESCRIBED_ORDERS = """(
    SELECT * FROM warehouse_orders
    WHERE order_id IS NOT NULL AND restaurant_name IS NOT NULL AND food_item IS NOT NULL
        AND price IS NOT NULL)"""

DOUBLE_SUBMITS = f"""
SELECT order_id, previous_order_id, gap // 1000000 AS gap_seconds, restaurant_name, price
FROM (
    SELECT *, lag(order_id) OVER alike AS previous_order_id,
        epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER alike) AS gap
    FROM {_DESCRIBED_ORDERS}
    WHERE order_timestamp IS NOT NULL
    WINDOW alike AS (
        PARTITION BY phone, restaurant_name, food_item, price ORDER BY order_timestamp, order_id))
WHERE gap <= 300000000
"""

PRICE_OUTLIERS = f"""
SELECT order_id, restaurant_name, food_item, price, middle / 100 AS median_price, peer_orders,
    CASE WHEN cents > 4 * middle THEN 'high' WHEN 4 * cents < middle THEN 'low' END AS direction
FROM (
    SELECT *, round(price * 100) AS cents, median(round(price * 100)) OVER peers AS middle,
        count(*) OVER peers AS peer_orders
    FROM {_DESCRIBED_ORDERS}
    WINDOW peers AS (PARTITION BY restaurant_name, food_item))
WHERE peer_orders >= 3 AND direction IS NOT NULL
"""
