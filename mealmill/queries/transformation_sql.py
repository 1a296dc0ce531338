"""DuckDB reference SQL for the queries in ``transformation``."""

from mealmill.queries import common_sql as sql
from mealmill.schemas import ORDER_FIELDS

CURATED_BATCHES = f"""
SELECT batch_id, {sql.CURATED_COLUMNS} FROM {sql.curate_strict("landed_orders")}
"""

DEDUPLICATED_ORDERS = f"""
SELECT * FROM {sql.first_row_per_key("landed_orders", "batch_id, order_id", "arrival_seq")}
"""

DUPLICATE_COUNTS = """
SELECT batch_id, sum(copies)::BIGINT AS input_rows, sum(copies - 1)::BIGINT AS duplicates_removed,
    count(*) AS remaining_rows, max(copies) AS most_copies,
    count(*) FILTER (batch_id > first_batch) AS seen_in_earlier_batch
FROM (
    SELECT batch_id, count(*) AS copies, min(batch_id) OVER (PARTITION BY order_id) AS first_batch
    FROM landed_orders
    GROUP BY batch_id, order_id)
GROUP BY batch_id
"""

_COMPARED_FIELDS = ORDER_FIELDS[1:]
_FIELD_DIFF_EXPRS = [
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _COMPARED_FIELDS
]

CONFLICTING_DUPLICATES = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
    min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq,
    count(DISTINCT row({", ".join(_COMPARED_FIELDS)})) AS versions,
    concat_ws(',', {", ".join(_FIELD_DIFF_EXPRS)}) AS differing_fields
FROM (
    SELECT * REPLACE ({sql.nan_to_null("price")} AS price, {sql.nan_to_null("rating")} AS rating)
    FROM raw_orders)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING copies > 1
"""

NORMALISED_TEXT = f"""
SELECT arrival_seq, restaurant_name, food_item, order_status FROM {sql.transform_orders("raw_orders")}
"""

MASKED_ORDERS = f"""
SELECT arrival_seq, order_id, customer_name, phone, city FROM {sql.transform_orders("raw_orders")}
"""

DERIVED_COLUMNS = f"""
SELECT arrival_seq, order_timestamp, time_unreadable, order_hour, order_date, is_weekend,
    price_bucket
FROM {sql.transform_orders("raw_orders")}
"""

IMPUTED_RATINGS = f"""
SELECT arrival_seq, batch_id, order_id, coalesce(given, batch_median) AS rating, batch_median,
    given IS NULL AND batch_median IS NOT NULL AS was_filled
FROM (
    SELECT *, rating AS given, median(rating) OVER (PARTITION BY batch_id) AS batch_median
    FROM ({DEDUPLICATED_ORDERS}))
"""

IMPUTATION_EFFECT = f"""
SELECT {sql.title_case("restaurant_name")} AS restaurant_name,
    count(*) FILTER (NOT was_filled) AS given_ratings,
    count(*) FILTER (was_filled) AS filled_ratings,
    avg(filled.rating) FILTER (NOT was_filled) AS given_avg_rating,
    avg(filled.rating) AS reported_avg_rating
FROM ({IMPUTED_RATINGS}) AS filled JOIN landed_orders USING (arrival_seq)
WHERE order_status = 'completed' AND filled.rating IS NOT NULL
GROUP BY 1
"""
