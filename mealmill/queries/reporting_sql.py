"""DuckDB reference SQL for the queries in ``reporting``."""

from mealmill.queries import common_sql as sql
from mealmill.queries.ingestion_sql import CSV_RECORDS

TOP_RESTAURANTS = f"""
SELECT restaurant_name, {sql.SALES_MEASURES}
FROM {sql.COMPLETED_ORDERS}
GROUP BY restaurant_name
ORDER BY total_revenue DESC, restaurant_name
LIMIT 5
"""

STATUS_DISTRIBUTION = f"""
SELECT order_status, count(*) AS count,
    {sql.rounded_ratio("100 * count(*)", "(SELECT count(*) FROM warehouse_orders)")} AS percentage
FROM warehouse_orders
GROUP BY order_status
ORDER BY count DESC, order_status
"""

PEAK_HOURS = f"""
SELECT order_hour, count(order_id) AS total_orders, {sql.rounded_mean("price")} AS avg_order_value
FROM {sql.COMPLETED_ORDERS}
GROUP BY order_hour
ORDER BY total_orders DESC, order_hour
LIMIT 5
"""

WEEKEND_VS_WEEKDAY = f"""
SELECT CASE is_weekend WHEN 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    count(order_id) AS total_orders, {sql.total("price")} AS total_revenue,
    {sql.rounded_mean("price")} AS avg_order_value
FROM {sql.COMPLETED_ORDERS}
GROUP BY day_type
ORDER BY total_orders DESC, day_type
"""

PRICE_BUCKET_VOLUME = f"""
SELECT price_bucket, count(order_id) AS total_orders, {sql.total("price")} AS total_revenue
FROM {sql.COMPLETED_ORDERS}
WHERE price_bucket IS NOT NULL
GROUP BY price_bucket
ORDER BY total_revenue DESC, price_bucket
"""


def cancellation_rates(orders: str) -> str:
    """Build SQL for the cancellation rate of each restaurant with at least ten orders."""
    return f"""
    SELECT restaurant_name, count(order_id) AS total_orders,
        count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
        {sql.rounded_ratio("100 * cancelled_orders", "total_orders")} AS cancellation_rate_pct
    FROM {orders}
    GROUP BY restaurant_name
    HAVING total_orders >= 10"""


CANCELLATION_RATE = f"""
{cancellation_rates("warehouse_orders")}
ORDER BY cancellation_rate_pct DESC, restaurant_name
LIMIT 5
"""

CITY_REVENUE = f"""
SELECT city, count(order_id) AS total_orders, {sql.total("price")} AS total_revenue,
    {sql.rounded_mean("rating")} AS avg_rating
FROM {sql.COMPLETED_ORDERS}
GROUP BY city
ORDER BY total_revenue DESC, city
"""


def _number_report_rows(
    report_name: str, report_sql: str, measure_col: str, label_col: str
) -> str:
    return f"""
    SELECT '{report_name}' AS report,
        (row_number() OVER (ORDER BY {measure_col} DESC, {label_col}))::INT AS position,
        {label_col}::VARCHAR AS label, *
    FROM ({report_sql})"""


_NUMBERED_REPORTS = [
    _number_report_rows(
        "top_restaurants", TOP_RESTAURANTS, "total_revenue", "restaurant_name"
    ),
    _number_report_rows(
        "status_distribution", STATUS_DISTRIBUTION, "count", "order_status"
    ),
    _number_report_rows("peak_hours", PEAK_HOURS, "total_orders", "order_hour"),
    _number_report_rows(
        "weekend_vs_weekday", WEEKEND_VS_WEEKDAY, "total_orders", "day_type"
    ),
    _number_report_rows(
        "price_bucket_volume", PRICE_BUCKET_VOLUME, "total_revenue", "price_bucket"
    ),
    _number_report_rows(
        "cancellation_rate",
        CANCELLATION_RATE,
        "cancellation_rate_pct",
        "restaurant_name",
    ),
    _number_report_rows("city_revenue", CITY_REVENUE, "total_revenue", "city"),
]

ALL_REPORTS = f"""
SELECT report, position, label, coalesce(total_orders, count) AS total_orders, total_revenue,
    avg_order_value, avg_rating, cancelled_orders,
    coalesce(percentage, cancellation_rate_pct) AS percentage
FROM ({" UNION ALL BY NAME ".join(_NUMBERED_REPORTS)})
"""


def build_reports_sql(orders_sql: str) -> str:
    """Build SQL that runs all seven reports on the result of ``orders_sql``."""
    return f"WITH reported AS MATERIALIZED ({orders_sql}) " + ALL_REPORTS.replace(
        "warehouse_orders", "reported"
    )


REPORTS_OF_LAST_DAY = build_reports_sql(
    f"SELECT * FROM warehouse_orders WHERE order_date = {sql.LAST_LOAD_DATE}"
)

_LANDED_RECORDS = f"""(
    SELECT file_id AS batch_id, line_no AS arrival_seq, {sql.ORDER_COLUMNS}
    FROM ({CSV_RECORDS})
    WHERE {sql.REASONS_EXPR} = '')"""

REPORTS_FROM_FILES = build_reports_sql(
    f"""
    SELECT {sql.STORED_COLUMNS}
    FROM {sql.first_row_per_key(sql.curate_strict(_LANDED_RECORDS), "order_id", "batch_id")}"""
)


def _build_summary_sql(orders: str) -> str:
    return f"""
    SELECT order_date, restaurant_name, count(order_id) AS total_orders,
        {sql.total("price")} AS price_sum, count(price) AS price_count,
        {sql.total("rating")} AS rating_sum, count(rating) AS rating_count
    FROM {orders}
    WHERE order_status = 'completed'
    GROUP BY order_date, restaurant_name"""


DAILY_SUMMARY = _build_summary_sql("warehouse_orders")

REFRESHED_SUMMARY = f"""
WITH added AS (SELECT {sql.STORED_COLUMNS} FROM {sql.select_new_orders("curated_orders")})
SELECT *, EXISTS (
    SELECT 1 FROM added
    WHERE order_status = 'completed' AND added.order_date IS NOT DISTINCT FROM s.order_date
) AS refreshed
FROM ({_build_summary_sql("(FROM warehouse_orders UNION ALL BY NAME FROM added)")}) AS s
"""

RESTAURANTS_ABOVE_CITY_AVERAGE = f"""
SELECT city, restaurant_name, priced_orders, cents / (100 * priced_orders) AS avg_order_value,
    city_cents / (100 * city_orders) AS city_avg_order_value
FROM (
    SELECT city, restaurant_name, count(*) AS priced_orders, sum({sql.to_cents("price")}) AS cents,
        sum(priced_orders) OVER (PARTITION BY city) AS city_orders,
        sum(cents) OVER (PARTITION BY city) AS city_cents
    FROM {sql.COMPLETED_ORDERS}
    WHERE city IS NOT NULL AND restaurant_name IS NOT NULL AND price IS NOT NULL
    GROUP BY city, restaurant_name)
WHERE priced_orders >= 10 AND cents * city_orders > city_cents * priced_orders
"""
