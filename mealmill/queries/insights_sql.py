"""DuckDB reference SQL for the ``insights`` queries whose results can be computed exactly."""

from mealmill.queries import common_sql as sql

_SALES = f"(SELECT *, coalesce({sql.to_cents('price')}, 0) AS cents FROM {sql.COMPLETED_ORDERS})"

SCORECARD = f"""
SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
    CASE WHEN total_orders >= 10 THEN rank() OVER (
        PARTITION BY total_orders >= 10 ORDER BY cancelled_orders / total_orders DESC
    ) END AS cancellation_rank
FROM (
    SELECT restaurant_name, count(*) AS total_orders,
        count(*) FILTER (order_status = 'completed') AS completed_orders,
        count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
        count(*) FILTER (order_status = 'refunded') AS refunded_orders,
        coalesce(sum({sql.to_cents("price")}) FILTER (order_status = 'completed'), 0) / 100
            AS total_revenue,
        coalesce(sum({sql.to_cents("price")}) FILTER (order_status IN ('cancelled', 'refunded')), 0)
            / 100 AS lost_revenue,
        avg({sql.to_cents("rating")}) FILTER (order_status = 'completed') / 100 AS avg_rating
    FROM warehouse_orders
    WHERE restaurant_name IS NOT NULL
    GROUP BY restaurant_name)
"""

REVENUE_TREND = f"""
SELECT restaurant_name, order_date, cents / 100 AS day_revenue,
    sum(cents) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) / 100 AS revenue_7d,
    coalesce(sum(cents) OVER (
        days RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    ), 0) / 100 AS previous_7d,
    revenue_7d / nullif(previous_7d, 0) AS growth_ratio,
    sum(cents) OVER days / 100 AS revenue_to_date
FROM (SELECT restaurant_name, order_date, sum(cents) AS cents FROM {_SALES} GROUP BY ALL)
WHERE restaurant_name IS NOT NULL AND order_date IS NOT NULL
WINDOW days AS (PARTITION BY restaurant_name ORDER BY order_date)
"""

CANCELLATION_SPIKES = """
SELECT *, cancelled_orders / total_orders AS day_rate,
    baseline_cancelled / nullif(baseline_orders, 0) AS baseline_rate,
    total_orders >= 10 AND baseline_orders >= 10 AND cancelled_orders > 0
        AND cancelled_orders * baseline_orders >= 2 * baseline_cancelled * total_orders AS is_spike
FROM (
    SELECT restaurant_name, order_date, count(*) AS total_orders,
        count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
        coalesce(sum(total_orders) OVER recent, 0)::BIGINT AS baseline_orders,
        coalesce(sum(cancelled_orders) OVER recent, 0)::BIGINT AS baseline_cancelled
    FROM warehouse_orders
    WHERE restaurant_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY restaurant_name, order_date
    WINDOW recent AS (
        PARTITION BY restaurant_name ORDER BY order_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
"""

TOP_DISHES = f"""
SELECT restaurant_name,
    (row_number() OVER (menu ORDER BY sum(cents) DESC, food_item))::INT AS position,
    food_item, count(*) AS total_orders, sum(cents) / 100 AS total_revenue,
    sum(cents) / nullif(sum(sum(cents)) OVER menu, 0) AS revenue_share
FROM {_SALES}
WHERE restaurant_name IS NOT NULL AND food_item IS NOT NULL
GROUP BY restaurant_name, food_item
WINDOW menu AS (PARTITION BY restaurant_name)
QUALIFY position <= 5
"""

POPULAR_DISHES = f"""
SELECT restaurant_name, food_item, count(*) AS est_orders,
    (sum(count(*)) OVER ())::BIGINT AS all_orders
FROM {_SALES}
WHERE restaurant_name IS NOT NULL AND food_item IS NOT NULL
GROUP BY restaurant_name, food_item
QUALIFY 1000 * est_orders >= all_orders
"""

COMPETITORS = f"""
WITH visits AS (
    SELECT restaurant_name, phone, count(*) OVER (PARTITION BY restaurant_name) AS customers
    FROM (SELECT DISTINCT restaurant_name, phone FROM {_SALES})
), pairs AS (
    SELECT a.restaurant_name, b.restaurant_name AS competitor_name, count(*) AS shared_customers,
        count(*) / (max(a.customers + b.customers) - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.phone = b.phone AND a.restaurant_name <> b.restaurant_name
    GROUP BY ALL
    HAVING shared_customers >= 3
)
SELECT restaurant_name,
    (row_number() OVER (
        PARTITION BY restaurant_name ORDER BY similarity DESC, competitor_name
    ))::INT AS position,
    competitor_name, shared_customers, similarity
FROM pairs
QUALIFY position <= 5
"""

NAME_CLUSTERS = f"""
WITH RECURSIVE names AS (
    SELECT restaurant_name AS name, {sql.lower_case("restaurant_name")} AS text, count(*) AS order_rows
    FROM warehouse_orders
    WHERE restaurant_name <> ''
    GROUP BY restaurant_name
), cuts AS (
    SELECT name, place, text[:place - 1] || text[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(text))) AS place FROM names)
), links AS (
    SELECT a.name AS a, b.name AS b FROM cuts a JOIN cuts b USING (place, rest)
    UNION
    SELECT unnest([a.name, b.name]), unnest([b.name, a.name])
    FROM cuts a JOIN names b ON a.rest = b.text
), reach AS (
    SELECT name AS origin, name FROM names
    UNION
    SELECT origin, b FROM reach JOIN links ON a = name
)
SELECT origin AS restaurant_name, max(order_rows) FILTER (name = origin) AS order_rows,
    first(name ORDER BY names.order_rows DESC, name) AS canonical_name,
    count(*) AS cluster_names, sum(names.order_rows)::BIGINT AS cluster_rows
FROM reach JOIN names USING (name)
GROUP BY origin
"""

DAILY_LEADERS = f"""
SELECT order_date, city,
    (row_number() OVER (
        PARTITION BY order_date, city ORDER BY total_revenue DESC, restaurant_name
    ))::INT AS position,
    * EXCLUDE (order_date, city)
FROM (SELECT order_date, city, restaurant_name, {sql.SALES_MEASURES} FROM {_SALES} GROUP BY ALL)
WHERE order_date IS NOT NULL
QUALIFY position <= 5
"""

REVENUE_CUBE = f"""
SELECT grouping(order_month, city, is_weekend, price_bucket)::INT AS rolled_up,
    order_month, city, is_weekend, price_bucket,
    count(order_id) AS total_orders, count(DISTINCT phone) AS customers,
    {sql.total("price")} AS total_revenue, {sql.rounded_mean("price")} AS avg_order_value
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {_SALES})
GROUP BY CUBE (order_month, city, is_weekend, price_bucket)
HAVING count(*) > 0
"""

DEMAND_HEATMAP = f"""
SELECT *, total_orders / sum(total_orders) OVER (PARTITION BY city) AS city_share,
    total_orders = max(total_orders) OVER (PARTITION BY city) AS is_peak
FROM (
    SELECT city, isodow(order_date)::INT AS weekday, order_hour, count(*) AS total_orders,
        {sql.total("price")} AS total_revenue
    FROM {_SALES}
    WHERE order_date IS NOT NULL AND order_hour IS NOT NULL
    GROUP BY ALL)
"""

CUSTOMER_VALUE = f"""
SELECT phone, count(*) AS total_orders, sum(cents) / 100 AS total_spend,
    min(order_date) AS first_date, max(order_date) AS last_date,
    ({sql.LAST_LOAD_DATE} - max(order_date))::INT AS days_since_last,
    first(restaurant_name ORDER BY visits DESC, restaurant_name) AS favourite_restaurant,
    (1 + 10 * (rank() OVER (ORDER BY sum(cents) DESC) - 1) // count(*) OVER ())::INT AS spend_decile
FROM (
    SELECT *, count(restaurant_name) OVER (PARTITION BY phone, restaurant_name) AS visits
    FROM {_SALES})
GROUP BY phone
"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT phone, cents, date_trunc('week', order_date)::DATE AS week,
        min(week) OVER (PARTITION BY phone) AS cohort_week
    FROM {_SALES}
    WHERE order_date IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT phone) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT phone) AS active_customers, active_customers / cohort_size AS retention,
    sum(cents) / 100 AS total_revenue
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
"""

HOUSEHOLDS = f"""
WITH RECURSIVE deliveries AS (
    SELECT DISTINCT {sql.phone_token("phone")} AS token,
        nullif({sql.lower_case(sql.strip_whitespace("address"))}, '') AS home
    FROM landed_orders
    WHERE regexp_matches(phone, '[1-9]')
), links AS (
    SELECT DISTINCT a.token AS a, b.token AS b FROM deliveries a JOIN deliveries b USING (home)
), reach AS (
    SELECT token AS origin, token FROM deliveries
    UNION
    SELECT origin, b FROM reach JOIN links ON a = token
)
SELECT origin AS phone, min(token) AS household_id, count(DISTINCT token) AS household_phones,
    count(DISTINCT home) AS household_addresses
FROM reach JOIN deliveries USING (token)
GROUP BY origin
"""


def _rating_iteration_ctes(number: int) -> str:
    return f"""
    restaurants_{number} AS (
        SELECT restaurant_name, sum(surplus - effect) / (count(*) + 5) AS effect
        FROM rated JOIN customers_{number - 1} USING (phone)
        GROUP BY restaurant_name
    ), customers_{number} AS (
        SELECT phone, sum(surplus - effect) / (count(*) + 5) AS effect
        FROM rated JOIN restaurants_{number} USING (restaurant_name)
        GROUP BY phone
    )"""


ADJUSTED_RATINGS = f"""
WITH rated AS MATERIALIZED (
    SELECT restaurant_name, phone, rating, avg(rating) OVER () AS mean, rating - mean AS surplus
    FROM {_SALES}
    WHERE restaurant_name IS NOT NULL AND rating IS NOT NULL
), customers_0 AS (SELECT DISTINCT phone, 0.0 AS effect FROM rated),
{", ".join(map(_rating_iteration_ctes, range(1, 11)))}
SELECT restaurant_name, count(*) AS rated_orders, avg(rating) AS avg_rating,
    max(mean + effect) AS adjusted_rating
FROM rated JOIN restaurants_10 USING (restaurant_name)
GROUP BY restaurant_name
"""
