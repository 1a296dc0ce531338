"""DuckDB SQL fragments shared by the reference queries."""

ORDER_COLUMNS = """order_id, customer_name, phone, address, restaurant_name, food_item, price,
    order_status, order_timestamp, rating"""

CURATED_COLUMNS = """order_id, customer_name, phone, restaurant_name, food_item, price,
    order_status, order_timestamp, rating, city, order_hour, order_date, is_weekend, price_bucket"""

STORED_COLUMNS = """order_id, customer_name, phone, restaurant_name, food_item, price,
    order_status, order_timestamp, order_hour, order_date, is_weekend::INT AS is_weekend,
    price_bucket, rating, city"""

COMPLETED_ORDERS = "(SELECT * FROM warehouse_orders WHERE order_status = 'completed')"

LAST_LOAD_DATE = "(SELECT max(loaded_at)::DATE FROM warehouse_orders)"

REASONS_EXPR = """concat_ws(',',
    CASE WHEN price < 0 THEN 'price' END,
    CASE WHEN coalesce(order_status, '') NOT IN ('completed', 'cancelled', 'refunded')
        THEN 'order_status' END,
    CASE WHEN NOT isnan(rating) AND rating NOT BETWEEN 1 AND 5 THEN 'rating' END,
    CASE WHEN customer_name IS NULL THEN 'customer_name' END,
    CASE WHEN phone IS NULL THEN 'phone' END,
    CASE WHEN address IS NULL THEN 'address' END)"""

PRICE_BUCKET_EXPR = """CASE WHEN price > 800 THEN 'luxury' WHEN price > 500 THEN 'premium'
    WHEN price > 200 THEN 'mid' WHEN price > 0 THEN 'budget' END"""

ZONE_EXPR = "CASE WHEN reasons = '' THEN 'landing' ELSE 'quarantine' END"

RAW_ORDERS_WITH_REASONS = f"(SELECT *, {REASONS_EXPR} AS reasons FROM raw_orders)"

VALID_RAW_ORDERS = f"(SELECT * FROM raw_orders WHERE {REASONS_EXPR} = '')"

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_CASED_CHARS = r"\p{Lu}\p{Ll}\p{Lt}"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def first_word(expr: str) -> str:
    """Return SQL that extracts the first whitespace-delimited word."""
    return f"regexp_extract({expr}, '[^{_WHITESPACE_CHARS}]+')"


def lower_case(expr: str) -> str:
    """Return SQL that lowercases a string.

    Adds two mappings that DuckDB lacks: final sigma and dotted capital I.
    """
    sigma_expr = rf"regexp_replace({expr}, '([{_CASED_CHARS}])Σ($|[^{_CASED_CHARS}])', '\1ς\2', 'g')"
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def title_case(expr: str) -> str:
    """Return SQL that trims a string and capitalises each run of cased letters."""
    runs = f"regexp_extract_all({strip_whitespace(expr)}, '[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+')"
    first = """CASE WHEN run[1] = 'ß' THEN 'Ss' WHEN run[1] = 'ﬁ' THEN 'Fi'
        WHEN lower(run[1]) = 'ǆ' THEN 'ǅ' ELSE upper(run[1]) END"""
    rest = lower_case("'a' || run[2:]") + "[2:]"
    return f"array_to_string(list_transform({runs}, lambda run: {first} || {rest}), '')"


def phone_token(phone: str) -> str:
    """Return SQL that tokenises a phone number as a truncated SHA-256 hash."""
    return f"sha256({phone})[:16]"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a timestamp, yielding null unless it round-trips to the input."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0
        THEN {parsed} END"""


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def to_cents(amount: str) -> str:
    """Return SQL that converts a two-decimal amount to integer cents."""
    return f"round({amount} * 100)::HUGEINT"


def total(amount: str) -> str:
    """Return SQL that sums amounts, using integer cents to avoid floating-point error."""
    return f"sum({to_cents(amount)})::DOUBLE / 100"


def rounded_ratio(dividend: str, divisor: str, decimals: int = 2) -> str:
    """Return SQL that divides two integers, rounding half up with integer arithmetic."""
    scale = 10**decimals
    return f"((2 * {scale} * {dividend} + {divisor}) // nullif(2 * {divisor}, 0))::DOUBLE / {scale}"


def rounded_mean(amount: str) -> str:
    """Return SQL for the mean amount, rounded to two decimals.

    Sums in thousandths because median imputation can introduce a third decimal place.
    """
    return rounded_ratio(
        f"sum(round({amount} * 1000)::HUGEINT)", f"(1000 * count({amount}))"
    )


SALES_MEASURES = f"""count(order_id) AS total_orders, {total("price")} AS total_revenue,
    {rounded_mean("price")} AS avg_order_value, {rounded_mean("rating")} AS avg_rating"""


def dirty_share(dirty_count: str, total_count: str) -> str:
    """Return the select expressions for ``dirty_pct`` and ``alert``."""
    return f"""{rounded_ratio(f"100 * {dirty_count}", total_count, 1)} AS dirty_pct,
        100 * {dirty_count} > 30 * {total_count} AS alert"""


def first_row_per_key(relation: str, keys: str, order_by: str) -> str:
    """Return a subquery that deduplicates on ``keys``, keeping the first row by ``order_by``."""
    return f"""(SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"""


def transform_orders(orders: str) -> str:
    """Return a subquery that normalises, masks and enriches orders."""
    return f"""(
    SELECT * EXCLUDE (address, moment) REPLACE (
            {first_word("customer_name")} || ' ***' AS customer_name,
            {phone_token("phone")} AS phone,
            {title_case("restaurant_name")} AS restaurant_name,
            {title_case("food_item")} AS food_item,
            {lower_case(strip_whitespace("order_status"))} AS order_status,
            moment AS order_timestamp),
        coalesce({strip_whitespace("string_split(address, ',')[-1]")}, 'Unknown') AS city,
        order_timestamp IS NOT NULL AND moment IS NULL AS time_unreadable,
        hour(moment)::INT AS order_hour,
        moment::DATE AS order_date,
        coalesce(isodow(moment) > 5, false) AS is_weekend,
        {PRICE_BUCKET_EXPR} AS price_bucket
    FROM (
        SELECT * REPLACE ({nan_to_null("price")} AS price, {nan_to_null("rating")} AS rating),
            {parse_timestamp("order_timestamp")} AS moment
        FROM {orders}))"""


def curated(landed_orders: str) -> str:
    """Return a subquery that deduplicates and curates each batch.

    ``failed`` is set on every row of a batch that contains an unparseable timestamp.
    """
    return f"""(
    SELECT * REPLACE (coalesce(rating, median(rating) OVER batch) AS rating),
        bool_or(time_unreadable) OVER batch AS failed
    FROM {transform_orders(first_row_per_key(landed_orders, "batch_id, order_id", "arrival_seq"))}
    WINDOW batch AS (PARTITION BY batch_id))"""


def curate_strict(landed_orders: str) -> str:
    """Return a subquery of curated orders, excluding failed batches."""
    return f"(SELECT * FROM {curated(landed_orders)} WHERE NOT failed)"


def select_new_orders(batches: str) -> str:
    """Return a subquery with the earliest batch's row for each order ID not in the warehouse."""
    return f"""(
    SELECT * FROM {first_row_per_key(batches, "order_id", "batch_id")} AS incoming
    WHERE NOT EXISTS (
        SELECT 1 FROM warehouse_orders w
        WHERE w.order_id IS NOT DISTINCT FROM incoming.order_id))"""
