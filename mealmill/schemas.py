"""Order schemas for each pipeline stage, from the source feed to the warehouse."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Valid order statuses.
COMPLETED, CANCELLED, REFUNDED = STATUSES = ("completed", "cancelled", "refunded")

# Zones that validation routes records to.
LANDING, QUARANTINE = "landing", "quarantine"

# Required columns for incoming orders.
ORDER_FIELDS = (
    "order_id",
    "customer_name",
    "phone",
    "address",
    "restaurant_name",
    "food_item",
    "price",
    "order_status",
    "order_timestamp",
    "rating",
)
NUMBER_FIELDS = ("price", "rating")

_STRING = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TIMESTAMP_NTZ = TimestampNTZType()
_DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_TYPES = {
    name: _DOUBLE if name in NUMBER_FIELDS else _STRING for name in ORDER_FIELDS
}

_MASKED_TYPES = dict(
    order_id=_STRING,
    customer_name=_STRING,
    phone=_STRING,
    restaurant_name=_STRING,
    food_item=_STRING,
    price=_DOUBLE,
    order_status=_STRING,
    order_timestamp=_TIMESTAMP_NTZ,
)

_DERIVED_TYPES = dict(
    order_hour=_INT, order_date=_DATE, is_weekend=BooleanType(), price_bucket=_STRING
)

ORDER = _build_schema(**_ORDER_TYPES)

CSV_LINES = _build_schema(file_id=_LONG, line_no=_LONG, line_text=_STRING)

MESSAGES = _build_schema(message_id=_LONG, publish_time=_TIMESTAMP_NTZ, payload=_STRING)

RAW_ORDERS = _build_schema(
    arrival_seq=_LONG, batch_id=_STRING, received_at=_TIMESTAMP_NTZ, **_ORDER_TYPES
)

LANDED_ORDERS = _build_schema(arrival_seq=_LONG, batch_id=_STRING, **_ORDER_TYPES)

ROUTED_ORDERS = _build_schema(
    arrival_seq=_LONG,
    batch_id=_STRING,
    **_ORDER_TYPES,
    reasons=_STRING,
    original_text=_STRING,
    extra_fields=_STRING,
)

ROUTED_MESSAGES = _build_schema(
    message_id=_LONG,
    publish_time=_TIMESTAMP_NTZ,
    zone=_STRING,
    reasons=_STRING,
    **_ORDER_TYPES,
    payload=_STRING,
)

CURATED_ORDERS = _build_schema(
    batch_id=_STRING, **_MASKED_TYPES, rating=_DOUBLE, city=_STRING, **_DERIVED_TYPES
)

CURATED_MESSAGES = _build_schema(
    message_id=_LONG, **_MASKED_TYPES, rating=_DOUBLE, city=_STRING, **_DERIVED_TYPES
)

WAREHOUSE_ORDERS = _build_schema(
    **_MASKED_TYPES,
    **(_DERIVED_TYPES | {"is_weekend": _INT}),
    rating=_DOUBLE,
    city=_STRING,
    loaded_at=_TIMESTAMP_NTZ,
)

ERASURE_REQUESTS = _build_schema(
    request_id=_LONG, phone=_STRING, requested_at=_TIMESTAMP_NTZ
)
