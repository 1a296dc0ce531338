"""Parse orders that arrive as JSON messages from a queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.schemas import NUMBER_FIELDS, ORDER, ORDER_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path: match a flat JSON object with no escapes whose values have the expected types.
_NUMERIC_KEY_PATTERN = f'"(?:{"|".join(NUMBER_FIELDS)})"'
_SIMPLE_MEMBER_PATTERN = rf'{_NUMERIC_KEY_PATTERN}: ?[-.\d]++|(?!{_NUMERIC_KEY_PATTERN})"\w++": ?"[^"\\]*+"|"\w++": ?null'
_SIMPLE_OBJECT_PATTERN = rf"\A\{{(?:(?:{_SIMPLE_MEMBER_PATTERN})(?:, ?|\}}))++\z"


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding a ``malformed`` flag and the ten order fields.

    A valid payload is a single JSON object whose price and rating are numbers and whose other order
    fields are strings; any field may be null or missing. Other payloads are flagged as malformed,
    with all order fields null. Unknown keys are ignored. Supports streaming DataFrames.
    """
    # Spark stops parsing after the first JSON value. To detect trailing text, wrap the payload in
    # an array, followed by a sentinel that the payload cannot contain (its own hash).
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(',{"order_id":"'), sentinel, F.lit('"}]')
    )

    # String columns also accept numbers and objects, so parse the fields as variants to check their
    # JSON types. This is the most expensive step, and typical payloads skip it via the fast path.
    variant_schema = ", ".join(f"{name} variant" for name in ORDER_FIELDS)
    payload_to_check = F.when(
        ~F.col("payload").rlike(_SIMPLE_OBJECT_PATTERN), F.col("payload")
    )
    parsed_df = messages_df.withColumns(
        {
            "_values": F.from_json(
                wrapped_payload, f"array<{ORDER.simpleString()}>", _STRICT_JSON_OPTIONS
            ),
            "_members": F.from_json(
                payload_to_check, variant_schema, _STRICT_JSON_OPTIONS
            ),
        }
    )
    is_valid_order = (F.get("_values", 1)["order_id"] == sentinel) & (
        F.isnull("_members")
        | _matches_order_schema(F.col("_members"), F.get("_values", 0))
    )
    order = F.when(is_valid_order, F.get("_values", 0))

    # The explode blocks predicate pushdown, so downstream filters never re-parse the payload.
    validated_df = parsed_df.select(
        *messages_df.columns, F.explode(F.array(order)).alias("_order")
    )
    return validated_df.select(
        *messages_df.columns, F.isnull("_order").alias("malformed"), "_order.*"
    )


def _matches_order_schema(variant_fields: Column, order: Column) -> Column:
    """Check that each order field has the expected JSON type.

    A value that cannot be parsed as a variant, such as an object with duplicate keys, fails.
    """

    def get_json_type(name: str) -> Column:
        return F.coalesce(
            F.schema_of_variant(variant_fields[name]),
            F.when(order[name].isNotNull(), "?"),
        )

    def all_match_types(field_names: Sequence[str], *type_patterns: str) -> Column:
        actual_types = F.concat_ws("", *map(get_json_type, field_names))
        return actual_types.rlike(rf"\A(?:{'|'.join(type_patterns)}|VOID)*+\z")

    string_fields = [name for name in ORDER_FIELDS if name not in NUMBER_FIELDS]
    numeric_types_match = all_match_types(
        NUMBER_FIELDS, r"DECIMAL\(\d+,\d+\)", "BIGINT", "DOUBLE"
    )
    return all_match_types(string_fields, "STRING") & numeric_types_match
