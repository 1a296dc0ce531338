"""Column expressions for parsing the fields of a CSV line.

``from_csv`` maps columns by position, does not report a line's field count and accepts lines
truncated inside a quoted field. All three matter for ingestion, so lines are split with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in a CSV file, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_INSIDE_QUOTES})?+[^,]*+)'
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def split_line(line: Column) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote consumes the rest of the line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def has_unclosed_quote(fields: Column) -> Column:
    """Check whether the last field from ``split_line`` has an unclosed opening quote."""
    return F.element_at(fields, -1).rlike(rf'\A"{_INSIDE_QUOTES}\z')


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def unless_missing(text: Column) -> Column:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def is_invalid_number(text: Column) -> Column:
    """Flag non-null text that is not a decimal number. A cast would accept ``Infinity``."""
    return text.isNotNull() & ~text.rlike(_DECIMAL_NUMBER)
