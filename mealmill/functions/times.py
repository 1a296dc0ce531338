"""Column expressions for timezone-naive timestamps.

Several built-ins (``date_trunc``, ``unix_timestamp``, ``timestamp_diff``) convert through the
session time zone, which shifts timestamps that fall in a DST gap. These helpers avoid that.
"""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_FORMATS = ("yyyy-MM-dd HH:mm:ss",)
_FORMAT_PART = re.compile(r"(yyyy|MM|dd|HH|mm|ss)|'([^']*)'|([^A-Za-z'])")

# Exactly yyyy-MM-dd HH:mm:ss. A plain cast also accepts bare dates, fractional seconds, time zones
# and year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# An offset in seconds larger than any timestamp difference. Integer division truncates towards
# zero, so adding this first keeps the dividend positive and gives floor division.
_ALL_SECONDS = 10**12


def parse_time(text: Column, formats: Sequence[str] = STANDARD_FORMATS) -> Column:
    """Parse the entire text with the first format that yields a valid timestamp, or return null.

    A format must contain ``yyyy``, ``MM`` and ``dd``. ``HH``, ``mm`` and ``ss`` are optional and
    default to 0. Literal letters must be enclosed in single quotes.
    """
    return F.coalesce(*[_parse_exactly(text, time_format) for time_format in formats])


def matched_format_index(text: Column, formats: Sequence[str]) -> Column:
    """Return the 1-based index of the format ``parse_time`` uses; 0 if none, null for null text."""
    matched_indices = [
        F.when(_parse_exactly(text, time_format).isNotNull(), index)
        for index, time_format in enumerate(formats, start=1)
    ]
    return F.coalesce(*matched_indices, F.when(text.isNotNull(), 0))


def is_unreadable_time(
    text: Column, formats: Sequence[str] = STANDARD_FORMATS
) -> Column:
    """Flag non-null text that ``parse_time`` cannot parse."""
    return text.isNotNull() & parse_time(text, formats).isNull()


def _parse_exactly(text: Column, time_format: str) -> Column:
    if time_format not in STANDARD_FORMATS:
        pattern, replacement = _format_to_regex(time_format)
        text = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _format_to_regex(time_format: str) -> tuple[str, str]:
    """Build a regex matching the format and a replacement that converts to the standard format."""
    parts = _FORMAT_PART.findall(time_format)
    fields = [field for field, _, _ in parts if field]
    is_well_formed = not _FORMAT_PART.sub("", time_format) and {"yyyy", "MM", "dd"} <= {
        *fields
    }
    if not is_well_formed or len(fields) > len({*fields}):
        raise ValueError(f"{time_format} is no supported time format")
    pattern = "".join(
        rf"(?<{field}>\d{{{len(field)}}})" if field else re.escape(quoted + unquoted)
        for field, quoted, unquoted in parts
    )
    group_refs = {field: f"${{{field}}}" for field in fields}
    replacement = re.sub(
        r"\w+", lambda match: group_refs.get(match[0], "00"), STANDARD_FORMATS[0]
    )
    return rf"\A{pattern}\z", replacement


def time_literal(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return F.lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    micros = F.call_function("div", end - start, F.lit(timedelta(microseconds=1)))
    return (
        F.call_function("div", micros + _ALL_SECONDS * 10**6, F.lit(10**6))
        - _ALL_SECONDS
    )


def is_weekend(moment: Column) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday; false for null."""
    return F.coalesce(F.weekday(moment) >= 5, F.lit(False))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))
