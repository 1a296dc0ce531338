"""Column expressions over per-document arrays, all subquadratic in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def characters(text: Column) -> Column:
    """Split text into an array of single-character strings."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def running_totals(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array, doubling the offset on each pass."""
    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers))).cast("int"))
    offsets = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    def add_shifted(totals: Column, offset: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - offset), F.lit(0)),
        )

    return F.aggregate(offsets, numbers, add_shifted)


def regex_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches as ``(start, end, value)``, with code point offsets."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            bind(strides, running_totals),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by the non-empty ``(start, end)`` spans."""
    positions = F.transform(
        spans, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return the result in sorted order."""

    def group_consecutive(positions: Column) -> Column:
        def find_bounds(step: int) -> Column:
            return F.filter(
                positions,
                lambda position, i: ~F.get(positions, i + step).eqNullSafe(
                    position + step
                ),
            )

        return F.zip_with(
            find_bounds(-1), find_bounds(1), lambda first, last: span(first, last + 1)
        )

    return bind(covered_positions(spans), group_consecutive)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open range ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
