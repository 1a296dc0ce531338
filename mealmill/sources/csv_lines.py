"""Parse CSV lines into order records, using each file's own header to map columns.

The functions take one row per line: ``file_id``, ``line_no`` (1 is the header) and ``line_text``.
Records never span lines, so a file can be split across any number of tasks.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.functions import csv_fields
from mealmill.operators.skew import Lookup
from mealmill.schemas import NUMBER_FIELDS, ORDER_FIELDS


class ParsedFiles(NamedTuple):
    """Column names of every file that has a header, and records from files with a valid header."""

    headers: DataFrame
    records: DataFrame


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header, reporting missing required columns and extra columns."""
    line_counts = lines.groupBy("file_id").agg(
        F.count_if(_is_record()).alias("data_lines")
    )
    names = F.coalesce(F.col("names"), F.array())
    extra_cols = F.filter(names, lambda name: ~name.isin(*ORDER_FIELDS))
    return line_counts.join(_parse_headers(lines), "file_id", "left").select(
        "file_id",
        (F.size(missing_columns(names)) == 0).alias("is_valid"),
        F.array_join(missing_columns(names), ",").alias("missing_columns"),
        F.array_join(extra_cols, ",").alias("extra_columns"),
        "data_lines",
    )


def missing_columns(names: Column) -> Column:
    """Return the required order fields missing from the header. Names must match exactly."""
    return F.array_except(F.lit(list(ORDER_FIELDS)), names)


def parse_files(lines: DataFrame, header_lines: DataFrame | None = None) -> ParsedFiles:
    """Parse each file that has all required order fields, mapping columns by its header.

    Each record keeps its input columns and gains ``malformed``, the ten typed order fields and
    ``extra_fields``, a JSON object of any others. A line is malformed, and its fields null, if it
    has an unclosed quote, more fields than the header, or a non-numeric price or rating.
    Empty lines are skipped. Pass ``header_lines`` to avoid an extra scan for the headers.
    """
    names = F.col("names")
    required_cols = F.lit(list(ORDER_FIELDS))

    def get_column_indices(columns: Column) -> Column:
        return F.transform(
            columns, lambda name: (F.array_position(names, name) - 1).cast("int")
        )

    extra_cols = F.array_except(names, required_cols)
    layout = [
        get_column_indices(required_cols).alias("_places"),
        F.map_from_arrays(extra_cols, get_column_indices(extra_cols)).alias(
            "_extra_places"
        ),
        F.size(names).alias("_width"),
    ]
    headers = Lookup(
        _parse_headers(lines if header_lines is None else header_lines), ["file_id"]
    )
    valid_headers = headers.rows.filter(F.size(missing_columns(names)) == 0).select(
        "file_id", *layout
    )
    records = _parse_fields(
        headers.with_rows(valid_headers).attach(lines.filter(_is_record()))
    )
    output_cols = (
        *lines.columns,
        "malformed",
        *ORDER_FIELDS,
        _extra_fields().alias("extra_fields"),
    )
    return ParsedFiles(headers.rows, records.select(*output_cols))


def _extra_fields() -> Column:
    extra_values = F.transform_values(
        "_extra_places", lambda _, index: csv_fields.unquote(F.get("_fields", index))
    )
    return F.when(
        (F.size("_extra_places") > 0) & ~F.col("malformed"), F.to_json(extra_values)
    )


def _is_record() -> Column:
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = F.transform(csv_fields.split_line(F.col("line_text")), csv_fields.unquote)
    headers = lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
    return headers.select("file_id", names.alias("names"))


def _parse_fields(lines: DataFrame) -> DataFrame:
    """Extract and cast the fields indexed by ``_places``. ``_width`` is the header field count."""
    fields = F.col("_fields")
    order_fields = F.transform("_places", lambda index: F.get(fields, index))
    values = F.transform(
        F.transform(order_fields, csv_fields.unquote), csv_fields.unless_missing
    )
    str_cols = {name: F.get("_texts", index) for index, name in enumerate(ORDER_FIELDS)}
    malformed_conditions = [
        F.size(fields) > F.col("_width"),
        csv_fields.has_unclosed_quote(fields),
        *[csv_fields.is_invalid_number(str_cols[name]) for name in NUMBER_FIELDS],
    ]
    return (
        lines.withColumn("_fields", csv_fields.split_line(F.col("line_text")))
        .withColumn("_texts", values)
        .withColumn("malformed", reduce(or_, malformed_conditions))
        .withColumn("_texts", F.when(~F.col("malformed"), F.col("_texts")))
        .withColumns(
            str_cols
            | {name: str_cols[name].try_cast("double") for name in NUMBER_FIELDS}
        )
    )
