"""Strict validation of CSV lines against a schema.

Spark's CSV reader is permissive by design: it skips empty lines, accepts `NaN` as a number and
does not report why a line is malformed. These expressions accept only the feed format and return
a reject reason for any other line.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructType,
    TimestampType,
)

from heftbook.functions.evaluation import with_pushdown_barrier
from heftbook.functions.times import parse_time

# Reject reasons, in the order they are checked.
REJECT_REASONS = ("empty", "shape", "number", "time")

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A-?\d+\z"
_DECIMAL = r"\A-?\d+(?:\.\d+)?\z"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_record(line: Column) -> Column:
    """Split a CSV record into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(quoted_fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a string field as `data_type`. Return null if it is empty or invalid for that type."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
    if isinstance(data_type, TimestampType):
        return parse_time(text)
    return F.when(text != "", text)


def reject_reason(line: Column, fields: Column, schema: StructType) -> Column:
    """Return the first of `REJECT_REASONS` that applies to a line split into `fields`, or null if it is valid."""

    def has_invalid_field(type_class: type[DataType]) -> Column:
        checks = [
            (F.get(fields, index) != "")
            & parse_field(F.get(fields, index), field.dataType).isNull()
            for index, field in enumerate(schema)
            if isinstance(field.dataType, type_class)
        ]
        return reduce(or_, checks, F.lit(False))

    return (
        F.when(line == "", "empty")
        .when(fields.isNull() | (F.size(fields) != len(schema)), "shape")
        .when(has_invalid_field(NumericType), "number")
        .when(has_invalid_field(TimestampType), "time")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split `raw_line` into a new `fields` array column."""
    return lines.withColumn(
        "fields", with_pushdown_barrier(split_record(F.col("raw_line")))
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse `raw_line` into typed columns and add a `reason` column, which is null for valid lines."""
    fields = F.col("fields")
    typed_cols = {
        field.name: parse_field(F.get(fields, index), field.dataType)
        for index, field in enumerate(schema)
    }
    reason = reject_reason(F.col("raw_line"), fields, schema)
    return (
        with_fields(lines).withColumns({**typed_cols, "reason": reason}).drop("fields")
    )
