"""Helpers for temporary columns whose names never collide with the caller's."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def temp_column_name() -> str:
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to `df` as top-level columns, overwriting any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
