"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` so downstream filters do not recompute it. Use the result as a top-level column.

    Predicate pushdown inlines a projected expression into the filter, regardless of its cost.
    Spark does not push a filter on an exploded column below the explode.
    """
    return F.explode_outer(F.array(expr))
