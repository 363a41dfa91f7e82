"""Helpers that prevent expensive column expressions from being recomputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown on `col_name` so its value is reused instead of recomputed. Rows are unchanged.

    Catalyst pushes a filter below a projection by inlining the projected expression, so the value
    would be parsed again for each predicate. It does not do so across a generator.
    """
    return df.withColumn(col_name, F.expr(f"explode(array({col_name}))"))


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating its expression."""
    return add_pushdown_barrier(df.withColumn(col_name, expr), col_name)
