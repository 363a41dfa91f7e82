"""Strict number parsing. A plain cast would also accept padding, `NaN`, `1d` and similar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def is_finite_sql(value: str) -> str:
    """Build a SQL predicate that is false for infinities and for NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def json_number_sql(text: str) -> str:
    """Build SQL that parses exactly one JSON number, or returns null otherwise. Overflow yields infinity."""
    return rf"IF({text} RLIKE r'\A(?!-?0\d){DECIMAL_NUMBER}\z', double({text}), NULL)"


def parse_finite_decimal(text: Column) -> Column:
    """Parse a string that is exactly one finite decimal number; return null otherwise."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{DECIMAL_NUMBER}\z") & (F.abs(value) < float("inf")), value
    )
