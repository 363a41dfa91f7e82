"""Strict JSON parsing: the input must be exactly one value matching a given schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latebell.functions.sql_text import let, literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"


def parse_strict_json(text: str, data_type: str) -> Column:
    """Parse `text`, returning null unless the entire string is one JSON value of the SQL type `data_type`.

    `from_json` stops after the first value and ignores the rest. The text is therefore wrapped in an
    envelope whose last field, a checksum of the text, is only reached if there is no trailing content.
    """
    checksum = f"string(xxhash64({text}))"
    envelope = f"""concat('{{"found":[', {text}, '],"checksum":"', {checksum}, '"}}')"""
    schema = literal(f"found ARRAY<{data_type}>, checksum STRING, unread STRING")
    is_valid = f"parsed.unread IS NULL AND parsed.checksum = {checksum} AND size(parsed.found) = 1"
    parsed = f"from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})"
    return F.expr(let("parsed", parsed, f"IF({is_valid}, parsed.found[0], NULL)"))


def json_string_sql(variant: str) -> str:
    """Build SQL that extracts a JSON string, or returns null for any other JSON value."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def json_integer_sql(variant: str) -> str:
    """Build SQL that extracts an unquoted JSON integer, or returns null for any other JSON value."""
    return f"IF(schema_of_variant({variant}) = 'BIGINT', bigint({variant}), NULL)"
