"""Parse and format single-line delimited records with strict quoting.

A field that starts with a double quote is quoted: the separator is literal inside it, a doubled quote
is an escaped quote, and it must close right before a separator or the end of the line. Elsewhere quotes
and backslashes are ordinary characters. Spark's CSV reader silently repairs lines that break this
rule and cannot distinguish missing fields from empty ones, so validation uses regular expressions.
All quantifiers are possessive, which keeps matching linear on long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latebell.functions.sql_text import literal


def _escape_separator(separator: str) -> str:
    return separator if separator.isalnum() else "\\" + separator


def _field_pattern(separator: str) -> str:
    return rf'"(?:[^"]++|"")*+"|(?!")[^{_escape_separator(separator)}]*+'


def _has_quote_sql(text: str) -> str:
    return f"""contains({text}, '"')"""


def _split_quoted_sql(line: str, separator: str) -> str:
    field_regex = literal(
        f"{_escape_separator(separator)}({_field_pattern(separator)})"
    )
    return f"regexp_extract_all(concat({literal(separator)}, {line}), {field_regex})"


def _split_unquoted_sql(line: str, separator: str) -> str:
    return f"split({line}, {literal(_escape_separator(separator))})"


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def has_valid_quoting(line: str, separator: str) -> Column:
    """Return whether the line has valid quoting, or null for a null line."""
    field_regex = _field_pattern(separator)
    line_regex = literal(
        rf"\A(?:{field_regex})(?:{_escape_separator(separator)}(?:{field_regex}))*+\z"
    )
    return F.expr(f"NOT {_has_quote_sql(line)} OR {line} RLIKE {line_regex}")


def split_raw_fields(line: str, separator: str) -> Column:
    """Split a line with valid quoting into fields, preserving their quotes."""
    return F.expr(
        f"IF({_has_quote_sql(line)}, {_split_quoted_sql(line, separator)}, {_split_unquoted_sql(line, separator)})"
    )


def unquote_field(field: str) -> Column:
    """Return the unquoted, unescaped value of a raw field."""
    return F.expr(_unquote_sql(field))


def split_fields_sql(line: str, separator: str) -> str:
    """Build SQL that splits a line with valid quoting into unquoted field values."""
    unquoted_fields = f"transform({_split_quoted_sql(line, separator)}, field -> {_unquote_sql('field')})"
    return f"IF({_has_quote_sql(line)}, {unquoted_fields}, {_split_unquoted_sql(line, separator)})"


def first_field(line: str, separator: str) -> Column:
    """Return the unquoted value of the first field in a line with valid quoting."""
    quoted_field = f"regexp_extract({line}, {literal(_field_pattern(separator))}, 0)"
    unquoted_field = f"substring_index({line}, {literal(separator)}, 1)"
    return F.expr(
        f"""IF(startswith({line}, '"'), {_unquote_sql(quoted_field)}, {unquoted_field})"""
    )


def join_fields(fields: str, separator: str) -> Column:
    """Join an array of strings into a line, quoting only fields that are empty or contain the separator or a quote."""
    needs_quotes = (
        f"text = '' OR contains(text, {literal(separator)}) OR {_has_quote_sql('text')}"
    )
    escaped_field = (
        f"""IF({needs_quotes}, concat('"', replace(text, '"', '""'), '"'), text)"""
    )
    return F.expr(
        f"array_join(transform({fields}, text -> {escaped_field}), {literal(separator)})"
    )
