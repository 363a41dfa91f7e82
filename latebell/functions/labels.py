"""Clean and normalize boroughs, reasons and other short labels."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: str) -> Column:
    """Convert empty strings to null. Nothing is trimmed, so a single space is not blank."""
    return F.expr(f"CASE WHEN {text} != '' THEN {text} END")


def null_to_empty(text: str) -> Column:
    return F.expr(f"coalesce({text}, '')")


def feed_label(text: str) -> Column:
    """Replace spaces with underscores so the label is safe in a space-separated feed. Empty strings become null."""
    return F.expr(f"CASE WHEN {text} != '' THEN replace({text}, ' ', '_') END")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(label: str) -> Column:
    """Return the canonical form of a feed label, normalizing case, padding, underscores and non-breaking spaces."""
    collapsed_label = F.regexp_replace(ascii_lower(label), r"[_\u00a0]+", "_")
    return F.btrim(collapsed_label, F.lit("_"))
