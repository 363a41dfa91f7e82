"""Parse report files with variable-length rows: `row key, [marker,] key, value, key, value, ...`.

The input columns are `line_id, comparison_id, report_side, line_text`. Lines are shuffled once, as text,
to deduplicate by row key, keeping the last line; groups and pairs are then parsed from that line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.delimited import first_field, has_valid_quoting, join_fields
from latebell.functions.report_groups import (
    canonical_fields,
    fields_by_group,
    group_state,
    pairs,
)
from latebell.operators.columns import with_column_computed_once
from latebell.settings import DEFAULT_LAYOUT, ReportLayout

SIDES = ("expected", "actual")
_ROW_KEYS = ["comparison_id", "report_side", "row_key"]


def _is_readable(layout: ReportLayout) -> Column:
    has_side_and_text = F.expr(
        f"report_side IN {SIDES} AND line_text IS NOT NULL AND line_text != ''"
    )
    return has_side_and_text & has_valid_quoting("line_text", layout.separator)


def parse_readable_lines(
    lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Keep non-empty lines with valid quoting and a known side, and extract the first field as `row_key`."""
    return lines.where(_is_readable(layout)).withColumn(
        "row_key", first_field("line_text", layout.separator)
    )


def parse_all_lines(
    lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse like `parse_readable_lines`, but move invalid lines into `unreadable` and leave a one-field placeholder."""
    flagged_lines = with_column_computed_once(
        lines, "unreadable", F.when(~_is_readable(layout), F.struct(*lines.columns))
    )
    placeholders = {"line_text": "'-'", "report_side": f"'{SIDES[0]}'"}
    masked_lines = flagged_lines.withColumns(
        {
            c: F.expr(f"IF(unreadable IS NULL, {c}, {placeholder})")
            for c, placeholder in placeholders.items()
        }
    )
    return masked_lines.withColumn(
        "row_key", first_field("line_text", layout.separator)
    )


def _get_latest_rows(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    latest_lines = (
        parse_readable_lines(lines, layout)
        .groupBy(*_ROW_KEYS)
        .agg(F.expr("max_by(line_text, line_id) AS line_text"))
    )
    return with_column_computed_once(
        latest_lines, "groups", fields_by_group("line_text", layout)
    )


def parse_report_pairs(
    lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per key-value pair. An empty or malformed group is preserved as one row with that `state`."""
    groups = _get_latest_rows(lines, layout).selectExpr(
        *_ROW_KEYS, "explode(groups) AS (group_name, fields)"
    )
    exploded_pairs = groups.select(
        *_ROW_KEYS,
        "group_name",
        group_state("fields").alias("state"),
        pairs("fields").alias("pairs"),
    ).selectExpr("*", "explode_outer(pairs) AS (pair_key, pair_value)")
    return exploded_pairs.selectExpr(
        *_ROW_KEYS,
        "group_name",
        "coalesce(pair_key, '') AS pair_key",
        "pair_value",
        "state",
    )


def canonicalize_lines(
    lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Format each row as one line with groups in marker order and pairs in key order, dropping malformed groups."""
    rows = _get_latest_rows(lines, layout).withColumn(
        "fields", canonical_fields("groups", layout)
    )
    report_line = join_fields("array_prepend(fields, row_key)", layout.separator).alias(
        "report_line"
    )
    dropped_group_count = F.expr(
        "size(map_filter(groups, (name, fields) -> size(fields) % 2 = 1)) AS dropped_groups"
    )
    return rows.select(*_ROW_KEYS, report_line, dropped_group_count)
