"""Reconcile expected and actual reports, ignoring the order of rows, groups and pairs.

A single aggregation aligns both sides of each row, and the reports are not shuffled again afterwards.
Duplicate row keys are reduced to their last line before that shuffle, and large comparisons are
partitioned by row key. "Missing" means only in expected; "extra" means only in actual.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.numbers import parse_finite_decimal
from latebell.functions.report_groups import (
    fields_by_group,
    group_state,
    pair_differences,
    pairs,
)
from latebell.operators.report_parsing import (
    SIDES,
    parse_all_lines,
    parse_readable_lines,
)
from latebell.settings import DEFAULT_LAYOUT, DEFAULT_SETTINGS, ReportLayout
from latebell.workspace import checkpointed

ValuePredicate = Callable[[Column, Column], Column]

_ROW_KEYS = ["comparison_id", "row_key"]
_GROUP_KEYS = [*_ROW_KEYS, "group_name"]
_BOTH_HAVE_GROUP = "row_status = 'common' AND expected_has_group AND actual_has_group"

# Row- and group-level findings as predicates on `align_groups` output. `group_no = 0` reports each row only once.
_STRUCTURAL_FINDINGS = {
    ("row", "missing"): "group_no = 0 AND row_status = 'missing'",
    ("row", "extra"): "group_no = 0 AND row_status = 'extra'",
    (
        "group",
        "missing",
    ): "row_status = 'common' AND expected_has_group AND NOT actual_has_group",
    (
        "group",
        "extra",
    ): "row_status = 'common' AND actual_has_group AND NOT expected_has_group",
    ("group", "malformed in expected"): "expected_state = 'malformed'",
    ("group", "malformed in actual"): "actual_state = 'malformed'",
}

_SUMMARY_AGGREGATES = {
    "common_rows": "count_if(group_no = 0 AND row_status = 'common')",
    **{
        f"{status}_{level}s": f"count_if({_STRUCTURAL_FINDINGS[level, status]})"
        for level in ("row", "group")
        for status in ("missing", "extra")
    },
    "missing_pairs": "sum(array_size(filter(differences, pair -> pair.actual_value IS NULL)))",
    "extra_pairs": "sum(array_size(filter(differences, pair -> pair.expected_value IS NULL)))",
    "value_mismatches": "sum(array_size(filter(differences, pair -> pair.expected_value != pair.actual_value)))",
}
_ERROR_COLUMNS = (
    "missing_rows",
    "extra_rows",
    "missing_groups",
    "missing_pairs",
    "extra_pairs",
)


def align_rows(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per comparison and row key, with its `status` and each side's line count and last line."""
    return _rows(parse_readable_lines(lines, layout), _ROW_KEYS)


def _rows(keyed_lines: DataFrame, keys: list[str]) -> DataFrame:
    aggregates = []
    for side in SIDES:
        aggregates += [
            F.expr(f"count_if(report_side = '{side}') AS {side}_lines"),
            F.expr(
                f"max_by(line_text, IF(report_side = '{side}', line_id, NULL)) AS {side}_text"
            ),
        ]
    status_sql = "CASE WHEN actual_lines = 0 THEN 'missing' WHEN expected_lines = 0 THEN 'extra' ELSE 'common' END"
    return (
        keyed_lines.groupBy(*keys)
        .agg(*aggregates)
        .withColumn("status", F.expr(status_sql))
    )


def align_groups(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per group on either side, with both sides' fields and states and the pairs that differ.

    A side "has" a group if it is present and not malformed. The group, pair and value diffs take this as input.
    """
    return _groups(parse_readable_lines(lines, layout), _ROW_KEYS, layout)


def split_groups_and_unreadable(
    lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Return the `align_groups` output without `fields`, and the unreadable lines, checkpointed from one scan."""
    combined = checkpointed(
        _groups(
            parse_all_lines(lines, layout), [*_ROW_KEYS, "unreadable"], layout
        ).drop("fields")
    )
    return combined.where("unreadable IS NULL"), combined.where(
        "unreadable IS NOT NULL"
    ).select("unreadable.*")


def _groups(keyed_lines: DataFrame, keys: list[str], layout: ReportLayout) -> DataFrame:
    rows = _rows(keyed_lines, keys).withColumns(
        {side: fields_by_group(f"{side}_text", layout) for side in SIDES}
    )
    groups = rows.selectExpr(
        *keys,
        "status AS row_status",
        *(
            f"size(map_filter({side}, (name, fields) -> size(fields) % 2 = 0)) AS {side}_groups"
            for side in SIDES
        ),
        """posexplode(map_zip_with(expected, actual, (name, wanted, found) ->
               named_struct('expected', wanted, 'actual', found))) AS (group_no, group_name, fields)""",
    )
    return groups.withColumns(
        {
            **{f"{side}_state": group_state(f"fields.{side}") for side in SIDES},
            **{
                f"{side}_has_group": F.expr(f"array_size(fields.{side}) % 2 <=> 0")
                for side in SIDES
            },
            "differences": pair_differences("fields.expected", "fields.actual"),
        }
    )


def row_diff(rows: DataFrame) -> DataFrame:
    """Report each row key from `align_rows` as missing, extra or common. A line count above 1 indicates duplicates."""
    return rows.select(*_ROW_KEYS, "status", "expected_lines", "actual_lines")


def group_diff(groups: DataFrame) -> DataFrame:
    """Return the groups that only one side of a common row has."""
    return groups.where(
        "row_status = 'common' AND expected_has_group != actual_has_group"
    ).selectExpr(
        *_GROUP_KEYS,
        "IF(expected_has_group, 'missing', 'extra') AS status",
        "IF(expected_has_group, actual_state, expected_state) <=> 'malformed' AS malformed_on_other_side",
        "expected_groups",
        "actual_groups",
    )


def _explode_differing_pairs(groups: DataFrame) -> DataFrame:
    # Use `inline_outer`: with `inline`, Spark would evaluate the array again just to check that it is non-empty.
    exploded_pairs = groups.where(_BOTH_HAVE_GROUP).selectExpr(
        *_GROUP_KEYS, "inline_outer(differences)"
    )
    return exploded_pairs.where("pair_key IS NOT NULL")


def pair_diff(groups: DataFrame) -> DataFrame:
    """Return the pairs whose key appears on only one side of a common group."""
    return (
        _explode_differing_pairs(groups)
        .where("expected_value IS NULL OR actual_value IS NULL")
        .selectExpr(
            *_GROUP_KEYS,
            "pair_key",
            "coalesce(expected_value, actual_value) AS pair_value",
            "IF(actual_value IS NULL, 'missing', 'extra') AS status",
            "same_value_elsewhere",
        )
    )


def exceeds_tolerance(tolerance: float) -> ValuePredicate:
    """Build a predicate that is true if two values differ by more than `tolerance` or either is non-numeric."""
    return lambda expected, actual: F.coalesce(
        F.abs(_numeric_difference(expected, actual)) > tolerance, F.lit(True)
    )


def _numeric_difference(expected: Column, actual: Column) -> Column:
    return parse_finite_decimal(actual) - parse_finite_decimal(expected)


def value_diff(groups: DataFrame, is_mismatch: ValuePredicate) -> DataFrame:
    """Return the matched pairs whose values differ as strings and satisfy `is_mismatch(expected, actual)`."""
    expected = F.col("expected_value")
    actual = F.col("actual_value")
    mismatches = _explode_differing_pairs(groups).where(
        (expected != actual) & is_mismatch(expected, actual)
    )
    return mismatches.select(
        *_GROUP_KEYS,
        "pair_key",
        expected,
        actual,
        _numeric_difference(expected, actual).alias("difference"),
    )


def compare_rankings_with_ties(
    groups: DataFrame, top_n: int = DEFAULT_SETTINGS.top_n
) -> DataFrame:
    """Classify each pair of rankings as "same", "different", or "tie" if only tie-breaking at the cutoff differs."""
    rankings = groups.where(f"group_name != '' AND {_BOTH_HAVE_GROUP}").withColumns(
        {f"{side}_counts": F.map_values(pairs(f"fields.{side}")) for side in SIDES}
    )
    min_count_sql = "array_min(transform(concat(expected_counts, actual_counts), text -> try_cast(text AS BIGINT)))"
    is_tie = rf"""size(expected_counts) = {top_n} AND size(actual_counts) = {top_n}
        AND forall(concat(expected_counts, actual_counts), text -> text RLIKE r'\A\d{{1,18}}\z')
        AND forall(differences, pair -> (pair.expected_value IS NULL OR pair.actual_value IS NULL)
                   AND try_cast(coalesce(pair.expected_value, pair.actual_value) AS BIGINT) = {min_count_sql})"""
    return rankings.selectExpr(
        *_GROUP_KEYS,
        "size(filter(differences, pair -> pair.expected_value IS NULL OR pair.actual_value IS NULL)) AS unshared",
        f"CASE WHEN size(differences) = 0 THEN 'same' WHEN {is_tie} THEN 'tie' ELSE 'different' END AS verdict",
    )


def _is_reportable_difference(
    expected: Column, actual: Column, is_mismatch: ValuePredicate
) -> Column:
    """Check whether either value is missing, or both are present and satisfy `is_mismatch`."""
    return expected.isNull() | actual.isNull() | is_mismatch(expected, actual)


def build_findings(
    groups: DataFrame, is_mismatch: ValuePredicate | None = None
) -> DataFrame:
    """Return one row per difference or malformed group, with its `level`, `status` and location.

    All values that differ as strings are reported, unless `is_mismatch` is given to filter them.
    """
    structural_findings_sql = ", ".join(
        f"named_struct('level', '{level}', 'status', IF({condition}, '{status}', NULL), 'pair', NULL)"
        for (level, status), condition in _STRUCTURAL_FINDINGS.items()
    )
    pair_findings_sql = """transform(differences, pair -> named_struct(
        'level', IF(pair.expected_value != pair.actual_value, 'value', 'pair'),
        'status', CASE WHEN pair.actual_value IS NULL THEN 'missing'
                       WHEN pair.expected_value IS NULL THEN 'extra' ELSE 'differs' END,
        'pair', pair))"""
    findings_sql = f"inline(concat(filter(array({structural_findings_sql}), finding -> finding.status IS NOT NULL), {pair_findings_sql}))"
    findings = groups.selectExpr(*_GROUP_KEYS, findings_sql).selectExpr(
        *_ROW_KEYS,
        "level",
        "status",
        "IF(level = 'row', NULL, group_name) AS group_name",
        "pair.*",
    )
    if is_mismatch is None:
        return findings
    return findings.where(
        _is_reportable_difference(
            F.col("expected_value"), F.col("actual_value"), is_mismatch
        )
    )


def summarize_errors(
    groups: DataFrame,
    unreadable_lines: DataFrame,
    is_mismatch: ValuePredicate | None = None,
) -> DataFrame:
    """Total each comparison with any line, readable or not. Extra groups and value mismatches are not errors."""
    if is_mismatch is not None:
        reportable_differences = F.filter(
            "differences",
            lambda pair: _is_reportable_difference(
                pair["expected_value"], pair["actual_value"], is_mismatch
            ),
        )
        groups = groups.withColumn("differences", reportable_differences)
    combined = groups.unionByName(
        unreadable_lines.select("comparison_id"), allowMissingColumns=True
    )
    aggregates = (
        F.expr(f"coalesce({sql}, 0) AS {name}")
        for name, sql in _SUMMARY_AGGREGATES.items()
    )
    return (
        combined.groupBy("comparison_id")
        .agg(*aggregates)
        .withColumn("errors", F.expr(" + ".join(_ERROR_COLUMNS)))
    )
