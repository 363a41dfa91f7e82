"""Parse report lines into groups. A marker field starts a group, and the group's fields form key-value pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latebell.functions.delimited import split_fields_sql
from latebell.functions.sql_text import let, literal
from latebell.settings import ReportLayout


def fields_by_group(line: str, layout: ReportLayout) -> Column:
    """Map each group name to its non-empty fields, merging repeated markers. A null line yields an empty map.

    Fields between the row key and the first marker form the group "", which exists only if it has fields
    or the line has no marker.
    """
    fields = f"array_remove(slice({split_fields_sql(line, layout.separator)}, 2, octet_length({line})), '')"
    markers = f"array({', '.join(map(literal, layout.markers))})"
    marker_positions = f"array_compact(transform(texts, (field, i) -> IF(array_contains({markers}, field), i + 1, NULL)))"
    boundaries = f"concat(array(0), {marker_positions}, array(size(texts) + 1))"
    spans = """filter(
        transform(slice(edges, 1, size(edges) - 1), (edge, i) -> named_struct(
            'name', IF(edge = 0, '', texts[edge - 1]), 'fields', slice(texts, edge + 1, edges[i + 1] - edge - 1))),
        span -> span.name != '' OR size(span.fields) > 0 OR size(edges) = 2)"""
    groups = """map_from_entries(transform(
        array_distinct(spans.name), name -> struct(name, flatten(filter(spans, span -> span.name = name).fields))))"""
    groups_by_marker = let("edges", boundaries, let("spans", spans, groups))
    group_map = let(
        "texts",
        fields,
        f"IF(arrays_overlap(texts, {markers}), {groups_by_marker}, map('', texts))",
    )
    return F.expr(f"IF({line} IS NULL, map(), {group_map})")


def group_state(fields: str) -> Column:
    """Classify a group as "empty", "malformed" (an odd number of fields) or "pair". Return null for a missing group."""
    count = f"array_size({fields})"
    return F.expr(
        f"CASE WHEN {count} = 0 THEN 'empty' WHEN {count} % 2 = 1 THEN 'malformed' WHEN {count} > 0 THEN 'pair' END"
    )


def _fields_to_map_sql(fields: str) -> str:
    values = "filter(items, (item, i) -> i % 2 = 1)"
    sorted_pairs = "sort_array(transform(keys, (key, i) -> named_struct('key', key, 'place', i, 'value', items[2 * i + 1])))"
    last_per_key = "filter(pairs, (pair, i) -> NOT pair.key <=> get(pairs, i + 1).key)"
    deduplicated = let(
        "pairs",
        sorted_pairs,
        let("kept", last_per_key, "map_from_arrays(kept.key, kept.value)"),
    )
    map_sql = f"IF(size(array_distinct(keys)) = size(keys), map_from_arrays(keys, {values}), {deduplicated})"
    return let(
        "items", fields, let("keys", "filter(items, (item, i) -> i % 2 = 0)", map_sql)
    )


def pairs(fields: str) -> Column:
    """Return the key-value pairs of a well-formed group as a map. A duplicate key keeps its last value."""
    return F.expr(
        f"CASE WHEN size({fields}) % 2 = 0 THEN {_fields_to_map_sql(fields)} END"
    )


def canonical_fields(groups: str, layout: ReportLayout) -> Column:
    """Flatten the well-formed groups into fields, with groups in marker order and pairs sorted by key."""
    names = f"array({', '.join(map(literal, ('', *layout.markers)))})"
    well_formed_names = f"filter({names}, name -> array_size({groups}[name]) % 2 = 0)"
    entries = f"sort_array(map_entries({_fields_to_map_sql(f'{groups}[name]')}))"
    group_fields = f"concat(array_remove(array(name), ''), flatten(transform({entries}, pair -> array(pair.key, pair.value))))"
    return F.expr(f"flatten(transform({well_formed_names}, name -> {group_fields}))")


def pair_differences(expected_fields: str, actual_fields: str) -> Column:
    """Return the keys whose string values differ between two groups, with a null value on a side missing the key.

    `same_value_elsewhere` flags whether that side has the value under another key, which suggests a rank tie.
    The result is empty unless both groups are present and well-formed.
    """
    aligned = """map_zip_with(wanted, found, (pair_key, expected_value, actual_value) -> named_struct(
        'pair_key', pair_key, 'expected_value', expected_value, 'actual_value', actual_value,
        'same_value_elsewhere', (expected_value IS NULL OR actual_value IS NULL)
                                AND array_contains(shared, coalesce(expected_value, actual_value))))"""
    mismatches = f"filter(map_values({aligned}), pair -> NOT pair.expected_value <=> pair.actual_value)"
    body = let(
        "shared", "array_intersect(map_values(wanted), map_values(found))", mismatches
    )
    diff_sql = let(
        "wanted",
        _fields_to_map_sql(expected_fields),
        let("found", _fields_to_map_sql(actual_fields), body),
    )
    both_well_formed = (
        f"array_size({expected_fields}) % 2 = 0 AND array_size({actual_fields}) % 2 = 0"
    )
    return F.expr(
        f"IF({both_well_formed} AND {expected_fields} != {actual_fields}, {diff_sql}, array())"
    )
