-- uses: report_row_diff, report_group_diff, report_pair_diff, common_group_pairs
WITH findings AS (
    SELECT comparison_id, status || ' row' AS finding FROM report_row_diff
    UNION ALL SELECT comparison_id, status || ' group' FROM report_group_diff
    UNION ALL SELECT comparison_id, status || ' pair' FROM report_pair_diff
    UNION ALL SELECT comparison_id, 'value' FROM common_group_pairs WHERE expected_value != actual_value
    UNION ALL SELECT DISTINCT comparison_id, 'none' FROM report_lines
)
SELECT comparison_id, count(*) FILTER (finding = 'common row') AS common_rows,
       count(*) FILTER (finding = 'missing row') AS missing_rows, count(*) FILTER (finding = 'extra row') AS extra_rows,
       count(*) FILTER (finding = 'missing group') AS missing_groups,
       count(*) FILTER (finding = 'extra group') AS extra_groups,
       count(*) FILTER (finding = 'missing pair') AS missing_pairs,
       count(*) FILTER (finding = 'extra pair') AS extra_pairs, count(*) FILTER (finding = 'value') AS value_mismatches,
       missing_rows + extra_rows + missing_groups + missing_pairs + extra_pairs AS errors
FROM findings
GROUP BY 1
