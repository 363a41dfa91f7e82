-- uses: report_row_diff, report_group_diff, report_pair_diff, report_value_diff
SELECT comparison_id, row_key, level, status, group_name, pair_key, expected_value, actual_value, same_value_elsewhere
FROM (
    SELECT 'row' AS level, * FROM report_row_diff WHERE status != 'common'
    UNION ALL BY NAME
    SELECT 'group' AS level, * FROM report_group_diff
    UNION ALL BY NAME
    SELECT 'group' AS level, 'malformed in ' || report_side AS status, comparison_id, row_key, group_name
    FROM report_pairs_scan
    WHERE state = 'malformed'
    UNION ALL BY NAME
    SELECT 'pair' AS level, *, IF(status = 'missing', pair_value, NULL) AS expected_value,
           IF(status = 'extra', pair_value, NULL) AS actual_value
    FROM report_pair_diff
    UNION ALL BY NAME
    SELECT 'value' AS level, 'differs' AS status, false AS same_value_elsewhere, * FROM report_value_diff
)
