-- The pair keys of the groups that both sides have, with each side's value.
-- uses: report_pairs_scan, common_row_groups
SELECT comparison_id, row_key, group_name, pair_key,
       max(pair_value) FILTER (report_side = 'expected') AS expected_value,
       max(pair_value) FILTER (report_side = 'actual') AS actual_value
FROM report_pairs_scan JOIN common_row_groups USING (comparison_id, row_key, group_name)
WHERE in_expected AND in_actual AND state = 'pair'
GROUP BY 1, 2, 3, 4
