-- The groups of the rows that both sides have, and which side has each.
-- uses: report_pairs_scan, report_row_diff
SELECT comparison_id, row_key, group_name, bool_or(state = 'malformed') AS is_malformed,
       bool_or(report_side = 'expected' AND state != 'malformed') AS in_expected,
       bool_or(report_side = 'actual' AND state != 'malformed') AS in_actual
FROM report_pairs_scan JOIN report_row_diff USING (comparison_id, row_key)
WHERE status = 'common'
GROUP BY 1, 2, 3
