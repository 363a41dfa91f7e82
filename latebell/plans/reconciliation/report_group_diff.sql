-- uses: common_row_groups
SELECT comparison_id, row_key, group_name, IF(in_expected, 'missing', 'extra') AS status,
       is_malformed AS malformed_on_other_side,
       (count(*) FILTER (in_expected) OVER report_row)::INT AS expected_groups,
       (count(*) FILTER (in_actual) OVER report_row)::INT AS actual_groups
FROM common_row_groups
WINDOW report_row AS (PARTITION BY comparison_id, row_key)
QUALIFY in_expected != in_actual
