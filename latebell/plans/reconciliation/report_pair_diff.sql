-- uses: common_group_pairs
SELECT comparison_id, row_key, group_name, pair_key, coalesce(expected_value, actual_value) AS pair_value,
       IF(actual_value IS NULL, 'missing', 'extra') AS status,
       EXISTS (
           FROM common_group_pairs AS other
           WHERE other.comparison_id = own.comparison_id AND other.row_key = own.row_key
             AND other.group_name = own.group_name
             AND (other.actual_value = own.expected_value OR other.expected_value = own.actual_value)
       ) AS same_value_elsewhere
FROM common_group_pairs AS own
WHERE expected_value IS NULL OR actual_value IS NULL
