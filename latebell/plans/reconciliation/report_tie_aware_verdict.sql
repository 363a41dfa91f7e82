-- uses: common_row_groups, common_group_pairs
WITH rankings AS (
    SELECT comparison_id, row_key, group_name,
           count(pair_key) FILTER (expected_value IS NULL OR actual_value IS NULL)::INT AS unshared,
           count(*) FILTER (expected_value != actual_value) AS unequal,
           count(expected_value) = 3 AND count(actual_value) = 3 AS both_full,
           bool_and(regexp_full_match(coalesce(expected_value, actual_value), '\d{1,18}')) AS all_counts,
           min(TRY_CAST(coalesce(expected_value, actual_value) AS BIGINT)) AS lowest,
           max(TRY_CAST(coalesce(expected_value, actual_value) AS BIGINT))
               FILTER (expected_value IS NULL OR actual_value IS NULL) AS highest_unshared
    FROM common_row_groups LEFT JOIN common_group_pairs USING (comparison_id, row_key, group_name)
    WHERE in_expected AND in_actual AND group_name != ''
    GROUP BY 1, 2, 3
)
SELECT comparison_id, row_key, group_name, unshared,
       CASE WHEN unshared = 0 AND unequal = 0 THEN 'same'
            WHEN unequal = 0 AND both_full AND all_counts AND highest_unshared = lowest THEN 'tie'
            ELSE 'different' END AS verdict
FROM rankings
