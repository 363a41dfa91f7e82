-- uses: report_pairs_scan
WITH written_groups AS (
    SELECT comparison_id, report_side, row_key, group_name, state,
           list_concat(IF(group_name = '', [], [group_name]),
                       flatten(list([pair_key, pair_value] ORDER BY pair_key) FILTER (state = 'pair'))) AS fields
    FROM report_pairs_scan
    GROUP BY 1, 2, 3, 4, 5
)
SELECT comparison_id, report_side, row_key,
       array_to_string(list_transform(
           list_concat([row_key], flatten(list(fields ORDER BY group_name) FILTER (state != 'malformed'))),
           lambda field: IF(regexp_matches(field, '^$|[,"]'), '"' || replace(field, '"', '""') || '"', field)
       ), ',') AS report_line,
       count(*) FILTER (state = 'malformed')::INT AS dropped_groups
FROM written_groups
GROUP BY 1, 2, 3
