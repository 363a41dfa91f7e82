-- uses: readable_report_lines
WITH last_lines AS (
    SELECT line_id, comparison_id, report_side, fields[1] AS row_key,
           list_filter(fields[2:], lambda field: field != '') AS rest
    FROM readable_report_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY comparison_id, report_side, fields[1])
), placed AS (
    SELECT *, coalesce(last(IF(field IN ('AM', 'PM'), field, NULL) IGNORE NULLS)
                       OVER (PARTITION BY line_id ORDER BY place), '') AS group_name
    FROM (
        SELECT * EXCLUDE (rest), unnest(rest) AS field, unnest(range(greatest(len(rest), 1))) AS place FROM last_lines
    )
), grouped AS (
    SELECT comparison_id, report_side, row_key, group_name,
           coalesce(list(field ORDER BY place) FILTER (field NOT IN ('AM', 'PM')), []) AS items
    FROM placed
    GROUP BY 1, 2, 3, 4
)
SELECT comparison_id, report_side, row_key, group_name, '' AS pair_key, NULL AS pair_value,
       IF(len(items) = 0, 'empty', 'malformed') AS state
FROM grouped
WHERE len(items) = 0 OR len(items) % 2 = 1
UNION ALL
SELECT comparison_id, report_side, row_key, group_name, items[place], arg_max(items[place + 1], place), 'pair'
FROM (SELECT *, unnest(range(1, len(items), 2)) AS place FROM grouped WHERE len(items) % 2 = 0)
GROUP BY 1, 2, 3, 4, 5
