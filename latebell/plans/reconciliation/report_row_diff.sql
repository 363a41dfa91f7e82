-- uses: readable_report_lines
WITH counts AS (
    SELECT comparison_id, fields[1] AS row_key, count(*) FILTER (report_side = 'expected') AS expected_lines,
           count(*) FILTER (report_side = 'actual') AS actual_lines
    FROM readable_report_lines
    GROUP BY 1, 2
)
SELECT comparison_id, row_key,
       CASE WHEN actual_lines = 0 THEN 'missing' WHEN expected_lines = 0 THEN 'extra' ELSE 'common' END AS status,
       expected_lines, actual_lines
FROM counts
