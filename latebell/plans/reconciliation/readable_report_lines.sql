-- The report lines that can be read, as lists of unquoted fields.
SELECT line_id, comparison_id, report_side,
       list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                      lambda field: IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
FROM report_lines
WHERE report_side IN ('expected', 'actual') AND line_text != ''
  AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
