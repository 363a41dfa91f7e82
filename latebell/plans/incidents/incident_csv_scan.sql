WITH split AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";][^;]*|);)+')
                THEN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) END AS raw
    FROM incident_csv
    WHERE line_no != 1
), records AS (
    SELECT line_id,
           CASE WHEN len(raw) >= 12 THEN list_transform(
               raw, lambda field: nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) END AS fields
    FROM split
)
SELECT line_id, IF(fields IS NULL, 'malformed', 'ok') AS status, fields[2] AS incident_id, fields[6] AS reason,
       fields[8] AS occurred_on, fields[9] AS created_on, fields[10] AS boro, fields[12] AS how_long_delayed
FROM records
