-- uses: incident_csv_scan, parsed_incidents
WITH judged AS (
    SELECT line_id, report, file_name, line_no, line.delivery_no, record.incident_id,
           CASE WHEN status = 'malformed' THEN 'malformed'
                WHEN report = 'delay' AND parsed.boro IS NULL THEN 'boro'
                WHEN report = 'delay' AND stated_minutes IS NULL THEN 'delay'
                WHEN report = 'reason' AND parsed.reason IS NULL THEN 'reason'
                WHEN event_time IS NULL THEN 'timestamp' END AS cause
    FROM (SELECT *, unnest(['delay', 'reason']) AS report FROM incident_csv) line
    JOIN incident_csv_scan record USING (line_id)
    LEFT JOIN parsed_incidents parsed USING (line_id)
)
SELECT bad.line_id, bad.report, bad.cause, bad.file_name, bad.line_no, bad.incident_id,
       count(good.line_id) AS accepted_records,
       min(good.delivery_no) FILTER (good.delivery_no > bad.delivery_no) AS mended_delivery
FROM judged bad
LEFT JOIN judged good ON good.cause IS NULL AND good.report = bad.report AND good.incident_id = bad.incident_id
WHERE bad.cause IS NOT NULL
GROUP BY ALL
