-- uses: parsed_incidents
SELECT file_name, count(event_time) AS stored, count(*) - count(source) AS malformed,
       count(source) - count(event_time) AS bad_timestamp,
       count(stated_minutes) FILTER (event_time IS NOT NULL AND NOT is_blank) AS with_delay,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM incident_csv LEFT JOIN parsed_incidents USING (line_id)
WHERE line_no != 1
GROUP BY 1
